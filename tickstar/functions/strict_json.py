"""JSON parsing that is strict about syntax and lenient about individual field types.

Spark reformats numbers that it reads as strings and coerces some quoted numbers to numeric types. Where that matters,
values are read as *tokens*: ``mark_tokens`` rewrites the string ``"5"`` to ``"_5"`` and the number ``5.0`` to
``"5.0_"``, which preserves their JSON type and exact literal when they are parsed as strings.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from tickstar.schemas import STRING, build_schema

TOKEN_MARKER = "_"

# The field name is random so that payloads cannot forge the sentinel.
_SENTINEL_FIELD = f"f{secrets.token_hex(6)}"
_PARSER_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "flaw"}
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"


def parse_json(text: Column, data_type: DataType) -> Column:
    """Parse a JSON object or array of objects into a struct to be read by ``extract_single_value``.

    The corrupt-record field ``flaw`` is non-null if any part fails to parse; partial results are kept. On its own,
    ``from_json`` ignores trailing content and accepts a single object in place of an array. To detect both, the
    input is wrapped in an array and followed by an end sentinel that it cannot forge.
    """
    extended_type, sentinel, _ = _end_sentinel(data_type)
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['), text, F.lit(f",{sentinel}]}}")
    )
    return F.from_json(
        wrapped,
        build_schema(**{_SENTINEL_FIELD: ArrayType(extended_type)}, flaw=STRING),
        _PARSER_OPTIONS,
    )


def extract_single_value(parsed: str, data_type: DataType) -> str:
    """Return SQL for the value in a ``parse_json`` column, which is null unless the input was exactly one value."""
    elements = f"{parsed}.{_SENTINEL_FIELD}"
    return f"if({_end_sentinel(data_type)[2].format(f'get({elements}, 1)')} IS NULL, NULL, get({elements}, 0))"


def may_be_respelled(text_field: Column) -> Column:
    """Check whether a parsed string field could be a JSON number that Spark reformatted."""
    return F.regexp_like(text_field, F.lit(r'^(?:-?[\d.]++(?:E-?\d++)?|"-?Infinity")$'))


def mark_tokens(text: Column) -> Column:
    """Rewrite every JSON number and string, including field names, as a token."""
    return F.regexp_replace(
        text, rf'"({_STRING_BODY})"|({_NUMBER})(?!\s*+:)', f'"$2{TOKEN_MARKER}$1"'
    )


def token_number(token: str) -> str:
    """Return SQL that extracts a numeric token's literal, yielding null for other tokens."""
    return f"if({token} >= '-' AND {token} < ':', substring_index({token}, '{TOKEN_MARKER}', 1), NULL)"


def token_whole_number(token: str) -> str:
    """Return SQL that truncates a numeric token toward zero with an exact decimal shift; null on BIGINT overflow."""
    number = f"lower({token_number(token)})"
    mantissa = f"ltrim('-', substring_index({number}, 'e', 1))"
    decimal_position = f"length(substring_index({mantissa}, '.', 1)) + double(substring_index({number}, 'e', -1))"
    digits = f"rpad(replace({mantissa}, '.'), int(greatest(least({decimal_position}, length({token}) + 20), 0)), '0')"
    shifted = f"concat(if(startswith({token}, '-'), '-0', '0'), {digits})"
    return f"try_cast(if(contains({number}, 'e'), {shifted}, substring_index({number}, '.', 1)) AS BIGINT)"


def token_text(token: Column) -> Column:
    """Return the value of a string token, or the JSON text of any other token."""
    return (
        F.when(token.startswith(TOKEN_MARKER), F.substr(token, F.lit(2)))
        .when(token.endswith(TOKEN_MARKER), F.substring_index(token, TOKEN_MARKER, 1))
        .otherwise(
            F.regexp_replace(
                token,
                rf'"({_NUMBER}){TOKEN_MARKER}"|("){TOKEN_MARKER}({_STRING_BODY}")',
                "$1$2$3",
            )
        )
    )


def to_json_with_nulls(value: Column) -> Column:
    """Serialize a value to JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def _end_sentinel(data_type: DataType) -> tuple[DataType, str, str]:
    """Return the type extended to hold the sentinel, the sentinel as JSON, and a SQL template that extracts it."""
    if isinstance(data_type, ArrayType):
        element_type, sentinel, lookup_template = _end_sentinel(data_type.elementType)
        return (
            ArrayType(element_type),
            f"[{sentinel}]",
            lookup_template.format("get({}, 0)"),
        )
    sentinel = f'{{"{_SENTINEL_FIELD}":""}}'
    if isinstance(data_type, MapType):
        return data_type, sentinel, f"{{}}['{_SENTINEL_FIELD}']"
    return (
        StructType([*data_type.fields, StructField(_SENTINEL_FIELD, STRING)]),
        sentinel,
        f"{{}}.{_SENTINEL_FIELD}",
    )
