"""Parse raw quote API responses into flat ticks. Everything except pagination also supports streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickstar.functions import strict_json
from tickstar.functions.barriers import evaluate_fields_once
from tickstar.functions.clock import format_iso_timestamp
from tickstar.schemas import DOUBLE, LONG, STRING, TICK_FIELDS, build_schema

# Maps each tick field to its source field in the API response.
QUOTE_FIELDS = {
    "coin_id": "id",
    "symbol": "symbol",
    "name": "name",
    "current_price": "current_price",
    "market_cap": "market_cap",
    "volume": "total_volume",
    "price_change_1h": "price_change_percentage_1h_in_currency",
    "price_change_24h": "price_change_percentage_24h_in_currency",
    "price_change_7d": "price_change_percentage_7d_in_currency",
}
PAGE_SIZE = 100

# The order in which fetched ticks are published.
FETCH_ORDER = ("msg_time", "response_id", "quote_no")

_QUOTES_SCHEMA = ArrayType(
    build_schema(**{source: TICK_FIELDS[name] for name, source in QUOTE_FIELDS.items()})
)
_TOKENS_SCHEMA = ArrayType(
    build_schema(
        **{
            strict_json.TOKEN_MARKER + source: STRING
            for source in QUOTE_FIELDS.values()
        }
    )
)


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by ``response_id``, both before and after the shuffle."""
    if responses.isStreaming:
        # Batch plans already deduplicate map-side. Only the ids are sent to Python, one Arrow batch at a time.
        is_duplicate_in_batch = F.pandas_udf(
            lambda ids: ids.duplicated(), "boolean"
        ).asNondeterministic()
        responses = responses.where(~is_duplicate_in_batch("response_id"))
    return responses.dropDuplicates(["response_id"])


def parse_responses(responses: DataFrame) -> DataFrame:
    """Return one row per distinct response with its parsed ``quotes``, which are null if the response is invalid.

    A response is valid if its status is 200 and its body is a JSON array of objects. Market caps and volumes are
    truncated in the raw text, since any numeric type would round them. If the typed parse still reports an error or
    finds a number in a string field, the body is reparsed as ``tokens``, which take precedence.
    """
    typed_json = strict_json.parse_json(
        _strip_fractional_digits(F.col("body")), _QUOTES_SCHEMA
    )
    string_values = F.concat("quotes.id", "quotes.symbol", "quotes.name")
    needs_reparse = F.isnotnull("_typed.flaw") | F.exists(
        string_values, strict_json.may_be_respelled
    )
    tokens = F.when(
        needs_reparse,
        strict_json.parse_json(strict_json.mark_tokens(F.col("body")), _TOKENS_SCHEMA),
    )
    is_valid = "http_status = 200 AND _tokens.flaw IS NULL AND forall(quotes, quote -> quote IS NOT NULL)"
    results = (
        f"if({is_valid}, quotes, NULL) AS quotes",
        f"{strict_json.extract_single_value('_tokens', _TOKENS_SCHEMA)} AS tokens",
    )
    return (
        deduplicate_responses(responses)
        .withColumn("_typed", typed_json)
        .selectExpr(
            "*",
            f"{strict_json.extract_single_value('_typed', _QUOTES_SCHEMA)} AS quotes",
        )
        .withColumn("_tokens", tokens)
        .selectExpr(*responses.columns, evaluate_fields_once(*results))
    )


def quoted_ids() -> Column:
    """Return the coin ids in a parsed response, or null if the response is invalid."""
    ids_from_tokens = F.transform(
        f"tokens.{strict_json.TOKEN_MARKER}id", strict_json.token_text
    )
    return F.when(F.isnotnull("quotes"), F.coalesce(ids_from_tokens, "quotes.id"))


def normalize_quotes(parsed_df: DataFrame) -> DataFrame:
    """Explode to one row per quote: response metadata, ``quote_no`` and the ten tick fields, timestamped at fetch time.

    An invalid response yields a single row with an ``unusable_reason`` and its body but no tick, so that one
    pass can write both the ticks and the rejected responses.
    """
    reason = "if(http_status IS NULL, 'no_answer', if(http_status = 200, 'bad_body', 'http_error'))"
    return (
        parsed_df.where("quotes IS NULL OR size(quotes) > 0")
        .withColumns(
            {
                "body": F.expr("if(quotes IS NULL, body, NULL)"),
                "recorded_at": format_iso_timestamp("fetched_at"),
            }
        )
        .selectExpr("*", "posexplode_outer(quotes) AS (place, quote)")
        .withColumns({name: _tick_field(name) for name in QUOTE_FIELDS})
        .selectExpr(
            "response_id",
            "fetched_at",
            "http_status",
            "body",
            f"if(place IS NULL, {reason}, NULL) AS unusable_reason",
            "place + 1 AS quote_no",
            *QUOTE_FIELDS,
            "recorded_at",
        )
    )


def extract_ticks(responses: DataFrame) -> DataFrame:
    """Return the ticks from all valid responses, keyed by ``response_id`` and ``quote_no``."""
    normalized_df = normalize_quotes(parse_responses(responses))
    return normalized_df.where("quote_no IS NOT NULL").selectExpr(
        "response_id", "quote_no", *TICK_FIELDS
    )


def with_message_time(ticks: DataFrame) -> DataFrame:
    """Rename ``fetched_at`` to ``msg_time``, the publish timestamp used in ``FETCH_ORDER``."""
    return ticks.withColumnRenamed("fetched_at", "msg_time")


def market_cap_page(
    ticks: DataFrame, page: int = 1, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of each response's ticks, ranked by market cap descending, then coin id, then ``quote_no``."""
    window_spec = "PARTITION BY response_id ORDER BY market_cap DESC NULLS LAST, coin_id NULLS LAST, quote_no"
    ranked_df = ticks.selectExpr("*", f"row_number() OVER ({window_spec}) AS cap_rank")
    return ranked_df.where(
        F.col("cap_rank").between((page - 1) * page_size + 1, page * page_size)
    )


def _strip_fractional_digits(body: Column) -> Column:
    """Truncate integer fields in the raw JSON. Uses one regex per field, since a literal prefix matches much faster."""
    for key in (
        f'"{source}"'
        for name, source in QUOTE_FIELDS.items()
        if TICK_FIELDS[name] == LONG
    ):
        body = F.regexp_replace(
            body, rf"{key}(\s*+:\s*+-?\d++)\.\d++(?![eE.])", f"{key}$1"
        )
    return body


def _tick_field(name: str) -> Column:
    token = f"get(tokens, place).{strict_json.TOKEN_MARKER}{QUOTE_FIELDS[name]}"
    token_value = {
        LONG: F.expr(strict_json.token_whole_number(token)),
        DOUBLE: F.expr(strict_json.token_number(token)).try_cast(DOUBLE),
        STRING: strict_json.token_text(F.expr(token)),
    }[TICK_FIELDS[name]]
    value = F.when(F.isnull("tokens"), F.col(f"quote.{QUOTE_FIELDS[name]}")).otherwise(
        token_value
    )
    return (
        F.when(F.abs(value) < float("inf"), value)
        if TICK_FIELDS[name] == DOUBLE
        else value
    )
