"""Detect benchmark items in a corpus, even when their numbers, names and units have been replaced.

Each text is normalised to a template: lowercase words without punctuation, with a typed placeholder (a *slot*) for
every number, name and unit. Sliding windows over document templates are hash-joined with those over item templates.
Matches with the same offset between document and item form an alignment, which is accepted only if its slots are
consistent: each item value maps to a single replacement, and distinct names stay distinct. Everything runs in the JVM.
In scripts without spaces between words, each character is a token.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstar.functions.barriers import evaluate_once
from tickstar.llm.documents import select_keyed_texts, text_or_empty, without
from tickstar.sources.scratch import materialize_lookup

# Thai, Lao, Burmese, Khmer, Japanese and Chinese. Code point ranges match faster than Unicode script properties.
_UNSPACED = (
    r"[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{312F}\x{31A0}-\x{9FFF}"
    r"\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}]"
)
_SPACED_LETTER = rf"[a-zA-Z[\p{{L}}&&[^{_UNSPACED}]]]"
_WORD = rf"{_SPACED_LETTER}[{_SPACED_LETTER}\p{{M}}]*+"
_TOKEN = _WORD + r"|\p{L}\p{M}*+|\p{N}++(?:[.,:/]\p{N}++){0,8}|[%°\p{Sc}]"
_PLACEHOLDERS = _NUMBER, _NAME, _UNIT = "<number>", "<name>", "<unit>"

# English number words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time and money that form their plural with an s.
_COUNTED_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile gram kilogram ton tonne
    ounce pound milliliter millilitre liter litre cup pint gallon second minute hour day week month year cent dollar
    euro rupee degree
""".split()
# Other unit names and abbreviations.
_OTHER_UNITS = "inch inches foot feet percent yen mm cm m km ft mi mg g kg oz lb lbs ml mph kph usd eur inr".split()
# Function words, which are never treated as names, even when capitalised at the start of a sentence.
_FUNCTION_WORDS = """
    a after all an and are as at be before but by can did do does each every for from he her his how if in is it its
    of on or she so that the their then there these they this to was we were what when where which while who why with
    you
""".split()

# Casing variants of a copied item: original casing, all upper or lower case, or title case.
_CASINGS = _OWN_CASE, _ONE_CASE, _TITLE_CASE = "own", "one", "title"
_PREFILTER_WORDS = 1 << 20


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Templates are compared in n-grams of ``window`` tokens; a shorter item is a single window. A window with fewer than
    ``min_literals`` non-slot tokens is too generic, so its names and units must match exactly. If that still gives
    fewer than ``min_literals`` distinct tokens, its numbers must match too. Items shorter than ``min_literals`` tokens
    therefore only match verbatim. Those also shorter than ``min_characters``, such as "yes", can occur in any text by
    chance, so they must make up at least the fraction ``min_coverage`` of the document.

    An alignment is accepted if the fraction of conflicting replacements is at most ``max_conflicts``. Together, the
    accepted alignments must cover the fraction ``min_coverage`` of the item's tokens or at least ``enough_tokens``
    tokens. For the latter threshold, a character in a script without spaces counts as half a token.
    """

    window: int = 8
    min_literals: int = 4
    max_conflicts: float = 0.2
    min_coverage: float = 0.5
    enough_tokens: int = 13
    min_characters: int = 12


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Check ``docs`` against a ``benchmark`` of ``item_id`` and ``text``, returning one row per input row.

    The result has ``doc_id``, ``contaminated`` and ``n_items``. For the item with the highest coverage, it also has
    ``item_id``, ``coverage`` and ``reparameterised`` (whether any slot value differs from the item's).

    Null and empty texts never match on either side, and long texts are not truncated. Rows with null or duplicate ids
    are each evaluated on their own text. Duplicate items count once, and ties between items go to the larger id.
    Other columns are ignored. An empty benchmark leaves every document clean; empty ``docs`` produces no rows.
    """
    best_match = F.max(F.struct("coverage", "item_id", "reparameterised")).alias("best")
    matches = (
        _match_items(docs, benchmark, config)
        .groupBy("row_key")
        .agg(F.count("*").alias("n_items"), best_match)
    )
    return (
        select_keyed_texts(docs)
        .join(matches, "row_key", "left")
        .selectExpr(
            "row_key.doc_id",
            "best IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "best.item_id",
            "coalesce(best.coverage, 0) AS coverage",
            "coalesce(best.reparameterised, false) AS reparameterised",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows flagged by ``detect_contamination``, preserving all columns and any duplicate clean rows."""
    return without(docs, _match_items(docs, benchmark, config))


def _match_items(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return one row per matching document-item pair. Every array is bounded by the length of a single item."""
    pair_keys = ["row_key", "item_id", "item_hash", "item_length", "width"]
    # In title case nearly every word looks like a name, so that variant disallows name substitutions.
    has_name_change = F.exists(
        _replacements(), lambda slot: (slot.kind == _NAME) & (slot.old != slot.new)
    )
    unspaced_positions = _collect_array_union(F.col("unspaced_places")).alias(
        "unspaced_places"
    )
    alignments = (
        _match_windows(docs, _item_windows(benchmark, config), config)
        .where((F.col("casing") != _TITLE_CASE) | ~has_name_change)
        .groupBy(*pair_keys, "casing", F.expr("place - item_place AS shift"))
        .agg(
            F.collect_set("item_place").alias("places"),
            unspaced_positions,
            _collect_array_union(_replacements()).alias("replacements"),
        )
    )
    replacements = F.col("replacements")
    valid_alignments = alignments.where(
        _count_conflicts(replacements) <= config.max_conflicts * F.size(replacements)
    )
    candidates = valid_alignments.groupBy(*pair_keys).agg(
        _collect_array_union(F.col("places")).alias("places"),
        unspaced_positions,
        F.expr(
            "any(exists(replacements, slot -> slot.old != slot.new)) AS reparameterised"
        ),
    )
    covered_sql = "size(array_distinct(flatten(transform(places, start -> sequence(start, start + width - 1)))))"
    return (
        candidates.withColumn("covered", F.expr(covered_sql))
        .withColumn("coverage", F.col("covered") / F.col("item_length"))
        .withColumn("words", F.col("covered") - F.size("unspaced_places") / 2)
        .where(
            (F.col("coverage") >= config.min_coverage)
            | (F.col("words") >= config.enough_tokens)
        )
    )


def _item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Build each item's windows for every casing variant, since name detection depends on capitalisation."""

    def normalize_for_casing(token: Column) -> Column:
        cased_token = F.when(
            F.col("casing") == _TITLE_CASE, F.initcap(token)
        ).otherwise(token)
        return _normalize_token(cased_token, F.col("casing") != _ONE_CASE)

    def is_unspaced(position: Column) -> Column:
        return F.get("tokens", position).rlike(rf"^[\p{{L}}&&{_UNSPACED}]")

    items = (
        benchmark.select("item_id", text_or_empty().alias("text"))
        .distinct()
        .select(
            "item_id",
            F.xxhash64("text").alias("item_hash"),
            evaluate_once(_tokens()).alias("tokens"),
        )
        .withColumn("casing", F.explode(F.lit(list(_CASINGS))))
        .withColumn(
            "template", evaluate_once(F.transform("tokens", normalize_for_casing))
        )
        .withColumn("hashes", F.transform("template", lambda token: F.xxhash64(token)))
        .selectExpr(
            "*",
            "size(tokens) AS item_length",
            f"least(size(tokens), {config.window}) AS width",
        )
        .select("*", F.posexplode_outer("hashes").alias("place", "first"))
        .where("place + width <= item_length")
        .select("*", _window_hash(config.window).alias("window"), *_window_slices())
    )
    windows = items.select(
        *["item_id", "item_hash", "item_length", "width", "casing", "window"],
        _join_key(config),
        F.col("place").alias("item_place"),
        F.col("window_tokens").alias("item_tokens"),
        F.expr("slice(template, place + 1, width) AS template"),
        F.filter(F.expr("sequence(place, place + width - 1)"), is_unspaced).alias(
            "unspaced_places"
        ),
    )
    return materialize_lookup(windows)


def _match_windows(
    docs: DataFrame, item_windows: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join document windows to matching item windows.

    A fixed-size bitmap filters out nearly all non-matches during the scan, even with too many items to broadcast.
    """
    widths = sorted(
        row.width for row in item_windows.select("width").distinct().collect()
    ) or [config.window]
    word_index = f"shiftright(window, 6) & {_PREFILTER_WORDS - 1}"
    bit_mask = "shiftleft(1L, int(window & 63))"
    bitmap = item_windows.groupBy(F.expr(f"{word_index} AS word")).agg(
        F.expr(f"bit_or({bit_mask}) AS bits")
    )
    # Outer generators keep the optimiser from tokenising a second time to filter out empty arrays.
    windows = (
        select_keyed_texts(docs)
        .select("row_key", evaluate_once(_tokens()).alias("tokens"))
        .withColumn(
            "hashes",
            F.transform(
                "tokens", lambda token: F.xxhash64(_normalize_token(token, F.lit(True)))
            ),
        )
        .withColumn("width", F.explode_outer(F.lit(widths)))
        .select("*", F.posexplode_outer("hashes").alias("place", "first"))
        .withColumn("window", _window_hash(config.window))
    )
    candidates = windows.join(
        F.broadcast(bitmap),
        F.expr(f"word = ({word_index}) AND (bits & {bit_mask}) != 0"),
        "left_semi",
    )
    is_long_enough = (
        f"width >= {config.min_literals} OR width >= {config.min_coverage} * size(tokens)"
        f" OR length(concat_ws('', slice(tokens, place + 1, width))) >= {config.min_characters}"
    )
    return (
        candidates.where(is_long_enough)
        .select("row_key", "place", "window", *_window_slices())
        .select(
            "row_key",
            "place",
            _join_key(config),
            F.col("window_tokens").alias("tokens"),
        )
        .join(item_windows, "join_key")
    )


def _tokens() -> Column:
    return F.regexp_extract_all("text", F.lit(_TOKEN), 0)


def _normalize_token(token: Column, detect_names: Column) -> Column:
    """Return a token's placeholder or its lowercase form. Most tokens start with a-z and skip the regex checks."""
    word = F.lower(token)
    units = [*_COUNTED_UNITS, *(f"{unit}s" for unit in _COUNTED_UNITS), *_OTHER_UNITS]
    return (
        F.when(
            word.isin(_NUMBER_WORDS + units),
            F.when(word.isin(units), _UNIT).otherwise(_NUMBER),
        )
        .when((token >= "a") & (token < "{"), word)
        .when(token.rlike(r"^\p{N}"), _NUMBER)
        .when(token.rlike(r"^\P{L}"), _UNIT)
        .when(
            detect_names
            & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}")
            & ~word.isin(_FUNCTION_WORDS),
            _NAME,
        )
        .otherwise(word)
    )


def _window_hash(max_width: int) -> Column:
    """Hash ``width`` tokens starting at ``place``. A window truncated by the end of the text matches no full window."""
    token_hashes = [
        F.when(F.col("width") > i, F.get("hashes", F.col("place") + i))
        for i in range(max_width)
    ]
    return F.xxhash64("width", *token_hashes)


def _window_slices() -> list[Column]:
    return [
        F.expr(f"slice({name}, place + 1, width) AS window_{name}")
        for name in ("tokens", "hashes")
    ]


def _join_key(config: MatchConfig) -> Column:
    """Build the join key from the window hash, adding exact-match tokens if the window has too few literals."""
    literals = F.col("window_hashes")
    for placeholder in _PLACEHOLDERS:
        literals = F.array_remove(literals, F.xxhash64(F.lit(placeholder)))
    tokens = F.transform("window_tokens", lambda token: F.lower(token))
    non_numeric = F.filter(
        tokens,
        lambda _, index: F.get("window_hashes", index) != F.xxhash64(F.lit(_NUMBER)),
    )
    exact_tokens = F.when(
        F.size(F.array_distinct(non_numeric)) >= config.min_literals, non_numeric
    ).otherwise(tokens)
    return F.xxhash64(
        "window", F.when(F.size(literals) < config.min_literals, exact_tokens)
    ).alias("join_key")


def _replacements() -> Column:
    """Return the ``kind``, item value (``old``) and document value (``new``) of each slot in a matched window."""

    def build_replacement(kind: Column, index: Column) -> Column:
        old = F.lower(F.get("item_tokens", index))
        new = F.lower(F.get("tokens", index))
        return F.struct(kind.alias("kind"), old.alias("old"), new.alias("new"))

    return F.filter(
        F.transform("template", build_replacement),
        lambda slot: slot.kind.isin(*_PLACEHOLDERS),
    )


def _count_conflicts(replacements: Column) -> Column:
    """Count conflicts where one value maps to several replacements or several names map to the same replacement."""
    names = F.filter(replacements, lambda slot: slot.kind == _NAME)
    return sum(
        F.size(values) - F.size(F.array_distinct(values))
        for values in (replacements["old"], names["new"])
    )


def _collect_array_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))
