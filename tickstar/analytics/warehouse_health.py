"""Warehouse integrity checks and reconciliation against the topic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.functions.clock import MINUTE, bucket_start
from tickstar.functions.numbers import exact_sum
from tickstar.operators.dimensions import DIMENSIONS
from tickstar.operators.screening import filter_accepted, validate_messages
from tickstar.operators.star import coin_facts
from tickstar.schemas import FACT_TABLE
from tickstar.sources.scratch import materialize_lookup

_AUDIT_KEY_COLUMNS = ["table_name", "column_name"]


def integrity_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows that violate each primary key, unique and foreign key constraint of the five ``tables``."""
    constraints = {
        "primary_key": [
            (FACT_TABLE, "fact_id"),
            *((dim.table, dim.key) for dim in DIMENSIONS),
        ],
        "unique": [(dim.table, dim.member) for dim in DIMENSIONS],
        "foreign_key": [(FACT_TABLE, dim.key) for dim in DIMENSIONS],
    }
    values_sql = ", ".join(
        f"('{table}', '{column}', '{kind}')"
        for kind, keys in constraints.items()
        for table, column in keys
    )
    facts = tables[FACT_TABLE]
    checks = facts.sparkSession.sql(
        f"VALUES {values_sql} AS checks(table_name, column_name, check_kind)"
    )

    unpivoted = [
        _unpivot_columns(tables[dim.table], dim.table, [dim.key, dim.member], "STRING")
        for dim in DIMENSIONS
    ]
    dim_counts = _count_values(reduce(DataFrame.union, unpivoted))
    results = [
        _audit_fact_ids(facts),
        _audit_foreign_keys(facts, dim_counts),
        _audit_counts(dim_counts, "count > 1"),
    ]
    sums = [
        F.expr(f"sum({name}) AS {name}")
        for name in ("row_count", "null_count", "violations")
    ]
    totals = (
        reduce(DataFrame.unionByName, results).groupBy(*_AUDIT_KEY_COLUMNS).agg(*sums)
    )
    audit = checks.join(totals, _AUDIT_KEY_COLUMNS, "left").fillna(0)
    return audit.withColumn(
        "violations",
        F.expr("violations + if(check_kind = 'primary_key', null_count, 0)"),
    )


def missed_messages(
    messages: DataFrame,
    facts: DataFrame,
    coins: DataFrame,
    early_tolerance: timedelta = timedelta(seconds=1),
    late_tolerance: timedelta = MINUTE,
) -> DataFrame:
    """Find valid messages that have no fact with the same coin and price within the time tolerance.

    The status is ``missed`` if the loader has advanced past the message and ``pending`` otherwise. Time is
    bucketed by the total tolerance, so a message's range spans the end of one bucket and the start of the next.
    Only the last fact of that bucket and the first of the next are needed, so each message joins to at most one
    row. Facts that predate the topic's oldest message, usually nearly all of them, are never shuffled.
    """
    width = early_tolerance + late_tolerance
    fact_buckets = (
        coin_facts(facts, coins)
        .where(
            F.col("recorded_at")
            >= messages.agg(F.min("msg_time") - early_tolerance).scalar()
        )
        .selectExpr(
            "coin_id", "current_price", "recorded_at", "explode(array(0, 1)) AS ahead"
        )
        .withColumn(
            "cell", bucket_start("recorded_at", width) - F.lit(width) * F.col("ahead")
        )
        .groupBy("coin_id", "current_price", "cell")
        .agg(
            F.expr("max(recorded_at) FILTER (WHERE ahead = 0) AS last_in_cell"),
            F.expr("min(recorded_at) FILTER (WHERE ahead = 1) AS first_in_next"),
        )
        .withColumnsRenamed(
            {"coin_id": "fact_coin", "current_price": "fact_price", "cell": "fact_cell"}
        )
    )
    accepted = (
        filter_accepted(validate_messages(messages, clock="load"))
        .withColumns(
            {
                "earliest": F.col("msg_time") - early_tolerance,
                "latest": F.col("msg_time") + late_tolerance,
            }
        )
        .withColumn("cell", bucket_start("earliest", width))
    )
    is_missed = F.col("msg_time") <= facts.agg(F.max("recorded_at")).scalar()
    return (
        accepted.join(
            fact_buckets,
            F.expr(
                "coin_id = fact_coin AND current_price <=> fact_price AND cell = fact_cell"
            ),
            "left",
        )
        .where("(last_in_cell >= earliest OR first_in_next <= latest) IS NOT TRUE")
        .select("partition_no", "msg_offset", "coin_id", "current_price", "msg_time")
        .withColumn("status", F.when(is_missed, "missed").otherwise("pending"))
    )


def restatement_report(
    before: DataFrame, after: DataFrame, coins: DataFrame, restated_dates: Sequence[str]
) -> DataFrame:
    """Report daily fact counts ``before`` and ``after`` a restatement, with the resulting coin count and volume."""
    date = F.expr("date(recorded_at) AS full_date")
    before_totals = before.groupBy(date).agg(F.expr("count(*) AS facts_before"))
    after_totals = (
        after.where("recorded_at IS NOT NULL")
        .join(coins, "coin_key", "left")
        .groupBy(date)
        .agg(
            F.expr("count(*) AS facts_after"),
            F.expr("count(DISTINCT coin_id) AS coins_after"),
            exact_sum("volume").alias("total_volume"),
        )
    )
    return (
        after_totals.join(before_totals, "full_date", "left")
        .withColumn("is_restated", F.expr("string(full_date)").isin(*restated_dates))
        .fillna(0, ["facts_before"])
        .selectExpr(
            "full_date",
            "is_restated",
            "facts_before",
            "facts_after",
            "coins_after",
            "total_volume",
        )
    )


def _audit_counts(value_counts: DataFrame, is_violation: str) -> DataFrame:
    """Convert value counts into row, null and violation counts. Nulls are not counted as violations here."""
    return value_counts.selectExpr(
        *_AUDIT_KEY_COLUMNS,
        "count AS row_count",
        "if(value IS NULL, count, 0) AS null_count",
        f"if(value IS NOT NULL AND {is_violation}, count, 0) AS violations",
    )


def _audit_fact_ids(facts: DataFrame) -> DataFrame:
    """Audit ID uniqueness by shuffling one bitmap per 64 IDs. Only blocks with more rows than set bits are counted per ID."""
    ids = facts.selectExpr("fact_id", "shiftright(fact_id, 6) AS block")
    has_duplicates = F.expr(
        "count(*) > bit_count(bit_or(shiftleft(1L, int(fact_id & 63)))) AS has_copies"
    )
    duplicate_blocks = materialize_lookup(
        ids.groupBy("block").agg(has_duplicates).where("has_copies")
    )
    id_values = ids.join(duplicate_blocks, "block", "left").selectExpr(
        f"'{FACT_TABLE}' AS table_name",
        "'fact_id' AS column_name",
        "has_copies",
        "if(has_copies OR fact_id IS NULL, fact_id, 0) AS value",
    )
    return _audit_counts(_count_values(id_values), "has_copies AND count > 1")


def _audit_foreign_keys(facts: DataFrame, dim_counts: DataFrame) -> DataFrame:
    """Count orphaned foreign keys. Facts are aggregated by key before the join, so a hot key is looked up only once."""
    key_counts = _count_values(
        _unpivot_columns(facts, FACT_TABLE, [dim.key for dim in DIMENSIONS], "BIGINT")
    )
    dim_keys = dim_counts.selectExpr("column_name", "value", "true AS is_found")
    joined = key_counts.withColumn("value", F.expr("string(value)")).join(
        dim_keys, ["column_name", "value"], "left"
    )
    return _audit_counts(joined, "is_found IS NULL")


def _unpivot_columns(
    df: DataFrame, table: str, columns: Sequence[str], value_type: str
) -> DataFrame:
    stack_args = ", ".join(
        f"'{column}', CAST({column} AS {value_type})" for column in columns
    )
    return df.selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(columns)}, {stack_args}) AS (column_name, value)",
    )


def _count_values(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).count()
