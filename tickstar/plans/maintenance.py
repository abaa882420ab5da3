"""Warehouse maintenance: audits, reconciliation, compaction and repair."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickstar.analytics import warehouse_health
from tickstar.operators import repair, screening
from tickstar.operators.dimensions import DIMENSIONS, Dimension
from tickstar.operators.facts import merge_copies
from tickstar.schemas import FACT_TABLE, FACTS_SCHEMA, STAR_TABLES
from tickstar.session import run_concurrently
from tickstar.sources import files
from tickstar.sources.archive import read_archive, write_archive
from tickstar.sources.loader import OPENING_BALANCE, RESTATEMENT, Loader
from tickstar.sources.scratch import materialize, materialize_lookup, resolve_work_dir
from tickstar.sources.tables import read_lookup, read_table, table_path, open_file_topic
from tickstar.sources.warehouse import (
    ParquetWarehouse,
    Warehouse,
    read_dimension_lookups,
)


def import_warehouse(source: Warehouse, warehouse_dir: str) -> None:
    """Copy a warehouse into the loader's layout and initialize its ledger. Existing tables are not overwritten."""
    target = ParquetWarehouse(source.spark, warehouse_dir)
    run_concurrently(
        source.spark, [partial(target.copy_table, name, source) for name in STAR_TABLES]
    )
    Loader(target, warehouse_dir, OPENING_BALANCE)


def restate_from_archive(
    spark: SparkSession, archive_dir: str, warehouse_dir: str
) -> list[str]:
    """Overwrite the facts with the archived ticks for each date those ticks cover, and return the dates."""
    validated = screening.validate_messages(read_archive(spark, archive_dir))
    return Loader.for_folder(spark, warehouse_dir, RESTATEMENT).restate(validated)


def archive_restate(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Archive the topic, restate a copy of the warehouse from that archive, and report the changes per date."""
    work_dir = resolve_work_dir(spark, work_dir)
    files.check_inputs_unchanged(
        spark,
        work_dir,
        *(table_path(data_dir, name) for name in ("price_messages", *STAR_TABLES)),
    )
    archive_dir = f"{work_dir}/archive"
    archive_topic = partial(
        write_archive, open_file_topic(spark, data_dir).read(), archive_dir
    )
    run_concurrently(
        spark,
        [
            partial(import_warehouse, ParquetWarehouse(spark, data_dir), work_dir),
            archive_topic,
        ],
    )
    dates = restate_from_archive(spark, archive_dir, work_dir)
    before, after = (
        read_table(spark, directory, FACT_TABLE) for directory in (data_dir, work_dir)
    )
    return warehouse_health.restatement_report(
        before, after, read_lookup(spark, work_dir, "dim_coin"), dates
    )


def warehouse_repair(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a copy of the warehouse with repaired keys, and return its facts with an ``is_changed`` flag.

    Duplicate dimension members keep their lowest key. Invalid date, time and market keys are resolved from the fact's
    timestamp and coin, inserting missing members as needed. Unresolvable keys and invalid coin keys are set to null.
    The original keys of the changed facts are written to ``changed_keys``.
    """
    target = ParquetWarehouse(spark, resolve_work_dir(spark, work_dir))
    if files.is_same_path(spark, target.path, data_dir):
        raise ValueError("A warehouse cannot be repaired in place.")
    key_mappings = [
        repair.with_survivors(dim, read_table(spark, data_dir, dim.table))
        for dim in DIMENSIONS
    ]
    survivors = dict(
        zip(
            DIMENSIONS,
            run_concurrently(
                spark, [partial(materialize_lookup, df) for df in key_mappings]
            ),
        )
    )
    facts = repair.with_surviving_keys(
        read_table(spark, data_dir, FACT_TABLE), survivors
    )
    required_members = materialize(repair.members_wanted(facts))

    def write_dimension(dimension: Dimension) -> None:
        target.write_table(
            dimension.table,
            repair.repaired_dimension(
                dimension, survivors[dimension], required_members
            ),
        )

    run_concurrently(spark, [partial(write_dimension, dim) for dim in DIMENSIONS])
    repaired = repair.reattached(facts, read_dimension_lookups(target))
    flagged = repaired.select(*FACTS_SCHEMA.names, "is_changed")
    changed_keys = repaired.where("is_changed").select(
        "fact_id", *(f"former_{dim.key}" for dim in DIMENSIONS)
    )
    write_changed_keys = partial(
        files.write,
        changed_keys.hint("rebalance"),
        table_path(target.path, "changed_keys"),
    )
    run_concurrently(
        spark, [partial(target.write_table, FACT_TABLE, flagged), write_changed_keys]
    )
    if (
        violations := integrity_audit(spark, target.path)
        .where("violations > 0")
        .collect()
    ):
        raise RuntimeError(
            f"The repaired warehouse still breaks its keys: {violations}"
        )
    return files.read(spark, table_path(target.path, FACT_TABLE), flagged.schema)


def fact_compaction(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate and compact the facts into a new ``compacted_facts`` table, partitioned by date key."""
    # Rebalancing writes a small date partition as one file and splits a large one across tasks.
    deduplicated = merge_copies(read_table(spark, data_dir, FACT_TABLE)).hint(
        "rebalance", "date_key"
    )
    return files.write(
        deduplicated,
        table_path(resolve_work_dir(spark, work_dir), "compacted_facts"),
        "date_key",
    )


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the primary, unique and foreign key constraints, which file storage cannot enforce."""
    return warehouse_health.integrity_audit(
        {name: read_table(spark, data_dir, name) for name in STAR_TABLES}
    )


def missed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report messages that were skipped by the loader or are still pending."""
    facts = read_table(spark, data_dir, FACT_TABLE)
    coins = read_lookup(spark, data_dir, "dim_coin")
    return warehouse_health.missed_messages(
        open_file_topic(spark, data_dir).read(), facts, coins
    )
