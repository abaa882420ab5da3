"""Stream facts incrementally from a Parquet warehouse, delivering each fact once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstar.schemas import BOOLEAN, FACT_TABLE, LONG, build_schema
from tickstar.sources import files
from tickstar.sources.batch_tables import BatchLog
from tickstar.sources.loader import LEDGER, RESTATEMENT, ledger_folder
from tickstar.sources.tables import stream_table
from tickstar.sources.warehouse import ParquetWarehouse
from tickstar.streaming.runner import start_foreach_batch

_INCREMENT_SCHEMA = build_schema(
    after_id=LONG, last_id=LONG, dates=LEDGER["dates"].dataType, is_restated=BOOLEAN
)


@dataclass(frozen=True)
class FactStream:
    """A stream driven by the warehouse ledger, so it sees only committed loads and is unaffected by file rewrites.

    A directory without a ledger, populated by another tool, is read as a file stream rate-limited by ``file_options``.
    """

    spark: SparkSession
    warehouse_dir: str
    file_options: Mapping[str, str | int] = field(default_factory=dict)

    def start(
        self,
        process_batch: Callable[[DataFrame, int], None],
        work_dir: str,
        name: str,
        trigger: str,
    ) -> StreamingQuery:
        """Call ``process_batch`` on each batch of new facts. The stream fails if processed facts are restated."""
        ledger_path = ledger_folder(self.warehouse_dir)
        if not files.exists(self.spark, ledger_path):
            fact_stream = stream_table(
                self.spark, self.warehouse_dir, FACT_TABLE, **self.file_options
            )
            return start_foreach_batch(
                fact_stream, process_batch, work_dir, name, trigger
            )
        increment_log = BatchLog(
            self.spark, f"{work_dir}/{name}_steps", _INCREMENT_SCHEMA
        )

        def process_ledger_batch(entries: DataFrame, batch_no: int) -> None:
            if batch_no > increment_log.next_batch:
                raise RuntimeError(
                    f"{work_dir} has followed the warehouse without a ledger. Start on a new folder."
                )
            increment_log.append(
                _get_next_increment(entries, increment_log.read_last().first()),
                batch_no,
            )
            process_batch(self._facts_of(increment_log.read_last().first()), batch_no)

        return start_foreach_batch(
            files.stream(self.spark, ledger_path, LEDGER),
            process_ledger_batch,
            work_dir,
            name,
            trigger,
        )

    def _facts_of(self, increment: Row) -> DataFrame:
        warehouse = ParquetWarehouse(self.spark, self.warehouse_dir)
        if increment.after_id is None:
            return warehouse.read(FACT_TABLE).where(
                F.col("fact_id") <= increment.last_id
            )
        if increment.is_restated:
            raise RuntimeError(
                "Facts that this stream has counted were restated. Start it on a new work_dir."
            )
        # The dates are incomplete if a multi-file ledger entry was read mid-commit, so fall back to the full table.
        for read_facts in (
            partial(warehouse.facts_on, increment.dates),
            partial(warehouse.read, FACT_TABLE),
        ):
            facts = read_facts().where(
                F.col("fact_id").between(increment.after_id + 1, increment.last_id)
            )
            if facts.count() == increment.last_id - increment.after_id:
                return facts
        raise RuntimeError(
            "Some committed facts were being rewritten. Start the stream again."
        )


def _get_next_increment(entries: DataFrame, last_increment: Row | None) -> DataFrame:
    """Return the fact ID range and dates added by the ledger entries, ignoring duplicate entries."""
    after_id = F.lit(last_increment and last_increment.last_id).cast("long")
    return entries.where(after_id.isNull() | (F.col("last_fact_id") > after_id)).agg(
        after_id.alias("after_id"),
        F.coalesce(F.max("last_fact_id"), after_id).alias("last_id"),
        F.expr("array_distinct(flatten(collect_set(dates))) AS dates"),
        F.expr(f"any(source = '{RESTATEMENT}') AS is_restated"),
    )
