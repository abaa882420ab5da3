"""The main streaming job, which loads the topic into the star schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickstar.operators import screening
from tickstar.operators.star import join_dimensions
from tickstar.schemas import FACT_TABLE, FACTS_SCHEMA
from tickstar.sources.loader import Loader
from tickstar.sources.scratch import resolve_work_dir
from tickstar.sources.tables import read_dimensions, read_table, open_file_topic
from tickstar.sources.warehouse import ParquetWarehouse
from tickstar.streaming.runner import (
    CATCH_UP,
    DEFAULT_TRIGGER,
    has_checkpoint,
    start_foreach_batch,
)

STREAM = "stream"


def start_load(
    messages: DataFrame,
    loader: Loader,
    trigger: str = DEFAULT_TRIGGER,
    clock: screening.Clock = "event",
    time_zone: str = "UTC",
    compact_after: int = 720,
) -> StreamingQuery:
    """Start a query that loads each message once, checkpointed in the loader's journal under its source name.

    Facts are dated by event time (``event``) or batch processing time (``load``), as local time in ``time_zone``.
    Each batch adds files to a Parquet warehouse, so a date partition created by this run is compacted after
    ``compact_after`` consecutive batches have not written to it.
    """
    if loader.last_batch_id is not None and not has_checkpoint(
        messages.sparkSession, loader.journal_dir, loader.source
    ):
        # Without the checkpoint, batch IDs would restart at 0 and new batches would be mistaken for replays.
        raise RuntimeError(
            f"The progress of {loader.source!r} is lost. Restore it, or load under another source name."
        )

    compactor = (
        _Compactor(loader.warehouse, compact_after)
        if isinstance(loader.warehouse, ParquetWarehouse)
        else None
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        written_dates = loader.load_batch(batch_df, screening.MESSAGE_ORDER, batch_id)
        if compactor:
            compactor.after_batch(batch_id, written_dates)

    validated = screening.validate_messages(messages, clock, time_zone)
    return start_foreach_batch(
        validated, load_batch, loader.journal_dir, loader.source, trigger
    )


def stream_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the topic into a warehouse in ``work_dir`` and return the facts joined to their dimensions."""
    work_dir = resolve_work_dir(spark, work_dir)
    loader = Loader.for_folder(spark, work_dir, STREAM)
    start_load(
        open_file_topic(spark, data_dir).stream(), loader, CATCH_UP
    ).awaitTermination()
    enriched_facts = join_dimensions(
        read_table(spark, work_dir, FACT_TABLE), read_dimensions(spark, work_dir)
    )
    dimension_cols = [
        "coin_id",
        "full_date",
        "hour",
        "trading_session",
        "market_cap_rank",
        "market_cap_category",
    ]
    return enriched_facts.selectExpr(*FACTS_SCHEMA.names, *dimension_cols)


class _Compactor:
    """Compacts idle date partitions between batches of the warehouse's only writer, skipping other runs' files."""

    def __init__(self, warehouse: ParquetWarehouse, min_idle_batches: int):
        self._warehouse = warehouse
        self._quiet_batches = min_idle_batches
        self._inherited = warehouse.dates()
        self._begun = set()
        self._last_added_to: dict[str, int] = {}

    def after_batch(self, batch_id: int, written_dates: Iterable[str]) -> None:
        owned_dates = set(written_dates) - self._inherited
        self._last_added_to |= dict.fromkeys(owned_dates & self._begun, batch_id)
        self._begun |= owned_dates
        for date, last_batch_id in list(self._last_added_to.items()):
            if batch_id - last_batch_id >= self._quiet_batches:
                self._warehouse.compact_own_date(date)
                del self._last_added_to[date]
