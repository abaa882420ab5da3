"""Helpers for starting checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickstar.sources import files

DEFAULT_TRIGGER = "5 seconds"

# Selects the availableNow trigger, which processes all available data and then stops.
CATCH_UP = "catch-up"

# Late ticks are always processed, so state is never evicted. It is kept on disk, and a batch checkpoints only changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def has_checkpoint(spark: SparkSession, work_dir: str, query_name: str) -> bool:
    """Return whether a checkpoint for ``query_name`` exists in ``work_dir``."""
    return files.exists(spark, _checkpoint_dir(work_dir, query_name))


def start(
    writer: DataStreamWriter, work_dir: str, query_name: str, trigger: str
) -> StreamingQuery:
    """Start or resume the query checkpointed at ``<work_dir>/progress/<query_name>``."""
    with_trigger = (
        writer.trigger(availableNow=True)
        if trigger == CATCH_UP
        else writer.trigger(processingTime=trigger)
    )
    return with_trigger.option(
        "checkpointLocation", _checkpoint_dir(work_dir, query_name)
    ).start()


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    work_dir: str,
    query_name: str,
    trigger: str,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch's new or updated rows. A restart may replay the last batch.

    Uses the RocksDB state store unless the session already configures a provider.
    """
    conf = stream_df.sparkSession.conf
    for key, default in _STATE_SETTINGS.items():
        conf.set(key, conf.get(key, default))
    return start(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        work_dir,
        query_name,
        trigger,
    )


def start_stateful(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    is_committed: Callable[[int], bool],
    work_dir: str,
    query_name: str,
    trigger: str,
) -> StreamingQuery:
    """Start a stateful query with ``start_foreach_batch``, draining any batch whose output ``is_committed``."""

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if is_committed(batch_id):
            drain(batch_df)
        else:
            process_batch(batch_df, batch_id)

    return start_foreach_batch(
        stream_df, process_batch_once, work_dir, query_name, trigger
    )


def drain(batch_df: DataFrame) -> None:
    """Fully consume a replayed batch whose output is already written, since Spark only commits its state if it is read."""
    batch_df.write.format("noop").mode("append").save()


def _checkpoint_dir(work_dir: str, query_name: str) -> str:
    return f"{work_dir}/progress/{query_name}"
