"""Streaming alerts for coins whose price has moved by a given percentage since their last alert."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstar.analytics.movements import ALERT_PCT
from tickstar.operators.deadband import apply_deadband
from tickstar.operators.messages import decode_priced_ticks
from tickstar.operators.ordered import OrderedGroups, RunningAggregate
from tickstar.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, build_schema
from tickstar.sources.batch_tables import BatchLog, KeyedTable
from tickstar.sources.scratch import staged, resolve_work_dir
from tickstar.sources.tables import open_file_topic
from tickstar.streaming.runner import CATCH_UP, DEFAULT_TRIGGER, start_foreach_batch

_SERIES_KEYS = ("partition_no", "coin_id")
_POINT_FIELDS = {
    "partition_no": INT,
    "msg_offset": LONG,
    "coin_id": STRING,
    "recorded_at": TIMESTAMP,
    "current_price": DOUBLE,
}
_POINTS_SCHEMA = build_schema(**_POINT_FIELDS)
_ALERTS_SCHEMA = build_schema(**_POINT_FIELDS, anchor_price=DOUBLE, move_pct=DOUBLE)


def alert_log(spark: SparkSession, work_dir: str) -> BatchLog:
    """Open the log of alerts, each with the anchor price its move was measured against."""
    return BatchLog(spark, f"{work_dir}/alerts", _ALERTS_SCHEMA)


def start_alerts(
    messages: DataFrame,
    work_dir: str,
    trigger: str = DEFAULT_TRIGGER,
    threshold_pct: float = ALERT_PCT,
) -> StreamingQuery:
    """Start alerting on each (partition, coin) series in offset order, ignoring ticks that do not advance event time.

    The state of a series is a single point: its latest offset and timestamp, with the anchor price. That point
    is prepended to the series' next batch. Spark's per-key state would process a coin's whole batch in one task,
    whereas ``apply_deadband`` distributes even a single coin's backlog across the cluster.

    Alerts cannot be retracted, so a tick that arrives after a higher offset in its series raises an error.
    """
    spark = messages.sparkSession
    alerts = alert_log(spark, work_dir)
    anchors = KeyedTable(spark, f"{work_dir}/anchors", _SERIES_KEYS, _POINTS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        if anchors.has_batch(batch_no):
            return
        with ExitStack() as stack:
            ticks = stack.enter_context(staged(batch_df))
            series = _drop_out_of_order_points(
                _prepend_anchors(ticks, anchors.read()) if anchors.days else ticks
            )
            if series.is_cut:
                series = series.with_rows(stack.enter_context(staged(series.rows)))
            price_moves = stack.enter_context(
                staged(apply_deadband(series, threshold_pct))
            )

            new_alerts = price_moves.where("sets_anchor AND anchor_price IS NOT NULL")
            alerts.append(
                new_alerts.selectExpr(
                    "*", "100 * (current_price / anchor_price - 1) AS move_pct"
                ),
                batch_no,
            )
            next_anchor_price = F.expr("if(sets_anchor, current_price, anchor_price)")
            anchors.upsert(
                price_moves.where("ends_series").withColumn(
                    "current_price", next_anchor_price
                ),
                batch_no,
            )

    return start_foreach_batch(
        decode_priced_ticks(messages).selectExpr(*_POINTS_SCHEMA.names),
        process_batch,
        work_dir,
        "alerts",
        trigger,
    )


def _prepend_anchors(ticks: DataFrame, anchors: DataFrame) -> DataFrame:
    """Prepend the stored anchor point to each series present in ``ticks``."""
    matched_anchors = anchors.join(
        ticks.groupBy(*_SERIES_KEYS).agg(F.min("msg_offset").alias("next_offset")),
        list(_SERIES_KEYS),
    )
    if out_of_order_row := matched_anchors.where("next_offset <= msg_offset").first():
        raise RuntimeError(
            f"Offset {out_of_order_row.next_offset} of partition {out_of_order_row.partition_no} arrived out of order. "
            "Start again on a new work_dir, without limiting the files per batch."
        )
    return matched_anchors.select(*ticks.columns).union(ticks)


def _drop_out_of_order_points(points: DataFrame) -> OrderedGroups:
    """Keep only points with a later timestamp than all preceding points in their series."""
    series = OrderedGroups.by(points, _SERIES_KEYS, ["msg_offset"])
    with_running_max = series.running(
        newest=RunningAggregate("max", "recorded_at", "before")
    )
    return series.with_rows(
        with_running_max.where("newest IS NULL OR recorded_at > newest").drop("newest")
    )


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    threshold_pct: float = ALERT_PCT,
) -> DataFrame:
    """Process all available messages on the topic and return the resulting alerts."""
    work_dir = resolve_work_dir(spark, work_dir)
    start_alerts(
        open_file_topic(spark, data_dir).stream(), work_dir, CATCH_UP, threshold_pct
    ).awaitTermination()
    return alert_log(spark, work_dir).read()
