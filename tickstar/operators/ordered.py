"""Skew-resistant window functions for groups of any size.

A window partitioned by coin sends all of a coin's rows to one task, and global row numbering does the same with
the whole table. Here large groups are range-partitioned into slices by sort order, and windows run per slice.
Cross-slice state is derived from one or two rows per slice. If no group is large, each method falls back to a
plain window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstar.functions.barriers import evaluate_once
from tickstar.operators.slices import IS_ON_BOUNDARY, SLICE_COLUMN, split_large_groups

_GLOBAL_GROUP_COLUMN = "_only_group"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_FRAMES = {
    "before": _PRECEDING_ROWS_FRAME,
    "after": _PRECEDING_ROWS_FRAME,
    "all": "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
}
_EXCLUSIVE_FRAME_NAMES = {"so_far": "before", "from_here": "after"}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of the SQL expression ``value`` over a window frame of a row's group. Nulls are ignored.

    ``span`` selects the frame: the rows ``before`` the current row, those ``after`` it, or ``all`` rows. ``so_far``
    and ``from_here`` also include the current row and its ties, like a SQL RANGE frame.
    """

    function: Literal["count", "sum", "min", "max"]
    value: str
    span: Literal["before", "so_far", "from_here", "after", "all"] = "so_far"

    def over(self, partition_by: Sequence[str], order_by: Sequence[str]) -> str:
        """Return the aggregate as a SQL window expression. Avoids shrinking frames, which Spark recomputes per row."""
        if self.span in ("from_here", "after"):
            order_by = [f"{column} DESC" for column in order_by]
        return f"{self.function}({self.value}) {_window_sql(partition_by, order_by, _FRAMES.get(self.span, ''))}"

    def of_other_slices(self, totals_column: str) -> RunningAggregate:
        """Return the aggregate that combines the per-slice totals in ``totals_column`` across slices."""
        function = "sum" if self.function == "count" else self.function
        return RunningAggregate(
            function, totals_column, _EXCLUSIVE_FRAME_NAMES.get(self.span, self.span)
        )

    def merge(self, left: str, right: str) -> str:
        """Return SQL that merges two partial aggregates."""
        if self.function == "count":
            return f"coalesce({left}, 0) + coalesce({right}, 0)"
        if self.function == "sum":
            return f"coalesce({left} + {right}, {left}, {right})"
        return f"{'least' if self.function == 'min' else 'greatest'}({left}, {right})"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, nulls first.

    Ties in the sort order are only supported for ``running`` aggregates that include the current row. Tied rows
    are then salted by a hash of their columns, so one of those should be an id.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def by(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
    ) -> OrderedGroups:
        """Split the large groups of ``df`` into slices. It is scanned more than once, so materialize expensive input first."""
        df = split_large_groups(df, keys, order_by, row_count)
        if keys or SLICE_COLUMN in df.columns:
            return cls(df, keys, order_by)
        # The table fits in one task. Add a constant key to avoid Spark's unpartitioned window warning on every batch.
        return cls(
            df.withColumn(_GLOBAL_GROUP_COLUMN, evaluate_once(F.lit(0))),
            [_GLOBAL_GROUP_COLUMN],
            order_by,
        )

    @property
    def is_cut(self) -> bool:
        """Whether any group has been split into slices."""
        return SLICE_COLUMN in self.rows.columns

    @property
    def piece(self) -> list[str]:
        """The window partition columns, which identify a small group or one slice of a large group."""
        return [*self.keys, SLICE_COLUMN] if self.is_cut else list(self.keys)

    @property
    def columns(self) -> list[str]:
        """The input columns, excluding the internal slice and group columns."""
        return [
            name
            for name in self.rows.columns
            if name not in (SLICE_COLUMN, _GLOBAL_GROUP_COLUMN)
        ]

    def with_rows(self, df: DataFrame) -> OrderedGroups:
        """Reuse the same slices for a derived DataFrame, such as a filtered result of ``running``."""
        return replace(self, rows=df)

    def reordered(self, df: DataFrame, order_by: Sequence[str]) -> OrderedGroups:
        """Apply a new sort order to ``df``, whose groups must be no larger than these. Groups known to be small are not split."""
        return (
            OrderedGroups.by(df.drop(SLICE_COLUMN), self.keys, order_by)
            if self.is_cut
            else OrderedGroups(df, self.keys, order_by)
        )

    def running(self, **aggregates: RunningAggregate) -> DataFrame:
        """Add one column per aggregate."""
        if not self.is_cut:
            window_exprs = [
                f"{aggregate.over(self.keys, self.order)} AS {name}"
                for name, aggregate in aggregates.items()
            ]
            return self.rows.selectExpr("*", *window_exprs)

        # Rows on a slice boundary all tie, so slice totals fully determine their result and they can be salted.
        salted_keys = [
            *self.piece,
            f"if({IS_ON_BOUNDARY}, hash({', '.join(self.columns)}), 0)",
        ]
        local_exprs, merged_exprs = [], []
        for name, aggregate in aggregates.items():
            is_in_totals = (
                f"{SLICE_COLUMN} IS NOT NULL"
                if aggregate.span == "all"
                else IS_ON_BOUNDARY
            )
            local_exprs.append(
                f"if({is_in_totals}, NULL, {aggregate.over(salted_keys, self.order)}) AS _inside_{name}"
            )
            merged_exprs.append(
                f"{aggregate.merge(f'_inside_{name}', f'_carried_{name}')} AS {name}"
            )
        join_condition = " AND ".join(
            f"{column} <=> _of_{column}" for column in self.piece
        )
        return (
            self.rows.selectExpr("*", *local_exprs)
            .join(
                F.broadcast(self._carried_into_slices(aggregates)),
                F.expr(join_condition),
                "left",
            )
            .selectExpr(*self.rows.columns, *merged_exprs)
        )

    def numbered(self, output_column: str, first: int = 1) -> DataFrame:
        """Add a 64-bit row number within each group, starting at ``first``."""
        counted_df = self.running(**{output_column: RunningAggregate("count", "*")})
        return counted_df.selectExpr(
            *self.columns, f"{output_column} + {first - 1}L AS {output_column}"
        )

    def with_edges(self) -> DataFrame:
        """Flag the first (``_opens``) and last (``_closes``) row of each window partition, and sort within Spark partitions."""
        slice_window = _window_sql(self.piece, self.order)
        edge_flags = [
            f"lag(false, 1, true) {slice_window} AS _opens",
            f"lead(false, 1, true) {slice_window} AS _closes",
        ]
        return self.rows.selectExpr("*", *edge_flags).sortWithinPartitions(
            *self.piece, *self.order
        )

    def steps(self, columns: Sequence[str], keep: str) -> DataFrame:
        """Return the rows matching the SQL predicate ``keep``, which compares a row with its predecessor.

        The predecessor is exposed as ``previous``, a struct of ``columns`` that is null for a group's first row.
        """
        row_struct = _struct_sql(columns)
        slice_window = _window_sql(self.piece, self.order)
        lagged_df = self.rows.selectExpr(
            "*",
            f"lag({row_struct}) {slice_window} AS previous",
            f"lead(true) {slice_window} AS _has_next",
        )
        if self.is_cut:
            is_at_edge = "previous IS NULL OR _has_next IS NULL"
            cross_slice_lag = f"coalesce(previous, lag({row_struct}) {_window_sql([*self.keys, _lane(is_at_edge)], self.order)})"
            lagged_df = lagged_df.where(f"{is_at_edge} OR ({keep})").withColumn(
                "previous", F.expr(cross_slice_lag)
            )
        return lagged_df.where(keep).selectExpr(*self.columns, "previous")

    def runs(self, value_columns: Sequence[str], keep: str = "true") -> DataFrame:
        """Return each group's maximal runs of consecutive rows with equal ``value_columns`` (gaps and islands).

        Each run has the keys, the value columns, ``first_row`` and ``last_row`` (structs of the order columns) and
        ``row_count``. ``keep`` is a SQL predicate on those columns that filters the runs.
        """
        is_candidate = f"_opens OR _closes OR ({keep})"
        runs = self._runs_inside_pieces(value_columns, is_candidate)
        if self.is_cut:
            merge_window = _window_sql([*self.keys, "_lane"], ["first_row"])
            run_aggregates = [
                "min(first_row) AS first_row",
                "max(last_row) AS last_row",
                "sum(row_count) AS row_count",
            ]
            runs = (
                runs.selectExpr("*", f"{_lane('_opens OR _closes')} AS _lane")
                .selectExpr(
                    "*",
                    f"_opens AND {_equals_neighbor_sql(value_columns, 'lag', merge_window)} AS _continues",
                )
                .selectExpr("*", f"count_if(NOT _continues) {merge_window} AS _run_no")
                .groupBy(*self.keys, "_lane", "_run_no", *value_columns)
                .agg(*map(F.expr, run_aggregates))
            )
        return runs.where(keep).selectExpr(
            *self.keys, *value_columns, "first_row", "last_row", "row_count"
        )

    def _runs_inside_pieces(self, value_columns: Sequence[str], keep: str) -> DataFrame:
        """Find runs per window partition. Rows begin as single-row runs; a longer run's last row gets its start via ``lag``."""
        slice_window = _window_sql(self.piece, self.order)
        single_row_runs = self.rows.selectExpr(
            "*",
            f"row_number() {slice_window} AS _no",
            f"lead(false, 1, true) {slice_window} AS _closes",
            f"{_equals_neighbor_sql(value_columns, 'lag', slice_window)} AS _as_before",
            f"{_equals_neighbor_sql(value_columns, 'lead', slice_window)} AS _as_next",
        ).selectExpr(
            "*",
            *(
                f"{_struct_sql(self.order)} AS {endpoint}"
                for endpoint in ("first_row", "last_row")
            ),
            "1L AS row_count",
            "_no = 1 AS _opens",
            "_no = 1 OR NOT _as_before AS _starts",
            "_closes OR NOT _as_next AS _ends",
        )
        run_columns = {
            "first_row": F.expr(
                f"if(_starts, first_row, lag(first_row) {slice_window})"
            ),
            "_opens": F.expr(f"if(_starts, _opens, lag(_opens) {slice_window})"),
            "row_count": F.expr(f"if(_starts, 0, _no - lag(_no) {slice_window}) + 1L"),
        }
        run_endpoints = single_row_runs.where(
            f"if(_starts AND _ends, {keep}, _starts OR _ends)"
        )
        return run_endpoints.withColumns(run_columns).where(f"_ends AND ({keep})")

    def _carried_into_slices(
        self, aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Compute the partial aggregates carried into each slice from its group. The slice count is capped, so this is small."""
        total_exprs, carry_exprs = [], []
        for name, aggregate in aggregates.items():
            total_exprs.append(
                F.expr(f"{aggregate.function}({aggregate.value}) AS _total_{name}")
            )
            carry_sql = aggregate.of_other_slices(f"_total_{name}").over(
                self.keys, [SLICE_COLUMN]
            )
            if aggregate.span in _EXCLUSIVE_FRAME_NAMES:
                carry_sql = aggregate.merge(
                    carry_sql, f"if({IS_ON_BOUNDARY}, _total_{name}, NULL)"
                )
            carry_exprs.append(f"{carry_sql} AS _carried_{name}")
        slice_totals = (
            self.rows.where(f"{SLICE_COLUMN} IS NOT NULL")
            .groupBy(SLICE_COLUMN, *self.keys)
            .agg(*total_exprs)
        )
        return slice_totals.selectExpr(
            *(f"{column} AS _of_{column}" for column in self.piece), *carry_exprs
        )


def _struct_sql(columns: Sequence[str]) -> str:
    return f"struct({', '.join(columns)})"


def _equals_neighbor_sql(
    columns: Sequence[str], offset_function: Literal["lag", "lead"], window: str
) -> str:
    return " AND ".join(
        f"{column} <=> {offset_function}({column}) {window}" for column in columns
    )


def _lane(is_at_edge: str) -> str:
    """Return a partition key that colocates a group's slice-edge rows and leaves all other rows in their own slice."""
    return f"if({is_at_edge}, NULL, {SLICE_COLUMN})"


def _window_sql(
    partition_by: Sequence[str], order_by: Sequence[str], frame: str = ""
) -> str:
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    return f"OVER ({partition_clause} ORDER BY {', '.join(order_by)} {frame})"
