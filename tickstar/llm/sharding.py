"""Deterministically shuffle rows into shards using a Feistel permutation of the global row numbers.

Rows are numbered in ``doc_id`` order. A Feistel network permutes the smallest power-of-two domain that covers all
row numbers, and out-of-range results are permuted again until they are in range (cycle walking: Black and Rogaway,
"Ciphers with Arbitrary Finite Domains"). Shuffled position ``p`` maps to slot ``p div shards`` of shard
``p mod shards``, so the mapping and its inverse can be computed from the seed and row count without a lookup table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstar.functions.barriers import evaluate_once
from tickstar.llm.documents import row_hash
from tickstar.llm.ordering import numbered

_FEISTEL_ROUNDS = 8
# Each cycle-walking step ends in range with probability at least 1/2. Exceeding this limit raises an error.
_MAX_CYCLE_WALK_STEPS = 128


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random bijection of ``0 .. size - 1``, implemented as column expressions."""

    size: int
    seed: int = 0

    def position_of(self, row_number: Column) -> Column:
        """Return the shuffled position of a row number."""
        high_bits, low_bits = self._halves

        def forward_round(value: Column, round_idx: Column) -> Column:
            low = value % (1 << low_bits)
            return F.shiftleft(low, high_bits) + F.shiftright(
                value, low_bits
            ).bitwiseXOR(self._pad(low, round_idx))

        return self._walk(
            row_number, forward_round, F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS))
        )

    def number_at(self, position: Column) -> Column:
        """Return the row number at a shuffled position (the inverse of ``position_of``)."""
        high_bits, low_bits = self._halves

        def inverse_round(value: Column, round_idx: Column) -> Column:
            low = F.shiftright(value, high_bits)
            return (
                F.shiftleft(
                    (value % (1 << high_bits)).bitwiseXOR(self._pad(low, round_idx)),
                    low_bits,
                )
                + low
            )

        return self._walk(
            position, inverse_round, F.sequence(F.lit(_FEISTEL_ROUNDS), F.lit(1))
        )

    @property
    def _halves(self) -> tuple[int, int]:
        bits = max(self.size - 1, 1).bit_length()
        return bits - bits // 2, bits // 2

    def _pad(self, low: Column, round_idx: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed).cast("long"), round_idx, low),
            F.lit(1 << self._halves[0]),
        )

    def _walk(
        self,
        start: Column,
        apply_round: Callable[[Column, Column], Column],
        rounds: Column,
    ) -> Column:
        def cycle_walk_step(value: Column, step: Column) -> Column:
            return F.when((step > 0) & (value < self.size), value).otherwise(
                F.aggregate(rounds, value, apply_round)
            )

        def check_in_range(value: Column) -> Column:
            return F.when(value < self.size, value).otherwise(
                F.raise_error("The walk did not end; change the seed.")
            )

        return F.aggregate(
            F.sequence(F.lit(0), F.lit(_MAX_CYCLE_WALK_STEPS)),
            start.cast("long"),
            cycle_walk_step,
            check_in_range,
        )


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Shard row counts differ by at most one, and slots are contiguous from 0. The result depends on the rows and the
    seed, not on the input partitioning. Null ids are numbered first, and ties on id are broken by a hash of the
    whole row; each duplicate row gets its own slot. Identical texts are shuffled like any others. Texts of
    any length, and nulls, pass through unchanged. Empty input produces no rows.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    keyed_rows = docs.select(
        "doc_id", row_hash(F.struct("*")).alias("tie"), F.struct("*").alias("row")
    )
    numbered_rows = numbered(keyed_rows, ["doc_id", "tie"], "number")
    position = Permutation(numbered_rows.count(), seed).position_of(F.col("number"))
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("shard", "slot")
    ]
    return numbered_rows.select(
        "row", evaluate_once(position).alias("position")
    ).select(
        *passthrough_cols,
        F.expr(f"int(position % {shards}) AS shard"),
        F.expr(f"position DIV {shards} AS slot"),
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Large shards are written by multiple tasks. Reading a shard's files in name order yields its rows in slot order.
    """
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
