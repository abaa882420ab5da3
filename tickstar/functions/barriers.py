"""Optimizer barriers that prevent an expensive expression from being evaluated more than once per row.

Catalyst's predicate pushdown inlines projected expressions into the filter. It cannot inline a generator,
so these helpers wrap the expression in one that yields exactly one row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a single-row generator so that it is evaluated once per row."""
    return F.explode(F.array(expr))


def evaluate_fields_once(*fields: str) -> str:
    """Return generator SQL with one column for each of several aliased expressions that share an expensive input."""
    return f"inline(array(struct({', '.join(fields)})))"
