"""Join helpers.

Lookup and rule tables are joined with an explicit broadcast hint only after
their row count has been checked against a bound; above the bound the hint is
left off and the planner falls back to a shuffled (sort-merge) join. Joins
back onto aggregates use null-safe equality, because NULL is a group value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a lookup side is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when the DataFrame holds at most ``max_rows`` rows at this moment."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL matching NULL, keeping one copy of each key column.

    The right side's keys are renamed first, so the result has the left's key
    columns and the right's other columns.
    """
    renamed = right
    tmp = []
    for k in keys:
        t = f"__r_{k}"
        renamed = renamed.withColumnRenamed(k, t)
        tmp.append(t)
    cond = None
    for k, t in zip(keys, tmp):
        c = left[k].eqNullSafe(renamed[t])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*tmp)
