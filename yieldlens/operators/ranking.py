"""Ranking, coverage trims, head/tail splits, top-k and paging.

Windows here run over aggregated rows (one row per brand or deal), never over
raw facts. Where only the first K entities of a group can matter, the plan
filters ``row_number() <= K`` so Spark inserts a group limit before the
shuffle and a hot group never sends more than K rows per map task. Where all
can matter, ``running_places`` ranks a group in many tasks. Sides
derived inside a plan (group totals, head sets) carry no broadcast hint:
adaptive execution measures them at run time and broadcasts them when small.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from yieldlens.operators.joins import join_null_safe
from yieldlens.session import materialize


def _share(value: float) -> Column:
    return F.lit(Decimal(repr(value))).cast("decimal(12,9)")


def running_places(df: DataFrame, group_keys: Sequence[str], order: Sequence[Column], measure: str) -> DataFrame:
    """Every row with its ``rank`` in its group, the sum of ``measure`` ``before`` it, and the ``group_total``.

    ``order`` must be a total order within a group. The rows are dealt to tasks
    by ranges of group and order, so that a large group spreads over many tasks.
    Each range is numbered and summed on its own, starting from the count and sum
    of the group's ranges before it. The ranges are stored once, as a repeated
    task could cut them elsewhere.
    """
    dealt = materialize(df.repartitionByRange(*group_keys, *order).withColumn("_range", F.spark_partition_id()))
    ranges = dealt.groupBy(*group_keys, "_range").agg(F.count("*").alias("_rows"), F.sum(measure).alias("_sum"))
    # A group has at most one row per task here.
    group = Window.partitionBy(*group_keys)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(*group_keys, "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
                           F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before"), F.sum("_sum").over(group).alias("group_total"))
    within = Window.partitionBy(*group_keys, "_range").orderBy(*order)
    ahead = F.coalesce(F.sum(measure).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = dealt.withColumn("_rank", F.row_number().over(within)).withColumn("_ahead", ahead)
    joined = join_null_safe(placed, starts, [*group_keys, "_range"])
    return joined.select(*df.columns, (F.col("_rows_before") + F.col("_rank")).alias("rank"),
                         (F.col("_sum_before") + F.col("_ahead")).alias("before"), "group_total")


def coverage_places(df: DataFrame, group_keys: Sequence[str], item_key: str, measure: str, share: float) -> DataFrame:
    """Every item with its ``group_total``, the sum of the items ``before`` it, and whether ``kept``.

    Items are ordered by ``measure`` descending, then ``item_key`` ascending
    with NULL last. An item is kept while ``before`` is below ``share`` of its
    group total, so the item that crosses the line is kept.
    """
    placed = running_places(df, group_keys, [F.col(measure).desc(), F.col(item_key).asc_nulls_last()], measure)
    return placed.drop("rank").withColumn("kept", F.col("before") < _share(share) * F.col("group_total"))


def coverage_head(df: DataFrame, group_keys: Sequence[str], item_key: str, measure: str, share: float) -> DataFrame:
    """The items that ``coverage_places`` keeps."""
    return coverage_places(df, group_keys, item_key, measure, share).filter("kept").drop("group_total", "before", "kept")


def head_entities(entities: DataFrame, group_keys: Sequence[str], entity_keys: Sequence[str], total: str,
                  min_n: int, coverage: float, max_n: int | None = None) -> DataFrame:
    """Entities kept as the head of their group.

    Entities are ranked within the group by ``total`` descending, then the
    entity keys ascending with NULL last, each its own rank. ``through`` is the
    sum of totals ranked at or above. An entity is head if ``rank <= min_n``,
    or ``rank <= max_n`` and ``through <= coverage x group total``; the entity
    that crosses the line is tail. Without ``max_n`` the coverage alone decides;
    with it, at most ``max(min_n, max_n)`` rows per group are ranked. Either way
    a large group spreads over tasks.

    Returns group keys, entity keys, the entity's ``total``, ``rank`` and
    ``through`` of head entities.
    """
    if not 0 < coverage <= 1:
        raise ValueError("coverage must be in (0, 1]")
    order = [F.col(total).desc(), *[F.col(k).asc_nulls_last() for k in entity_keys]]
    if max_n is None:
        placed = running_places(entities, group_keys, order, total)
        ranked = placed.withColumn("through", F.col("before") + F.col(total)).withColumnRenamed("group_total", "_group_total")
    else:
        first = entities.withColumn("rank", F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order)))
        running = Window.partitionBy(*group_keys).orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = first.filter(F.col("rank") <= max(min_n, max_n)).withColumn("through", F.sum(total).over(running))
        # One row per group; adaptive execution broadcasts it at run time when it is small.
        totals = entities.groupBy(*group_keys).agg(F.sum(total).alias("_group_total"))
        ranked = join_null_safe(ranked, totals, list(group_keys), "inner")
    covered = F.col("through") <= _share(coverage) * F.col("_group_total")
    if max_n is not None:
        covered = covered & (F.col("rank") <= max_n)
    keep = (F.col("rank") <= min_n) | covered
    return ranked.filter(keep).select(*group_keys, *entity_keys, total, "rank", "through")


def hierarchy_order(levels: Sequence[str], measure: str) -> list[Column]:
    """Sort terms that put the largest value of each level first, then the largest values within it.

    ``levels`` go from the outermost to the innermost key. A value's size is the
    sum of ``measure`` over all rows below it; values of equal size follow by
    name, NULL last.
    """
    terms = []
    for depth in range(1, len(levels) + 1):
        within = Window.partitionBy(*levels[:depth])
        terms += [F.sum(measure).over(within).desc_nulls_last(), F.col(levels[depth - 1]).asc_nulls_last()]
    return terms


def top_n_keys(df: DataFrame, key: Column, measure: str, n: int) -> DataFrame:
    """The ``n`` keys with the largest summed measure (ties by key ascending) as column ``_key``."""
    totals = df.groupBy(key.alias("_key")).agg(F.sum(measure).alias("_total"))
    return totals.orderBy(F.col("_total").desc(), F.col("_key").asc_nulls_last()).limit(n).select("_key")


def page_bounds(n_rows: int, page: int, size: int) -> tuple[int, int]:
    """First offset and length of a one-based page, clamped to the last page."""
    if size <= 0:
        raise ValueError("page size must be positive")
    if n_rows == 0:
        return 0, 0
    last_page = (n_rows + size - 1) // size
    p = min(max(page, 1), last_page)
    return (p - 1) * size, size


def page_rows(df: DataFrame, order: Sequence[Column], page: int, size: int) -> DataFrame:
    """One page of rows in display order with their 1-based ``position``.

    ``order`` must be a total order (end with identity keys). The row count
    is one distributed count; the page itself is a distributed top-k with an
    offset, so no task holds more than offset + size rows.
    """
    offset, length = page_bounds(df.count(), page, size)
    if length == 0:
        return df.limit(0).withColumn("position", F.lit(0).cast("long"))
    rows = df.orderBy(*order).offset(offset).limit(length)
    w = Window.orderBy(*order)
    return rows.withColumn("position", (F.row_number().over(w) + F.lit(offset)).cast("long"))
