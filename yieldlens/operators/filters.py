"""Row filters: scope rules, selections, dimension filters and text search.

All are plain Column predicates, so they stay inside whole-stage codegen and,
where they touch raw columns, are pushed into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlens.config import Vocabulary

# Dimensions a breakdown may group or filter by.
ALLOWED_DIMENSIONS = (
    "dsp_group_name",
    "connection_type",
    "product_category",
    "business_line",
    "publisher_country",
    "channel_id",
    "account",
)


def scope_strict(vocab: Vocabulary = Vocabulary()) -> Column:
    """In scope: not a reseller connection and a line without the out-of-scope words.

    A NULL connection type or line fails the test, so the row is dropped.
    """
    line = F.col("business_line")
    pred = F.col("connection_type") != F.lit(vocab.reseller)
    for word in vocab.out_of_scope_line_words:
        pred = pred & ~line.contains(word)
    return pred


def scope_keep_nulls(vocab: Vocabulary = Vocabulary(), line_word: str = "Direct") -> Column:
    """Drops reseller connections and lines containing ``line_word``; NULLs are kept."""
    conn_ok = ~F.col("connection_type").eqNullSafe(F.lit(vocab.reseller))
    line_ok = F.coalesce(~F.col("business_line").contains(line_word), F.lit(True))
    return conn_ok & line_ok


def validate_dimensions(dims: Iterable[str], allowed: Sequence[str] = ALLOWED_DIMENSIONS) -> list[str]:
    """Reject unknown dimension names and drop repeats, keeping first-seen order."""
    out: list[str] = []
    for d in dims:
        if d not in allowed:
            raise ValueError(f"unknown dimension {d!r}; allowed: {', '.join(allowed)}")
        if d not in out:
            out.append(d)
    return out


def dimension_filter(dsp: str | None, filters: Mapping[str, Sequence[str]] | None) -> Column:
    """Optional DSP equality and an IN-list per dimension; an empty list means no filter.

    NULL fails an active filter. Unknown filter names raise.
    """
    pred = F.lit(True)
    if dsp is not None:
        pred = pred & (F.col("dsp_group_name") == F.lit(dsp))
    for name, values in (filters or {}).items():
        validate_dimensions([name])
        values = list(values)
        if values:
            pred = pred & F.col(name).isin(*values)
    return pred


def selection_predicate(columns: Sequence[str], selection: Mapping[str, Iterable[str]], field_map: Mapping[str, str]) -> Column:
    """One selection over a mart's rows before aggregation.

    ``selection`` maps a facet (dsp, channel, business_line) to a set of values
    and ``field_map`` maps a facet to the mart's column. An empty set, or a
    facet the mart has no column for, passes every row; otherwise the column
    must be non-NULL, not '' and in the set (exact match).
    """
    pred = F.lit(True)
    for facet, values in selection.items():
        values = sorted(set(values))
        col = field_map.get(facet)
        if not values or col is None or col not in columns:
            continue
        c = F.col(col)
        pred = pred & c.isNotNull() & (c != F.lit("")) & c.isin(*values)
    return pred


def apply_selection(df: DataFrame, selection: Mapping[str, Iterable[str]], field_map: Mapping[str, str]) -> DataFrame:
    return df.filter(selection_predicate(df.columns, selection, field_map))


def search_predicate(columns: Sequence[str], text: str | None) -> Column:
    """Trimmed, case-insensitive literal substring in any listed column; NULL reads as ''.

    Blank text passes every row. '%' and '_' are ordinary characters.
    """
    needle = (text or "").strip().lower()
    if not needle:
        return F.lit(True)
    pred = F.lit(False)
    for c in columns:
        pred = pred | F.lower(F.coalesce(F.col(c), F.lit(""))).contains(F.lit(needle))
    return pred


def matching_terms(df: DataFrame, columns: Sequence[str], terms: Iterable[str]) -> DataFrame:
    """Every row once per term that one of ``columns`` contains, with that ``term``.

    Terms are trimmed and compared in lower case, as literal text. NULL matches
    nothing, and blank terms are left out. All terms are sought in one pass.
    """
    wanted = [t.strip() for t in terms if t.strip()]
    if not wanted:
        return df.select(F.lit("").alias("term"), "*").limit(0)
    needles = F.array_distinct(F.array(*[F.lower(F.lit(t)) for t in wanted]))
    fields = F.array(*[F.lower(c) for c in columns])
    found = F.filter(needles, lambda term: F.exists(fields, lambda field: F.coalesce(field.contains(term), F.lit(False))))
    return df.select(F.explode(found).alias("term"), "*")
