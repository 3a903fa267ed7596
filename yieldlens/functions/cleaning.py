"""Value cleaning and measure normalisation as Column expressions.

Money is summed as exact decimals and rounded half-up to cents before it is
cast to double, so results do not depend on summation order or partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from yieldlens.config import MISSING_LABEL

# Decimal type that holds cent-rounded money read back from a mart exactly.
CENTS = "decimal(38,2)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money(col: Column | str) -> Column:
    """Round an exact decimal sum half-up to cents and present it as double."""
    return F.round(_c(col), 2).cast("double")


def cents(col: Column | str) -> Column:
    """A cent-rounded double from a mart as an exact decimal, for re-summing."""
    return _c(col).cast(CENTS)


def count_or_zero(col: Column | str) -> Column:
    return F.coalesce(_c(col).cast("long"), F.lit(0).cast("long"))


def usd_from_thousandths(col: Column | str) -> Column:
    """``net_imp_paid`` is USD x 1000; multiplying by 0.001 stays an exact decimal."""
    return _c(col) * F.lit(0.001).cast("decimal(4,3)")


def fill_missing(col: Column | str, sentinels: tuple[str, ...] = (), label: str = MISSING_LABEL) -> Column:
    """Show NULL, and optionally sentinel spellings such as '' or 'nan', as one label."""
    c = _c(col)
    missing = c.isNull()
    if sentinels:
        missing = missing | c.isin(*sentinels)
    return F.when(missing, F.lit(label)).otherwise(c)


def blank_to_empty(col: Column | str) -> Column:
    """Merge NULL with '' (shown as '')."""
    return F.coalesce(_c(col), F.lit(""))


def clean_id(col: Column | str) -> Column:
    """Drop NULL, '' and 'nan' ids and strip one trailing '.0' ('007.0' becomes '007')."""
    c = _c(col)
    return F.when(c.isNotNull() & ~c.isin("", "nan"), F.regexp_replace(c, r"\.0$", ""))


def brand_of(col: Column | str) -> Column:
    """Brand of an advertiser domain: the text before its first '.', case and spaces kept."""
    return F.substring_index(_c(col), ".", 1)


def sorted_id_list(values: Column | str, empty_as_null: bool) -> Column:
    """Distinct values of a group, sorted ascending (binary) and joined by ', '."""
    arr = F.array_sort(F.collect_set(_c(values)))
    joined = F.array_join(arr, ", ")
    if empty_as_null:
        return F.when(F.size(arr) > 0, joined)
    return joined


def split_id_list(col: Column | str) -> Column:
    """Split a ', '-joined id list into trimmed ids, dropping blanks and 'nan'."""
    parts = F.transform(F.split(F.coalesce(_c(col), F.lit("")), ","), lambda x: F.trim(x))
    return F.filter(parts, lambda x: (x != F.lit("")) & (x != F.lit("nan")))


def merged_id_list(col: Column | str) -> Column:
    """Aggregate: merge the distinct id lists of a group, de-duplicate, sort and rejoin with ', '."""
    merged = F.array_sort(F.array_distinct(F.flatten(F.collect_set(split_id_list(col)))))
    return F.array_join(merged, ", ")


def growth(cur: Column | str, prev: Column | str) -> tuple[Column, Column]:
    """Relative and absolute change; both NULL if either side is NULL or the base is 0."""
    c, p = _c(cur), _c(prev)
    ok = c.isNotNull() & p.isNotNull() & (p != 0)
    pct = F.when(ok, c.cast("double") / p.cast("double") - 1)
    usd = F.when(ok, (c - p).cast("double"))
    return pct, usd


def week_change(cur: Column | str, prev: Column | str) -> tuple[Column, Column]:
    """Change between weeks: absent weeks count 0; the ratio is NULL when the previous week is 0."""
    c = F.coalesce(_c(cur), F.lit(0))
    p = F.coalesce(_c(prev), F.lit(0))
    usd = (c - p).cast("double")
    pct = F.when(p != 0, c.cast("double") / p.cast("double") - 1)
    return usd, pct


def percent_text(ratio: Column | str, digits: int) -> Column:
    """A ratio as a percentage string with a fixed number of decimals and '%', blank when NULL."""
    r = _c(ratio)
    return F.when(r.isNotNull(), F.format_string(f"%.{digits}f%%", r.cast("double") * 100))


def fixed_text(value: Column | str, digits: int = 2) -> Column:
    """A number as text with a fixed number of decimals and no thousands separator."""
    v = _c(value)
    return F.when(v.isNotNull(), F.format_string(f"%.{digits}f", v.cast("double")))


def number_text(value: Column | str, digits: int = 2) -> Column:
    """A number as plain text with fixed decimals, halves rounded away from zero: no exponent, no separators, no '-0.00'.

    A double counts as the decimal number that it is shown as.
    """
    return F.round(_c(value).cast("decimal(38,10)"), digits).cast(f"decimal(38,{digits})").cast("string")


def ratio_text(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """The quotient of two whole numbers as ``number_text``; NULL when the denominator is 0.

    It is rounded once, from the exact quotient: twice the numerator plus the
    denominator, less its remainder, is a whole multiple of twice the denominator.
    """
    bottom = F.when(denominator != 0, F.abs(denominator)).cast("decimal(20,0)") * 2
    top = F.abs(numerator).cast("decimal(28,0)") * (2 * 10**digits) + bottom / 2
    units = (top - top % bottom) / bottom
    sign = F.signum(numerator.cast("double")) * F.signum(denominator.cast("double"))
    one = F.lit(Decimal(1).scaleb(-digits))
    return (F.when(sign < 0, -units).otherwise(units).cast("decimal(20,0)") * one).cast("string")
