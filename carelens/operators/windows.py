"""Ordered analytics: running totals, period change, group comparison,
share of total, tiers and next-in-order look-ups.

``keys`` partition the window.  With no keys the window runs in a single
task, which suits inputs whose size is bounded (days, months, offices);
for a growing input use ``operators.ranking.global_rank``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.columns import pct_half_up


def running_totals(df: DataFrame, order: str, value: str, keys: Sequence[str] = (),
                   total_col: str = "running_total",
                   count_col: str = "running_count") -> DataFrame:
    """Cumulative sum of ``value`` (NULLs skipped) and count of rows up to
    each row, over a ROWS frame so ties in ``order`` do not merge."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({total_col: F.sum(value).over(w),
                           count_col: F.count(F.lit(1)).over(w)})


def period_change(df: DataFrame, period: str, value: str, keys: Sequence[str] = (),
                  offset: int = 1, following: bool = False,
                  names: Sequence[str] | None = None) -> DataFrame:
    """Compare each row with the row ``offset`` before it (or after it with
    ``following``) in ``period`` order; gaps between periods are not filled.

    Adds (other, change, pct): previous: change = value - other, pct = 100 *
    change / other; following: change = other - value, pct = 100 * change /
    value.  pct is rounded half up to one place and NULL when its
    denominator is NULL or 0."""
    w = Window.partitionBy(*keys).orderBy(period)
    other = F.lead(value, offset) if following else F.lag(value, offset)
    o, c, p = names or (("next_value", "change", "pct_change") if following
                        else ("prev_value", "change", "pct_change"))
    out = df.withColumn(o, other.over(w))
    if following:
        out = out.withColumn(c, F.col(o) - F.col(value))
        pct = F.when(F.col(o).isNotNull(), pct_half_up(F.col(c), F.col(value)))
    else:
        out = out.withColumn(c, F.col(value) - F.col(o))
        pct = pct_half_up(F.col(c), F.col(o))
    return out.withColumn(p, pct)


def compare_to_group(df: DataFrame, keys: Sequence[str], value: str,
                     scale: int = 1, names: Sequence[str] = (
                         "group_avg", "vs_group_avg", "performance"),
                     labels: Sequence[str] = ("Above Average", "Below Average")) -> DataFrame:
    """Unweighted mean of ``value`` over each group (the row included),
    the difference from it, and a label: at or above the mean gets
    ``labels[0]``, below it (or NULL) ``labels[1]``.  The comparison is
    exact: value * n >= sum in decimals of ``scale`` places."""
    w = Window.partitionBy(*keys)
    v = F.col(value).cast(f"decimal(20,{scale})")
    total, n = F.sum(v).over(w), F.count(v).over(w)
    avg = F.try_divide(total.cast("double"), F.when(n != 0, n.cast("double")))
    a, d, p = names
    return df.withColumns({
        a: avg, d: F.col(value) - avg,
        p: F.when(v * n >= total, labels[0]).otherwise(labels[1])})


def percent_of_total(df: DataFrame, value: str, keys: Sequence[str] = (),
                     total_col: str = "total", pct_col: str = "pct_of_total") -> DataFrame:
    """Each row's share of the sum of ``value`` over its group, in percent
    rounded half up to one place (NULL when the total is 0)."""
    total = F.sum(value).over(Window.partitionBy(*keys))
    return df.withColumn(total_col, total) \
        .withColumn(pct_col, pct_half_up(F.col(value), F.col(total_col)))


def quantile_tiers(df: DataFrame, value: str, labels: Sequence[str],
                   tiebreak: Sequence[str], keys: Sequence[str] = (),
                   descending: bool = True, tile_col: str = "quartile",
                   label_col: str = "tier") -> DataFrame:
    """``ntile(len(labels))`` by ``value`` (ties ordered by ``tiebreak``, so
    equal values may split), with the tile's label."""
    first = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    w = Window.partitionBy(*keys).orderBy(first, *[F.col(c).asc() for c in tiebreak])
    out = df.withColumn(tile_col, F.ntile(len(labels)).over(w))
    return out.withColumn(label_col, tier_label(F.col(tile_col), labels))


def tier_label(tile: Column, labels: Sequence[str]) -> Column:
    """The label of tile 1..n."""
    expr = F.lit(None).cast("string")
    for i, label in reversed(list(enumerate(labels, start=1))):
        expr = F.when(tile == i, F.lit(label)).otherwise(expr)
    return expr


def next_in_order(df: DataFrame, keys: Sequence[str], order: str, id_col: str,
                  out_col: str = "next_value") -> DataFrame:
    """``order`` of the following row per ``keys`` in (``order``, ``id_col``)
    order.  Rows sharing an ``order`` value follow each other, so only the
    last of them looks further; ordering the distinct values per key keeps
    the window bounded by the number of distinct values (the calendar, for
    dates) however many rows a key holds.  Rows with a NULL key or value have no
    next one."""
    keys = list(keys)
    days = df.groupBy(*keys, order).agg(F.max(id_col).alias("__last"))
    w = Window.partitionBy(*keys).orderBy(order)
    days = days.withColumn("__next", F.lead(order).over(w))
    out = df.join(days, [*keys, order], "left")
    nxt = F.when(F.col(id_col) < F.col("__last"), F.col(order)).otherwise(F.col("__next"))
    return out.withColumn(out_col, nxt).drop("__last", "__next")
