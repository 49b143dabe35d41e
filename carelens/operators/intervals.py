"""Interval operators: overlap joins, nearest match and interval merging.

Overlap joins equi-join on the entity key and compare dates.  A plain
equi-join puts all rows of one patient in one task, which is quadratic
when a placeholder identity holds a large share of both sides.  Here both
sides are exploded into fixed date bins and joined on (key, bin); a pair
is kept only in the bin that holds the later of the two starts, which is
the first day of the overlap and lies in both ranges, so every
overlapping pair is produced exactly once and a hot key is spread over
as many tasks as it has bins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.operators.dedup import top_per_group

# Width of a date bin for overlap joins.  Stays and approvals last days to
# weeks, so most rows fall in one or two bins.
DEFAULT_BIN_DAYS = 30
# How a NULL right-hand end date is read.
NULL_END_MODES = ("point", "open", "no_match")


def _bin(c: Column, bin_days: int) -> Column:
    return F.floor(F.unix_date(c) / F.lit(bin_days)).cast("int")


# Runs of date bins that hold start dates, as (first, last) in order.
Runs = tuple[tuple[int, int], ...]
# Bins without a start that end a run.
_GAP = 24


def start_runs(rows: DataFrame, start: str, bin_days: int = DEFAULT_BIN_DAYS) -> Runs:
    """The runs of bins that hold the ``start`` dates of ``rows``.

    The calendar bounds their number.  A mistyped year is a run of its own,
    so it costs no bins in between.
    """
    found = rows.where(F.col(start).isNotNull()).select(_bin(F.col(start), bin_days).alias("bin")) \
        .distinct().toArrow()["bin"].to_pylist()
    runs: list[tuple[int, int]] = []
    for value in sorted(found):
        if runs and value - runs[-1][1] <= _GAP:
            runs[-1] = runs[-1][0], value
        else:
            runs.append((value, value))
    return tuple(runs)


def _bins(start: Column, end: Column, other_starts: Runs, bin_days: int) -> Column:
    """The bin of ``start`` and those up to ``end`` that may hold a start of
    the other side.  ``end`` may lie before ``start``."""
    own, low, high = (_bin(c, bin_days) for c in (start, F.least(start, end), F.greatest(start, end)))
    bins = [F.array(own)]
    for first, last in other_starts:
        begin, stop = F.greatest(low, F.lit(first)), F.least(high, F.lit(last))
        bins.append(F.when(begin <= stop, F.sequence(begin, stop)).otherwise(F.array().cast("array<int>")))
    return F.explode(F.array_distinct(F.concat(*bins)))


def overlap_pairs(left: DataFrame, right: DataFrame, keys: Sequence[str],
                  left_span: tuple[str, str], right_span: tuple[str, str],
                  null_end: str = "point",
                  bin_days: int | None = DEFAULT_BIN_DAYS,
                  starts: tuple[Runs, Runs] | None = None) -> DataFrame:
    """Inner pairs of overlapping intervals with equal ``keys``.

    Overlap is ``left.start <= right.end and right.start <= left.end``,
    bounds inclusive.  A NULL left end never overlaps.  A NULL right end is
    read per ``null_end``: ``"point"`` (the start day only), ``"open"`` (no
    end) or ``"no_match"``.  Column names of the two sides must be
    disjoint apart from ``keys``.  ``bin_days=None`` gives the plain
    equi-join with a range condition.

    ``starts`` holds the ``start_runs`` of the left and the right side.  They
    may cover more rows than take part, so take them from a stored column;
    without them both sides are computed once more to find them.
    """
    if null_end not in NULL_END_MODES:
        raise ValueError(f"null_end must be one of {NULL_END_MODES}")
    ls, le = left_span
    rs, re_ = right_span
    keys = list(keys)
    if null_end == "point":
        r_end = F.coalesce(F.col(re_), F.col(rs))
    elif null_end == "open":
        r_end = F.coalesce(F.col(re_), F.lit("9999-12-31").cast("date"))
    else:
        r_end = F.col(re_)

    lft = left.where(F.col(le).isNotNull() & F.col(ls).isNotNull())
    rgt = right.where(F.col(rs).isNotNull()).withColumn("__r_end", r_end) \
        .where(F.col("__r_end").isNotNull())
    cond = (F.col(ls) <= F.col("__r_end")) & (F.col(rs) <= F.col(le))
    if bin_days is None:
        return lft.join(rgt, on=keys, how="inner").where(cond).drop("__r_end")

    # A pair is kept in the bin of its later start, so an interval needs no bin
    # without a start of the other side, however far away its end is.
    if starts is None:
        starts = start_runs(left, ls, bin_days), start_runs(right, rs, bin_days)
    lb = lft.withColumn("__bin", _bins(F.col(ls), F.col(le), starts[1], bin_days))
    rb = rgt.withColumn("__bin", _bins(F.col(rs), F.col("__r_end"), starts[0], bin_days))
    owner = _bin(F.greatest(F.col(ls), F.col(rs)), bin_days)
    pairs = lb.join(rb, on=[*keys, "__bin"], how="inner") \
        .where(cond & (F.col("__bin") == owner))
    return pairs.drop("__bin", "__r_end")


def overlap_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 left_id: str, left_span: tuple[str, str],
                 right_span: tuple[str, str], right_cols: Sequence[str],
                 null_end: str = "point",
                 bin_days: int | None = DEFAULT_BIN_DAYS,
                 starts: tuple[Runs, Runs] | None = None) -> DataFrame:
    """Left outer overlap join: every left row with each overlapping right
    row (``right_cols`` attached), or once with NULLs when none overlaps.

    ``left_id`` must be unique per left row; the matched pairs are joined
    back on it, which also restores left rows that match nothing.
    """
    pairs = overlap_pairs(left.select(left_id, *keys, *left_span), right,
                          keys, left_span, right_span, null_end, bin_days, starts)
    matched = pairs.select(left_id, *right_cols)
    return left.join(matched, on=left_id, how="left")


def nearest_overlap(left: DataFrame, right: DataFrame, keys: Sequence[str],
                    left_id: str, left_span: tuple[str, str],
                    right_span: tuple[str, str], right_id: str,
                    right_cols: Sequence[str], distance_col: str = "days_apart",
                    null_end: str = "point",
                    bin_days: int | None = DEFAULT_BIN_DAYS,
                    starts: tuple[Runs, Runs] | None = None) -> DataFrame:
    """One row per left row: the overlapping right row whose start is the
    fewest days from the left start (either direction), ties to the lowest
    ``right_id``; NULLs when nothing overlaps."""
    ls, rs = left_span[0], right_span[0]
    pairs = overlap_pairs(left.select(left_id, *keys, *left_span), right,
                          keys, left_span, right_span, null_end, bin_days, starts)
    pairs = pairs.withColumn(distance_col, F.abs(F.datediff(F.col(ls), F.col(rs))))
    best = top_per_group(pairs, [left_id], [F.col(distance_col), F.col(right_id)])
    cols = [right_id, *[c for c in right_cols if c != right_id], distance_col]
    return left.join(best.select(left_id, *cols), on=left_id, how="left")


def merge_intervals(df: DataFrame, keys: Sequence[str], start: str, end: str,
                    gap_days: int = 1, id_col: str | None = None,
                    sum_col: str | None = None) -> DataFrame:
    """Merge intervals of each key that overlap or lie within ``gap_days``
    of each other (1 = back-to-back days join), transitively.

    Output: ``keys``, span_start, span_end, members, plus first_id (the
    ``id_col`` of the earliest start, ties to the lowest id) and total (sum
    of ``sum_col``, NULL when all NULL) when asked.

    Two phases keep hot keys cheap: rows sharing a start day always merge,
    so they are first reduced by an aggregate (with map-side combine); the
    ordered gaps-and-islands pass then sees at most one row per key and
    day, which the calendar bounds whatever the data volume.
    """
    keys = list(keys)
    aggs = [F.max(end).alias("__end"), F.count(F.lit(1)).alias("__n")]
    if id_col:
        aggs.append(F.min(id_col).alias("__id"))
    if sum_col:
        aggs.append(F.sum(sum_col).alias("__sum"))
    days = df.groupBy(*keys, F.col(start).alias("__start")).agg(*aggs)
    w = Window.partitionBy(*keys).orderBy("__start")
    prev_end = F.max("__end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts_new = prev_end.isNull() | (
        F.col("__start") > F.date_add(prev_end, gap_days))
    islands = days.withColumn("__new", starts_new.cast("int")) \
        .withColumn("__island", F.sum("__new").over(
            w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    out = [F.min("__start").alias("span_start"), F.max("__end").alias("span_end"),
           F.sum("__n").alias("members")]
    if id_col:
        out.append(F.min_by("__id", "__start").alias("first_id"))
    if sum_col:
        # Summing the per-day sums again widens a decimal; keep the type a
        # single sum over the rows would have.
        out.append(F.sum("__sum").cast(days.schema["__sum"].dataType).alias("total"))
    return islands.groupBy(*keys, "__island").agg(*out).drop("__island")
