"""Reconciliation of keys across systems.

Systems are given as ``{name: DataFrame}``, each with the key column.
Presence is computed from one tagged union grouped by key (partial
aggregation handles hot keys) instead of chained full outer joins, whose
intermediate keys are coalesced and reshuffled at every step.  Rows with a
NULL key match nothing; they bypass joins so they cannot pile up in one
join task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tagged_keys(systems: Mapping[str, DataFrame], key: str) -> DataFrame:
    """(key, system) for every row of every system."""
    out = None
    for name, df in systems.items():
        part = df.select(F.col(key), F.lit(name).alias("system"))
        out = part if out is None else out.unionByName(part)
    return out


def presence_counts(systems: Mapping[str, DataFrame], key: str) -> DataFrame:
    """One row per non-NULL key with its row count in each system (columns
    named after the systems)."""
    tagged = tagged_keys(systems, key).where(F.col(key).isNotNull())
    return tagged.groupBy(key).agg(*[F.count_if(F.col("system") == s).alias(s)
                                     for s in systems])


def missing_from_systems(base: DataFrame, systems: Mapping[str, DataFrame], key: str,
                         flag_prefix: str = "in_") -> DataFrame:
    """Each ``base`` row joined to every row of each system with its key
    (kept once when none), keeping combinations where some system is
    missing; boolean ``in_<system>`` columns tell which."""
    known = base.where(F.col(key).isNotNull())
    for name, df in systems.items():
        known = known.join(df.select(key, F.lit(True).alias(f"{flag_prefix}{name}")),
                           key, "left")
    unknown = base.where(F.col(key).isNull())
    for name in systems:
        unknown = unknown.withColumn(f"{flag_prefix}{name}", F.lit(None).cast("boolean"))
    rows = known.unionByName(unknown)
    flags = [F.col(f"{flag_prefix}{n}").isNotNull() for n in systems]
    present = {n: f for n, f in zip(systems, flags)}
    missing = F.lit(False)
    for f in flags:
        missing = missing | ~f
    return rows.where(missing).withColumns(
        {f"{flag_prefix}{n}": present[n] for n in systems})


def absent_from(feed: DataFrame, master: DataFrame, key: str,
                master_key: str | None = None) -> DataFrame:
    """Rows of ``feed`` whose key equals no key of ``master`` (NULL keys
    equal nothing, so they are always kept)."""
    other = master.select(F.col(master_key or key).alias(key)).where(F.col(key).isNotNull())
    known = feed.where(F.col(key).isNotNull()).join(other, key, "left_anti")
    return known.unionByName(feed.where(F.col(key).isNull()))


def attribute_mismatches(pairs: DataFrame, attrs: Mapping[str, tuple[str, str]],
                         null_safe: bool = False, issue_col: str = "issue_type",
                         one_row_per_issue: bool = False) -> DataFrame:
    """Compare attribute pairs of joined rows.  ``attrs`` maps an issue
    label to its (left column, right column), in priority order.

    Plain comparison never counts NULL as a difference; ``null_safe`` does
    (one side NULL differs, two NULLs are equal).  With one row per pair
    the first differing attribute names the issue; otherwise a pair gives
    one row per differing attribute."""
    diffs: list[tuple[str, Column]] = []
    for label, (a, b) in attrs.items():
        d = ~F.col(a).eqNullSafe(F.col(b)) if null_safe else F.col(a) != F.col(b)
        diffs.append((label, d))
    any_diff = F.lit(False)
    for _, d in diffs:
        any_diff = any_diff | F.coalesce(d, F.lit(False))
    hit = pairs.where(any_diff)
    if one_row_per_issue:
        issues = F.filter(F.array(*[F.when(d, F.lit(label)) for label, d in diffs]),
                          lambda x: x.isNotNull())
        return hit.withColumn(issue_col, F.explode(issues))
    label = None
    for name, d in diffs:
        label = F.when(d, F.lit(name)) if label is None else label.when(d, F.lit(name))
    return hit.withColumn(issue_col, label)
