"""Multi-level aggregation: totals, hierarchies, rollups and cubes.

All levels come from one ``groupingSets`` / ``rollup`` / ``cube`` pass:
Spark expands each row once per level and aggregates partially before the
shuffle.  Labels either replace NULL dimensions (so a real NULL and a
rolled-up level read alike, as plain ``COALESCE`` reporting does) or come
from ``grouping()`` when levels must be told apart.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _labelled(df: DataFrame, labels: Mapping[str, str], rest: Sequence[str]) -> DataFrame:
    cols = [F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in labels.items()]
    return df.select(*cols, *rest)


def totals_by(df: DataFrame, dim: str, measures: Sequence[Column],
              total_label: str, totals_last: bool = False) -> DataFrame:
    """One row per ``dim`` value plus a grand total, NULL ``dim`` labelled
    ``total_label`` (a real NULL reads the same).  ``totals_last`` orders
    the rows by ``dim`` with the grand total after every detail row (told
    apart by ``grouping``, so a real NULL stays among the details)."""
    g = df.groupingSets([[dim], []], dim).agg(*measures, F.grouping(dim).alias("__total"))
    if totals_last:
        g = g.orderBy("__total", F.col(dim).asc_nulls_last())
    rest = [c for c in g.columns if c not in (dim, "__total")]
    return _labelled(g, {dim: total_label}, rest)


def hierarchy_summary(df: DataFrame, dims: Sequence[str], measures: Sequence[Column],
                      labels: Mapping[str, str] | None = None) -> DataFrame:
    """Every prefix of ``dims`` (full detail down to the grand total) in one
    pass; NULL dimensions take ``labels`` when given."""
    dims = list(dims)
    sets = [dims[:k] for k in range(len(dims), -1, -1)]
    g = df.groupingSets(sets, *dims).agg(*measures)
    if not labels:
        return g
    return _labelled(g, labels, [c for c in g.columns if c not in labels])


def rollup_summary(df: DataFrame, dims: Sequence[str], measures: Sequence[Column],
                   labels: Mapping[str, str]) -> DataFrame:
    """``ROLLUP`` over ``dims`` with NULLs labelled."""
    g = df.rollup(*dims).agg(*measures)
    return _labelled(g, labels, [c for c in g.columns if c not in labels])


def cube_summary(df: DataFrame, dims: Sequence[str], measures: Sequence[Column],
                 label: str) -> DataFrame:
    """``CUBE`` over ``dims`` (every subset), NULLs labelled ``label``;
    long form, one row per combination."""
    g = df.cube(*dims).agg(*measures)
    return _labelled(g, {d: label for d in dims}, [c for c in g.columns if c not in dims])


def label_levels(df: DataFrame, dims: Sequence[str], measures: Sequence[Column],
                 level_names: Sequence[str], level_col: str = "row_level") -> DataFrame:
    """Prefixes of ``dims`` with a level label from ``grouping()``:
    ``level_names[0]`` for detail rows, then one name per rolled-up
    column from the last dimension up (the last name is the grand total).
    Real NULLs stay at their own level.  Rows are ordered detail first
    within each parent and the grand total last."""
    dims = list(dims)
    flags = [F.grouping(d).alias(f"__g{i}") for i, d in enumerate(dims)]
    sets = [dims[:k] for k in range(len(dims), -1, -1)]
    g = df.groupingSets(sets, *dims).agg(*measures, *flags)
    rolled = sum(F.col(f"__g{i}") for i in range(len(dims)))
    level = F.lit(None).cast("string")
    for k, name in enumerate(level_names):
        level = F.when(rolled == k, F.lit(name)).otherwise(level)
    order = []
    for i, d in enumerate(dims):
        order += [F.col(f"__g{i}"), F.col(d).asc_nulls_last()]
    out = [c for c in g.columns if not c.startswith("__g")]
    return g.orderBy(*order).select(*out, level.alias(level_col))
