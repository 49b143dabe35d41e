"""Keep one row per group: newest version, first or last occurrence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  rank_col: str | None = None) -> DataFrame:
    """The first row of each ``keys`` group in ``order``.

    ``order`` must be total within a group (end it with a unique column)
    for a deterministic result.  Filtering ``row_number() == 1`` lets Spark
    plan a ``WindowGroupLimit`` on both sides of the shuffle, so a hot key
    sends at most one row per map task instead of all its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    name = rank_col or "__rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) == 1)
    return out if rank_col else out.drop(name)


def latest_version(df: DataFrame, key: str | Sequence[str], version: str,
                   tiebreak: Sequence[Column] = ()) -> DataFrame:
    """The row with the greatest ``version`` per key."""
    keys = [key] if isinstance(key, str) else list(key)
    return top_per_group(df, keys, [F.col(version).desc(), *tiebreak])


def drop_repeats(df: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Collapse rows that agree on ``identity`` (which determines the row)."""
    return df.dropDuplicates(list(identity))
