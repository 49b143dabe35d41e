"""Intervals that end in the far future match as a plain range join does and
take few bins."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelens.operators.intervals import _bins, overlap_pairs, start_runs


def _day(text):
    return None if text is None else dt.date.fromisoformat(text)


@pytest.fixture
def sides(spark):
    left = [(1, 1, "2024-01-05", "9999-12-31"), (2, 1, "2024-03-01", "2024-03-04"),
            (3, 2, "2024-06-01", "2024-05-20"), (4, 1, "2024-02-01", None)]
    right = [(1, 1, "2023-12-01", "9999-12-31"), (2, 1, "2024-03-02", None),
             (3, 2, "2024-05-25", "9999-12-31"), (4, 1, "2024-12-01", "2024-12-02")]
    return [spark.createDataFrame([(i, k, _day(s), _day(e)) for i, k, s, e in rows],
                                  f"{n}id int, k int, {n}s date, {n}e date")
            for n, rows in (("l", left), ("r", right))]


@pytest.mark.parametrize("mode", ["point", "open", "no_match"])
def test_same_pairs_as_a_range_join(sides, mode):
    found = [sorted(tuple(r) for r in overlap_pairs(
        *sides, ["k"], ("ls", "le"), ("rs", "re"), null_end=mode, bin_days=days)
        .select("lid", "rid").collect()) for days in (30, None)]
    assert found[0] == found[1] and found[0]


def test_bins_only_where_the_other_side_starts(spark, sides):
    """Open ends and a mistyped year cost no bins in between."""
    wrong = sides[1].union(spark.createDataFrame([(5, 1, _day("9990-01-01"), None)], sides[1].schema))
    runs = start_runs(wrong, "rs")
    assert len(runs) == 2
    bins = sides[0].where("le IS NOT NULL").select(_bins(F.col("ls"), F.col("le"), runs, 30))
    assert bins.count() < 25
    pairs = overlap_pairs(sides[0], wrong, ["k"], ("ls", "le"), ("rs", "re"))
    assert pairs.where("rid = 5").select("lid").collect() == [(1,)]
