"""Edge cases of the overlap joins and the three-source matching."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from carelens.operators.intervals import overlap_pairs
from tests.feeds import  d


def _ids(df, col="authorization_id"):
    return sorted(r[col] for r in df.collect() if r[col] is not None)


def test_binned_pairs_equal_plain_range_join(spark):
    rng = random.Random(7)
    left, right = [], []
    for i in range(300):
        start = d("2023-01-01").toordinal() + rng.randrange(0, 400)
        left.append((i, rng.randrange(0, 4), _date(start), _date(start + rng.randrange(0, 70))))
    for j in range(300):
        start = d("2023-01-01").toordinal() + rng.randrange(0, 400)
        end = None if rng.random() < 0.2 else _date(start + rng.randrange(-3, 90))
        right.append((1000 + j, rng.randrange(0, 4), _date(start), end))
    lf = spark.createDataFrame(left, "lid long, k int, ls date, le date")
    rf = spark.createDataFrame(right, "rid long, k int, rs date, re date")
    for mode in ("point", "open", "no_match"):
        binned = overlap_pairs(lf, rf, ["k"], ("ls", "le"), ("rs", "re"), mode, bin_days=7)
        plain = overlap_pairs(lf, rf, ["k"], ("ls", "le"), ("rs", "re"), mode, bin_days=None)
        a = sorted(map(tuple, binned.select("lid", "rid").collect()))
        b = sorted(map(tuple, plain.select("lid", "rid").collect()))
        assert a == b and len(a) > 0


def _date(ordinal):
    import datetime as dt
    return dt.date.fromordinal(ordinal)


def test_binned_join_spreads_a_hot_key(spark):
    rows = [(i, 1, d("2023-01-01"), d("2023-12-31")) for i in range(5)]
    lf = spark.createDataFrame(rows, "lid long, k int, ls date, le date")
    rf = spark.createDataFrame([(9, 1, d("2023-06-01"), d("2023-06-02"))],
                               "rid long, k int, rs date, re date")
    pairs = overlap_pairs(lf, rf, ["k"], ("ls", "le"), ("rs", "re"), bin_days=30)
    assert pairs.count() == 5
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "__bin" in plan and "CartesianProduct" not in plan
    assert pairs.where(F.col("rid") == 9).count() == 5
