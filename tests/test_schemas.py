"""Output column names and types of queries whose types are easy to widen
by accident (decimal sums of sums, int ranks and day counts)."""

from __future__ import annotations

import pytest


def test_group_comparison_with_only_nulls(spark):
    from carelens.operators.windows import compare_to_group
    df = spark.createDataFrame([("R", None), ("R", None)], "g string, v double")
    rows = compare_to_group(df, ["g"], "v").collect()
    assert all(r["group_avg"] is None and r["performance"] == "Below Average" for r in rows)
