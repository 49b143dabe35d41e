"""Percentages are rounded once, half away from zero."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelens.functions.columns import pct_half_up, valid_npi


@pytest.mark.parametrize("part, whole, expected", [
    (50, 100_001, 0.0), (30_000, 20_000_001, 0.1), (1, 8, 12.5), (1, 16, 6.3), (-1, 16, -6.3),
    (5, 0, None), (5, None, None), (None, 5, None), (0, 5, 0.0)])
def test_one_place(spark, part, whole, expected):
    row = spark.createDataFrame([(part, whole)], "part long, whole long")
    assert row.select(pct_half_up("part", "whole")).first()[0] == expected


def test_npi_has_nothing_after_ten_digits(spark):
    rows = spark.createDataFrame([("1234567890",), ("1234567890\n",), ("123456789",)], "npi string")
    assert [r[0] for r in rows.select(valid_npi(F.col("npi"))).collect()] == [True, False, False]
