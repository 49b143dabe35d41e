"""Generic operators on small hand-built frames."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from carelens.operators.levels import cube_summary, hierarchy_summary, label_levels, totals_by
from carelens.operators.reconcile import (
    absent_from, attribute_mismatches, missing_from_systems, presence_counts,
)
from carelens.operators.windows import next_in_order, percent_of_total, period_change


def _sales(spark):
    return spark.createDataFrame(
        [("E", "a", 1), ("E", "b", 2), ("W", "c", 3), (None, "d", 4)],
        "region string, office string, n int")


def test_totals_and_hierarchy(spark):
    df = _sales(spark)
    got = sorted(tuple(r) for r in totals_by(df, "region", [F.sum("n").alias("n")], "ALL")
                 .collect())
    assert got == [("ALL", 4), ("ALL", 10), ("E", 3), ("W", 3)]
    ordered = [tuple(r) for r in totals_by(df, "region", [F.sum("n").alias("n")], "ALL",
                                           totals_last=True).collect()]
    assert ordered == [("E", 3), ("W", 3), ("ALL", 4), ("ALL", 10)]
    levels = hierarchy_summary(df, ["region", "office"], [F.sum("n").alias("n")])
    assert levels.count() == 4 + 3 + 1


def test_label_levels_orders_details_first(spark):
    rows = [tuple(r) for r in label_levels(_sales(spark), ["region", "office"],
                                           [F.sum("n").alias("n")],
                                           ["DETAIL", "SUB", "TOTAL"]).collect()]
    assert rows[0] == ("E", "a", 1, "DETAIL") and rows[2] == ("E", None, 3, "SUB")
    assert rows[-1] == (None, None, 10, "TOTAL")
    assert (None, "d", 4, "DETAIL") in rows


def test_cube_counts_every_subset(spark):
    out = cube_summary(_sales(spark), ["region", "office"], [F.count(F.lit(1)).alias("k")],
                       "ALL")
    assert out.count() == 4 + 3 + 4 + 1


def test_period_change_both_directions(spark):
    df = spark.createDataFrame([(1, 10), (2, 0), (3, 5)], "p int, v long")
    prev = [tuple(r) for r in period_change(df, "p", "v").orderBy("p").collect()]
    assert prev == [(1, 10, None, None, None), (2, 0, 10, -10, -100.0), (3, 5, 0, 5, None)]
    nxt = [tuple(r) for r in period_change(df, "p", "v", following=True).orderBy("p").collect()]
    assert nxt == [(1, 10, 0, -10, -100.0), (2, 0, 5, 5, None), (3, 5, None, None, None)]


def test_percent_of_total_rounds_half_up(spark):
    df = spark.createDataFrame([("a", 1), ("b", 7)], "k string, v long")
    got = {r["k"]: r["pct_of_total"] for r in percent_of_total(df, "v").collect()}
    assert got == {"a": 12.5, "b": 87.5}


def test_next_in_order_with_same_day_rows(spark):
    d = dt.date
    df = spark.createDataFrame([(1, 7, d(2024, 1, 1)), (2, 7, d(2024, 1, 1)),
                                (3, 7, d(2024, 1, 5)), (4, 8, d(2024, 1, 1))],
                               "id long, k long, day date")
    got = {r["id"]: r["next_value"] for r in next_in_order(df, ["k"], "day", "id").collect()}
    assert got == {1: d(2024, 1, 1), 2: d(2024, 1, 5), 3: None, 4: None}


def test_reconciliation_operators(spark):
    base = spark.createDataFrame([("1", "x"), ("2", "y"), (None, "z")], "npi string, name string")
    ref = spark.createDataFrame([("1",), ("1",)], "npi string")
    crm = spark.createDataFrame([("2",)], "npi string")
    rows = sorted((r["npi"] or "", r["in_ref"], r["in_crm"])
                  for r in missing_from_systems(base, {"ref": ref, "crm": crm}, "npi").collect())
    assert rows == [("", False, False), ("1", True, False), ("1", True, False),
                    ("2", False, True)]
    assert sorted(r["name"] for r in absent_from(base, ref, "npi").collect()) == ["y", "z"]
    counts = {r["npi"]: (r["ref"], r["crm"])
              for r in presence_counts({"ref": ref, "crm": crm}, "npi").collect()}
    assert counts == {"1": (2, 0), "2": (0, 1)}


def test_attribute_mismatches_modes(spark):
    pairs = spark.createDataFrame([("A", "B", None, "s"), ("A", "A", "s", "t")],
                                  "a1 string, b1 string, a2 string, b2 string")
    attrs = {"one": ("a1", "b1"), "two": ("a2", "b2")}
    plain = [r["issue_type"] for r in attribute_mismatches(pairs, attrs).collect()]
    assert sorted(plain) == ["one", "two"]
    safe = sorted(r["issue_type"] for r in attribute_mismatches(
        pairs, attrs, null_safe=True, one_row_per_issue=True).collect())
    assert safe == ["one", "two", "two"]
