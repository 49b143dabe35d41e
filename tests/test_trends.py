"""Window analytics: readmission gaps, regional comparison, period change,
shares, quartiles and ranks, and the parallel global rank."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from carelens.operators.ranking import global_rank, rank_small, tile_of
from carelens.plans import trends
from tests.feeds import event, office, write_feeds


def test_readmission_gaps(spark):
    base = write_feeds(spark, {"clinical_events": [
        event(1, 7, "2024-01-01", "2024-01-10"), event(2, 7, "2024-01-09", "2024-01-12"),
        event(3, 7, "2024-01-12", "2024-01-15"), event(4, 7, "2024-02-14", "2024-02-15"),
        event(5, 7, "2024-03-18", "2024-03-20"), event(6, 7, "2024-03-18", "2024-03-19")]})
    rows = {r["event_id"]: r for r in trends.readmission_flags(spark, base).collect()}
    assert [rows[i]["days_to_readmit"] for i in range(1, 7)] == [-1, 0, 30, 32, -2, None]
    assert [rows[i]["readmit_flag"] for i in range(1, 7)] == [
        "READMIT-30", "READMIT-30", "READMIT-30", "OK", "READMIT-30", "OK"]
    assert str(rows[5]["next_admit_date"]) == "2024-03-18"
    adm = trends._admissions(trends.Feeds(spark, base))
    strict = {r["event_id"]: r["readmit_flag"]
              for r in trends.readmission_rows(adm, min_days=0).collect()}
    assert [strict[i] for i in range(1, 7)] == [
        "OK", "READMIT-30", "READMIT-30", "OK", "OK", "OK"]


def test_rate_against_region(spark):
    rates = spark.createDataFrame(
        [("R", "a", 10.0), ("R", "b", 20.0), ("R", "c", 30.0), (None, "d", 5.0)],
        "region string, office_name string, capture_rate double")
    got = {r["office_name"]: r for r in trends.vs_region(rates).collect()}
    assert [got[o]["performance"] for o in "abcd"] == [
        "Below Average", "Above Average", "Above Average", "Above Average"]
    assert got["a"]["region_avg"] == 20.0 and got["d"]["vs_region_avg"] == 0.0


def test_month_change_zero_guard(spark):
    counts = spark.createDataFrame([("2024-01-01", 10), ("2024-02-01", 0), ("2024-03-01", 5)],
                                   "m string, event_count long") \
        .select(F.to_date("m").alias("month_year"), "event_count")
    rows = trends.with_previous(counts, []).orderBy("month_year").collect()
    assert [r["pct_change"] for r in rows] == [None, -100.0, None]


def test_share_is_null_when_everything_is_zero(spark):
    from carelens.functions.columns import pct_half_up
    df = spark.createDataFrame([(0, 0)], "a long, b long")
    assert df.select(pct_half_up(F.col("a"), F.col("b"))).first()[0] is None


def test_ranks_with_ties(spark):
    df = spark.createDataFrame([("w", 90.0), ("x", 90.0), ("y", 80.0), ("z", 70.0)],
                               "office_name string, capture_rate double")
    rows = rank_small(df, "capture_rate", True, ["office_name"]).orderBy("unique_position")
    assert [(r["rank_with_gaps"], r["rank_no_gaps"], r["unique_position"])
            for r in rows.collect()] == [(1, 1, 1), (1, 1, 2), (3, 2, 3), (4, 3, 4)]


def test_six_equal_rates_fill_quartiles_front_first(spark):
    df = spark.createDataFrame([(c, 50.0) for c in "abcdef"],
                               "office_name string, capture_rate double")
    rows = trends.with_quartiles(df).orderBy("office_name").collect()
    assert [r["quartile"] for r in rows] == [1, 1, 2, 2, 3, 4]
    assert rows[0]["tier"] == "Top 25%" and rows[-1]["tier"] == "Bottom 25%"


def test_tile_formula_matches_ntile(spark):
    for n in [1, 3, 4, 5, 6, 9, 13]:
        df = spark.range(n)
        w = Window.orderBy("id")
        got = df.select(F.ntile(4).over(w).alias("a"),
                        tile_of(F.row_number().over(w), F.lit(n), 4).alias("b")).collect()
        assert all(r["a"] == r["b"] for r in got)


def test_global_rank_equals_single_task_windows(spark):
    rng = random.Random(3)
    values = [rng.choice([0, 0, 0, 5, 7, 7, 9, 12, 12, 12]) + rng.choice([0, 0.5])
              for _ in range(2000)]
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)],
                               "pid long, v double")
    fast = global_rank(df, "v", True, ["pid"], num_partitions=7, tiles=4)
    w1 = Window.orderBy(F.col("v").desc())
    w2 = Window.orderBy(F.col("v").desc(), "pid")
    slow = df.select("pid", F.rank().over(w1).alias("r"), F.dense_rank().over(w1).alias("dr"),
                     F.row_number().over(w2).alias("rn"), F.ntile(4).over(w2).alias("t"))
    a = sorted(map(tuple, fast.select("pid", "rank_with_gaps", "rank_no_gaps",
                                      "unique_position", "tile").collect()))
    b = sorted(map(tuple, slow.collect()))
    assert a == b


def test_office_metrics_ignore_unknown_offices(spark):
    base = write_feeds(spark, {
        "offices": [office(1, "A", "R")],
        "clinical_events": [event(1, 7, "2024-01-01", office_id=1),
                            event(2, 7, "2024-01-02", office_id=999)]})
    rows = trends.office_share_of_events(spark, base).collect()
    assert [(r["office_name"], r["event_count"], r["pct_of_total"]) for r in rows] == [
        ("A", 1, 100.0)]
