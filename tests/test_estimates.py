"""Sketch-based estimates stay within their stated error of exact values,
and the risk model ranks held-out 2024 admissions better than chance."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelens.plans import estimates, risk, trends
from carelens.plans.curation import curated_events, first_notice_encounters
from carelens.sources import Feeds


def test_distinct_patients_within_five_percent(spark, sf001):
    est = estimates.approx_distinct_patients_by_office_month(spark, sf001)
    ev = curated_events(Feeds(spark, sf001)).withColumn("month", F.trunc("admit_date", "month"))
    exact = ev.groupBy("office_id", "month").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("patient_id").alias("p"))
    rows = est.join(exact, [est.office_id.eqNullSafe(exact.office_id),
                            est.month == exact.month]).collect()
    assert len(rows) == exact.count() == est.count()
    for r in rows:
        assert r["events"] == r["n"]
        if r["p"] <= 100:
            assert r["approx_patients"] == r["p"]
        else:
            assert abs(r["approx_patients"] - r["p"]) <= 0.05 * r["p"]


def _rank_ok(values, v, q, tol):
    """Some position of ``v`` in sorted ``values`` is within tol*n of q*n."""
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    target = q * n
    return lo <= hi and (lo - tol * n <= target + 1 and hi + tol * n >= target - 1)


def test_length_of_stay_percentiles(spark, sf001):
    f = Feeds(spark, sf001)
    adm = curated_events(f).where((F.col("event_type") == "ADMISSION")
                                  & F.col("discharge_date").isNotNull()) \
        .join(f.offices.select("office_id", "region"), "office_id", "left")
    los = {}
    for r in adm.select("region", F.datediff("discharge_date", "admit_date").alias("l")).collect():
        los.setdefault(r["region"], []).append(r["l"])
    for r in estimates.approx_length_of_stay_percentiles(spark, sf001).collect():
        values = los[r["region"]]
        assert r["admissions"] == len(values)
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert r[name] in values and _rank_ok(values, r[name], q, 0.01)


def test_notification_lag_percentiles(spark, sf001):
    enc = first_notice_encounters(Feeds(spark, sf001)).where(F.col("first_notified").isNotNull())
    lags = {}
    for r in enc.select("facility_name", F.datediff(F.to_date("first_notified"),
                                                    "encounter_start").alias("l")).collect():
        lags.setdefault(r["facility_name"], []).append(r["l"])
    for r in estimates.approx_notification_lag_percentiles(spark, sf001).collect():
        values = lags[r["facility_name"]]
        assert r["notified"] == len(values)
        assert _rank_ok(values, r["p50"], 0.5, 0.01) and _rank_ok(values, r["p90"], 0.9, 0.01)


def test_cost_quartile_bounds(spark, sf001):
    costs = [r["total_cost"] for r in trends.patient_costs(Feeds(spark, sf001)).collect()]
    for r in estimates.approx_patient_cost_quartile_bounds(spark, sf001).collect():
        assert r["patients"] == len(costs) and r["bound"] in costs
        assert _rank_ok(costs, r["bound"], r["fraction"], 0.001)


def test_heavy_hitters_bounds(spark, sf001):
    ev = curated_events(Feeds(spark, sf001))
    n = ev.count()
    exact = {r["patient_id"]: r["count"] for r in ev.groupBy("patient_id").count().collect()}
    got = {r["patient_id"]: r for r in
           estimates.frequent_patients_heavy_hitters(spark, sf001).collect()}
    for pid, c in exact.items():
        if c > 0.001 * n:
            assert pid in got
        if c < 0.0005 * n:
            assert pid not in got
    for pid, r in got.items():
        assert abs(r["approx_events"] - exact[pid]) <= 0.0005 * n
        assert abs(r["share"] - r["approx_events"] / n) < 1e-12


def test_risk_model_beats_chance_on_held_out_year(spark, sf001):
    scores = risk.readmission_risk_model(spark, sf001)
    flags = trends.readmission_flags(spark, sf001)
    held_out = flags.where((F.year("admit_date") == 2024) & F.col("discharge_date").isNotNull())
    labels = held_out.select("event_id",
                             (F.col("readmit_flag") == "READMIT-30").cast("double").alias("label"))
    assert scores.count() == held_out.count()
    assert scores.where((F.col("risk_score") < 0) | (F.col("risk_score") > 1)).count() == 0
    assert risk.roc_auc(scores, labels) >= 0.60
