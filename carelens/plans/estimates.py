"""Cheap estimates for dashboards: distinct counts, percentiles and heavy
hitters.

``percentile_approx`` (Greenwald-Khanna summaries) aggregates partially on
each map task and merges small summaries after the shuffle, so its cost
stays near one scan however large a group is, and no group is ever sorted
or collected.  Distinct patients per office-month are counted from
distinct keys (see that query for why this beats a sketch there).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.columns import month_start
from carelens.plans.curation import CURATED_EVENTS_SQL, curated_events, first_notice_encounters
from carelens.plans.trends import patient_costs
from carelens.sources import Feeds

# Accuracy parameter of percentile_approx: rank error at most 1/accuracy.
PERCENTILE_ACCURACY = 10_000
# A patient is a heavy hitter above this share of all events.
HEAVY_SHARE = 0.00075


def approx_distinct_patients_by_office_month(spark: SparkSession, base: str) -> DataFrame:
    """Events and distinct patients per office and month (NULL and unknown
    offices are groups of their own).

    Counts distinct (office, month, patient) keys in two aggregates, both
    combined on the map side.  A sketch of 1 % error takes about 12 KB per
    group and map task; for many small groups that is more to shuffle than
    the keys, so the exact count is also the cheaper plan.
    """
    per = curated_events(Feeds(spark, base)) \
        .groupBy("office_id", month_start("admit_date").alias("month"), "patient_id") \
        .agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("office_id", "month").agg(
        F.sum("n").alias("events"), F.count(F.lit(1)).alias("approx_patients"))


def approx_length_of_stay_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Median, 90th and 99th percentile length of stay of admissions per
    region (each an observed value)."""
    f = Feeds(spark, base)
    adm = curated_events(f).where((F.col("event_type") == "ADMISSION")
                                  & F.col("discharge_date").isNotNull()) \
        .join(f.offices.select("office_id", "region"), "office_id", "left") \
        .withColumn("los", F.datediff("discharge_date", "admit_date"))
    g = adm.groupBy("region").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.percentile_approx("los", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias("p"))
    return g.select("region", "admissions", *[F.col("p")[i].cast("int").alias(n)
                                              for i, n in enumerate(["p50", "p90", "p99"])])


def approx_notification_lag_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Median and 90th percentile notice lag per facility."""
    enc = first_notice_encounters(Feeds(spark, base)) \
        .where(F.col("first_notified").isNotNull()) \
        .withColumn("lag_days", F.datediff(F.to_date("first_notified"), "encounter_start"))
    g = enc.groupBy("facility_name").agg(
        F.count(F.lit(1)).alias("notified"),
        F.percentile_approx("lag_days", [0.5, 0.9], PERCENTILE_ACCURACY).alias("p"))
    return g.select("facility_name", "notified", F.col("p")[0].cast("int").alias("p50"),
                    F.col("p")[1].cast("int").alias("p90"))


def approx_patient_cost_quartile_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Total-cost thresholds at the quartiles of patients, from one sketch
    instead of a global sort."""
    fractions = [0.25, 0.5, 0.75]
    costs = patient_costs(Feeds(spark, base))
    agg = costs.agg(F.count(F.lit(1)).alias("patients"),
                    F.percentile_approx("total_cost", fractions, PERCENTILE_ACCURACY)
                    .alias("bounds"))
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in fractions]).alias("fraction"),
                         F.col("bounds").alias("bound"))
    return agg.select("patients", F.inline(pairs)).select(
        F.col("fraction").cast("double"), "patients",
        F.col("bound").cast("decimal(22,2)").alias("bound"))


def frequent_patients_heavy_hitters(spark: SparkSession, base: str) -> DataFrame:
    """Patients holding an outsized share of events (placeholder identities
    and the like).  Per-patient counts are combined on the map side, so
    even a patient with a third of all rows costs one partial count per
    task."""
    counts = curated_events(Feeds(spark, base)).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("approx_events"))
    total = counts.select(F.sum("approx_events")).scalar()
    return counts.where(F.col("approx_events") > total * F.lit(HEAVY_SHARE)).select(
        "patient_id", "approx_events", (F.col("approx_events") / total).alias("share"))


# Independent SQL (DuckDB) for the default method, which counts exactly.
APPROX_DISTINCT_PATIENTS_BY_OFFICE_MONTH_SQL = f"""
WITH ce AS ({CURATED_EVENTS_SQL})
SELECT office_id, date_trunc('month', admit_date)::DATE AS month, count(*) AS events,
       count(DISTINCT patient_id) AS approx_patients
FROM ce GROUP BY 1, 2
"""
