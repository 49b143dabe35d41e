"""Window analytics: deduplication, first and last visits, running totals,
period-over-period change, office comparisons, rankings and readmissions.

Windows that span a whole table run in one task, so they are only used
over inputs whose size is bounded by the calendar or by the office list
(days, months, offices).  Per-patient orderings are first reduced to one
row per patient and day, which bounds them by the calendar too, and the
patient ranking uses the parallel ``global_rank``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.columns import month_start, pct_half_up
from carelens.operators.dedup import top_per_group
from carelens.operators.ranking import QUARTILE_TIERS, global_rank, quartile_tier, rank_small
from carelens.operators.windows import (
    compare_to_group, next_in_order, percent_of_total, period_change, quantile_tiers,
    running_totals,
)
from carelens.plans.common import output_root, write_ordered, write_table
from carelens.plans.curation import (
    CURATED_CLAIMS_SQL, CURATED_EVENTS_SQL, EVENT_COLUMNS, curated_claims, curated_events,
)
from carelens.sources import Feeds

def latest_event_per_patient_day(spark: SparkSession, base: str) -> DataFrame:
    """Most recently recorded raw row per (patient, admission date); rows
    with no admission date form one group per patient."""
    raw = Feeds(spark, base).clinical_events
    best = top_per_group(raw, ["patient_id", "admit_date"],
                         [F.col("created_timestamp").desc(), F.col("event_id").asc()],
                         rank_col="row_rank")
    return best.select(*EVENT_COLUMNS, "row_rank")


def _admissions(feeds: Feeds) -> DataFrame:
    return curated_events(feeds).where(F.col("event_type") == "ADMISSION")


def _visit(spark, base, latest: bool) -> DataFrame:
    adm = _admissions(Feeds(spark, base))
    date = F.col("admit_date").desc() if latest else F.col("admit_date").asc()
    best = top_per_group(adm, ["patient_id"], [date, F.col("event_id").asc()],
                         rank_col="visit_number")
    return best.select("patient_id", "event_id", "admit_date", "discharge_date",
                       "diagnosis", "visit_number")


def first_admission_per_patient(spark: SparkSession, base: str) -> DataFrame:
    """Each patient's earliest admission (ties to the lowest event id)."""
    return _visit(spark, base, latest=False)


def last_admission_per_patient(spark: SparkSession, base: str) -> DataFrame:
    """Each patient's most recent admission (ties to the lowest event id)."""
    return _visit(spark, base, latest=True)


def running_costs(events: DataFrame, keys: list[str]) -> DataFrame:
    daily = events.groupBy(*keys, F.col("admit_date").alias("event_date")).agg(
        F.sum("cost").alias("daily_cost"))
    return running_totals(daily, "event_date", "daily_cost", keys).select(
        *keys, "event_date", "daily_cost", "running_total", "running_count")


def daily_cost_running_totals(spark: SparkSession, base: str) -> DataFrame:
    """Cost per admission day with a running total and running day count
    (one row per day, so the ordered window is bounded by the calendar)."""
    return running_costs(curated_events(Feeds(spark, base)), [])


def _office_events(feeds: Feeds) -> DataFrame:
    """Curated events of known offices, with office name and region."""
    offices = feeds.offices.select("office_id", "office_name", "region")
    return curated_events(feeds).join(offices, "office_id", "inner")


def daily_cost_running_totals_by_office(spark: SparkSession, base: str) -> DataFrame:
    """Running cost totals per office across its days."""
    return running_costs(_office_events(Feeds(spark, base)), ["office_name"])


def monthly_counts(events: DataFrame, keys: list[str]) -> DataFrame:
    return events.groupBy(*keys, month_start("admit_date").alias("month_year")).agg(
        F.count(F.lit(1)).alias("event_count"))


def with_previous(counts: DataFrame, keys: list[str]) -> DataFrame:
    return period_change(counts, "month_year", "event_count", keys,
                         names=("prev_month", "month_change", "pct_change"))


def monthly_event_change(spark: SparkSession, base: str) -> DataFrame:
    """Events per month against the previous reported month."""
    return with_previous(monthly_counts(curated_events(Feeds(spark, base)), []), []) \
        .select("month_year", "event_count", "prev_month", "month_change", "pct_change")


def next_month_event_change(spark: SparkSession, base: str) -> DataFrame:
    """Events per month against the following reported month."""
    counts = monthly_counts(curated_events(Feeds(spark, base)), [])
    return period_change(counts, "month_year", "event_count", following=True,
                         names=("next_month", "change_to_next", "pct_change_to_next")) \
        .select("month_year", "event_count", "next_month", "change_to_next",
                "pct_change_to_next")


def monthly_change_by_office(spark: SparkSession, base: str) -> DataFrame:
    """Events per office and month against the office's previous month."""
    counts = monthly_counts(_office_events(Feeds(spark, base)), ["office_name"])
    return with_previous(counts, ["office_name"]).select(
        "office_name", "month_year", "event_count", "prev_month", "month_change", "pct_change")


def monthly_trend_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the monthly trend table in month order."""
    trend = monthly_event_change(spark, base)
    return write_ordered(trend, f"{output_root(spark, base)}/monthly_trend", ["month_year"])


# --- office claims capture -------------------------------------------------------------

def office_rates(feeds: Feeds) -> DataFrame:
    """region, office_name, event_count and capture_rate per office: the
    share of its events that a claim confirms (same patient and date)."""
    events = _office_events(feeds)
    keys = curated_claims(feeds).select(
        "patient_id", F.col("service_date").alias("admit_date")).distinct() \
        .withColumn("captured", F.lit(1))
    rows = events.join(keys, ["patient_id", "admit_date"], "left")
    g = rows.groupBy("office_id", "region", "office_name").agg(
        F.count(F.lit(1)).alias("event_count"), F.count("captured").alias("captured"))
    return g.select("region", "office_name", "event_count",
                    pct_half_up(F.col("captured"), F.col("event_count")).alias("capture_rate"))


def vs_region(rates: DataFrame) -> DataFrame:
    """Compare each rate with the unweighted mean of its region's rates
    (exactly, so an office at the mean is Above Average)."""
    return compare_to_group(rates, ["region"], "capture_rate",
                            names=("region_avg", "vs_region_avg", "performance"))


def with_quartiles(rates: DataFrame) -> DataFrame:
    return quantile_tiers(rates, "capture_rate", QUARTILE_TIERS, ["office_name"])


def office_rate_vs_region(spark: SparkSession, base: str) -> DataFrame:
    """Each office's capture rate against the mean of its region's offices."""
    return vs_region(office_rates(Feeds(spark, base))).select(
        "region", "office_name", "capture_rate", "region_avg", "vs_region_avg", "performance")


def office_rate_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Offices ranked by capture rate with gaps, without gaps and uniquely."""
    ranked = rank_small(office_rates(Feeds(spark, base)), "capture_rate", True, ["office_name"])
    return ranked.select("office_name", "capture_rate", "rank_with_gaps", "rank_no_gaps",
                         "unique_position")


def office_rate_quartiles(spark: SparkSession, base: str) -> DataFrame:
    """Offices in four tiers by capture rate (ties may split across tiers)."""
    return with_quartiles(office_rates(Feeds(spark, base))).select(
        "office_name", "capture_rate", "quartile", "tier")


def office_share_of_events(spark: SparkSession, base: str) -> DataFrame:
    """Each office's events and share of all events, largest first."""
    counts = _office_events(Feeds(spark, base)).groupBy("office_name").agg(
        F.count(F.lit(1)).alias("event_count"))
    return percent_of_total(counts, "event_count", total_col="company_total") \
        .orderBy(F.col("event_count").desc())


def office_performance_job(spark: SparkSession, base: str) -> DataFrame:
    """Capture rate, regional comparison, ranks and quartile per office."""
    rates = vs_region(office_rates(Feeds(spark, base)))
    ranked = with_quartiles(rank_small(rates, "capture_rate", True, ["office_name"]))
    out = ranked.select("region", "office_name", "event_count", "capture_rate", "region_avg",
                        "vs_region_avg", "performance", "rank_with_gaps", "rank_no_gaps",
                        "quartile", "tier")
    return write_table(out, f"{output_root(spark, base)}/office_performance")


# --- patients by cost ------------------------------------------------------------------

def patient_costs(feeds: Feeds) -> DataFrame:
    return curated_events(feeds).groupBy("patient_id").agg(
        F.coalesce(F.sum("cost"), F.lit(0).cast("decimal(22,2)")).alias("total_cost"),
        F.count(F.lit(1)).alias("events"))


def patient_cost_ranks(spark: SparkSession, base: str) -> DataFrame:
    """All patients ranked by total cost of care, computed in parallel."""
    ranked = global_rank(patient_costs(Feeds(spark, base)), "total_cost", True, ["patient_id"])
    return ranked.select("patient_id", "total_cost", "events", "rank_with_gaps",
                         "rank_no_gaps", "unique_position")


def patient_cost_quartiles(spark: SparkSession, base: str) -> DataFrame:
    """Every patient's cost quartile (ties by patient id)."""
    ranked = global_rank(patient_costs(Feeds(spark, base)), "total_cost", True,
                         ["patient_id"], tiles=4)
    return ranked.select("patient_id", "total_cost", F.col("tile").alias("quartile"),
                         quartile_tier(F.col("tile")).alias("tier"))


# --- readmissions ----------------------------------------------------------------------

def next_admission(adm: DataFrame) -> DataFrame:
    """Attach next_admit_date: the admit date of the patient's following
    admission in (admit_date, event_id) order (bounded per patient by the
    calendar, see ``next_in_order``)."""
    return next_in_order(adm, ["patient_id"], "admit_date", "event_id", "next_admit_date")


def readmission_rows(adm: DataFrame, within_days: int = 30,
                     min_days: int | None = None) -> DataFrame:
    """Admissions with next_admit_date, days_to_readmit and readmit_flag.
    A stay is flagged when the gap is at most ``within_days``; overlapping
    stays (negative gaps) count unless ``min_days`` sets a lower bound."""
    gap = F.datediff("next_admit_date", "discharge_date")
    flagged = F.col("days_to_readmit") <= within_days
    if min_days is not None:
        flagged = flagged & (F.col("days_to_readmit") >= min_days)
    return next_admission(adm).withColumn("days_to_readmit", gap) \
        .withColumn("readmit_flag", F.when(flagged, f"READMIT-{within_days}").otherwise("OK"))


def readmission_flags(spark: SparkSession, base: str) -> DataFrame:
    """Each admission with the next one and a flag when it follows within
    30 days of discharge (the flag sits on the earlier stay)."""
    rows = readmission_rows(_admissions(Feeds(spark, base)))
    return rows.select("event_id", "patient_id", "admit_date", "discharge_date",
                       "next_admit_date", "days_to_readmit", "readmit_flag")


def readmission_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the per-stay flags and the admissions and readmission rate per
    office and month; returns the summary."""
    feeds = Feeds(spark, base)
    root = output_root(spark, base)
    rows = readmission_rows(_admissions(feeds)).select(
        "event_id", "patient_id", "office_id", "admit_date", "discharge_date",
        "next_admit_date", "days_to_readmit", "readmit_flag")
    flags = write_table(rows, f"{root}/readmission_flags")
    offices = feeds.offices.select("office_id", "office_name")
    g = flags.groupBy("office_id", month_start("admit_date").alias("month")).agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_if(F.col("readmit_flag") == "READMIT-30").alias("readmit_30"))
    out = g.join(offices, "office_id", "left").select(
        "office_id", "office_name", "month", "admissions", "readmit_30",
        pct_half_up(F.col("readmit_30"), F.col("admissions")).alias("readmit_pct"))
    return write_table(out, f"{root}/readmission_summary")



def readmission_rate_by_diagnosis(spark: SparkSession, base: str) -> DataFrame:
    """Admissions, 30-day readmissions and their rate per diagnosis code and
    admission year, to see which conditions bring patients back."""
    rows = readmission_rows(_admissions(Feeds(spark, base)))
    g = rows.groupBy("diagnosis", F.year("admit_date").alias("admit_year")).agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_if(F.col("readmit_flag") == "READMIT-30").alias("readmit_30"))
    return g.withColumn("readmit_pct", pct_half_up(F.col("readmit_30"), F.col("admissions")))

# --- independent SQL (DuckDB) -----------------------------------------------------------

def _pct_sql(n: str, d: str) -> str:
    return (f"CASE WHEN ({d}) IS NULL OR ({d}) = 0 THEN NULL ELSE "
            f"sign({n}) * ((2000 * abs({n}) + ({d})) // (2 * ({d}))) / 10.0 END")


_CE = f"WITH ce AS ({CURATED_EVENTS_SQL})"
_ADM = _CE + ", adm AS (SELECT * FROM ce WHERE event_type = 'ADMISSION')"
_OFF = _CE + """, oe AS (SELECT e.*, o.office_name, o.region FROM ce e
                         JOIN offices o ON e.office_id = o.office_id)"""

LATEST_EVENT_PER_PATIENT_DAY_SQL = """
SELECT * EXCLUDE (rn), CAST(rn AS INTEGER) AS row_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id, admit_date
            ORDER BY created_timestamp DESC, event_id ASC) AS rn FROM clinical_events) t
WHERE rn = 1
"""

FIRST_ADMISSION_PER_PATIENT_SQL = _ADM + """
SELECT patient_id, event_id, admit_date, discharge_date, diagnosis, 1 AS visit_number FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY admit_date, event_id) AS rn
  FROM adm) t WHERE rn = 1
"""

LAST_ADMISSION_PER_PATIENT_SQL = _ADM + """
SELECT patient_id, event_id, admit_date, discharge_date, diagnosis, 1 AS visit_number FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY admit_date DESC, event_id)
         AS rn FROM adm) t WHERE rn = 1
"""

DAILY_COST_RUNNING_TOTALS_SQL = _CE + """,
d AS (SELECT admit_date AS event_date, sum(cost) AS daily_cost FROM ce GROUP BY 1)
SELECT event_date, CAST(daily_cost AS DECIMAL(22,2)) AS daily_cost,
       CAST(sum(daily_cost) OVER (ORDER BY event_date ROWS BETWEEN UNBOUNDED PRECEDING
                                  AND CURRENT ROW) AS DECIMAL(32,2)) AS running_total,
       count(*) OVER (ORDER BY event_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS running_count
FROM d
"""

DAILY_COST_RUNNING_TOTALS_BY_OFFICE_SQL = _OFF + """,
d AS (SELECT office_name, admit_date AS event_date, sum(cost) AS daily_cost FROM oe
      GROUP BY 1, 2)
SELECT office_name, event_date, CAST(daily_cost AS DECIMAL(22,2)) AS daily_cost,
       CAST(sum(daily_cost) OVER (PARTITION BY office_name ORDER BY event_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(32,2)) AS running_total,
       count(*) OVER (PARTITION BY office_name ORDER BY event_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM d
"""

_MONTHLY = _CE + """,
m AS (SELECT date_trunc('month', admit_date)::DATE AS month_year, count(*) AS event_count
      FROM ce GROUP BY 1),
p AS (SELECT *, lag(event_count) OVER (ORDER BY month_year) AS prev_month,
             lead(event_count) OVER (ORDER BY month_year) AS next_month FROM m)
"""

MONTHLY_EVENT_CHANGE_SQL = _MONTHLY + f"""
SELECT month_year, event_count, prev_month, event_count - prev_month AS month_change,
       {_pct_sql('event_count - prev_month', 'prev_month')} AS pct_change FROM p
"""
MONTHLY_TREND_JOB_SQL = MONTHLY_EVENT_CHANGE_SQL

NEXT_MONTH_EVENT_CHANGE_SQL = _MONTHLY + f"""
SELECT month_year, event_count, next_month, next_month - event_count AS change_to_next,
       CASE WHEN next_month IS NULL THEN NULL
            ELSE {_pct_sql('next_month - event_count', 'event_count')} END AS pct_change_to_next
FROM p
"""

MONTHLY_CHANGE_BY_OFFICE_SQL = _OFF + f""",
m AS (SELECT office_name, date_trunc('month', admit_date)::DATE AS month_year,
             count(*) AS event_count FROM oe GROUP BY 1, 2),
p AS (SELECT *, lag(event_count) OVER (PARTITION BY office_name ORDER BY month_year)
             AS prev_month FROM m)
SELECT office_name, month_year, event_count, prev_month,
       event_count - prev_month AS month_change,
       {_pct_sql('event_count - prev_month', 'prev_month')} AS pct_change FROM p
"""

_RATES = _OFF + f""",
cc AS ({CURATED_CLAIMS_SQL}),
k AS (SELECT DISTINCT patient_id, service_date FROM cc),
g AS (SELECT oe.office_id, region, office_name, count(*) AS event_count,
             count(k.patient_id) AS captured
      FROM oe LEFT JOIN k ON k.patient_id = oe.patient_id AND k.service_date = oe.admit_date
      GROUP BY 1, 2, 3),
rates AS (SELECT region, office_name, event_count,
                 {_pct_sql('captured', 'event_count')} AS capture_rate FROM g),
vs AS (SELECT *, sum(CAST(capture_rate AS DECIMAL(10,1))) OVER (PARTITION BY region) AS rs,
              count(capture_rate) OVER (PARTITION BY region) AS rn FROM rates),
offs AS (SELECT region, office_name, event_count, capture_rate,
           CAST(rs AS DOUBLE) / rn AS region_avg,
           capture_rate - CAST(rs AS DOUBLE) / rn AS vs_region_avg,
           CASE WHEN CAST(capture_rate AS DECIMAL(10,1)) * rn >= rs THEN 'Above Average'
                ELSE 'Below Average' END AS performance,
           CAST(rank() OVER (ORDER BY capture_rate DESC) AS INTEGER) AS rank_with_gaps,
           CAST(dense_rank() OVER (ORDER BY capture_rate DESC) AS INTEGER) AS rank_no_gaps,
           CAST(row_number() OVER (ORDER BY capture_rate DESC, office_name) AS INTEGER)
             AS unique_position,
           CAST(ntile(4) OVER (ORDER BY capture_rate DESC, office_name) AS INTEGER) AS quartile
         FROM vs)
"""

_TIER = """CASE quartile WHEN 1 THEN 'Top 25%' WHEN 2 THEN 'Above Average'
           WHEN 3 THEN 'Below Average' WHEN 4 THEN 'Bottom 25%' END"""

OFFICE_RATE_VS_REGION_SQL = _RATES + """
SELECT region, office_name, capture_rate, region_avg, vs_region_avg, performance FROM offs
"""
OFFICE_RATE_RANKS_SQL = _RATES + """
SELECT office_name, capture_rate, rank_with_gaps, rank_no_gaps, unique_position FROM offs
"""
OFFICE_RATE_QUARTILES_SQL = _RATES + f"""
SELECT office_name, capture_rate, quartile, {_TIER} AS tier FROM offs
"""
OFFICE_PERFORMANCE_JOB_SQL = _RATES + f"""
SELECT region, office_name, event_count, capture_rate, region_avg, vs_region_avg, performance,
       rank_with_gaps, rank_no_gaps, quartile, {_TIER} AS tier FROM offs
"""

OFFICE_SHARE_OF_EVENTS_SQL = _OFF + f""",
c AS (SELECT office_name, count(*) AS event_count FROM oe GROUP BY 1),
t AS (SELECT *, sum(event_count) OVER () AS company_total FROM c)
SELECT office_name, event_count, CAST(company_total AS BIGINT) AS company_total,
       {_pct_sql('event_count', 'company_total')} AS pct_of_total FROM t
"""

_PATIENTS = _CE + """,
pc AS (SELECT patient_id, CAST(coalesce(sum(cost), 0) AS DECIMAL(22,2)) AS total_cost,
              count(*) AS events FROM ce GROUP BY 1)
"""

PATIENT_COST_RANKS_SQL = _PATIENTS + """
SELECT patient_id, total_cost, events,
       CAST(rank() OVER (ORDER BY total_cost DESC) AS INTEGER) AS rank_with_gaps,
       CAST(dense_rank() OVER (ORDER BY total_cost DESC) AS INTEGER) AS rank_no_gaps,
       CAST(row_number() OVER (ORDER BY total_cost DESC, patient_id) AS INTEGER)
         AS unique_position
FROM pc
"""

PATIENT_COST_QUARTILES_SQL = _PATIENTS + f"""
SELECT patient_id, total_cost, quartile, {_TIER} AS tier FROM (
  SELECT *, CAST(ntile(4) OVER (ORDER BY total_cost DESC, patient_id) AS INTEGER) AS quartile
  FROM pc) t
"""

_READMIT = _ADM + """,
r AS (SELECT *, lead(admit_date) OVER (PARTITION BY patient_id ORDER BY admit_date, event_id)
             AS next_admit_date FROM adm),
f AS (SELECT *, CAST(date_diff('day', discharge_date, next_admit_date) AS INTEGER)
             AS days_to_readmit FROM r)
"""

READMISSION_FLAGS_SQL = _READMIT + """
SELECT event_id, patient_id, admit_date, discharge_date, next_admit_date, days_to_readmit,
       CASE WHEN days_to_readmit <= 30 THEN 'READMIT-30' ELSE 'OK' END AS readmit_flag FROM f
"""

READMISSION_REPORT_JOB_SQL = _READMIT + f""",
s AS (SELECT office_id, date_trunc('month', admit_date)::DATE AS month, count(*) AS admissions,
             count(*) FILTER (WHERE days_to_readmit <= 30) AS readmit_30 FROM f GROUP BY 1, 2)
SELECT s.office_id, o.office_name, month, admissions, readmit_30,
       {_pct_sql('readmit_30', 'admissions')} AS readmit_pct
FROM s LEFT JOIN offices o ON s.office_id = o.office_id
"""

READMISSION_RATE_BY_DIAGNOSIS_SQL = _READMIT + f"""
SELECT diagnosis, CAST(year(admit_date) AS INTEGER) AS admit_year, count(*) AS admissions,
       count(*) FILTER (WHERE days_to_readmit <= 30) AS readmit_30,
       {_pct_sql('count(*) FILTER (WHERE days_to_readmit <= 30)', 'count(*)')} AS readmit_pct
FROM f GROUP BY 1, 2
"""
