"""What changed over time: corrections, denials, file membership and census."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.columns import month_start, pct_half_up
from carelens.plans.curation import (
    CURATED_CLAIMS_SQL, CURATED_EVENTS_SQL, EVENT_COLUMNS, curated_claims, curated_events,
)
from carelens.sources import Feeds

# Columns of an event that a later version can correct.
CORRECTABLE = [c for c in EVENT_COLUMNS if c not in ("event_id", "created_timestamp")]


def inpatient_census_history(spark: SparkSession, base: str) -> DataFrame:
    """Stays in care per office, as one row per longest run of days with the
    same number.

    Each stay adds one on its admission day and takes one away on the day
    after its discharge.  These changes are summed per office and day before
    they are put in order, so no stay is expanded into days and the ordered
    part is bounded by the calendar.
    """
    feeds = Feeds(spark, base)
    stays = curated_events(feeds).where("event_type = 'ADMISSION' AND discharge_date IS NOT NULL")
    changes = stays.select("office_id", F.inline(F.array(
        F.struct(F.col("admit_date").alias("from_date"), F.lit(1).alias("change")),
        F.struct(F.date_add("discharge_date", 1).alias("from_date"), F.lit(-1).alias("change")))))
    days = changes.groupBy("office_id", "from_date").agg(F.sum("change").alias("change")) \
        .where("change <> 0")
    order = Window.partitionBy("office_id").orderBy("from_date")
    runs = days.select(
        "office_id", "from_date", F.date_sub(F.lead("from_date").over(order), 1).alias("to_date"),
        F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("census"))
    return runs.where("census > 0") \
        .join(feeds.offices.select("office_id", "office_name"), "office_id", "left") \
        .select("office_id", "from_date", "office_name", "to_date", "census")


def event_correction_history(spark: SparkSession, base: str) -> DataFrame:
    """Every column of an event that differs from the version before, with
    the old and the new value as text; replaying the rows of an event on its
    first version gives its latest one."""
    versions = Feeds(spark, base).clinical_events.dropDuplicates(["event_id", "created_timestamp"])
    order = Window.partitionBy("event_id").orderBy("created_timestamp")
    pairs = versions.withColumn("before", F.lag(F.struct(*CORRECTABLE)).over(order)) \
        .where("before IS NOT NULL")
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"before.{c}").cast("string").alias("old_value"),
                                F.col(c).cast("string").alias("new_value")) for c in CORRECTABLE])
    changed = F.filter(fields, lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    return pairs.select("event_id", "created_timestamp", F.inline(changed))


def eligibility_file_changes(spark: SparkSession, base: str) -> DataFrame:
    """Providers that joined, left or returned with each monthly eligibility
    file, compared with the file before it."""
    rows = Feeds(spark, base).eligibility_npis.withColumn("npi", F.trim("npi")).where("npi <> ''")
    listed = rows.groupBy("npi", "file_date").agg(F.max("member_count").alias("members"))
    # One row per monthly file, so a single ordered pass numbers them.
    in_order = Window.orderBy("file_date")
    files = Feeds(spark, base).eligibility_npis.select("file_date").distinct().select(
        "file_date", F.row_number().over(in_order).alias("number"),
        F.lead("file_date").over(in_order).alias("next_file"))
    of_npi = Window.partitionBy("npi").orderBy("number")
    seen = listed.join(files, "file_date") \
        .withColumn("last", F.lag("number").over(of_npi)).withColumn("next", F.lead("number").over(of_npi))
    number = F.col("number")
    came = F.when((number > 1) & F.col("last").isNull(), "joined").when(F.col("last") < number - 1, "returned")
    went = F.when(F.col("next_file").isNotNull() & ~F.col("next").eqNullSafe(number + 1), "left")
    changes = F.array(F.struct("file_date", came.alias("change")),
                      F.struct(F.col("next_file").alias("file_date"), went.alias("change")))
    return seen.select("npi", "members", F.inline(changes)).where("change IS NOT NULL") \
        .select("file_date", "npi", "change", "members")


def claims_denial_rates(spark: SparkSession, base: str) -> DataFrame:
    """Share of claims denied per office, billing NPI and service month, and
    how many claims denied earlier were sent again and then accepted.  A claim
    counts once, in the group of its current version."""
    feeds = Feeds(spark, base)
    denied_at = F.min(F.when(F.col("claim_status") == "DENIED", F.col("received_timestamp")))
    earlier = feeds.claims.groupBy("claim_id").agg(denied_at.alias("first_denied"))
    denied = F.col("claim_status") == "DENIED"
    resent = F.col("first_denied") < F.col("received_timestamp")
    groups = curated_claims(feeds).join(earlier, "claim_id") \
        .groupBy("office_id", "billing_npi", month_start("service_date").alias("month")) \
        .agg(F.count(F.lit(1)).alias("claims"), F.count_if(denied).alias("denied"),
             F.count_if(resent).alias("resubmitted"), F.count_if(resent & ~denied).alias("overturned"))
    return groups.join(feeds.offices.select("office_id", "office_name"), "office_id", "left").select(
        "office_id", "billing_npi", "month", "office_name", "claims", "denied",
        pct_half_up("denied", "claims").alias("denial_pct"), "resubmitted", "overturned")


# --- independent SQL (DuckDB) over the raw feeds, used to test the plans -----------

INPATIENT_CENSUS_HISTORY_SQL = f"""
WITH days AS (
  SELECT office_id, CAST(unnest(generate_series(admit_date, discharge_date, INTERVAL 1 DAY)) AS DATE) AS day
  FROM ({CURATED_EVENTS_SQL}) WHERE event_type = 'ADMISSION' AND discharge_date IS NOT NULL),
census AS (SELECT office_id, day, count(*) AS census FROM days GROUP BY office_id, day),
runs AS (SELECT *, date_diff('day', DATE '2000-01-01', day)
           - row_number() OVER (PARTITION BY office_id, census ORDER BY day) AS run FROM census)
SELECT r.office_id, min(day) AS from_date, any_value(o.office_name) AS office_name, max(day) AS to_date, census
FROM runs r LEFT JOIN offices o ON o.office_id = r.office_id GROUP BY r.office_id, census, run
"""

EVENT_CORRECTION_HISTORY_SQL = """
WITH versions AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY created_timestamp) AS n
                  FROM (SELECT DISTINCT * FROM clinical_events))
""" + " UNION ALL ".join(f"""
SELECT b.event_id, b.created_timestamp, '{c}' AS field, CAST(a.{c} AS VARCHAR) AS old_value,
       CAST(b.{c} AS VARCHAR) AS new_value
FROM versions a JOIN versions b ON a.event_id = b.event_id AND b.n = a.n + 1
WHERE a.{c} IS DISTINCT FROM b.{c}""" for c in CORRECTABLE)

ELIGIBILITY_FILE_CHANGES_SQL = """
WITH f AS (SELECT file_date, row_number() OVER (ORDER BY file_date) AS n
           FROM (SELECT DISTINCT file_date FROM eligibility_npis)),
has AS (SELECT n, trim(npi) AS npi, max(member_count) AS members
        FROM eligibility_npis JOIN f USING (file_date) WHERE trim(npi) <> '' GROUP BY n, trim(npi)),
grid AS (SELECT f.file_date, f.n, p.npi, now.members AS now_members, before.members AS old_members
         FROM f CROSS JOIN (SELECT DISTINCT npi FROM has) p
         LEFT JOIN has now ON now.n = f.n AND now.npi = p.npi
         LEFT JOIN has before ON before.n = f.n - 1 AND before.npi = p.npi WHERE f.n > 1)
SELECT file_date, npi, CASE WHEN now_members IS NULL THEN 'left'
         WHEN EXISTS (SELECT 1 FROM has h WHERE h.npi = grid.npi AND h.n < grid.n - 1) THEN 'returned'
         ELSE 'joined' END AS change, coalesce(now_members, old_members) AS members
FROM grid WHERE (now_members IS NULL) <> (old_members IS NULL)
"""

CLAIMS_DENIAL_RATES_SQL = f"""
WITH cc AS ({CURATED_CLAIMS_SQL}),
flagged AS (SELECT *, claim_id IN (SELECT v.claim_id FROM claims v JOIN cc c ON c.claim_id = v.claim_id
              WHERE v.claim_status = 'DENIED' AND v.received_timestamp < c.received_timestamp) AS resent FROM cc)
SELECT f.office_id, f.billing_npi, CAST(date_trunc('month', service_date) AS DATE) AS month,
       any_value(o.office_name) AS office_name, count(*) AS claims,
       count(*) FILTER (claim_status = 'DENIED') AS denied,
       floor(1000.0 * count(*) FILTER (claim_status = 'DENIED') / count(*) + 0.5) / 10 AS denial_pct,
       count(*) FILTER (resent) AS resubmitted,
       count(*) FILTER (resent AND claim_status <> 'DENIED') AS overturned
FROM flagged f LEFT JOIN offices o ON o.office_id = f.office_id
GROUP BY f.office_id, f.billing_npi, date_trunc('month', service_date)
"""
