"""Care analytics: attribution, notification timing, episodes, coverage
spans, double billing, late arrivals and feed validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions.columns import month_start, pct_half_up, valid_npi
from carelens.operators.dedup import top_per_group
from carelens.operators.intervals import merge_intervals, overlap_pairs
from carelens.plans.common import output_root, write_table
from carelens.plans.curation import (
    CURATED_AUTHORIZATIONS_SQL, CURATED_CLAIMS_SQL, CURATED_EVENTS_SQL,
    FIRST_NOTICE_ENCOUNTERS_SQL, EVENT_TYPES, as_code, curated_authorizations, curated_claims,
    curated_events, first_notice_encounters,
)
from carelens.plans.matching import AUTHORIZATION_MATCH_JOB_SQL, best_match
from carelens.sources import Feeds


def home_first() -> list[Column]:
    """Order of a patient's offices: most visits, then the latest visit, then
    the smallest office name."""
    return [F.desc("visit_count"), F.desc("last_visit_date"), F.asc("office_name"), F.asc("office_id")]


def attribute(visits: DataFrame) -> DataFrame:
    """Top office per patient from (patient_id, office_id, office_name,
    visit_count, last_visit_date), in the order of ``home_first``."""
    best = top_per_group(visits, ["patient_id"], home_first())
    return best.select("patient_id", "office_id", "office_name", "visit_count",
                       "last_visit_date")


def patient_office_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Each patient's office by claim visit days (not DENIED, known office;
    several claims on one day at one office are one visit)."""
    f = Feeds(spark, base)
    offices = f.offices.select("office_id", "office_name")
    claims = curated_claims(f).where(F.col("claim_status") != "DENIED") \
        .join(offices, "office_id", "inner")
    days = claims.select("patient_id", "office_id", "office_name", "service_date").distinct()
    visits = days.groupBy("patient_id", "office_id", "office_name").agg(
        F.count(F.lit(1)).alias("visit_count"), F.max("service_date").alias("last_visit_date"))
    return attribute(visits)


def provider_attribution_job(spark: SparkSession, base: str) -> DataFrame:
    """Each patient's most visited office by curated events, written as the
    attribution table."""
    f = Feeds(spark, base)
    offices = f.offices.select("office_id", "office_name")
    events = curated_events(f).join(offices, "office_id", "inner")
    visits = events.groupBy("patient_id", "office_id", "office_name").agg(
        F.count(F.lit(1)).alias("visit_count"), F.max("admit_date").alias("last_visit_date"))
    return write_table(attribute(visits), f"{output_root(spark, base)}/provider_attribution")


def care_outside_attributed_office(spark: SparkSession, base: str) -> DataFrame:
    """Where the patients of each home office receive care: patients, events
    and cost per pair of home office and visited office.

    Events are summed per patient and office first.  After that a patient has
    at most one row per office, however many events it holds.
    """
    f = Feeds(spark, base)
    visits = curated_events(f).join(f.offices.select("office_id", "office_name"), "office_id") \
        .groupBy("patient_id", "office_id", "office_name").agg(
            F.count(F.lit(1)).alias("visit_count"), F.max("admit_date").alias("last_visit_date"),
            F.sum("cost").alias("cost"))
    home = F.first("office_id").over(Window.partitionBy("patient_id").orderBy(*home_first()))
    flows = visits.withColumn("home_office_id", home).groupBy("home_office_id", "office_id").agg(
        F.count(F.lit(1)).alias("patients"), F.sum("visit_count").alias("events"),
        F.sum("cost").cast("decimal(22,2)").alias("total_cost"))
    of_home = F.sum("events").over(Window.partitionBy("home_office_id"))
    return flows.withColumn("pct_of_events", pct_half_up("events", of_home))


def lag_stats(df: DataFrame, keys: list[str], lag: str, notified: F.Column,
              count_name: str) -> DataFrame:
    """Count, never notified, mean and maximum lag and counts within 0, 2
    and 7 days per group; ``notified`` tells notified rows apart."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.count_if(~notified).alias("never_notified"),
        F.avg(lag).alias("mean_lag_days"), F.max(lag).alias("max_lag_days"),
        *[F.count_if(F.col(lag) <= d).alias(f"within_{d}") for d in (0, 2, 7)])


def notification_timing_by_group(spark: SparkSession, base: str) -> DataFrame:
    """Days from admission to the first HIE notice, per region and event
    type, over events that some HIE message overlaps."""
    f = Feeds(spark, base)
    events = curated_events(f).join(f.offices.select("office_id", "region"), "office_id", "left")
    hie = f.hie_encounters.select("patient_id", "encounter_start", "encounter_end",
                                  "notified_timestamp")
    pairs = overlap_pairs(events.select("event_id", "patient_id", "admit_date",
                                        "discharge_date"), hie, ["patient_id"],
                          ("admit_date", "discharge_date"), ("encounter_start", "encounter_end"),
                          null_end="no_match", starts=f.starts("clinical_events", "hie_encounters"))
    first = pairs.groupBy("event_id").agg(F.min("notified_timestamp").alias("first_notice"))
    rows = events.join(first, "event_id", "inner").withColumn(
        "lag", F.datediff(F.to_date("first_notice"), "admit_date"))
    return lag_stats(rows, ["region", "event_type"], "lag",
                     F.col("first_notice").isNotNull(), "events")


def notification_timing(f: Feeds) -> DataFrame:
    enc = first_notice_encounters(f).withColumn(
        "lag_days", F.datediff(F.to_date("first_notified"), "encounter_start"))
    return lag_stats(enc.withColumn("month", month_start("encounter_start")),
                     ["facility_name", "month"], "lag_days",
                     F.col("first_notified").isNotNull(), "encounters")


def notification_timing_job(spark: SparkSession, base: str) -> DataFrame:
    """How late HIE notices arrive per facility and month, written as the
    timing table."""
    out = notification_timing(Feeds(spark, base))
    return write_table(out, f"{output_root(spark, base)}/notification_timing")


def authorization_lead_time(spark: SparkSession, base: str) -> DataFrame:
    """How many days before admission authorizations are approved, per type
    and office.

    Counts every admission with its nearest authorization.  Approval is the
    first time that any version of the authorization was APPROVED.
    """
    f = Feeds(spark, base)
    admissions = curated_events(f).where(F.col("event_type") == "ADMISSION")
    auths = curated_authorizations(f)
    matched = best_match(admissions, auths, f.starts("clinical_events", "authorizations")) \
        .where("authorization_id IS NOT NULL").select("event_id", "authorization_id")
    approved = f.authorizations.where(F.col("status") == "APPROVED").groupBy("authorization_id") \
        .agg(F.min("updated_timestamp").alias("approved"))
    rows = admissions.select("event_id", "admit_date", "office_id").join(matched, "event_id") \
        .join(auths.select("authorization_id", "auth_type"), "authorization_id") \
        .join(approved, "authorization_id", "left") \
        .withColumn("lead_days", F.datediff("admit_date", F.to_date("approved")))
    lead = F.col("lead_days")
    return rows.groupBy("auth_type", "office_id").agg(
        F.count(F.lit(1)).alias("admissions"), F.count_if(lead.isNull()).alias("never_approved"),
        F.count_if(lead < 0).alias("approved_late"), F.avg(lead).alias("mean_lead_days"),
        F.min(lead).alias("min_lead_days"), F.max(lead).alias("max_lead_days")) \
        .join(f.offices.select("office_id", "office_name"), "office_id", "left") \
        .select("auth_type", "office_id", "office_name", "admissions", "never_approved", "approved_late",
                "mean_lead_days", "min_lead_days", "max_lead_days")


def stay_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Overlapping or back-to-back stays of a patient chained into episodes."""
    stays = curated_events(Feeds(spark, base)).where(F.col("discharge_date").isNotNull())
    spans = merge_intervals(stays, ["patient_id"], "admit_date", "discharge_date",
                            gap_days=1, id_col="event_id", sum_col="cost")
    return spans.select("patient_id", F.col("span_start").alias("episode_start"),
                        F.col("span_end").alias("episode_end"),
                        F.col("members").alias("stays"),
                        F.col("first_id").alias("first_event_id"),
                        F.col("total").alias("total_cost"))


def continuous_authorization_spans(spark: SparkSession, base: str) -> DataFrame:
    """Approved authorizations of a patient that overlap or abut, merged
    into continuous coverage spans (a NULL end is the start day)."""
    auths = curated_authorizations(Feeds(spark, base)).where(F.col("status") == "APPROVED") \
        .withColumn("auth_end", F.coalesce("auth_end_date", "auth_start_date"))
    spans = merge_intervals(auths, ["patient_id"], "auth_start_date", "auth_end", gap_days=1)
    return spans.select("patient_id", "span_start", "span_end",
                        F.col("members").alias("authorizations"))


def duplicate_claim_groups(spark: SparkSession, base: str) -> DataFrame:
    """Distinct claims sharing patient, day, billing NPI and amount."""
    claims = curated_claims(Feeds(spark, base)).where(F.col("billing_npi").isNotNull())
    keys = ["patient_id", "service_date", "billing_npi", "billed_amount"]
    g = claims.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("claims"),
        F.array_sort(F.collect_list("claim_id")).alias("claim_ids"),
        F.sum("billed_amount").alias("total_billed"))
    return g.where(F.col("claims") >= 2)


def late_arrivals(versions: DataFrame) -> DataFrame:
    """Versions, late counts and maximum delay per admission month and
    source system, from distinct event versions."""
    rows = versions.where(F.col("admit_date").isNotNull()).withColumn(
        "delay", F.datediff(F.to_date("created_timestamp"), "admit_date"))
    return rows.groupBy(month_start("admit_date").alias("admit_month"), "source_system").agg(
        F.count(F.lit(1)).alias("versions"), F.count_if(F.col("delay") > 30).alias("late_30"),
        F.count_if(F.col("delay") > 90).alias("late_90"),
        F.max("delay").alias("max_delay_days"))


def late_event_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Event versions recorded long after admission, per month and source."""
    raw = Feeds(spark, base).clinical_events.dropDuplicates(["event_id", "created_timestamp"])
    return late_arrivals(raw)


def validation_failures(f: Feeds) -> DataFrame:
    """One row per raw feed row and broken rule: source, record_id,
    row_version, reason."""
    def rule_rows(df, source, rid, version, checks):
        reasons = F.filter(F.array(*checks), lambda x: x.isNotNull())
        return df.select(F.lit(source).alias("source"), F.col(rid).alias("record_id"),
                         F.col(version).alias("row_version"), F.explode(reasons).alias("reason"))

    offices = f.offices.select("office_id", F.lit(True).alias("known"))
    ev = f.clinical_events.join(offices, "office_id", "left")
    etype = as_code("event_type")
    events = rule_rows(ev, "clinical_events", "event_id", "created_timestamp", [
        F.when(F.col("admit_date").isNull(), F.lit("missing_admit")),
        F.when(F.col("discharge_date") < F.col("admit_date"), F.lit("discharge_before_admit")),
        F.when(etype.isNull() | ~etype.isin(*EVENT_TYPES), F.lit("bad_event_type")),
        F.when(F.col("known").isNull(), F.lit("unknown_office"))])
    auths = rule_rows(f.authorizations, "authorizations", "authorization_id",
                      "updated_timestamp", [
                          F.when(F.col("auth_end_date") < F.col("auth_start_date"),
                                 F.lit("end_before_start"))])
    npi = F.trim("billing_npi")
    claims = rule_rows(f.claims, "claims", "claim_id", "received_timestamp", [
        F.when(npi.isNull() | ~valid_npi(npi), F.lit("bad_npi"))])
    hie = rule_rows(f.hie_encounters, "hie_encounters", "hie_encounter_id",
                    "notified_timestamp", [
                        F.when(F.col("encounter_end") < F.col("encounter_start"),
                               F.lit("end_before_start"))])
    return events.unionByName(auths).unionByName(claims).unionByName(hie)


def feed_validation_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the four encounter feeds that break a rule, with the reason,
    written to the quarantine table."""
    bad = validation_failures(Feeds(spark, base))
    return write_table(bad, f"{output_root(spark, base)}/feed_quarantine", partition_by=["source"]) \
        .select("source", "record_id", "row_version", "reason")



def claim_submission_lag(spark: SparkSession, base: str) -> DataFrame:
    """Days from service to the first receipt of each curated claim, per
    office and service month: claims, mean and maximum lag, and claims
    first received within 30 days (filing-timeliness monitoring)."""
    f = Feeds(spark, base)
    first = f.claims.groupBy("claim_id").agg(F.min("received_timestamp").alias("first_received"))
    claims = curated_claims(f).join(first, "claim_id").join(
        f.offices.select("office_id", "office_name"), "office_id", "left") \
        .withColumn("lag", F.datediff(F.to_date("first_received"), "service_date"))
    return claims.groupBy("office_name", month_start("service_date").alias("month")).agg(
        F.count(F.lit(1)).alias("claims"), F.avg("lag").alias("mean_lag_days"),
        F.max("lag").alias("max_lag_days"), F.count_if(F.col("lag") <= 30).alias("within_30"))

# --- independent SQL (DuckDB) -----------------------------------------------------------

_CTES = f"""
WITH ce AS ({CURATED_EVENTS_SQL}), ca AS ({CURATED_AUTHORIZATIONS_SQL}),
cc AS ({CURATED_CLAIMS_SQL}), fh AS ({FIRST_NOTICE_ENCOUNTERS_SQL})
"""

_ATTRIBUTE = """
SELECT patient_id, office_id, office_name, visit_count, last_visit_date FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY visit_count DESC,
            last_visit_date DESC, office_name, office_id) AS rn FROM v) t WHERE rn = 1
"""

PATIENT_OFFICE_ATTRIBUTION_SQL = _CTES + """,
d AS (SELECT DISTINCT c.patient_id, c.office_id, o.office_name, c.service_date FROM cc c
      JOIN offices o ON c.office_id = o.office_id WHERE c.claim_status != 'DENIED'),
v AS (SELECT patient_id, office_id, office_name, count(*) AS visit_count,
             max(service_date) AS last_visit_date FROM d GROUP BY 1, 2, 3)
""" + _ATTRIBUTE

PROVIDER_ATTRIBUTION_JOB_SQL = _CTES + """,
v AS (SELECT e.patient_id, e.office_id, o.office_name, count(*) AS visit_count,
             max(e.admit_date) AS last_visit_date FROM ce e
      JOIN offices o ON e.office_id = o.office_id GROUP BY 1, 2, 3)
""" + _ATTRIBUTE

_LAG_COLS = """
count(*) FILTER (WHERE n IS NULL) AS never_notified, avg(lag) AS mean_lag_days,
CAST(max(lag) AS INTEGER) AS max_lag_days, count(*) FILTER (WHERE lag <= 0) AS within_0,
count(*) FILTER (WHERE lag <= 2) AS within_2, count(*) FILTER (WHERE lag <= 7) AS within_7
"""

NOTIFICATION_TIMING_BY_GROUP_SQL = _CTES + """,
p AS (SELECT e.event_id, min(h.notified_timestamp) AS n FROM ce e JOIN hie_encounters h
      ON h.patient_id = e.patient_id AND h.encounter_start <= e.discharge_date
     AND e.admit_date <= h.encounter_end GROUP BY e.event_id),
r AS (SELECT o.region, e.event_type, p.n,
             date_diff('day', e.admit_date, CAST(p.n AS DATE)) AS lag
      FROM ce e JOIN p ON e.event_id = p.event_id
      LEFT JOIN offices o ON e.office_id = o.office_id)
SELECT region, event_type, count(*) AS events, """ + _LAG_COLS + """
FROM r GROUP BY 1, 2
"""

NOTIFICATION_TIMING_JOB_SQL = """
WITH first AS (SELECT hie_encounter_id, encounter_start, facility_name FROM (
     SELECT *, row_number() OVER (PARTITION BY hie_encounter_id
               ORDER BY notified_timestamp ASC NULLS LAST, message_type) AS rn
     FROM hie_encounters) t WHERE rn = 1),
nt AS (SELECT hie_encounter_id, min(notified_timestamp) AS n FROM hie_encounters GROUP BY 1),
r AS (SELECT f.facility_name, date_trunc('month', f.encounter_start)::DATE AS month, nt.n,
             date_diff('day', f.encounter_start, CAST(nt.n AS DATE)) AS lag
      FROM first f JOIN nt ON f.hie_encounter_id = nt.hie_encounter_id)
SELECT facility_name, month, count(*) AS encounters, """ + _LAG_COLS + """
FROM r GROUP BY 1, 2
"""

_ISLANDS = """
o AS (SELECT *, max(e) OVER (PARTITION BY patient_id ORDER BY s, id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM x),
g AS (SELECT *, sum(CASE WHEN pe IS NULL OR s > pe + 1 THEN 1 ELSE 0 END)
             OVER (PARTITION BY patient_id ORDER BY s, id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS isl FROM o)
"""

STAY_EPISODES_SQL = _CTES + """,
x AS (SELECT patient_id, admit_date AS s, discharge_date AS e, event_id AS id, cost
      FROM ce WHERE discharge_date IS NOT NULL),
""" + _ISLANDS + """
SELECT patient_id, min(s) AS episode_start, max(e) AS episode_end, count(*) AS stays,
       arg_min(id, (s, id)) AS first_event_id, CAST(sum(cost) AS DECIMAL(22,2)) AS total_cost
FROM g GROUP BY patient_id, isl
"""

CONTINUOUS_AUTHORIZATION_SPANS_SQL = _CTES + """,
x AS (SELECT patient_id, auth_start_date AS s, coalesce(auth_end_date, auth_start_date) AS e,
             authorization_id AS id FROM ca WHERE status = 'APPROVED'),
""" + _ISLANDS + """
SELECT patient_id, min(s) AS span_start, max(e) AS span_end, count(*) AS authorizations
FROM g GROUP BY patient_id, isl
"""

DUPLICATE_CLAIM_GROUPS_SQL = _CTES + """
SELECT patient_id, service_date, billing_npi, billed_amount, count(*) AS claims,
       list_sort(list(claim_id)) AS claim_ids,
       CAST(sum(billed_amount) AS DECIMAL(22,2)) AS total_billed
FROM cc WHERE billing_npi IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""

LATE_EVENT_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT ON (event_id, created_timestamp) * FROM clinical_events),
r AS (SELECT *, date_diff('day', admit_date, CAST(created_timestamp AS DATE)) AS delay
      FROM d WHERE admit_date IS NOT NULL)
SELECT date_trunc('month', admit_date)::DATE AS admit_month, source_system,
       count(*) AS versions, count(*) FILTER (WHERE delay > 30) AS late_30,
       count(*) FILTER (WHERE delay > 90) AS late_90, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM r GROUP BY 1, 2
"""

FEED_VALIDATION_QUARANTINE_SQL = """
WITH ev AS (SELECT e.*, replace(upper(trim(event_type)), ' ', '_') AS et, o.office_id AS known
            FROM clinical_events e LEFT JOIN offices o ON e.office_id = o.office_id)
SELECT 'clinical_events' AS source, event_id AS record_id, created_timestamp AS row_version,
       'missing_admit' AS reason FROM ev WHERE admit_date IS NULL
UNION ALL SELECT 'clinical_events', event_id, created_timestamp, 'discharge_before_admit'
  FROM ev WHERE discharge_date < admit_date
UNION ALL SELECT 'clinical_events', event_id, created_timestamp, 'bad_event_type'
  FROM ev WHERE et IS NULL OR et NOT IN ('ADMISSION', 'ED_VISIT', 'OBSERVATION')
UNION ALL SELECT 'clinical_events', event_id, created_timestamp, 'unknown_office'
  FROM ev WHERE known IS NULL
UNION ALL SELECT 'authorizations', authorization_id, updated_timestamp, 'end_before_start'
  FROM authorizations WHERE auth_end_date < auth_start_date
UNION ALL SELECT 'claims', claim_id, received_timestamp, 'bad_npi' FROM claims
  WHERE billing_npi IS NULL OR NOT regexp_full_match(trim(billing_npi), '[0-9]{10}')
UNION ALL SELECT 'hie_encounters', hie_encounter_id, notified_timestamp, 'end_before_start'
  FROM hie_encounters WHERE encounter_end < encounter_start
"""

CLAIM_SUBMISSION_LAG_SQL = _CTES + """,
fr AS (SELECT claim_id, min(received_timestamp) AS fr FROM claims GROUP BY 1),
r AS (SELECT o.office_name, date_trunc('month', c.service_date)::DATE AS month,
             date_diff('day', c.service_date, CAST(fr.fr AS DATE)) AS lag
      FROM cc c JOIN fr USING (claim_id) LEFT JOIN offices o ON c.office_id = o.office_id)
SELECT office_name, month, count(*) AS claims, avg(lag) AS mean_lag_days,
       CAST(max(lag) AS INTEGER) AS max_lag_days, count(*) FILTER (WHERE lag <= 30) AS within_30
FROM r GROUP BY 1, 2
"""

CARE_OUTSIDE_ATTRIBUTED_OFFICE_SQL = f"""
WITH home AS (SELECT patient_id, office_id AS home_office_id FROM ({PROVIDER_ATTRIBUTION_JOB_SQL})),
seen AS (SELECT home_office_id, e.office_id, patient_id, cost
         FROM ({CURATED_EVENTS_SQL}) e JOIN home USING (patient_id)
         WHERE e.office_id IN (SELECT office_id FROM offices))
SELECT home_office_id, office_id, count(DISTINCT patient_id) AS patients, count(*) AS events,
       CAST(sum(cost) AS DECIMAL(22, 2)) AS total_cost,
       floor(1000.0 * count(*) / (SELECT count(*) FROM seen s WHERE s.home_office_id = seen.home_office_id)
             + 0.5) / 10 AS pct_of_events
FROM seen GROUP BY home_office_id, office_id
"""

AUTHORIZATION_LEAD_TIME_SQL = f"""
WITH matches AS ({AUTHORIZATION_MATCH_JOB_SQL}), ce AS ({CURATED_EVENTS_SQL}),
found AS (SELECT (SELECT any_value(replace(upper(trim(auth_type)), ' ', '_') ORDER BY updated_timestamp DESC)
                  FROM authorizations a WHERE a.authorization_id = m.authorization_id) AS auth_type, office_id,
                 CAST(ce.admit_date - CAST((SELECT min(updated_timestamp) FROM authorizations a
                   WHERE a.authorization_id = m.authorization_id AND status = 'APPROVED') AS DATE) AS INTEGER) AS days
          FROM matches m JOIN ce USING (event_id) WHERE event_type = 'ADMISSION' AND authorization_id IS NOT NULL)
SELECT auth_type, office_id, (SELECT office_name FROM offices o WHERE o.office_id = found.office_id) AS office_name,
       count(*) AS admissions, count(*) - count(days) AS never_approved,
       count(*) FILTER (WHERE days < 0) AS approved_late, avg(days) AS mean_lead_days,
       min(days) AS min_lead_days, max(days) AS max_lead_days
FROM found GROUP BY auth_type, office_id
"""
