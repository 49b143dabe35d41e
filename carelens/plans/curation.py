"""Feed curation: one current, valid row per record.

Feeds resend records: a newer version of an event, authorization or claim
replaces the older one, and exact repeats arrive as well.  Curation keeps
the newest version of each record (the version column decides; rows equal
in id and version are identical), normalises codes, and moves records
whose newest version breaks a rule to a quarantine table with a reason.
An invalid newest version is never replaced by an older valid one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.columns import as_code, blank_to_null
from carelens.operators.dedup import latest_version, top_per_group
from carelens.plans.common import output_root, write_table
from carelens.sources import Feeds, SCHEMAS

# Event types a curated event may carry (after normalisation).
EVENT_TYPES = ("ADMISSION", "ED_VISIT", "OBSERVATION")

EVENT_COLUMNS = [f.name for f in SCHEMAS["clinical_events"].fields]
AUTH_COLUMNS = [f.name for f in SCHEMAS["authorizations"].fields]
CLAIM_COLUMNS = [f.name for f in SCHEMAS["claims"].fields]


def event_reason(event_type: Column | None = None) -> Column:
    """Why an event version is invalid, or NULL when it is valid."""
    etype = as_code("event_type") if event_type is None else event_type
    return (F.when(F.col("admit_date").isNull(), F.lit("missing_admit"))
            .when(F.col("discharge_date") < F.col("admit_date"),
                  F.lit("discharge_before_admit"))
            .when(etype.isNull() | ~etype.isin(*EVENT_TYPES), F.lit("bad_event_type")))


def normalise_events(df: DataFrame) -> DataFrame:
    """Attach the normal event_type and the reason column."""
    return df.withColumn("event_type", as_code("event_type")) \
        .withColumn("reason", event_reason(F.col("event_type")))


def split_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(curated, quarantined) from raw event versions."""
    current = current_events(raw)
    curated = current.where(F.col("reason").isNull()).select(*EVENT_COLUMNS)
    rejected = current.where(F.col("reason").isNotNull()) \
        .select(*EVENT_COLUMNS, "reason")
    return curated, rejected


def curated_events(feeds: Feeds) -> DataFrame:
    return split_events(feeds.clinical_events)[0]


def auth_reason() -> Column:
    return F.when(F.col("auth_end_date") < F.col("auth_start_date"),
                  F.lit("end_before_start"))


def split_authorizations(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    current = current_authorizations(raw)
    curated = current.where(F.col("reason").isNull()).select(*AUTH_COLUMNS)
    rejected = current.where(F.col("reason").isNotNull()).select(*AUTH_COLUMNS, "reason")
    return curated, rejected


def curated_authorizations(feeds: Feeds) -> DataFrame:
    return split_authorizations(feeds.authorizations)[0]


def curated_claims_from(raw: DataFrame) -> DataFrame:
    current = latest_version(raw, "claim_id", "received_timestamp")
    return current.withColumn("billing_npi", blank_to_null("billing_npi")) \
        .select(*CLAIM_COLUMNS)


def curated_claims(feeds: Feeds) -> DataFrame:
    return curated_claims_from(feeds.claims)


def first_notice_encounters(feeds: Feeds) -> DataFrame:
    """One row per HIE encounter, from its earliest-notified message (never
    notified messages last, then the lowest message_type), with the
    earliest notice time over all its messages."""
    hie = feeds.hie_encounters
    first = top_per_group(hie, ["hie_encounter_id"], [
        F.col("notified_timestamp").asc_nulls_last(), F.col("message_type").asc()])
    return first.select("hie_encounter_id", "patient_id", "encounter_start",
                        "encounter_end", "facility_name",
                        F.col("notified_timestamp").alias("first_notified"))


# --- queries -----------------------------------------------------------------

def write_split(current: DataFrame, columns: list[str], path: str) -> tuple[DataFrame, DataFrame]:
    """Write newest versions once, partitioned into valid and quarantined
    rows, and return (curated, quarantined) read back.  One pass computes
    both outputs; the curated table is the ``valid=true`` partition."""
    out = current.select(*columns, "reason",
                         F.col("reason").isNull().alias("valid"))
    out.write.mode("overwrite").option("partitionOverwriteMode", "static") \
        .partitionBy("valid").parquet(path)
    stored = current.sparkSession.read.schema(out.schema).parquet(path)
    curated = stored.where(F.col("valid")).select(*columns)
    rejected = stored.where(~F.col("valid")).select(*columns, "reason")
    return curated, rejected


def current_events(raw: DataFrame) -> DataFrame:
    return normalise_events(latest_version(raw, "event_id", "created_timestamp"))


def current_authorizations(raw: DataFrame) -> DataFrame:
    return latest_version(raw, "authorization_id", "updated_timestamp") \
        .withColumn("auth_type", as_code("auth_type")).withColumn("reason", auth_reason())


def write_curated_events(raw: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the curated events and their quarantine below ``root`` (one
    pass)."""
    return write_split(current_events(raw), EVENT_COLUMNS, f"{root}/events")


def write_curated_authorizations(raw: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the curated authorizations and their quarantine below ``root``
    (one pass)."""
    return write_split(current_authorizations(raw), AUTH_COLUMNS, f"{root}/authorizations")


def event_feed_curation(spark: SparkSession, base: str) -> DataFrame:
    """Curate the clinical event feed and write the curated table with its
    quarantine (reason per rejected event); returns the curated table.  Each
    run writes its own tables."""
    return write_curated_events(Feeds(spark, base).clinical_events,
                                output_root(spark, base))[0]


def authorization_feed_curation(spark: SparkSession, base: str) -> DataFrame:
    """Current row per authorization with a normal type; impossible ranges
    go to quarantine."""
    return write_curated_authorizations(Feeds(spark, base).authorizations,
                                        output_root(spark, base))[0]


def claims_feed_curation(spark: SparkSession, base: str) -> DataFrame:
    """Current version per claim with trimmed billing NPIs."""
    curated = curated_claims(Feeds(spark, base))
    return write_table(curated, f"{output_root(spark, base)}/claims_curated")


def registry_current(registry: DataFrame) -> DataFrame:
    """One row per stored npi: latest enrolment, ACTIVE first on a tie, then
    the smallest name; status trimmed and upper-cased."""
    enrol = registry.groupBy("npi").agg(
        F.count_distinct("added_date").alias("enrolments"))
    best = top_per_group(registry, ["npi"], [
        F.col("added_date").desc(),
        F.when(F.upper(F.trim("status")) == "ACTIVE", 0).otherwise(1),
        F.col("provider_name").asc(), F.col("specialty").asc_nulls_first(),
        F.col("status").asc(), F.col("last_claim_date").asc_nulls_first()])
    return best.withColumn("status", F.upper(F.trim("status"))) \
        .join(enrol, on="npi", how="inner") \
        .select("npi", "provider_name", "specialty", "status", "added_date",
                "last_claim_date", "enrolments")


def registry_current_providers(spark: SparkSession, base: str) -> DataFrame:
    """Current registry row per NPI, written as the current registry table."""
    cur = registry_current(Feeds(spark, base).provider_registry)
    return write_table(cur, f"{output_root(spark, base)}/registry_current")


def eligibility_snapshot(elig: DataFrame) -> DataFrame:
    """Each trimmed NPI's row from the latest monthly file carrying it."""
    rows = elig.withColumn("npi", F.trim("npi")).where(F.col("npi").isNotNull())
    stats = rows.groupBy("npi").agg(
        F.min("first_seen_date").alias("first_seen_date"),
        F.count_distinct("file_date").alias("files"))
    best = top_per_group(rows, ["npi"], [
        F.col("file_date").desc(), F.col("member_count").desc(),
        F.col("provider_name").asc()])
    return best.select("npi", "provider_name", "member_count", "file_date") \
        .join(stats, on="npi", how="inner") \
        .select("npi", "provider_name", "first_seen_date", "member_count",
                "file_date", "files")


def eligibility_latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Current eligibility provider list, replacing the previous snapshot."""
    snap = eligibility_snapshot(Feeds(spark, base).eligibility_npis)
    return write_table(snap, f"{output_root(spark, base)}/eligibility_snapshot")


# --- independent SQL (DuckDB) over the raw feeds, used to test the plans -------

CURATED_EVENTS_SQL = """
SELECT event_id, patient_id, et AS event_type, admit_date, discharge_date, office_id,
       diagnosis, cost, attending_npi, source_system, note, created_timestamp
FROM (SELECT *, replace(upper(trim(event_type)), ' ', '_') AS et,
             row_number() OVER (PARTITION BY event_id ORDER BY created_timestamp DESC) AS rn
      FROM clinical_events) t
WHERE rn = 1 AND admit_date IS NOT NULL
  AND (discharge_date IS NULL OR discharge_date >= admit_date)
  AND et IN ('ADMISSION', 'ED_VISIT', 'OBSERVATION')
"""

CURATED_AUTHORIZATIONS_SQL = """
SELECT authorization_id, patient_id, atype AS auth_type, auth_start_date, auth_end_date,
       status, requesting_npi, updated_timestamp
FROM (SELECT *, replace(upper(trim(auth_type)), ' ', '_') AS atype,
             row_number() OVER (PARTITION BY authorization_id
                                ORDER BY updated_timestamp DESC) AS rn
      FROM authorizations) t
WHERE rn = 1 AND (auth_end_date IS NULL OR auth_end_date >= auth_start_date)
"""

CURATED_CLAIMS_SQL = """
SELECT claim_id, patient_id, service_date,
       CASE WHEN trim(billing_npi) = '' THEN NULL ELSE trim(billing_npi) END AS billing_npi,
       office_id, billed_amount, claim_status, received_timestamp
FROM (SELECT *, row_number() OVER (PARTITION BY claim_id
                                   ORDER BY received_timestamp DESC) AS rn
      FROM claims) t
WHERE rn = 1
"""

FIRST_NOTICE_ENCOUNTERS_SQL = """
SELECT hie_encounter_id, patient_id, encounter_start, encounter_end, facility_name
FROM (SELECT *, row_number() OVER (PARTITION BY hie_encounter_id
                ORDER BY notified_timestamp ASC NULLS LAST, message_type ASC) AS rn
      FROM hie_encounters) t
WHERE rn = 1
"""

EVENT_FEED_CURATION_SQL = CURATED_EVENTS_SQL
AUTHORIZATION_FEED_CURATION_SQL = CURATED_AUTHORIZATIONS_SQL
CLAIMS_FEED_CURATION_SQL = CURATED_CLAIMS_SQL

REGISTRY_CURRENT_PROVIDERS_SQL = """
WITH enrol AS (SELECT npi, count(DISTINCT added_date) AS enrolments
               FROM provider_registry GROUP BY npi),
best AS (
  SELECT *, row_number() OVER (PARTITION BY npi ORDER BY added_date DESC,
         CASE WHEN upper(trim(status)) = 'ACTIVE' THEN 0 ELSE 1 END,
         provider_name ASC, specialty ASC NULLS FIRST, status ASC,
         last_claim_date ASC NULLS FIRST) AS rn
  FROM provider_registry)
SELECT b.npi, provider_name, specialty, upper(trim(status)) AS status, added_date,
       last_claim_date, e.enrolments
FROM best b JOIN enrol e ON b.npi = e.npi WHERE rn = 1
"""

ELIGIBILITY_LATEST_SNAPSHOT_SQL = """
WITH rows AS (SELECT trim(npi) AS npi, provider_name, first_seen_date, member_count, file_date
              FROM eligibility_npis WHERE npi IS NOT NULL),
stats AS (SELECT npi, min(first_seen_date) AS first_seen_date,
                 count(DISTINCT file_date) AS files FROM rows GROUP BY npi),
best AS (SELECT *, row_number() OVER (PARTITION BY npi ORDER BY file_date DESC,
                member_count DESC, provider_name ASC) AS rn FROM rows)
SELECT b.npi, b.provider_name, s.first_seen_date, b.member_count, b.file_date, s.files
FROM best b JOIN stats s ON b.npi = s.npi WHERE rn = 1
"""
