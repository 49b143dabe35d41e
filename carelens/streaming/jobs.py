"""Streaming jobs: deduplication, curated upserts, matching and monitoring.

The ``(spark, base)`` functions run their stream until every file present
is consumed (``availableNow``) and return the sink as a DataFrame; the
``start_*`` functions return the running query for continuous use.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carelens.functions.columns import month_start
from carelens.operators.dedup import latest_version
from carelens.operators.intervals import start_runs
from carelens.operators.upsert import VersionedTable
from carelens.plans.common import write_table
from carelens.plans.curation import (
    CURATED_EVENTS_SQL, EVENT_COLUMNS, curated_authorizations, normalise_events,
)
from carelens.plans.matching import BEST_AUTHORIZATION_MATCH_SQL, best_match
from carelens.plans.versions import curated_store, event_store, merge_event_versions, store_rows
from carelens.session import work_path
from carelens.sources import Feeds, SCHEMAS, stream_feed


def stream_home(spark: SparkSession, name: str, base: str) -> str:
    """Folder of one job's checkpoint and sinks; distinct per input folder,
    so the same job over two inputs never shares progress."""
    digest = hashlib.sha1(base.encode()).hexdigest()[:12]
    return work_path(spark, "streams", name, digest)


def _tag(path: str) -> str:
    return hashlib.sha1(path.encode()).hexdigest()[:12]


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(writer, home: str, available_now: bool):
    writer = writer.option("checkpointLocation", f"{home}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer


# --- deduplicated event feed -----------------------------------------------------------

def start_event_dedup(spark: SparkSession, base: str, available_now: bool = True,
                      max_files: int | None = None):
    """Append each distinct (event_id, created_timestamp) row once to a
    parquet folder.  The file sink's log and the deduplication state make
    a restart emit no row twice."""
    home = stream_home(spark, "event_dedup", base)
    rows = stream_feed(spark, base, "clinical_events", max_files) \
        .dropDuplicates(["event_id", "created_timestamp"])
    writer = _start(rows.writeStream.format("parquet").outputMode("append"), home,
                    available_now)
    return writer.start(f"{home}/rows"), f"{home}/rows"


def event_stream_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The event feed with exact repeats removed (every version kept)."""
    query, sink = start_event_dedup(spark, base)
    _run(query)
    return spark.read.schema(SCHEMAS["clinical_events"]).parquet(sink)


# --- curated event upsert --------------------------------------------------------------

def start_event_upsert(spark: SparkSession, base: str, available_now: bool = True,
                      max_files: int | None = None):
    """Merge every micro-batch of event versions into the event store and
    append its invalid versions to a quarantine folder (per batch)."""
    home = stream_home(spark, "event_upsert", base)
    table, tag = f"{home}/store", _tag(home)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        versions = batch.dropDuplicates(["event_id", "created_timestamp"])
        normalise_events(versions).where(F.col("reason").isNotNull()) \
            .select(*EVENT_COLUMNS, "reason").write.mode("overwrite") \
            .parquet(f"{home}/quarantine/batch={batch_id}")
        merge_event_versions(table, batch, f"{tag}-{batch_id}")
        batch.unpersist()

    stream = stream_feed(spark, base, "clinical_events", max_files)
    writer = _start(stream.writeStream.foreachBatch(upsert), home, available_now)
    return writer.start(), table


def event_stream_latest_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The curated events table kept by the streaming upsert."""
    query, table = start_event_upsert(spark, base)
    _run(query)
    return curated_store(spark, table)


# --- streaming authorization match ---------------------------------------------------------

MATCH_COLUMNS = ["event_id", "patient_id", "admit_date", "authorization_id",
                 "auth_start_date", "days_apart", "match_rank"]


def start_authorization_match(spark: SparkSession, base: str, available_now: bool = True,
                      max_files: int | None = None):
    """Recompute the best authorization of every event whose version
    changes and upsert it by event_id; the authorizations are a fixed,
    curated table written once."""
    home = stream_home(spark, "authorization_match", base)
    table, tag = f"{home}/matches", _tag(home)
    auths = write_table(curated_authorizations(Feeds(spark, base)), f"{home}/authorizations")
    auth_starts = start_runs(auths, "auth_start_date")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Used in several branches below.
        rows = store_rows(latest_version(batch, "event_id", "created_timestamp")).persist()
        valid = rows.where(F.col("reason").isNull())
        matched = best_match(valid, auths, (start_runs(valid, "admit_date"), auth_starts)).join(
            valid.select("event_id", "created_timestamp", "reason"), "event_id")
        gone = rows.where(F.col("reason").isNotNull()).select(
            "event_id", "patient_id", "admit_date",
            *[F.lit(None).cast(t).alias(c) for c, t in
              [("authorization_id", "bigint"), ("auth_start_date", "date"),
               ("days_apart", "int"), ("match_rank", "int")]],
            "created_timestamp", "reason")
        event_store(table).merge(matched.unionByName(gone), f"{tag}-{batch_id}")
        rows.unpersist()

    stream = stream_feed(spark, base, "clinical_events", max_files)
    writer = _start(stream.writeStream.foreachBatch(upsert), home, available_now)
    return writer.start(), table


def streaming_authorization_match(spark: SparkSession, base: str) -> DataFrame:
    """Best authorization per curated event, kept current as events stream."""
    query, table = start_authorization_match(spark, base)
    _run(query)
    return event_store(table).current(spark, deleted_col="reason").select(
        "event_id", "patient_id", "admit_date", "authorization_id", "auth_start_date",
        "match_rank")


# --- monitoring streams with incremental rollups ----------------------------------------

def _merge_and_roll_up(rows: DataFrame, fine: VersionedTable, batch: str, rollup_path: str,
                       rollup) -> None:
    """Merge the changed groups of a batch and recompute the rollup of the
    partitions they touch."""
    rows.persist()
    fine.merge(rows, batch)
    touched = rows.select(fine.partition_by).distinct()
    rollup(fine.current(rows.sparkSession, within=touched)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(fine.partition_by).parquet(rollup_path)
    rows.unpersist()


def start_hie_lag(spark: SparkSession, base: str, available_now: bool = True,
                      max_files: int | None = None):
    """Per notice day and encounter, messages and lateness, kept by a
    streaming aggregation; each batch's changed groups are merged into a
    table partitioned by notice month and the per-day rollup is rebuilt for
    the months touched.  Late notices update their own day."""
    home = stream_home(spark, "hie_lag", base)
    fine = VersionedTable(f"{home}/encounters", ("notice_date", "hie_encounter_id"), ("messages",), "notice_month")
    daily, tag = f"{home}/daily", _tag(home)
    msgs = stream_feed(spark, base, "hie_encounters", max_files) \
        .where(F.col("notified_timestamp").isNotNull()) \
        .dropDuplicates(["hie_encounter_id", "message_type"]) \
        .withColumn("notice_date", F.to_date("notified_timestamp")) \
        .withColumn("lag_days", F.datediff("notice_date", "encounter_start"))
    per = msgs.groupBy("notice_date", "hie_encounter_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("lag_days") > 2).alias("late_2"),
        F.count_if(F.col("lag_days") > 7).alias("late_7"), F.max("lag_days").alias("max_lag"))

    def daily_rollup(rows: DataFrame) -> DataFrame:
        return rows.groupBy("notice_month", "notice_date").agg(
            F.sum("messages").alias("messages"), F.count(F.lit(1)).alias("encounters"),
            F.sum("late_2").alias("late_2"), F.sum("late_7").alias("late_7"),
            F.max("max_lag").alias("max_lag_days"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("notice_month", month_start("notice_date"))
        _merge_and_roll_up(rows, fine, f"{tag}-{batch_id}", daily, daily_rollup)

    writer = _start(per.writeStream.outputMode("update").foreachBatch(sink), home,
                    available_now)
    return writer.start(), daily


def hie_notification_lag_stream(spark: SparkSession, base: str) -> DataFrame:
    """Per notice day: messages, encounters, messages later than 2 and 7
    days, and the largest lag."""
    query, daily = start_hie_lag(spark, base)
    _run(query)
    return spark.read.parquet(daily).select(
        "notice_date", "messages", "encounters", "late_2", "late_7",
        F.col("max_lag_days").cast("int").alias("max_lag_days"))


def _hour(c: str) -> Column:
    """Start of the hour of a timestamp without time zone.  Truncating would
    pass through the session's time zone, where an hour may be missing."""
    past = F.make_dt_interval(F.lit(0), F.lit(0), F.minute(c), F.extract(F.lit("SECOND"), F.col(c)))
    return F.col(c) - past


def start_intake_volume(spark: SparkSession, base: str, available_now: bool = True,
                      max_files: int | None = None):
    """Raw rows per (hour, source, event version) counted by a streaming
    aggregation; the hourly rollup is rebuilt for the months touched."""
    home = stream_home(spark, "intake_volume", base)
    fine = VersionedTable(f"{home}/versions", ("hour", "source_system", "event_id", "created_timestamp"),
                          ("rows",), "month")
    hourly, tag = f"{home}/hourly", _tag(home)
    rows = stream_feed(spark, base, "clinical_events", max_files).select(
        _hour("created_timestamp").alias("hour"),
        "source_system", "event_id", "created_timestamp",
        (F.col("created_timestamp") > F.date_add("admit_date", 30).cast("timestamp_ntz"))
        .alias("late"))
    per = rows.groupBy("hour", "source_system", "event_id", "created_timestamp").agg(
        F.count(F.lit(1)).alias("rows"), F.max("late").alias("late"))

    def hourly_rollup(df: DataFrame) -> DataFrame:
        return df.groupBy("month", "hour", "source_system").agg(
            F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("event_id").alias("events"),
            F.count_if(F.col("late")).alias("late_rows"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        df = batch.withColumn("month", month_start(F.to_date("hour")))
        _merge_and_roll_up(df, fine, f"{tag}-{batch_id}", hourly, hourly_rollup)

    writer = _start(per.writeStream.outputMode("update").foreachBatch(sink), home,
                    available_now)
    return writer.start(), hourly


def event_intake_volume_stream(spark: SparkSession, base: str) -> DataFrame:
    """Recorded event rows per hour and source system as the feed streams."""
    query, hourly = start_intake_volume(spark, base)
    _run(query)
    return spark.read.parquet(hourly).select("hour", "source_system", "rows",
                                             "distinct_rows", "events", "late_rows")


def start_claims_resubmission(spark: SparkSession, base: str, available_now: bool = True,
                      max_files: int | None = None):
    """Per claim, versions and first and latest amount and status, kept by a
    streaming aggregation over distinct versions and upserted by claim."""
    home = stream_home(spark, "claims_resubmission", base)
    table, tag = VersionedTable(f"{home}/claims", ("claim_id",), ("versions", "last_received")), _tag(home)
    versions = stream_feed(spark, base, "claims", max_files) \
        .dropDuplicates(["claim_id", "received_timestamp"])
    per = versions.groupBy("claim_id").agg(
        F.max_by("patient_id", "received_timestamp").alias("patient_id"),
        F.max_by("service_date", "received_timestamp").alias("service_date"),
        F.count(F.lit(1)).alias("versions"),
        F.min("received_timestamp").alias("first_received"),
        F.max("received_timestamp").alias("last_received"),
        F.min_by("billed_amount", "received_timestamp").alias("first_amount"),
        F.max_by("billed_amount", "received_timestamp").alias("last_amount"),
        F.max_by("claim_status", "received_timestamp").alias("last_status"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, f"{tag}-{batch_id}")

    writer = _start(per.writeStream.outputMode("update").foreachBatch(sink), home,
                    available_now)
    return writer.start(), table


def claims_resubmission_stream(spark: SparkSession, base: str) -> DataFrame:
    """Claims resubmitted at least once, with first and latest values."""
    query, table = start_claims_resubmission(spark, base)
    _run(query)
    return table.current(spark).where(F.col("versions") >= 2).select(
        "claim_id", "patient_id", "service_date", "versions", "first_received",
        "last_received", "first_amount", "last_amount", "last_status")



def start_late_arrivals(spark: SparkSession, base: str, available_now: bool = True,
                        max_files: int | None = None):
    """Versions and late versions per admission month and source system,
    kept by a streaming aggregation over distinct event versions and
    upserted by (month, source)."""
    home = stream_home(spark, "late_arrivals", base)
    table, tag = VersionedTable(f"{home}/arrivals", ("admit_month", "source_system"), ("versions",)), _tag(home)
    rows = stream_feed(spark, base, "clinical_events", max_files) \
        .dropDuplicates(["event_id", "created_timestamp"]) \
        .where(F.col("admit_date").isNotNull()) \
        .withColumn("delay", F.datediff(F.to_date("created_timestamp"), "admit_date"))
    per = rows.groupBy(month_start("admit_date").alias("admit_month"), "source_system").agg(
        F.count(F.lit(1)).alias("versions"), F.count_if(F.col("delay") > 30).alias("late_30"),
        F.count_if(F.col("delay") > 90).alias("late_90"),
        F.max("delay").alias("max_delay_days"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, f"{tag}-{batch_id}")

    writer = _start(per.writeStream.outputMode("update").foreachBatch(sink), home,
                    available_now)
    return writer.start(), table


def late_event_arrivals_stream(spark: SparkSession, base: str) -> DataFrame:
    """Late event versions per admission month and source, from the feed
    read as a stream (same result as the batch measure)."""
    query, table = start_late_arrivals(spark, base)
    _run(query)
    return table.current(spark).select(
        "admit_month", "source_system", "versions", "late_30", "late_90", "max_delay_days")

# --- independent SQL (DuckDB) for the final results over the whole feed ---------------

EVENT_STREAM_DEDUP_SQL = """
SELECT DISTINCT ON (event_id, created_timestamp) * FROM clinical_events
"""

EVENT_STREAM_LATEST_UPSERT_SQL = CURATED_EVENTS_SQL

STREAMING_AUTHORIZATION_MATCH_SQL = BEST_AUTHORIZATION_MATCH_SQL

HIE_NOTIFICATION_LAG_STREAM_SQL = """
WITH m AS (SELECT DISTINCT ON (hie_encounter_id, message_type) hie_encounter_id,
                  CAST(notified_timestamp AS DATE) AS notice_date,
                  date_diff('day', encounter_start, CAST(notified_timestamp AS DATE)) AS lag
           FROM hie_encounters WHERE notified_timestamp IS NOT NULL)
SELECT notice_date, count(*) AS messages, count(DISTINCT hie_encounter_id) AS encounters,
       count(*) FILTER (WHERE lag > 2) AS late_2, count(*) FILTER (WHERE lag > 7) AS late_7,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM m GROUP BY notice_date
"""

EVENT_INTAKE_VOLUME_STREAM_SQL = """
WITH r AS (SELECT date_trunc('hour', created_timestamp) AS hour, source_system, event_id,
                  created_timestamp,
                  created_timestamp > CAST(admit_date + INTERVAL 30 DAY AS TIMESTAMP) AS late
           FROM clinical_events)
SELECT hour, source_system, count(*) AS rows,
       count(DISTINCT (event_id, created_timestamp)) AS distinct_rows,
       count(DISTINCT event_id) AS events,
       count(DISTINCT (event_id, created_timestamp)) FILTER (WHERE late) AS late_rows
FROM r GROUP BY hour, source_system
"""

CLAIMS_RESUBMISSION_STREAM_SQL = """
WITH v AS (SELECT DISTINCT ON (claim_id, received_timestamp) * FROM claims)
SELECT claim_id, arg_max(patient_id, received_timestamp) AS patient_id,
       arg_max(service_date, received_timestamp) AS service_date, count(*) AS versions,
       min(received_timestamp) AS first_received, max(received_timestamp) AS last_received,
       arg_min(billed_amount, received_timestamp) AS first_amount,
       arg_max(billed_amount, received_timestamp) AS last_amount,
       arg_max(claim_status, received_timestamp) AS last_status
FROM v GROUP BY claim_id HAVING count(*) >= 2
"""

LATE_EVENT_ARRIVALS_STREAM_SQL = """
WITH d AS (SELECT DISTINCT ON (event_id, created_timestamp) * FROM clinical_events),
r AS (SELECT *, date_diff('day', admit_date, CAST(created_timestamp AS DATE)) AS delay
      FROM d WHERE admit_date IS NOT NULL)
SELECT date_trunc('month', admit_date)::DATE AS admit_month, source_system,
       count(*) AS versions, count(*) FILTER (WHERE delay > 30) AS late_30,
       count(*) FILTER (WHERE delay > 90) AS late_90, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM r GROUP BY 1, 2
"""
