"""Streaming jobs over a landing folder that receives files over time:
results equal the batch definitions whatever the batch sizes, and a
restart resumes without loss or duplicates."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from carelens.plans import curation
from carelens.sources import Feeds
from carelens.streaming import jobs


def _land(spark, source_base, name, parts, dest=None, only=None):
    """Copy a feed into ``parts`` files of a landing folder, rows dealt
    round-robin so every file mixes old and new versions."""
    dest = dest or tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = pq.read_table(f"{source_base}/{name}.parquet")
    folder = os.path.join(dest, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    for p in (only if only is not None else range(parts)):
        rows = table.take(list(range(p, table.num_rows, parts)))
        pq.write_table(rows, os.path.join(folder, f"part-{p:03d}.parquet"))
    return dest


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_upsert_over_small_batches_and_restart(spark, sf0001):
    dest = _land(spark, sf0001, "clinical_events", 6, only=[0, 1])
    query, table = jobs.start_event_upsert(spark, dest, max_files=1)
    query.awaitTermination()
    _land(spark, sf0001, "clinical_events", 6, dest=dest, only=[2, 3, 4, 5])
    query, table = jobs.start_event_upsert(spark, dest, max_files=2)
    query.awaitTermination()
    expected = curation.curated_events(curation.Feeds(spark, sf0001))
    from carelens.plans.versions import curated_store
    assert _rows(curated_store(spark, table)) == _rows(expected)


def test_dedup_restart_emits_no_row_twice(spark, sf0001):
    dest = _land(spark, sf0001, "clinical_events", 4, only=[0, 1])
    jobs.event_stream_dedup(spark, dest)
    _land(spark, sf0001, "clinical_events", 4, dest=dest, only=[2, 3])
    out = jobs.event_stream_dedup(spark, dest)
    raw = spark.read.parquet(f"{sf0001}/clinical_events.parquet")
    assert out.count() == raw.select("event_id", "created_timestamp").distinct().count()
    assert out.groupBy("event_id", "created_timestamp").count().where("count > 1").count() == 0


def test_monitoring_streams_count_once_across_batches(spark, sf0001):
    dest = _land(spark, sf0001, "hie_encounters", 3)
    query, daily = jobs.start_hie_lag(spark, dest, max_files=1)
    query.awaitTermination()
    whole = jobs.hie_notification_lag_stream(spark, sf0001)
    got = spark.read.parquet(daily).select(*whole.columns)
    assert _rows(got.withColumn("max_lag_days", F.col("max_lag_days").cast("int"))) == \
        _rows(whole)
    dest = _land(spark, sf0001, "claims", 3)
    query, table = jobs.start_claims_resubmission(spark, dest, max_files=1)
    query.awaitTermination()
    assert _rows(jobs.claims_resubmission_stream(spark, dest)) == \
        _rows(jobs.claims_resubmission_stream(spark, sf0001))


def test_late_arrivals_stream_equals_batch_measure(spark, sf0001):
    from carelens.plans.care import late_event_arrivals
    dest = _land(spark, sf0001, "clinical_events", 4, only=[0, 1, 2])
    query, _ = jobs.start_late_arrivals(spark, dest, max_files=1)
    query.awaitTermination()
    _land(spark, sf0001, "clinical_events", 4, dest=dest, only=[3])
    got = jobs.late_event_arrivals_stream(spark, dest)
    assert _rows(got) == _rows(late_event_arrivals(spark, sf0001))


def test_upsert_restart_after_a_failure_inside_a_batch(spark, sf0001, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from carelens.plans.versions import curated_store
    dest = _land(spark, sf0001, "clinical_events", 3)
    real = DataFrameWriter.parquet
    calls = {"runs": 0}

    def flaky(self, path, *args, **kwargs):
        # Made-up failures for the test: the second batch dies before its run
        # is written, and later once more after it is complete.
        if "/store/run=" in path:
            calls["runs"] += 1
            if calls["runs"] == 2:
                raise RuntimeError("simulated executor loss")
            real(self, path, *args, **kwargs)
            if calls["runs"] == 3:
                raise RuntimeError("simulated executor loss")
            return None
        return real(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", flaky)
    for failed in (2, 3):
        query, table = jobs.start_event_upsert(spark, dest, max_files=1)
        with pytest.raises(StreamingQueryException):
            query.awaitTermination()
        assert calls["runs"] == failed
    monkeypatch.setattr(DataFrameWriter, "parquet", real)
    query, table = jobs.start_event_upsert(spark, dest, max_files=1)
    query.awaitTermination()
    expected = curation.curated_events(curation.Feeds(spark, sf0001))
    assert _rows(curated_store(spark, table)) == _rows(expected)


def test_every_invalid_version_is_quarantined(spark, sf0001, tmp_path):
    """Whatever the size of the batches, and also when a newer version of
    the event is valid."""
    raw = Feeds(spark, sf0001).clinical_events
    expected = curation.normalise_events(raw.dropDuplicates(["event_id", "created_timestamp"])) \
        .where("reason IS NOT NULL").select("event_id", "created_timestamp").collect()
    landing = str(tmp_path / "in")
    raw.repartition(3).write.parquet(f"{landing}/clinical_events.parquet")
    query, table = jobs.start_event_upsert(spark, landing, max_files=1)
    query.awaitTermination()
    found = spark.read.parquet(table.removesuffix("store") + "quarantine") \
        .select("event_id", "created_timestamp").distinct().collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, expected)) and found


def test_hours_do_not_depend_on_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT TIMESTAMP_NTZ'2022-03-13 02:30:15.25' AS t")
        assert str(row.select(jobs._hour("t")).first()[0]) == "2022-03-13 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
