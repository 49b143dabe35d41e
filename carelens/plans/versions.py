"""Stored curated events kept current by merging new event versions.

The event store holds, per event_id, the newest version seen (valid or not).
Invalid newest versions stay as tombstones carrying their reason, so an older
valid version that arrives later can never bring an event back; the curated
table is the store without tombstones.  Merging is newest-wins (see
``operators.upsert``), so the result depends only on the set of versions
merged, never on batch boundaries, order or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators.upsert import VersionedTable
from carelens.plans.curation import CURATED_EVENTS_SQL, EVENT_COLUMNS, normalise_events
from carelens.session import work_path
from carelens.sources import Feeds

# Default cutoff between stored state and the new batch.
DEFAULT_CUTOFF = "2023-01-01 00:00:00"


def event_store(path: str) -> VersionedTable:
    return VersionedTable(path, ("event_id",), ("created_timestamp",))


def store_rows(versions: DataFrame) -> DataFrame:
    """Event versions, normalised, with their rejection reason (NULL when valid)."""
    return normalise_events(versions).select(*EVENT_COLUMNS, "reason")


def merge_event_versions(path: str, versions: DataFrame, batch: str) -> None:
    """Merge a batch of raw event versions into the store (idempotent)."""
    event_store(path).merge(store_rows(versions), batch)


def curated_store(spark: SparkSession, path: str) -> DataFrame:
    """The curated events held by the store."""
    return event_store(path).current(spark, deleted_col="reason").select(*EVENT_COLUMNS)


def event_version_upsert(spark: SparkSession, base: str,
                         cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Store the curated state of versions recorded before ``cutoff``, then
    merge the versions recorded at or after it; returns the stored table."""
    raw = Feeds(spark, base).clinical_events
    new = F.col("created_timestamp") >= F.lit(cutoff).cast("timestamp_ntz")
    path = work_path(spark, "tables", "event_store", unique=True)
    merge_event_versions(path, raw.where(~F.coalesce(new, F.lit(False))), "stored")
    merge_event_versions(path, raw.where(new), "new")
    return curated_store(spark, path)


# Independent SQL (DuckDB): whatever the cutoff, the merged store equals the
# curated events over the whole feed.
EVENT_VERSION_UPSERT_SQL = CURATED_EVENTS_SQL
