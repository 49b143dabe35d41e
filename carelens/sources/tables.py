"""Batch and streaming readers over a folder of feed tables.

A feed lives at ``{base}/{name}.parquet`` (a file or a folder of parquet
parts) or in the catalog: ``base`` is the folder, or a mapping from feed
names to table names such as ``{"clinical_events": "clinical.events"}``.
Nothing here knows where data lives.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from carelens.operators.intervals import Runs, start_runs
from carelens.session import apply_required_conf
from carelens.sources.fs import is_dir
from carelens.sources.schemas import SCHEMAS, START_DATES


def feed_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, base: str | Mapping[str, str], name: str) -> DataFrame:
    """Read one feed with its declared schema (column pruning and filter
    pushdown still reach the parquet scan)."""
    apply_required_conf(spark)
    if isinstance(base, Mapping):
        return spark.table(base[name]).select(SCHEMAS[name].fieldNames())
    return spark.read.schema(SCHEMAS[name]).parquet(feed_path(base, name))


def stream_feed(spark: SparkSession, base: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a feed as a stream of parquet files with its declared schema.

    ``{base}/{name}.parquet`` may be a folder that receives new part files
    (the usual layout of a landing zone) or a single file, which the file
    source picks from ``base`` by name.
    """
    apply_required_conf(spark)
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = feed_path(base, name)
    if is_dir(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(base)


@dataclass
class Feeds:
    """Lazy access to the feeds of one folder: ``Feeds(spark, base).claims``."""

    spark: SparkSession
    base: str | Mapping[str, str]
    _cache: dict = field(default_factory=dict, repr=False)

    def __post_init__(self):
        apply_required_conf(self.spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_feed(self.spark, self.base, name)
        return self._cache[name]

    def starts(self, *names: str) -> tuple[Runs, ...]:
        """Where the start dates of these feeds lie, for overlap joins; each
        takes one look at a single column."""
        for name in names:
            if f"{name} starts" not in self._cache:
                self._cache[f"{name} starts"] = start_runs(getattr(self, name), START_DATES[name])
        return tuple(self._cache[f"{name} starts"] for name in names)
