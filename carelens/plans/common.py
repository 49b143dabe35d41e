"""Helpers shared by the plans: output folders and table writes."""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from carelens.session import work_path


def output_root(spark: SparkSession, base: str) -> str:
    """A new folder for the tables of one job run over the feeds in
    ``base``.  Runs never touch each other's tables, so a result stays
    readable whatever runs later.  Folder names begin with the time of the
    run: the last in order is the newest."""
    run = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    return work_path(spark, "tables", hashlib.sha1(str(base).encode()).hexdigest()[:12], run)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                order_by: list | None = None) -> DataFrame:
    """Write ``df`` as the table at ``path`` and return it read back.

    Reading the written files back cuts the lineage, so later steps start
    from stored data rather than recomputing the plan.
    """
    out = df.sortWithinPartitions(*order_by) if order_by else df
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_ordered(df: DataFrame, path: str, order: list) -> DataFrame:
    """Write a report in display order (a range-partitioned global sort,
    so part files concatenate in order) and return it read back sorted."""
    df.orderBy(*order).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).orderBy(*order)
