"""File-system checks through the Hadoop FileSystem of the session, so
they work the same on local disk, HDFS and object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that fit a glob pattern, none if its folder is missing."""
    fs, p = _fs_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(p) or []]
