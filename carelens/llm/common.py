"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.session import apply_required_conf, work_path
from carelens.sources.tables import feed_path


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``{base}/{name}.parquet`` with the columns it has."""
    apply_required_conf(spark)
    return spark.read.parquet(feed_path(base, name))


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage, survives lost executors, and lets Spark decide on a
    broadcast by the true size of the files.
    """
    path = work_path(df.sparkSession, "llm", name, unique=True)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_row(df: DataFrame) -> Column:
    """Every column of ``df`` in one struct, so that an operator's own
    columns cannot clash with those of its input."""
    return F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in df.columns])


def id_hash_remainder(divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: a fixed split of the
    documents into learning and held-out rows (NULL for a NULL id)."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def join_spread(rows: DataFrame, lookup: DataFrame, on: list[str], spread: str,
                how: str = "left", salts: int = 16) -> DataFrame:
    """Join ``lookup``, which has each key once, to ``rows``, where one key
    may hold a large part of all rows: they are spread by a hash of column
    ``spread`` over ``salts`` tasks, each with its own copy of the key."""
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(spread), F.lit(salts)).cast("int"))
    copies = lookup.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(copies, [*on, "salt"], how).drop("salt")
