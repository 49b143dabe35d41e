"""Rankings over a whole table.

A window with no partition key runs in a single task.  That is right for a
dimension such as offices, whose size is fixed, and wrong for patients,
whose number grows with the data.  ``global_rank`` ranks a growing table
in parallel: range-partition on the full sort key (value plus a unique
tiebreak, so even a huge run of tied values is spread evenly), rank each
sorted partition locally, then shift every partition by offsets computed
from one small summary row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.operators.windows import tier_label

QUARTILE_TIERS = ("Top 25%", "Above Average", "Below Average", "Bottom 25%")


def _order(value: str, descending: bool, tiebreak: Sequence[str]) -> list[Column]:
    first = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    return [first, *[F.col(c).asc_nulls_last() for c in tiebreak]]


def rank_small(df: DataFrame, value: str, descending: bool = True,
               tiebreak: Sequence[str] = ()) -> DataFrame:
    """rank_with_gaps, rank_no_gaps and unique_position for a frame of
    bounded size (one task).  The tiebreak orders unique_position only."""
    by_value = Window.orderBy(_order(value, descending, ()))
    by_all = Window.orderBy(_order(value, descending, tiebreak))
    return df.withColumns({
        "rank_with_gaps": F.rank().over(by_value),
        "rank_no_gaps": F.dense_rank().over(by_value),
        "unique_position": F.row_number().over(by_all),
    })


def tile_of(position: Column, total: Column, tiles: int) -> Column:
    """ntile from a 1-based position: with q, r = divmod(total, tiles) the
    first r tiles take q + 1 rows and the rest q."""
    q = F.floor(total / tiles).cast("long")
    r = (total - q * tiles).cast("long")
    head = r * (q + 1)
    in_head = F.floor((position - 1) / (q + 1)) + 1
    in_tail = r + F.floor((position - head - 1) / q) + 1
    return F.when(position <= head, in_head).otherwise(in_tail).cast("int")


def _local_ranks(value: str):
    def run(batches):
        part = TaskContext.get().partitionId()
        seen = 0
        prev = None
        rank = dense = 0
        for pdf in batches:
            if pdf.empty:
                continue
            vals = pdf[value]
            n = len(pdf)
            rn = pd.Series(range(seen + 1, seen + n + 1), index=pdf.index)
            changed = vals.ne(vals.shift(1))
            if prev is not None or seen:
                changed.iloc[0] = vals.iloc[0] != prev
            else:
                changed.iloc[0] = True
            rk = rn.where(changed).ffill()
            if pd.isna(rk.iloc[0]):
                rk = rk.fillna(rank)
            dr = changed.astype("int64").cumsum() + dense
            seen += n
            prev = vals.iloc[-1]
            rank = int(rk.iloc[-1])
            dense = int(dr.iloc[-1])
            yield pdf.assign(__p=part, __rn=rn.astype("int64"),
                             __rk=rk.astype("int64"), __dr=dr.astype("int64"))
    return run


def global_rank(df: DataFrame, value: str, descending: bool = True,
                tiebreak: Sequence[str] = (), num_partitions: int | None = None,
                tiles: int | None = None) -> DataFrame:
    """Add rank_with_gaps, rank_no_gaps, unique_position (and ``tile`` when
    ``tiles`` is given) over the whole frame, computed in parallel.

    ``value`` must not be NULL and ``tiebreak`` must make the order total.
    The ranked partitions are checkpointed to the shared checkpoint folder
    because they are read twice (summaries and final offsets).
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _order(value, descending, tiebreak)
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    schema = T.StructType(df.schema.fields + [
        T.StructField("__p", T.IntegerType()), T.StructField("__rn", T.LongType()),
        T.StructField("__rk", T.LongType()), T.StructField("__dr", T.LongType())])
    local = ranged.mapInPandas(_local_ranks(value), schema).checkpoint()

    summary = local.groupBy("__p").agg(
        F.count(F.lit(1)).alias("n"), F.max("__dr").alias("distinct"),
        F.max("__rk").alias("last_rank"),
        F.min_by(value, "__rn").alias("first"), F.max_by(value, "__rn").alias("last"),
    ).orderBy("__p").collect()

    offsets = []
    rows_before = dense_before = 0
    prev_last = prev_last_rank = None
    for s in summary:
        carries = prev_last is not None and s["first"] == prev_last
        shift = 1 if carries else 0
        carry_rank = prev_last_rank if carries else None
        offsets.append((s["__p"], rows_before, dense_before - shift, carry_rank, s["first"]))
        if carries and s["last"] == s["first"]:
            last_rank = carry_rank
        else:
            last_rank = rows_before + s["last_rank"]
        rows_before += s["n"]
        dense_before += s["distinct"] - shift
        prev_last, prev_last_rank = s["last"], last_rank
    total = rows_before

    value_type = df.schema[value].dataType
    off_schema = T.StructType([
        T.StructField("__p", T.IntegerType()), T.StructField("__rows", T.LongType()),
        T.StructField("__dense", T.LongType()), T.StructField("__carry", T.LongType()),
        T.StructField("__first", value_type)])
    off = spark.createDataFrame(offsets, off_schema)
    ranked = local.join(F.broadcast(off), on="__p", how="inner")
    carry = F.col("__carry").isNotNull() & (F.col(value) == F.col("__first"))
    cols = {
        "rank_with_gaps": F.when(carry, F.col("__carry"))
        .otherwise(F.col("__rows") + F.col("__rk")).cast("int"),
        "rank_no_gaps": (F.col("__dense") + F.col("__dr")).cast("int"),
        "unique_position": (F.col("__rows") + F.col("__rn")).cast("int"),
    }
    if tiles:
        cols["tile"] = tile_of(F.col("__rows") + F.col("__rn"), F.lit(total), tiles)
    return ranked.withColumns(cols).drop("__p", "__rn", "__rk", "__dr", "__rows",
                                         "__dense", "__carry", "__first")


def quartile_tier(quartile: Column) -> Column:
    """Label of quartile 1 to 4."""
    return tier_label(quartile, QUARTILE_TIERS)
