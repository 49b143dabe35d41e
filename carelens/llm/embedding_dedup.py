"""Near-duplicate embeddings by tiled comparison in principal-component order.

Vectors of one label are compared by cosine.  All vectors are turned so that
the directions in which they vary most come first.  Each label is cut into
slices along the first of them, and slices into tiles of bounded size; two
unit vectors of cosine t lie at most sqrt(2 - 2 t) apart, so tiles further
apart than that never meet.  Where two tiles meet, the leading dimensions are
multiplied first.  The rest of the product is at most the product of the
lengths of the remaining parts, so a pair is given up as soon as even that
cannot lift it to the threshold.  Pairs that are left are decided by the
cosine of the stored vectors in double precision.

Equal vectors are one vector from the start, and a task returns one row per
vector, with the number of its links and the smallest id that links lead to,
so a large family of copies never becomes a list of its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.common import join_spread, read_table, stored, whole_row
from carelens.operators.components import event_graph_components

COSINE = 0.93
# Vectors of a tile; two tiles meet in one task.
TILE = 2000
# Slices of the first direction that the largest distance of a link spans.
REACH = 4
# The directions are fitted on about this many vectors.  They decide how early a
# pair is given up, not what is linked.
FITTED = 10_000
# Dimensions multiplied at a time, and vectors of a tile compared at a time.
_STEP, _ROWS = 16, 64
# Room for rounding, which differs between turned and stored vectors.
_SLACK = 1e-9


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; scaled first, so that no square overflows."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, embedding) of the rows that can have links."""
    values = F.col("embedding")
    finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), "label", "embedding") \
        .where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL") \
        .where(finite & F.exists(values, lambda x: x != 0))


def principal_axes(usable: DataFrame) -> np.ndarray:
    """Orthonormal directions as columns, those of most variance first.

    Vectors shorter than the longest one are filled up with zeros, which
    changes no product of two vectors of one length.
    """
    found = usable.agg(F.max(F.size("embedding")).alias("dims"), F.count(F.lit(1)).alias("n")).first()
    if found.n < 2:
        return np.eye(found.dims or 1)
    values = F.transform("embedding", lambda x: x.cast("double"))
    largest = F.array_max(F.transform(values, lambda x: F.abs(x)))
    padded = F.concat(F.transform(values, lambda x: x / largest),
                      F.array_repeat(F.lit(0.0), F.lit(found.dims) - F.size("embedding")))
    sample = usable if found.n <= FITTED else usable.sample(FITTED / found.n, seed=7)
    fitted = PCA(k=found.dims, inputCol="values", outputCol="turned").fit(
        sample.select(array_to_vector(padded).alias("values")))
    return fitted.pc.toArray()


def _signed(usable: DataFrame, axes: np.ndarray, slice_width: float) -> DataFrame:
    """(vec_id, label, size, slice, digest, vector): the slice of each vector
    along the first direction, and its values as doubles with their digest."""
    first = usable.sparkSession.sparkContext.broadcast(axes[:, 0].copy())

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slices, digests, packed, sizes = [], [], [], []
            for row in batch.column(2):
                vector = row.values.to_numpy(zero_copy_only=False).astype(np.float64) + 0.0
                place = _unit(vector[None, :])[0] @ first.value[:len(vector)]
                slices.append(math.floor(place / slice_width))
                packed.append(vector.tobytes())
                digests.append(xxhash.xxh3_128_digest(packed[-1]))
                sizes.append(len(vector))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int32()),
                 pa.array(slices, pa.int32()), pa.array(digests, pa.binary()),
                 pa.array(packed, pa.binary())],
                names=["vec_id", "label", "size", "slice", "digest", "vector"])

    label = usable.schema["label"].dataType.simpleString()
    return usable.mapInArrow(sign, f"vec_id long, label {label}, size int, slice int, "
                                   "digest binary, vector binary")


def _meetings(tiles: DataFrame) -> DataFrame:
    """(label, size, slice, block, first, second): every two tiles close
    enough for links, once for each of them.  ``tiles`` has the number of
    blocks of every slice."""
    other = tiles.withColumnsRenamed({"slice": "to", "blocks": "to_blocks"})
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    pairs = tiles.withColumn("to", F.explode(F.sequence("slice", F.col("slice") + REACH))) \
        .join(other, ["label", "size", "to"]) \
        .withColumn("i", numbers("blocks")).withColumn("j", numbers("to_blocks")) \
        .where("to > slice OR j >= i") \
        .select("label", "size", F.struct("slice", F.col("i").alias("block")).alias("first"),
                F.struct(F.col("to").alias("slice"), F.col("j").alias("block")).alias("second"))
    return pairs.withColumn("tile", F.explode(F.array_distinct(F.array("first", "second")))) \
        .select("label", "size", "tile.slice", "tile.block", "first", "second")


def linked_rows(x: np.ndarray, y: np.ndarray, axes: np.ndarray,
                threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """For every row of ``x``, the rows of ``y`` with a cosine of at least
    ``threshold``."""
    x, y = _unit(x), _unit(y)
    turned_x, turned_y = x @ axes[:x.shape[1]], y @ axes[:x.shape[1]]
    dims = turned_x.shape[1]
    steps = range(0, dims, _STEP)
    rest = lambda v: [np.linalg.norm(v[:, k + _STEP:], axis=1) for k in steps]
    rest_x, rest_y = rest(turned_x), rest(turned_y)
    for start in range(0, len(x), _ROWS):
        rows = slice(start, start + _ROWS)
        product = turned_x[rows, :_STEP] @ turned_y[:, :_STEP].T
        i, j = np.nonzero(product + np.outer(rest_x[0][rows], rest_y[0]) >= threshold - _SLACK)
        product = product[i, j]
        for n, k in enumerate(steps[1:], 1):
            part = slice(k, k + _STEP)
            product = product + np.einsum("nd,nd->n", turned_x[rows][i, part], turned_y[j, part])
            can = product + rest_x[n][rows][i] * rest_y[n][j] >= threshold - _SLACK
            i, j, product = i[can], j[can], product[can]
        near = np.einsum("nd,nd->n", x[rows][i], y[j]) >= threshold
        i, j = i[near], j[near]
        borders = np.searchsorted(i, np.arange(min(_ROWS, len(x) - start) + 1))
        for k in range(len(borders) - 1):
            yield start + k, j[borders[k]:borders[k + 1]]


def _compare(axes, threshold: float):
    """Grouped function over (vec_id, copies, vector, in_second) of two tiles
    that meet: (vec_id, links, root) of every vector with a link between them."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
        second = table["in_second"].to_numpy()
        vectors = np.frombuffer(b"".join(table["vector"].to_pylist())).reshape(len(ids), -1)
        one_tile = not second.any()
        left = np.flatnonzero(~second)
        right = left if one_tile else np.flatnonzero(second)
        links = np.zeros(len(ids), np.int64)
        root = np.arange(len(ids))
        if len(right):
            for k, found in linked_rows(vectors[left], vectors[right], axes.value, threshold):
                k, found = left[k], right[found]
                found = found[found != k]
                if len(found):
                    links[k] += copies[found].sum()
                    if not one_tile:
                        links[found] += copies[k]
                    joined = np.unique(np.append(root[found], root[k]))
                    if len(joined) > 1:
                        root[np.isin(root, joined)] = joined[0]
        some = links > 0
        return pa.table({"vec_id": ids[some], "links": links[some], "root": ids[root[some]]})

    return compare


def vector_links(vectors: DataFrame, threshold: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id) of every vector that can have links."""
    usable = usable_vectors(vectors)
    axes = principal_axes(usable)
    # A little wider than needed, so that rounding never hides a neighbour.
    width = math.sqrt(max(2 - 2 * threshold, 1e-6)) * (1 + 1e-6) / REACH
    signed = stored(_signed(usable, axes, width), "vectors")
    content = ["label", "size", "digest"]
    members = signed.groupBy("vec_id").agg(F.min(F.struct(*content, "slice")).alias("of")) \
        .select("vec_id", "of.*")
    copies = stored(members.groupBy(*content, "slice").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "vector_copies")
    place = ["label", "size", "slice"]
    tiles = copies.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("blocks"))
    values = signed.select(F.col("vec_id").alias("first_id"), "digest", "vector") \
        .dropDuplicates(["first_id", "digest"])
    tiled = join_spread(copies, tiles, place, "first_id", "inner") \
        .withColumn("block", F.pmod(F.xxhash64("first_id"), "blocks").cast("int")) \
        .join(values, ["first_id", "digest"])
    shared = vectors.sparkSession.sparkContext.broadcast(axes)
    found = stored(
        tiled.join(_meetings(tiles), [*place, "block"])
        .select("label", "size", "first", "second", F.col("first_id").alias("vec_id"), "copies",
                "vector", (F.struct("slice", "block") != F.col("first")).alias("in_second"))
        .groupBy("label", "size", "first", "second")
        .applyInArrow(_compare(shared, threshold), "vec_id long, links long, root long"),
        "vector_links")
    edges = found.where("root <> vec_id").select(F.col("vec_id").alias("u"), F.col("root").alias("v"))
    groups = event_graph_components(edges).toDF("first_id", "group_id")
    links = found.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("links").alias("links"))
    results = copies.join(links, "first_id", "left").join(groups, "first_id", "left").select(
        *content, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("group_id", "first_id").alias("component_id"))
    return join_spread(members, results, content, "vec_id", "inner") \
        .select("vec_id", "n_links", "component_id")


def mark_near_vectors(vectors: DataFrame, threshold: float = COSINE) -> DataFrame:
    """Every row of ``vectors`` (vec_id, embedding, label, ...) as struct
    ``vector``, with ``n_links``, the number of other vectors of its label
    and length with a cosine of at least ``threshold``, ``component_id``, the
    smallest id that links lead to, and ``kept``, true for the one vector of
    each component that stays.

    A vector that is NULL, empty, zero or not finite, or has no label, has no
    links and stays, and so does a row without an id.  Rows that repeat an id
    are one vector; if their values differ, those of one of them count.
    """
    found = vector_links(vectors, threshold).withColumnRenamed("vec_id", "of_vector")
    rows = vectors.select(whole_row(vectors).alias("vector"))
    own_id = F.col("vector.vec_id").cast("long")
    return rows.join(found, own_id == F.col("of_vector"), "left") \
        .select("vector", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                F.coalesce("component_id", own_id).alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("component_id") == own_id, F.lit(True)))


def embedding_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Links, component and verdict of every embedding."""
    return mark_near_vectors(read_table(spark, base, "embeddings")).select(
        "vector.vec_id", "n_links", "component_id", "kept")
