"""Connected components of a bipartite graph.

Right vertices (records) are contracted first: each record joins its left
vertices (events) to the smallest of them, which turns the bipartite graph
into an event graph with the same components.  That graph is solved with
the alternating large-star / small-star algorithm (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014): every round is a
few joins and aggregates with map-side combine and the number of rounds
grows with the logarithm of the component size, not its diameter.  Edges
are checkpointed each round to cut the lineage; the loop ends when a round
changes no edge (a count on the driver, not a collect).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_log = logging.getLogger(__name__)


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour above u to the smallest vertex around u."""
    sym = _both_ways(edges)
    low = sym.groupBy("u").agg(F.min("v").alias("m"))
    low = low.withColumn("m", F.least("u", "m"))
    return sym.where(F.col("v") > F.col("u")).join(low, "u") \
        .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its neighbours below it to the smallest of them."""
    down = _both_ways(edges).where(F.col("v") < F.col("u"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")) \
        .where(F.col("u") != F.col("v"))
    return moved.unionByName(low.select("u", F.col("m").alias("v"))).distinct()


def event_graph_components(edges: DataFrame) -> DataFrame:
    """(u, v) undirected edges -> (u, label) for every vertex that has an
    edge, label being the smallest vertex of its component."""
    current = edges.where(F.col("u") != F.col("v")).select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    rounds, size = 0, current.count()
    while True:
        nxt = _small_star(_large_star(current)).checkpoint()
        rounds += 1
        nxt_size = nxt.count()
        same = nxt_size == size and \
            nxt.join(current, ["u", "v"], "left_anti").limit(1).count() == 0
        current, size = nxt, nxt_size
        if same:
            break
    _log.info("components converged after %d rounds", rounds)
    # At convergence every component is a star around its smallest vertex.
    stars = current.select("u", F.col("v").alias("label"))
    centres = current.select(F.col("v").alias("u"), F.col("v").alias("label"))
    return stars.unionByName(centres).groupBy("u").agg(F.min("label").alias("label"))


def bipartite_components(edges: DataFrame, left: str, right: Sequence[str],
                         label: str = "component_id") -> tuple[DataFrame, DataFrame]:
    """Label every vertex of ``edges`` (columns ``left`` and ``right``) with
    the smallest left id of its component.  Returns (left labels, right
    labels)."""
    right = list(right)
    edges = edges.select(left, *right).distinct().checkpoint()
    hub = edges.groupBy(*right).agg(F.min(left).alias("__hub"))
    star = edges.join(hub, right).select(F.col(left).alias("u"), F.col("__hub").alias("v"))
    solved = event_graph_components(star)
    lefts = edges.select(left).distinct()
    labels = lefts.join(solved.select(F.col("u").alias(left), F.col("label").alias(label)),
                        left, "left") \
        .withColumn(label, F.coalesce(F.col(label), F.col(left)))
    r_labels = edges.join(labels, left).groupBy(*right).agg(F.min(label).alias(label))
    return labels, r_labels
