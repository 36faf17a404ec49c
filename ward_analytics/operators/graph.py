"""Connected components of an undirected graph held as an edge DataFrame.

The alternating large-star / small-star algorithm (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014) rewrites the edge set until every
vertex points at the smallest vertex of its component.  Each step is a grouped
minimum per vertex (partially aggregated before the shuffle) and an equi-join
back to the edges.  A component that grows into one star puts most edges on a
single join key; the minima are therefore stored before the join, so that both
of its sides are plain shuffles and adaptive execution can split that key.  Only
the minima are held in memory while the edges pass by, and new edges are dealt by
both ends before repeats are dropped, so no task has to hold a whole star.  The
edge set is stored each round as well, which cuts the lineage and lets a lost
executor's work be recomputed from the last round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ward_analytics.session import stored

JOB = "connected_components"


def _with_minimum(e: DataFrame) -> DataFrame:
    """Edges (u, v) with m, the smallest of u and its neighbours."""
    minima = stored(e.groupBy("u").agg(F.min("v").alias("m"))
                    .select("u", F.least("m", "u").alias("m")), JOB)
    return e.join(minima.hint("shuffle_hash"), "u")


def _distinct(e: DataFrame) -> DataFrame:
    return e.repartition("u", "v").distinct()


def _large_star(e: DataFrame) -> DataFrame:
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _distinct(_with_minimum(both).where(F.col("v") > F.col("u"))
                     .select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(e: DataFrame) -> DataFrame:
    # Edges point from the larger to the smaller vertex.
    near = _with_minimum(e)
    own = e.groupBy("u").agg(F.min("v").alias("v"))
    return _distinct(near.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(own)
                     .where(F.col("u") != F.col("v")))


def _fingerprint(e: DataFrame) -> tuple:
    """Size and order-free hash sums of an edge set, to see whether a round changed it."""
    h = F.xxhash64("u", "v")
    return tuple(e.agg(F.count("*"), F.sum(h.bitwiseAND(0xFFFFFFFF)),
                       F.sum(F.shiftrightunsigned(h, 32))).first())


def connected_components(edges: DataFrame, src: str, dst: str, max_rounds: int = 200,
                         ) -> DataFrame:
    """One row per vertex on some edge: id and component (the smallest id connected to it).

    Vertex ids compare in the column's natural order (binary for strings).
    Edges with a null end are ignored.
    """
    ends = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull())
    ends = stored(ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                  .distinct(), JOB)
    vertices = ends.select(F.col("u").alias("id")).unionByName(
        ends.select(F.col("v").alias("id"))).distinct()
    e = ends.where(F.col("u") != F.col("v"))
    before = _fingerprint(e)
    for _ in range(max_rounds):
        if not before[0]:
            break
        e = stored(_small_star(stored(_large_star(e), JOB)), JOB)
        after = _fingerprint(e)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    parent = e.select(F.col("u").alias("child"), F.col("v").alias("root"))
    return (vertices.join(parent, F.col("id") == F.col("child"), "left")
            .select("id", F.coalesce(F.col("root"), F.col("id")).alias("component")))
