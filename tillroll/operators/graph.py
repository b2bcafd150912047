"""Connected components of a large, sparse graph, as DataFrame iterations.

Used to merge records that belong to one entity through chains of shared
attributes. Edges are never enumerated per pair inside a group: members that
share an attribute value are each linked to the group's smallest member (a
star), so a value shared by a million records gives a million edges, not a
trillion.

Components are found by alternating two steps until nothing changes. The
large-star step links every node's larger neighbours to the smallest node it
knows; the small-star step does the same for its smaller neighbours. Both keep
the graph connected and turn it into one star for each component, whose centre
is the smallest node. Chains shrink by a constant factor in every round, so a
chain of a million links settles in a few dozen rounds rather than a million.
Every round's links are stored once in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.lineage import materialise


def star_edges(members: DataFrame, node: str, group: str) -> DataFrame:
    """Edges (src, dst) linking every member of a group to the group's
    smallest member. Rows with a NULL group value form no edges."""
    keyed = members.where(F.col(group).isNotNull()).select(
        F.col(node).alias("src"), F.col(group).alias("__g"))
    hubs = keyed.groupBy("__g").agg(F.min("src").alias("dst"))
    return (keyed.join(hubs, "__g").select("src", "dst")
            .where(F.col("src") != F.col("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"),
                                          F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("low"))
    return (both.join(least, "src").where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"),
                    F.least("low", "src").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` point from the larger to the smaller node."""
    least = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = (edges.join(least, "src").where(F.col("dst") != F.col("low"))
             .select(F.col("dst").alias("src"), F.col("low").alias("dst")))
    return moved.unionByName(
        least.select("src", F.col("low").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node id of its
    component. ``edges`` has columns src and dst (undirected); links of a node
    to itself and links with a NULL end are ignored.

    Returns columns node and component."""
    links = materialise(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"),
                F.least("src", "dst").alias("dst")).distinct())
    # Two sums of hashes tell whether a round has changed the set of links.
    digest = [F.count("*"), F.sum(F.xxhash64("src", "dst") % 1_000_000_007),
              F.sum(F.hash("dst", "src").cast("bigint"))]
    before = links.agg(*digest).first()
    while before[0]:
        links = materialise(_small_star(_large_star(links)))
        after = links.agg(*digest).first()
        if after == before:
            break
        before = after
    centres = links.select(F.col("dst").alias("node")).distinct()
    return (links.select(F.col("src").alias("node"),
                         F.col("dst").alias("component"))
            .unionByName(centres.withColumn("component", F.col("node"))))
