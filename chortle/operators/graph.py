"""Connected components of an undirected graph held as DataFrames.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) turn every component into a
star around its smallest node in O(log^2 n) rounds.  A widely connected node
owns a large share of the edges; the joins are plain equi-joins, whose skewed
partitions adaptive execution splits.  Each round ends in one reliable
checkpoint in the session's checkpoint folder, and one summary row tells
whether it changed anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chortle.session import shared_dir


def _large_star(edges: DataFrame) -> DataFrame:
    # Every node links its larger neighbours to the smallest node of its
    # closed neighbourhood.
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    mins = both.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("u", "mv").alias("m"))
    up = both.where(F.col("v") > F.col("u"))
    return up.join(mins, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # Every node links itself and its smaller neighbours to the smallest of them.
    mins = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    spokes = (
        edges.join(mins, "hi")
        .where(F.col("lo") != F.col("m"))
        .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    )
    return spokes.unionByName(mins.select("hi", F.col("m").alias("lo"))).distinct()


def _summary(edges: DataFrame) -> tuple:
    """A row that differs between two edge sets, short of a hash collision."""
    mark = F.xxhash64("hi", "lo")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(mark), F.sum(mark % F.lit(1 << 31))).first())


def component_roots(edges: DataFrame) -> DataFrame:
    """(id, component) for every node that has an edge and isn't its component's smallest node.

    ``edges`` has columns ``src`` and ``dst``, direction ignored; self loops are
    dropped.  ``component`` is the smallest id reachable from the node.
    """
    shared_dir(edges.sparkSession)
    current = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
        .distinct()
        .checkpoint()
    )
    before, after = None, _summary(current)
    while before != after:
        current = _small_star(_large_star(current)).checkpoint()
        before, after = after, _summary(current)
    return current.select(F.col("hi").alias("id"), F.col("lo").alias("component"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component, component_size) for every node of ``nodes`` (column ``id``).

    ``edges`` is as in ``component_roots``, and edge ends should be nodes.
    """
    labelled = nodes.select("id").join(component_roots(edges), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select("id", "component", "component_size")
