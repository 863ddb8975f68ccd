"""Connected components and pairwise work over groups of any size, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molino.llm.tables import looked_up, written


def components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``edges`` (bigint columns ``a``, ``b``).

    The component is the smallest node that links lead to.  Each round points
    every neighbour of a node at the smallest one (first the larger
    neighbours, then the smaller), which halves long chains; rounds end when
    each node is linked with the smallest one alone, so links that form stars
    need no round.  The links of a node with very many are dealt to all tasks.  Rounds are written to the shared folder, so a lost
    executor costs one round at most.  Nodes linked only with themselves, and
    null ones, are left out.
    """
    hi, lo = F.greatest("a", "b"), F.least("a", "b")
    links = written(edges.where("a != b").select(hi.alias("hi"), lo.alias("lo")).distinct(), "links")
    while True:
        ends = links.select("lo", F.explode(F.array("hi", "lo")).alias("node"))
        least = written(ends.groupBy("node").agg(F.min("lo").alias("component"), F.max("lo").alias("last"), F.count(F.lit(1)).alias("n")), "least_neighbours")
        if not least.agg(F.max(F.col("component") != F.col("last"))).first()[0]:
            return least.select("node", "component")
        larger = looked_up(links, least.select(F.col("node").alias("lo"), "component", "n"), "lo", spread="hi").select("hi", F.col("component").alias("lo"))
        lowest = larger.groupBy("hi").agg(F.min("lo").alias("m"))
        smaller = larger.join(lowest, "hi").where("lo != m").select("lo", "m").distinct()
        links = written(lowest.union(smaller).toDF("hi", "lo"), "links")


def bucket_links(buckets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` from each node to the smallest one in its ``bucket``.

    ``buckets`` has bigint columns ``bucket`` and ``node``.  A bucket of m
    nodes gives m - 1 links, not m * m.
    """
    least = buckets.groupBy("bucket").agg(F.min("node").alias("b"), F.max("node").alias("last"), F.count(F.lit(1)).alias("n")).where("b != last")
    found = looked_up(buckets, written(least.select("bucket", "b", "n"), "least_in_bucket"), "bucket", spread="node")
    return found.where("node != b").select(F.col("node").alias("a"), "b").distinct()


def block_pairs(members: DataFrame, block_rows: int, block_weight: int) -> DataFrame:
    """Deal the pairs within each cluster to groups of bounded size.

    ``members`` has ``node``, ``cluster`` and ``weight``.  Clusters are cut by
    hash into blocks of about ``block_rows`` nodes and ``block_weight``; every
    two blocks of a cluster meet in one group (``cluster``, ``left``,
    ``right``), and ``block`` tells which of them a row belongs to.  Each pair
    of nodes meets exactly once: in group (i, i) or, if the nodes are in
    different blocks, in group (i, j).
    """
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("w"))
    blocks = sizes.select(
        "cluster", "n", F.greatest(F.ceil(F.col("n") / block_rows), F.ceil(F.col("w") / block_weight), F.lit(1)).alias("blocks")
    )
    return (
        looked_up(members.select("node", "cluster"), written(blocks, "cluster_sizes"), "cluster", spread="node")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .select("node", "cluster", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    )


class Forest:
    """Union-find over the few rows of one group."""

    def __init__(self, size: int) -> None:
        self.parent = list(range(size))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> bool:
        """Unite two trees; False if they were one already."""
        i, j = self.root(i), self.root(j)
        self.parent[max(i, j)] = min(i, j)
        return i != j
