"""Connected components, and users linked through shared client addresses.

Components are found by alternating large-star and small-star steps: every node
points its larger neighbours, then its smaller ones, at the smallest node it
knows.  The number of steps grows with the logarithm of the longest chain, and
each step is one map-side-combined aggregation and one join that adaptive
execution can split, so a hub linked to a large share of all nodes is no
problem.  Every step's edges are written out, which cuts lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payflow.sources.scratch import Scratch


def user_address_edges(cleaned: DataFrame) -> DataFrame:
    """Distinct (user, address) pairs with a known address."""
    return (cleaned.filter(F.col("user_id").isNotNull() & F.col("ip_address").isNotNull()
                           & (F.col("ip_address") != "Unknown"))
            .select("user_id", "ip_address").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Every neighbour above a node points at the smallest node that this node knows."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.join(least, "node").filter(F.col("other") > F.col("node"))
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and all its smaller neighbours point at the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = (edges.join(least, "high").filter(F.col("low") > F.col("least"))
             .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return least.select("high", F.col("least").alias("low")).union(moved).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of integers, NULLs ignored).

    ``component`` is the smallest node that can be reached.  A node linked only
    to itself is its own component; no links give no rows.
    """
    a, b = links.columns
    scratch = Scratch(links.sparkSession, "components")
    pairs = links.filter(F.col(a).isNotNull() & F.col(b).isNotNull())
    pairs = scratch.save(pairs.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    edges, seen = pairs.filter("high > low"), None
    while True:
        new = scratch.save(_small_star(_large_star(edges)))
        mark = new.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        edges, seen = new, mark
    roots = pairs.select(F.explode(F.array("high", "low")).alias("node")).distinct()
    return (roots.join(new.withColumnRenamed("high", "node"), "node", "left")
            .select("node", F.coalesce("low", "node").alias("component")))


def shared_ip_user_groups(cleaned: DataFrame) -> DataFrame:
    """Users linked to at least one other user through a shared address, with their ring.

    Every user of an address is linked to its smallest user, so a proxy address
    shared by many users adds one link per user, never one per pair.
    """
    scratch = Scratch(cleaned.sparkSession, "shared-addresses")
    uses = scratch.save(user_address_edges(cleaned))
    first = uses.groupBy("ip_address").agg(F.min("user_id").alias("first_user"))
    links = uses.join(first, "ip_address").filter("user_id > first_user").select("user_id", "first_user")
    groups = connected_components(links)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (groups.join(sizes, "component")
            .select(F.col("node").alias("user_id"), F.col("component").alias("group_id"), "group_size"))
