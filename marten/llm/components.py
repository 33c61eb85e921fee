"""Connected components of a large graph of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marten.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """Group linked ids: columns ``a`` and ``b`` (long) in, ``node`` and ``root`` out.

    ``root`` is the smallest id of the component.  Ids without links do not
    occur.  In each round every id is merged into the linked id, itself included,
    that comes first in a random order; the links that remain are those between
    merged ids, so their number falls by a constant factor a round.  All rounds
    are joins and grouped minima, and each is written to shared storage.
    """
    # xxhash64 maps different longs to different longs: the order of the hashes is the random order
    named = stored(links.where("a <> b").select(F.col("a").alias("a_id"), F.col("b").alias("b_id")), "links")
    edges = named.select(F.xxhash64("a_id").alias("a"), F.xxhash64("b_id").alias("b"))
    steps = []
    while True:
        both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("into")), "merges")
        if step.isEmpty():
            break
        steps.append(step)
        second = step.select(F.col("a").alias("b"), F.col("into").alias("into_b"))
        edges = stored(
            edges.join(step, "a")
            .join(second, "b")
            .where("into <> into_b")
            .select(F.least("into", "into_b").alias("a"), F.greatest("into", "into_b").alias("b"))
            .distinct(),
            "links",
        )
    ids = named.select(F.col("a_id").alias("node")).unionByName(named.select(F.col("b_id").alias("node"))).distinct()
    placed = ids.withColumn("at", F.xxhash64("node"))
    for step in steps:
        moved = step.select(F.col("a").alias("at"), "into")
        placed = placed.join(moved, "at", "left").select("node", F.coalesce("into", "at").alias("at"))
    placed = stored(placed, "components")
    roots = stored(placed.groupBy("at").agg(F.min("node").alias("root")), "roots")
    return placed.join(roots, "at").select("node", "root")


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Groups as :func:`components` returns them, after further links ``a``, ``b`` between ids in or out of them."""
    ids = links.select(F.col("a").alias("node")).unionByName(links.select(F.col("b").alias("node"))).distinct()
    every = groups.unionByName(ids.join(groups, "node", "left_anti").select("node", F.col("node").alias("root")))
    left = groups.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
    right = groups.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
    between = links.join(left, "a", "left").join(right, "b", "left")
    joined = components(between.select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b")))
    moved = joined.select(F.col("node").alias("root"), F.col("root").alias("new_root"))
    return every.join(moved, "root", "left").select("node", F.coalesce("new_root", "root").alias("root"))
