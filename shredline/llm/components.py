"""Connected components of a link table, found by Spark in a logarithmic number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shredline.session import materialize


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links the neighbours of every node to the smallest node among them and itself.
    ``larger_only`` moves the larger neighbours, otherwise the smaller ones and the node."""
    either = edges.union(edges.select("b", "a")).toDF("u", "v") if larger_only else edges.toDF("v", "u")
    least = either.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = either.join(least, "u")
    if larger_only:
        pairs = moved.where("v > u").select(F.col("m").alias("a"), F.col("v").alias("b"))
    else:
        pairs = moved.select(F.col("m").alias("a"), F.col("v").alias("b")).union(
            least.select(F.col("m").alias("a"), F.col("u").alias("b")))
    return pairs.where("a < b").distinct()


def link_components(edges: DataFrame) -> DataFrame:
    """Columns node, root for every node of ``edges`` (a < b): the smallest node of its
    component. A node with very many links is split over tasks by the skew join, since the
    smallest neighbour is found beforehand in partial aggregates. Each step is written to
    the shared folder, so a lost executor repeats one step at most."""
    edges = materialize(edges)
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        edges = materialize(_towards_smallest(_towards_smallest(edges, True), False))
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
        edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
