"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.session import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``links`` (two long columns, any order, repeats allowed);
    ``component`` is the smallest node that can be reached. A link of a node to itself only names the node.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows. Each step is an aggregation and a join, so a node with very many
    links is split like any skewed key. Every step's links are written to the shared work folder, which cuts
    the lineage and lets a lost executor's share be read again.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")
    a, b = (F.col(c) for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u is not null").distinct()
    edges, state = _written(edges, folder, 0)
    step = 0
    while True:
        step += 1
        edges, now = _written(_to_smallest_below(_to_smallest_above(edges)), folder, step)
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now


def _written(edges: DataFrame, folder: str, step: int) -> tuple[DataFrame, tuple]:
    path = "%s/%d" % (folder, step)
    edges.write.parquet(path)
    edges = edges.sparkSession.read.schema("u long, v long").parquet(path)
    return edges, tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _to_smallest_above(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours, and the node itself, to the smallest node in its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return (both.where("v >= u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(smallest.select("u", F.col("m").alias("v"))).distinct())


def _to_smallest_below(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return (edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(smallest.select("u", F.col("m").alias("v"))).distinct())
