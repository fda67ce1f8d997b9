"""Connected components of a graph kept as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audienceflow.plans.warehouse import materialize


def components(links: DataFrame) -> DataFrame:
    """The least id reachable from every linked id: columns id, root; least ids have no row.

    ``links`` has two columns of one type, numbers or text. In each step every id
    hands its greater neighbours on to its least one, then its lesser ones, until
    the links are stars around the least ids. Steps grow with the logarithm of
    the longest path; each ends in a checkpoint, so a lost executor costs one step.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("root"))
    edges = materialize(edges.distinct())
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        large = materialize(_to_least(both).where("other > id").select(F.col("other").alias("id"), "root").distinct())
        small = _to_least(large).select(F.col("other").alias("id"), "root").where("id != root")
        edges = materialize(small.unionByName(large.groupBy("id").agg(F.min("root").alias("root"))).distinct())
    return edges


def _are_stars(edges: DataFrame) -> bool:
    """Whether every id has one root, and no root has a root of its own."""
    ends = F.explode(F.array(F.struct(F.col("id").alias("end"), F.lit(1).alias("ids")), F.struct(F.col("root").alias("end"), F.lit(0).alias("ids"))))
    ends = edges.select(ends.alias("e")).groupBy("e.end").agg(F.sum("e.ids").alias("ids"), F.min("e.ids").alias("least"))
    return ends.where("ids > 1 or (ids = 1 and least = 0)").isEmpty()


def _to_least(edges: DataFrame) -> DataFrame:
    """Each link (id, other) with the least of the id and all its neighbours as root.

    The least neighbours are written first. Spark can then split the links of an
    id that a large part of all links meets in.
    """
    least = edges.groupBy("id").agg(F.min("root").alias("least")).select("id", F.least("id", "least").alias("root"))
    return edges.withColumnRenamed("root", "other").join(materialize(least), "id")
