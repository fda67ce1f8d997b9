"""Brands that share customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audienceflow.plans.warehouse import materialize


def brand_affinity(valid: DataFrame) -> DataFrame:
    """Per pair of brand ids with common customers: how many, and the lift over chance.

    Customers with the same set of brands are counted first, and each set gives
    its pairs once, so the work follows the kinds of customers and not their
    number. ``brand_a`` comes before ``brand_b`` by code point.
    """
    members = valid.where(F.col("user_id").isNotNull() & F.col("brand_id").isNotNull())
    sets = members.groupBy("user_id").agg(F.sort_array(F.collect_set("brand_id")).alias("brands"))
    kinds = materialize(sets.groupBy("brands").agg(F.count(F.lit(1)).alias("n")))

    reach = kinds.select(F.explode("brands").alias("brand"), "n").groupBy("brand").agg(F.sum("n").alias("users"))
    everyone = F.broadcast(kinds.agg(F.sum("n").alias("all_users")))
    first = kinds.select("n", "brands", F.posexplode("brands").alias("i", "brand_a"))
    later = F.explode(F.slice("brands", F.col("i") + 2, F.size("brands"))).alias("brand_b")
    pairs = first.select("n", "brand_a", later).groupBy("brand_a", "brand_b").agg(F.sum("n").alias("users"))
    of_a = reach.select(F.col("brand").alias("brand_a"), F.col("users").alias("users_a"))
    of_b = reach.select(F.col("brand").alias("brand_b"), F.col("users").alias("users_b"))
    chance = F.col("users_a").cast("double") * F.col("users_b")
    return pairs.join(of_a, "brand_a").join(of_b, "brand_b").crossJoin(everyone).select(
        "brand_a", "brand_b", "users", "users_a", "users_b",
        (F.col("users").cast("double") * F.col("all_users") / chance).alias("lift"),
    )
