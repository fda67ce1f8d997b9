"""Orders credited to the last campaign their customer met before ordering.

An as-of join in two steps, so that one customer's history never has to be
sorted in one task. Contacts and orders are sorted within a customer's hour.
What the hours before ended with comes from a summary with one row per customer
and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audienceflow.functions.feed_columns import MONEY, blank_to_null, is_valid_business, whole_number

HOUR_MS = 3_600_000


def campaign_attribution(landing: DataFrame, slot_ms: int = HOUR_MS) -> DataFrame:
    """One row per customer and order: when, how much, and the latest campaign contact up to then.

    Rows count when their business type is valid and they name a customer. An
    order's time is the least of its rows, its amount the greatest that can be
    read. Of contacts at the same time the greatest campaign id counts.
    """
    rows = landing.where(is_valid_business("businesstype")).select(
        blank_to_null("shoulv_userid").alias("user_id"), blank_to_null("order_id").alias("order_id"),
        blank_to_null("active_id").alias("campaign_id"), whole_number("time", "bigint").alias("ms"),
        blank_to_null("order_amount").try_cast(MONEY).alias("amount"),
    ).where(F.col("user_id").isNotNull())
    orders = rows.where(F.col("order_id").isNotNull()).groupBy("user_id", "order_id").agg(
        F.min("ms").alias("ms"), F.max("amount").alias("amount")
    )
    contacts = rows.where(F.col("campaign_id").isNotNull() & F.col("ms").isNotNull()).groupBy("user_id", "ms").agg(
        F.max("campaign_id").alias("campaign_id")
    )
    contact = F.struct(F.col("ms").alias("contact_ms"), "campaign_id")
    both = orders.withColumn("contact", F.lit(None).cast("struct<contact_ms:bigint,campaign_id:string>")).unionByName(
        contacts.select("user_id", "ms", contact.alias("contact")), allowMissingColumns=True
    ).withColumn("slot", F.expr(f"ms div {slot_ms}"))

    earlier = Window.partitionBy("user_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = both.where(F.col("slot").isNotNull()).groupBy("user_id", "slot").agg(F.max("contact").alias("latest"))
    before = slots.select("user_id", "slot", F.last("latest", ignorenulls=True).over(earlier).alias("before"))

    # At equal times a contact comes before the order.
    inside = Window.partitionBy("user_id", "slot").orderBy("ms", F.col("contact").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    met = both.withColumn("met", F.when(F.col("ms").isNotNull(), F.last("contact", ignorenulls=True).over(inside)))
    found = met.where(F.col("order_id").isNotNull()).join(before, ["user_id", "slot"], "left")
    return found.withColumn("met", F.coalesce("met", "before")).select(
        "user_id", "order_id", F.col("ms").alias("ordered_ms"), "amount", "met.campaign_id", "met.contact_ms"
    )
