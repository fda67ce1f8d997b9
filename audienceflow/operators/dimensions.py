"""Brand and consumer dimensions, fed incrementally from landing batches.

Brands group by *name* but are registered by *id*: per brand name the greatest
id in text order ('9' beats '10') is taken, and the group is new when that id
is not registered yet. So a known name returns when its greatest id is new, a
renamed known id adds nothing, and two names may share one id.

Consumers come from every landing row, valid or not. A customer is new when the
id is not registered; its profile is the greatest non-NULL value of each
attribute over its rows, column by column, and it is never updated later.

Both aggregate *before* the anti join with the registry: the map-side partial
aggregate absorbs a hot key (one guest account can hold a large share of all
rows) and the join then sees one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audienceflow.operators.relational import unseen_keys

CONSUMER_ATTRIBUTES = (
    "created_date", "city", "phone", "province", "source_type", "country", "birth_date", "gender",
)
CONSUMER_COLUMNS = ("user_id", *CONSUMER_ATTRIBUTES, "channel")


def brand_groups(valid: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per brand name (exact text, NULL one group): greatest id and latest day."""
    return (
        valid.where(F.col("brand_id").isNotNull())
        .groupBy(*by, "brand_name")
        .agg(F.max("brand_id").alias("brand_id"), F.max("event_date").alias("event_date"))
    )


def new_brands(valid: DataFrame, registry: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Name groups whose greatest id is not registered: brand_id, brand_name, event_date."""
    groups = brand_groups(valid, by)
    return unseen_keys(groups, registry.select("brand_id"), "brand_id").select(
        *by, "brand_id", "brand_name", "event_date"
    )


def consumer_profiles(typed: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-NULL customer id: column-wise greatest attributes and latest day."""
    return (
        typed.where(F.col("user_id").isNotNull())
        .groupBy(*by, "user_id")
        .agg(
            *[F.max(c).alias(c) for c in CONSUMER_ATTRIBUTES],
            F.max("event_date").alias("event_date"),
        )
        .withColumn("channel", F.lit(None).cast("string"))
    )


def new_consumers(typed: DataFrame, registry: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Customers not registered yet, collapsed to one profile each, with event_date."""
    profiles = consumer_profiles(typed, by)
    return unseen_keys(profiles, registry.select("user_id"), "user_id").select(
        *by, *CONSUMER_COLUMNS, "event_date"
    )


def consumer_variants(typed: DataFrame, registry: DataFrame, with_date: bool = False) -> DataFrame:
    """Every distinct attribute combination of unregistered customers, not collapsed."""
    cols = [*CONSUMER_COLUMNS] + (["event_date"] if with_date else [])
    rows = (
        typed.where(F.col("user_id").isNotNull())
        .withColumn("channel", F.lit(None).cast("string"))
        .select(*cols)
        .distinct()
    )
    return unseen_keys(rows, registry.select("user_id"), "user_id").select(*cols)


def consumer_versions(typed: DataFrame) -> DataFrame:
    """Every version of a customer's attributes, with the batches from and until which it held.

    A batch's attributes are those of ``consumer_profiles``; one that is missing
    keeps its earlier value. Windows hold one row per customer and batch.
    """
    batches = Window.partitionBy("user_id").orderBy("batch_id")
    known = consumer_profiles(typed, ("batch_id",)).select(
        "user_id", "batch_id", F.struct(*[F.last(c, ignorenulls=True).over(batches).alias(c) for c in CONSUMER_ATTRIBUTES]).alias("now")
    )
    changed = known.withColumn("before", F.lag("now").over(batches)).where(~F.col("now").eqNullSafe(F.col("before")))
    return changed.select(
        "user_id", F.col("batch_id").alias("from_batch"), F.lead("batch_id").over(batches).alias("to_batch"), "now.*"
    )


def registry(initial: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """The registry after the runs: initial ids plus every id the history holds.

    Not de-duplicated: an id registered twice appears twice.
    """
    return initial.select(key).unionByName(history.select(key))
