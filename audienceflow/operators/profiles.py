"""Latest graded activity per customer and business type.

Facts join the run's grades on K (equal non-NULL text; ungraded facts drop).
For each customer only the rows on the customer's greatest event day are kept,
ties all kept, and they merge per (customer, business type): greatest action,
channel and brand code as text, summed amount, greatest (worst) grades. A
business type with no fact on the customer's latest day is absent.

Plan: facts are first merged per (K, day) and then per (customer, business
type, day) -- both map-side combined -- so the per-customer latest-day window
only sees one row per business type and day, however hot the customer is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audienceflow.operators.relational import keep_latest_day
from audienceflow.operators.scoring import GRADES, K

PROFILE_COLUMNS = (
    "user_id", "business_type", "action_type", "channel_code", "brand_id", "amount",
    *GRADES, "event_date",
)


def _merge(df: DataFrame, keys: Sequence[str], with_action: bool) -> DataFrame:
    aggs = [
        F.max("channel_code").alias("channel_code"),
        F.max("brand_id").alias("brand_id"),
        F.sum("amount").alias("amount"),
    ]
    if with_action:
        aggs.insert(0, F.max("action_type").alias("action_type"))
    aggs += [F.max(g).alias(g) for g in GRADES if g in df.columns]
    return df.groupBy(*keys).agg(*aggs)


def latest_graded_activity(facts: DataFrame, grades: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Profile rows: one per (by..., user_id, business_type)."""
    by = list(by)
    dated = facts.where(F.col("event_date").isNotNull())
    per_k_day = _merge(dated, [*by, *K, "event_date"], with_action=False)
    joined = per_k_day.join(grades.select(*by, *K, *GRADES), [*by, *K], "inner")
    return latest_profile(joined, by)


def latest_profile(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge graded rows to each customer's latest day, per business type."""
    by = list(by)
    per_day = _merge(
        rows.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull()),
        [*by, "user_id", "business_type", "event_date"],
        with_action=True,
    )
    latest = keep_latest_day(per_day, [*by, "user_id"])
    return latest.select(
        *by,
        "user_id",
        "business_type",
        "action_type",
        "channel_code",
        "brand_id",
        F.col("amount").cast("decimal(28,2)").alias("amount"),
        *GRADES,
        "event_date",
    )
