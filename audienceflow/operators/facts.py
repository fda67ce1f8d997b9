"""Action facts, ledger rows and audience-insight rows of a batch.

Facts are distinct within a batch; the ledger is not. Two identical same-day
purchases therefore count twice in the grades and once in the profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audienceflow.functions.feed_columns import channel_code, platform_code

FACT_COLUMNS = (
    "user_id", "business_type", "action_type", "channel_code", "brand_id", "amount", "event_date",
)
INSIGHT_COLUMNS = ("user_id", "event_date", "platform_code", "gender", "channel_code", "province")
LEDGER_COLUMNS = ("user_id", "business_type", "action_type", "amount", "event_date")


def fact_rows(valid: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Coded and defaulted facts, not yet de-duplicated."""
    return valid.select(
        *by,
        "user_id",
        "business_type",
        "action_type",
        channel_code("user_source").alias("channel_code"),
        F.coalesce(F.col("brand_id"), F.lit("0")).alias("brand_id"),
        "amount",
        "event_date",
    )


def action_facts(valid: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The distinct facts of a batch (amounts compare as numbers)."""
    return fact_rows(valid, by).distinct()


def insight_rows(valid: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct customer, day, platform, gender, channel and province combinations."""
    return valid.select(
        *by,
        "user_id",
        "event_date",
        platform_code("source").alias("platform_code"),
        "gender",
        channel_code("user_source").alias("channel_code"),
        "province",
    ).distinct()


def ledger_append(valid: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One ledger row per valid event, repeats kept."""
    return valid.select(*by, *LEDGER_COLUMNS)


def ledger_with_backlog(backlog: DataFrame, valid: DataFrame) -> DataFrame:
    """The earlier ledger plus this batch's rows."""
    return backlog.select(*LEDGER_COLUMNS).unionByName(ledger_append(valid))
