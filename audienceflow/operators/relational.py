"""Relational building blocks: anti joins with a registry, latest-day selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unseen_keys(df: DataFrame, registry: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in the registry.

    A plain anti join: a NULL key never matches, so NULL registry entries
    exclude nothing. The planner picks broadcast or sort-merge from the
    registry's size, so the registry may grow without bound.
    """
    return df.join(registry.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def not_in(candidates: DataFrame, registry: DataFrame, key: str) -> DataFrame:
    """``key NOT IN (registry)`` under SQL three-valued logic.

    An empty registry keeps every candidate, NULL too; otherwise a NULL
    candidate is never kept, and one NULL in the registry keeps nothing.

    Written as a plain anti join plus one global row of registry facts, instead
    of Spark's null-aware anti join, which always broadcasts the registry.
    """
    facts = registry.agg(
        F.count(F.lit(1)).alias("_entries"),
        F.count_if(F.col(key).isNull()).alias("_nulls"),
    )
    kept = unseen_keys(candidates, registry, key).crossJoin(F.broadcast(facts))
    keep = (F.col("_entries") == 0) | ((F.col("_nulls") == 0) & F.col(key).isNotNull())
    return kept.where(keep).drop("_entries", "_nulls")


def keep_latest_day(df: DataFrame, partition: Sequence[str], day: str = "event_date") -> DataFrame:
    """Rows on the greatest ``day`` of each partition, ties all kept; NULL days never chosen."""
    latest = F.max(day).over(Window.partitionBy(*partition))
    return (
        df.where(F.col(day).isNotNull())
        .withColumn("_latest", latest)
        .where(F.col(day) == F.col("_latest"))
        .drop("_latest")
    )


def null_safe_equal(cols: Sequence[str], left: str = "l", right: str = "r") -> Column:
    """Join condition treating NULL as equal to NULL on every column."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def broadcast_if_small(rows: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Send a narrow table that is already written to every task, if it has at most ``most`` rows."""
    return F.broadcast(rows) if rows.count() <= most else rows
