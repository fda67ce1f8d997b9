"""Recency, frequency and monetary (RFM) grading over the action ledger.

An activity group is K = (user_id, business_type, action_type), compared as
exact text with NULL forming its own value. Over a trailing horizon (180 days
before the run day, no upper bound) each group gets a row count, a spend total
and its first and last day. Global cut points then grade every group:

* monetary  '1' if total + 0.01 > q3, '3' if total - 0.01 < q1, else '2', with
  quartiles of the non-zero totals truncated to whole units; every group is '3'
  when nobody spent;
* recency   '1' if the last day is within 7 days of the ledger's latest day
  (the anchor), '3' if more than 30 days before it, else '2';
* frequency like monetary, on the row count.

Every function takes optional extra key columns ``by`` (such as ``run_id``) so
that the same plan grades many runs in one pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audienceflow.functions.feed_columns import three_band_grade
from audienceflow.operators.quartiles import approx_quartiles, median_of_halves
from audienceflow.plans.warehouse import materialize

K = ("user_id", "business_type", "action_type")
HORIZON_DAYS = 180
RECENT_DAYS = 7
DORMANT_DAYS = 30
TOLERANCE = 0.01
GRADES = ("monetary_grade", "recency_grade", "frequency_grade")


def horizon_filter(as_of: dt.date | Column, horizon_days: int = HORIZON_DAYS) -> Column:
    """Rows later than as_of minus the horizon; no upper bound, NULL days drop."""
    start = F.date_sub(as_of if isinstance(as_of, Column) else F.lit(as_of), horizon_days)
    return F.col("event_date") > start


def summarize(ledger: DataFrame) -> DataFrame:
    """Per group: event_count, total_amount, last_date, first_date, span_days."""
    return (
        ledger.groupBy(*K)
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
            F.max("event_date").alias("last_date"),
            F.min("event_date").alias("first_date"),
        )
        .withColumn("span_days", F.datediff("last_date", "first_date"))
    )


def activity_summary(ledger: DataFrame, as_of: dt.date, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """The activity summary of one run: groups with a row inside the horizon."""
    return summarize(ledger.where(horizon_filter(as_of, horizon_days)))


def recency_anchor(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The latest event day of the whole ledger (no horizon)."""
    agg = F.max("event_date").alias("anchor_date")
    return ledger.groupBy(*by).agg(agg) if by else ledger.agg(agg)


def frequency_values(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return summary.select(*by, F.col("event_count").alias("v"))


def monetary_values(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Non-zero totals, truncated toward zero to whole units (0.50 counts as 0)."""
    t = F.col("total_amount")
    return summary.where(t.isNotNull() & (t != 0)).select(*by, t.cast("long").alias("v"))


def frequency_quartiles(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return median_of_halves(frequency_values(summary, by), "v", by)


def monetary_quartiles(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return median_of_halves(monetary_values(summary, by), "v", by)


def _renamed(q: DataFrame, prefix: str, by: Sequence[str]) -> DataFrame:
    return q.select(
        *by,
        F.col("q1").alias(f"{prefix}q1"),
        F.col("median").alias(f"{prefix}median"),
        F.col("q3").alias(f"{prefix}q3"),
    )


def thresholds(
    summary: DataFrame,
    ledger: DataFrame | None = None,
    by: Sequence[str] = (),
    approximate: bool = False,
    accuracy: int = 10000,
    anchor: DataFrame | None = None,
) -> DataFrame:
    """The cut points of a run: fq1, fmedian, fq3, mq1, mmedian, mq3, anchor_date.

    Ungrouped, this is exactly one row. Grouped by ``by``, one row per group of
    the anchor (quartiles NULL where a group has no values). The anchor comes
    from ``ledger`` unless given directly as ``by`` + ``anchor_date`` rows.
    """
    by = list(by)
    if approximate:
        fq = approx_quartiles(frequency_values(summary, by), "v", by, accuracy)
        mq = approx_quartiles(monetary_values(summary, by), "v", by, accuracy)
        quartiles = _renamed(fq, "f", by)
        money = _renamed(mq, "m", by)
        quartiles = quartiles.join(money, by, "full") if by else quartiles.crossJoin(money)
    else:
        quartiles = _both_quartiles(summary, by)
    if anchor is None:
        anchor = recency_anchor(ledger, by)
    return anchor.join(quartiles, by, "left") if by else anchor.crossJoin(quartiles)


def _both_quartiles(summary: DataFrame, by: list[str]) -> DataFrame:
    """Quartiles of counts (f) and spend (m), from one reading of the summary."""
    total = F.col("total_amount")
    values = F.array(
        F.struct(F.lit("f").alias("kind"), F.col("event_count").cast("long").alias("v")),
        F.struct(F.lit("m").alias("kind"), F.when(total != 0, total.cast("long")).alias("v")),
    )
    counted = summary.select(*by, F.inline(values)).where("v IS NOT NULL").groupBy(*by, "kind", "v").agg(F.count(F.lit(1)).alias("copies"))
    found = median_of_halves(materialize(counted), "v", [*by, "kind"], copies="copies")
    return found.groupBy(*by).agg(*[
        F.max(F.when(F.col("kind") == kind, F.col(q))).alias(f"{kind}{q}") for kind in ("f", "m") for q in ("q1", "median", "q3")
    ])


def grades(value: Callable[[str], Column]) -> list[Column]:
    """The three grades of a summary row; ``value`` gives its columns and its run's cut points by name."""
    anchor, last = value("anchor_date"), value("last_date")
    monetary = F.when(value("mq1").isNull(), F.lit("3")).otherwise(
        three_band_grade(value("total_amount"), value("mq1"), value("mq3"), TOLERANCE)
    )
    recency = (
        F.when(last > F.date_sub(anchor, RECENT_DAYS), F.lit("1"))
        .when(last < F.date_sub(anchor, DORMANT_DAYS), F.lit("3"))
        .otherwise(F.lit("2"))
    )
    frequency = three_band_grade(value("event_count"), value("fq1"), value("fq3"), TOLERANCE)
    return [c.alias(name) for c, name in zip((monetary, recency, frequency), GRADES, strict=True)]


def in_cents(cuts: DataFrame) -> DataFrame:
    """Cut points as the decimals that grading compares, so that no row turns them into decimals again."""
    return cuts.withColumns({c: F.col(c).cast("decimal(30,2)") for c in ("fq1", "fq3", "mq1", "mq3")})


def grade(
    summary: DataFrame, cuts: DataFrame, by: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Three grades for every summary row against its run's cut points.

    Grouped, the cut points are one row per run, which every task gets.
    ``keep`` names summary columns to carry along next to the grades.
    """
    by = list(by)
    if by:
        joined = summary.join(F.broadcast(in_cents(cuts)), by)
    else:
        # The cut points are one row by construction.
        joined = summary.crossJoin(F.broadcast(in_cents(cuts)))
    return joined.select(*by, *K, *grades(F.col), *keep)


def rfm_scores(
    ledger: DataFrame,
    as_of: dt.date,
    horizon_days: int = HORIZON_DAYS,
    approximate: bool = False,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Grades of every group in the horizon, whether or not the batch touched it.

    ``summary``, when given, is the run's activity summary already computed
    (for instance materialized once and shared with other outputs).
    """
    if summary is None:
        summary = activity_summary(ledger, as_of, horizon_days)
    cuts = thresholds(summary, ledger, approximate=approximate)
    return grade(summary, cuts)
