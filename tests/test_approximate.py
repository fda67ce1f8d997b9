"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from audienceflow import jobs
from audienceflow.operators import scoring


def _within_count(approx: int, exact: int) -> bool:
    return abs(approx - exact) <= 2 if exact < 40 else abs(approx - exact) <= 0.05 * exact


def _sorted_values(df) -> list:
    return [r[0] for r in df.orderBy("v").select("v").collect()]


def _rank_bounds(values, p):
    n = len(values)
    lo = values[max(0, math.floor((p - 0.01) * n))]
    hi = values[min(n - 1, math.ceil((p + 0.01) * n))]
    return lo, hi


def test_daily_users_within_five_percent(spark, sf001):
    exact = {r["event_date"]: (r["users"], r["events"]) for r in jobs.daily_active_users(spark, sf001).collect()}
    approx = {r["event_date"]: (r["users"], r["events"]) for r in jobs.approx_daily_users(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for day, (users, events) in approx.items():
        assert events == exact[day][1]
        assert _within_count(users, exact[day][0]), day


def test_brand_reach_within_five_percent(spark, sf001):
    exact = {r["brand_id"]: (r["users"], r["events"]) for r in jobs.brand_activity(spark, sf001).collect()}
    approx = {r["brand_id"]: (r["users"], r["events"]) for r in jobs.approx_brand_reach(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for brand, (users, events) in approx.items():
        assert events == exact[brand][1] and _within_count(users, exact[brand][0])


def test_audience_reach_within_five_percent(spark, sf001):
    keys = ("province", "gender", "platform_code", "channel_code")
    exact = {tuple(r[k] for k in keys): r["users"] for r in jobs.audience_breakdown(spark, sf001).collect()}
    approx = {tuple(r[k] for k in keys): r["users"] for r in jobs.approx_audience_reach(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    assert all(_within_count(approx[k], exact[k]) for k in exact)


def test_approximate_quartiles_within_one_percent_of_rank(spark, sf001):
    summary = jobs.activity_summary(spark, sf001)
    for values_df, job in (
        (scoring.frequency_values(summary), jobs.approx_frequency_quartiles),
        (scoring.monetary_values(summary), jobs.approx_monetary_quartiles),
    ):
        values = _sorted_values(values_df)
        got = job(spark, sf001).collect()[0]
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            lo, hi = _rank_bounds(values, p)
            assert lo <= got[name] <= hi, (job.__name__, name)


def test_approximate_grades_differ_only_near_a_cut_point(spark, sf001):
    k = ["user_id", "business_type", "action_type"]
    summary = jobs.activity_summary(spark, sf001)
    bands = {}
    for grade, values_df, value in (
        ("monetary_grade", scoring.monetary_values(summary), "total_amount"),
        ("frequency_grade", scoring.frequency_values(summary), "event_count"),
    ):
        values = _sorted_values(values_df)
        bands[grade] = (value, [_rank_bounds(values, p) for p in (0.25, 0.75)])

    exact = jobs.rfm_scores(spark, sf001).alias("e")
    approx = jobs.approx_rfm_scores(spark, sf001).alias("a")
    s = summary.alias("s")

    def same_k(left, right):
        cond = None
        for c in k:
            e = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
            cond = e if cond is None else cond & e
        return cond

    joined = exact.join(approx, same_k("e", "a"), "full_outer").join(s, same_k("e", "s"), "left")
    assert joined.where(F.col("e.recency_grade").isNull() | F.col("a.recency_grade").isNull()).count() == 0
    assert joined.where(F.col("e.recency_grade") != F.col("a.recency_grade")).count() == 0
    for grade, (value, cut_bands) in bands.items():
        for r in joined.where(F.col(f"e.{grade}") != F.col(f"a.{grade}")).select(f"s.{value}").collect():
            v = float(r[0])
            assert any(lo - 0.01 <= v <= hi + 0.01 for lo, hi in cut_bands), (grade, v, cut_bands)
