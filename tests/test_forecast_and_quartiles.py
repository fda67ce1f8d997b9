"""Spend forecasts, and quartiles called from SQL text. Rows not read from the tables are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from audienceflow import jobs
from audienceflow.functions.quartile_aggregate import register_quartiles
from audienceflow.operators.forecast import value_forecast

AS_OF = dt.date(2024, 6, 30)
LEDGER = "user_id string, business_type string, action_type string, amount decimal(18,2), event_date date"


def ledger(spark, rows):
    """Rows of customer, amount and age in days."""
    return spark.createDataFrame(
        [(user, "1", "1", amount, None if age is None else AS_OF - dt.timedelta(days=age)) for user, amount, age in rows], LEDGER
    ).withColumn("amount", F.col("amount").cast("decimal(18,2)"))


def test_forecast_periods_and_missing_values(spark):
    from decimal import Decimal as D

    rows = [("a", D(10), 0), ("a", D(5), 29), ("a", D(80), 30), ("a", D(8), 59), ("a", None, 60), ("a", D(99), -1),
            ("new", D(7), 29), ("old", D(3), 900), ("none", None, 45), (None, D(1), 40), ("undated", D(1), None)]
    found = {r.user_id: r for r in value_forecast(ledger(spark, rows), AS_OF).collect()}
    assert {u: (r.past_amount, r.actual_amount) for u, r in found.items()} == {
        "a": (D(88), D(15)), "old": (D(0), D(0)), "none": (D(0), D(0))}
    assert found["none"].forecast_amount == 0 and 0 < found["a"].forecast_amount < 88
    assert value_forecast(ledger(spark, []), AS_OF).count() == 0


def test_forecast_beats_the_last_period_without_looking_ahead(spark, sf001):
    rows = jobs.customer_value_forecast(spark, sf001).collect()
    assert len(rows) >= 300
    error = lambda column: sum(abs(float(r.actual_amount) - float(r[column])) for r in rows)
    assert error("forecast_amount") < error("past_amount")

    def reached(column):
        best = sorted(rows, key=lambda r: (-r[column], r.user_id))[: len(rows) // 5]
        return float(sum(r.actual_amount for r in best))

    assert reached("forecast_amount") >= 0.95 * reached("past_amount")

    as_of = jobs._as_of(spark, sf001)
    later = F.col("event_date") > F.date_sub(F.lit(as_of), 30)
    other = jobs._ledger(spark, sf001).withColumn("amount", F.when(later, F.lit(1).cast("decimal(18,2)")).otherwise(F.col("amount")))
    again = {r.user_id: r.forecast_amount for r in value_forecast(other, as_of).collect()}
    assert again == pytest.approx({r.user_id: r.forecast_amount for r in rows})


def plain_quartiles(values):
    values, n = sorted(values), len(values)
    h = max(n // 2, 1)
    mean = lambda i, j: (values[i] + values[j]) / 2
    return [mean((h - 1) // 2, h // 2), mean((n - 1) // 2, n // 2), mean(n - 1 - h // 2, n - 1 - (h - 1) // 2)]


def test_quartiles_from_sql_grouped_or_not(spark):
    register_quartiles(spark)
    draw = random.Random(3)
    groups = {g: [draw.randint(-5, 40) for _ in range(g)] for g in range(1, 14)} | {99: [1, 2, 3, 4, 5]}
    rows = [(g, v) for g, values in groups.items() for v in values]
    spark.createDataFrame(rows + [(1, None), (100, None)], "g int, v int").createOrReplaceTempView("made_up_values")
    found = {r.g: r.q for r in spark.sql("SELECT g, quartiles(v, 1) AS q FROM made_up_values GROUP BY g").collect()}
    assert found == {g: plain_quartiles(values) for g, values in groups.items()} | {100: None}
    assert found[99] == [1.5, 3.0, 4.5]
    counted = "SELECT quartiles(v, c) AS q FROM (SELECT v, count(*) AS c FROM made_up_values GROUP BY v)"
    assert spark.sql(counted).first().q == plain_quartiles([v for _, v in rows])
