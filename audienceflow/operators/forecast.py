"""What each customer will spend in the next 30 days.

The forecast lies between the customer's last 30 days and their average over
eight such periods. How much the last period counts is learned: it is the weight
that would have forecast the two latest known periods with the least error.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audienceflow.plans.warehouse import materialize

PERIOD_DAYS = 30
AVERAGED = 8
#: Periods held back in turn to judge the weights.
JUDGED = 2
#: Weights of the last period. All keep both parts: the average alone is slow to
#: follow a customer, the last period alone is mostly chance.
WEIGHTS = (0.3, 0.4, 0.5, 0.6, 0.7)


def _blend(spent: Column, last: int, weight: Column) -> Column:
    """Forecast of the period after number ``last``; greater numbers lie further back."""
    earlier = [F.get(spent, F.lit(last + i)) for i in range(AVERAGED)]
    return weight * earlier[0] + (1 - weight) * sum(earlier[1:], earlier[0]) / AVERAGED


def value_forecast(ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer known 30 days before ``as_of``: past, forecast and actual spend of 30 days.

    Only rows up to that day enter the forecast. Missing amounts count as nothing.
    """
    age = F.datediff(F.lit(as_of).cast("date"), "event_date")
    rows = ledger.where(F.col("user_id").isNotNull() & (age >= 0)).select(
        "user_id", "amount", F.floor(age / PERIOD_DAYS).alias("period")
    )

    def spent_in(period: int) -> Column:
        amount = F.sum(F.when(F.col("period") == period, F.col("amount")))
        return F.coalesce(amount, F.lit(0)).cast("decimal(28,2)")

    periods = [spent_in(p) for p in range(1, 1 + JUDGED + AVERAGED)]
    customers = materialize(
        rows.groupBy("user_id")
        .agg(F.max("period").alias("oldest"), spent_in(0).alias("actual_amount"), F.array(*periods).alias("past"))
        .where("oldest >= 1")
        .select("user_id", "actual_amount", F.col("past")[0].alias("past_amount"), F.col("past").cast("array<double>").alias("spent"))
    )
    spent = F.col("spent")
    errors = [
        F.struct(
            F.sum(sum(F.abs(F.get(spent, F.lit(p)) - _blend(spent, p + 1, F.lit(w))) for p in range(JUDGED))).alias("error"),
            F.lit(w).alias("weight"),
        )
        for w in WEIGHTS
    ]
    # One row, whatever the number of customers.
    learned = F.broadcast(customers.agg(F.array_min(F.array(*errors)).alias("best")).select("best.weight"))
    return customers.crossJoin(learned).select(
        "user_id", "past_amount", _blend(spent, 0, F.col("weight")).alias("forecast_amount"), "actual_amount"
    )
