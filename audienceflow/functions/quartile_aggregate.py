"""Quartiles by the median-of-halves rule as an aggregate for SQL text.

After ``register_quartiles(spark)`` any query may write, grouped or not::

    SELECT city, quartiles(amount, 1) FROM orders GROUP BY city

The second argument says how often a value occurs. One task sees all values of a
group, so for large groups count equal values first and pass the counts.
Spark doesn't allow other aggregates beside one written in Python.
``operators.quartiles.median_of_halves`` gives the same numbers for groups with
very many different values.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def quartiles(values: pd.Series, copies: pd.Series) -> list[float] | None:
    """Lower quartile, median and upper quartile; NULL values are left out, none give NULL."""
    known = values.notna() & (copies > 0)
    if not known.any():
        return None
    order = np.argsort(values[known].to_numpy(dtype=float), kind="stable")
    ordered = values[known].to_numpy(dtype=float)[order]
    ends = np.cumsum(copies[known].to_numpy(dtype=np.int64)[order])
    n = int(ends[-1])
    half = max(n // 2, 1)
    pairs = [((half - 1) // 2, half // 2), ((n - 1) // 2, n // 2), (n - 1 - half // 2, n - 1 - (half - 1) // 2)]
    return [float(ordered[np.searchsorted(ends, pair, side="right")].mean()) for pair in pairs]


def register_quartiles(spark: SparkSession, name: str = "quartiles") -> None:
    """Make the aggregate callable from SQL text in this session."""
    spark.udf.register(name, F.pandas_udf(quartiles, "array<double>"))
