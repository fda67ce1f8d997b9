"""Builders for small, made-up landing rows used by the tests.

Every value here is invented for the tests; unnamed feed columns are NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from audienceflow.sources.landing import FEED_COLUMNS

LANDING_DDL = ", ".join(
    [f"{c} string" for c in FEED_COLUMNS]
    + ["batch_id bigint", "landing_file string", "landed_at timestamp"]
)

GOLDEN_HEADER = (
    "shoulv_userid", "businesstype", "actiontype", "user_source", "source",
    "ent_id", "ent_name", "order_amount", "analysis_date",
)

# A hand-checked batch: duplicates, an invalid row, a NULL amount, a late row
# and a row exactly on the horizon. Invented for the tests.
GOLDEN = [
    ("u1", "1", "1", "online", "APP", "9", "Alpha", "100.50", "2024-06-30"),
    ("u1", "1", "1", "online", "APP", "9", "Alpha", "100.50", "2024-06-30"),
    ("u1", "1", "1", "online", "APP", "9", "Alpha", "0.75", "2024-06-10"),
    ("u1", "1", "2", "offline", "H5", "10", "Alpha", "20.00", "2024-06-30"),
    ("u1", "2", "1", "online", "APP", "20", "Beta", "40.00", "2024-06-24"),
    ("u1", "2", "1", "online", "APP", "20", "Beta", None, "2024-06-20"),
    ("u2", "1", "1", "online", "H5", "20", "Beta", "30.00", "2024-06-23"),
    ("u2", "1", "1", "online", "H5", "20", "Beta", "30.00", "2024-06-01"),
    ("u2", "1", "1", "online", "H5", "20", "Beta", "30.00", "2024-01-03"),
    ("u3", "1", "1", None, None, None, None, None, "2024-05-31"),
    ("u4", "2", "2", "Online", "web", "30", "Gamma", "60.00", "2024-05-30"),
    ("u5", "1", "1", "online", "APP", "30", "Gamma", "999.00", "2024-01-02"),
    ("u6", "0", "1", "online", "APP", "40", "Delta", "5.00", "2024-06-30"),
]


def landing(
    spark: SparkSession,
    header: tuple[str, ...],
    rows: list[tuple],
    batch_id: int = 1,
    landed_at: dt.datetime = dt.datetime(2024, 7, 1, 1, 0, 0),
) -> DataFrame:
    """Landing rows with the given feed columns set and all others NULL."""
    full = []
    for r in rows:
        values = dict(zip(header, r))
        full.append(
            tuple(values.get(c) for c in FEED_COLUMNS)
            + (batch_id, f"landing/{batch_id}/feed.csv", landed_at)
        )
    return spark.createDataFrame(full, LANDING_DDL)


def empty_ids(spark: SparkSession, column: str) -> DataFrame:
    return spark.createDataFrame([], f"{column} string")


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [],
        "user_id string, business_type string, action_type string, amount decimal(18,2), event_date date",
    )
