"""Reading the job's input tables from a folder of Parquet files.

The inputs of a deployment are:

* ``landing_events``  -- the raw feed, one row per delivered line, with the
  load columns ``batch_id``, ``landing_file`` and ``landed_at``;
* ``ledger_backlog``  -- action-ledger rows written before the first batch;
* ``known_consumers`` -- customer ids registered before the first batch;
* ``known_brands``    -- brand ids registered before the first batch;
* ``landing_runs``    -- the log of nightly runs (attempts, status, run day).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INPUT_TABLES = ("landing_events", "ledger_backlog", "known_consumers", "known_brands", "landing_runs")

LEDGER_SCHEMA = (
    "user_id string, business_type string, action_type string, "
    "amount decimal(18,2), event_date date"
)


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "landing_events")


def ledger_backlog(spark: SparkSession, folder: str) -> DataFrame:
    df = read_input(spark, folder, "ledger_backlog")
    return df.select(
        F.col("user_id").cast("string"),
        F.col("business_type").cast("string"),
        F.col("action_type").cast("string"),
        F.col("amount").cast("decimal(18,2)"),
        F.col("event_date").cast("date"),
    )


def known_consumers(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "known_consumers").select(F.col("user_id").cast("string"))


def known_brands(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "known_brands").select(F.col("brand_id").cast("string"))


def landing_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "landing_runs")


def latest_run_date(runs: DataFrame) -> dt.date | None:
    """The job's default "today": the latest run day in the run log.

    A single scalar from the small run log; returning it as a literal lets the
    horizon filter fold into constants and reach the ledger scan.
    """
    row = runs.agg(F.max("run_date").alias("d")).first()
    return row["d"] if row else None
