"""The warehouse: fifteen output tables on Parquet, safe to replay per batch.

Layout under one root folder (any Hadoop path):

* increments and registries are single folders, replaced as a whole;
* histories, the event archive, the action ledger and the grades live under
  ``<table>/batch_id=<N>/run=<R>/event_date=<D>/`` (grades without the day
  level). Every run writes folders of its own and never touches another's;
* ``batch_commits`` gets one row per batch when a run has written everything.
  The newest commit names the run that counts for its batch, and every reader
  follows it. A stopped run is never read, and the run before it stays valid;
* the state before the first batch is copied in once, at initialisation (the
  ledger's earlier rows as batch 0).

Registries are derived, never patched: the registry "as it stood" for batch N
is the initial ids plus every id that other batches' histories hold. They are
rebuilt after the batch's increment and history are written.

Reads pass an explicit schema, so empty or missing tables read as empty frames.
Folders of superseded runs stay for audits; a retention job may drop them.

A rewritten warehouse (``plans.upkeep``) holds all batches up to then in one merged
run, stored under ``<table>-by-day/run=<R>/event_date=<D>/`` with the batch in a
column (grades and the quarantine without the day level). A backfill stores its runs
the same way, with each row's own run in a column too: a folder per batch, run and day
would leave thousands of files, most of them tiny. Later runs write and publish folders
of their own as before, and a batch that is run again no longer counts in the merged run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from audienceflow.sources.landing import FEED_COLUMNS

BRAND = "brand_id string, brand_name string"
CONSUMER = (
    "user_id string, created_date date, city string, phone string, province string, "
    "source_type string, country string, birth_date date, gender string, channel string"
)
FACT = (
    "user_id string, business_type string, action_type string, channel_code string, "
    "brand_id string, amount decimal(18,2)"
)
LEDGER = "user_id string, business_type string, action_type string, amount decimal(18,2)"
GRADES = (
    "user_id string, business_type string, action_type string, monetary_grade string, "
    "recency_grade string, frequency_grade string"
)
PROFILE = (
    "user_id string, business_type string, action_type string, channel_code string, "
    "brand_id string, amount decimal(28,2), monetary_grade string, recency_grade string, "
    "frequency_grade string"
)
INSIGHT = "user_id string, platform_code string, gender string, channel_code string, province string"
ARCHIVE = ", ".join(f"{c} string" for c in FEED_COLUMNS)

DAY = "event_date date"
BATCH = "batch_id bigint"

# name -> (schema of stored columns, partitioned by batch, partitioned by day)
TABLES: dict[str, tuple[str, bool, bool]] = {
    "event_archive": (ARCHIVE, True, True),
    "brand_increment": (BRAND, False, False),
    "brand_history": (BRAND, True, True),
    "brand_registry": ("brand_id string", False, False),
    "consumer_increment": (CONSUMER, False, False),
    "consumer_history": (CONSUMER, True, True),
    "consumer_registry": ("user_id string", False, False),
    "action_increment": (f"{FACT}, {DAY}", False, False),
    "action_history": (FACT, True, True),
    "action_ledger": (LEDGER, True, True),
    "rfm_scores": (GRADES, True, False),
    "profile_increment": (f"{PROFILE}, {DAY}", False, False),
    "profile_history": (PROFILE, True, True),
    "insight_increment": ("user_id string, event_date date, platform_code string, gender string, "
                          "channel_code string, province string", False, False),
    "insight_history": (INSIGHT, True, True),
}
# Invalid landing rows, unchanged, with the reason they were set aside. Kept
# next to the fifteen output tables, not counted among them.
QUARANTINE = ARCHIVE + ", reason string"
# One row per finished run and batch, added as the run's last step; latest_day is
# the latest event day of the batch's ledger rows.
COMMITS = "batch_id bigint, run string, latest_day date, run_as_of date, committed_at timestamp"
SIDE_TABLES = {
    "event_quarantine": (QUARANTINE, True, False),
    "batch_commits": (COMMITS, False, False),
}

# Names of merged runs begin with this, those of other runs with "r". Runs that are
# stored together have the name of their merged run before their own.
MERGED = "merged-"
# The column of a merged run that names each row's own run, where it has several.
OWN_RUN = "own_run"
# A merged day gets one file for every so many bytes.
DAY_FILE_BYTES = 256 * 1024 * 1024

# Copies of the state that existed before the first batch.
INITIAL = {
    "known_brands": "brand_id string",
    "known_consumers": "user_id string",
}
OUTPUT_TABLES = tuple(TABLES)
TABLES.update(SIDE_TABLES)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names, also set on the context.

    ``spark.checkpoint.dir`` (or the context's checkpoint directory) is used
    as given. A session without one uses a folder beside its tables, under
    ``spark.sql.warehouse.dir``.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/audienceflow/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it from there.

    Used where one intermediate feeds several branches of a plan: Spark does
    not share differently pruned copies of an aggregate, so without this the
    branches would each recompute it from the source.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _schema(spark: SparkSession, ddl: str) -> StructType:
    return spark.createDataFrame([], ddl).schema


class Warehouse:
    """Reads and writes of the job's tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths and existence -------------------------------------------------

    def path(self, table: str, batch_id: int | None = None, run: str | None = None) -> str:
        parts = [self.root, table]
        parts += [f"batch_id={batch_id}"] if batch_id is not None else []
        parts += [f"run={run}"] if run is not None else []
        return "/".join(parts)

    def _existing(self, paths: list[str]) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        fs = jvm.org.apache.hadoop.fs.Path(self.root).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [p for p in paths if fs.exists(jvm.org.apache.hadoop.fs.Path(p))]

    def has_batch(self, table: str, batch_id: int) -> bool:
        """True when a run of the batch alone, finished or not, wrote rows of the table."""
        return bool(self._existing([self.path(table, batch_id)]))

    # -- runs -----------------------------------------------------------------

    @staticmethod
    def new_run() -> str:
        """A name for the folders of one run."""
        return f"r{uuid.uuid4().hex}"

    @classmethod
    def new_merged_run(cls) -> str:
        return f"{MERGED}{cls.new_run()}"

    def newest_commits(self) -> DataFrame:
        newest = F.max_by(F.struct("run", "latest_day", "run_as_of"), "committed_at").alias("c")
        return self.read("batch_commits").groupBy("batch_id").agg(newest).select("batch_id", "c.*")

    def published(self) -> dict[int, str]:
        """The run that counts for each batch (one entry per night)."""
        return {row["batch_id"]: row["run"] for row in self.newest_commits().collect()}

    def latest_day(self, without: int) -> dt.date | None:
        """The latest ledger day of all batches but one, from their commits."""
        return self.newest_commits().where(F.col("batch_id") != without).agg(F.max("latest_day")).first()[0]

    def commit(self, commits: DataFrame) -> None:
        """Publish finished runs: rows of batch_id, run, latest_day and run_as_of."""
        rows = commits.withColumn("committed_at", F.current_timestamp()).to(_schema(self.spark, COMMITS))
        rows.coalesce(1).write.mode("append").parquet(self.path("batch_commits"))

    # -- reads ----------------------------------------------------------------

    def full_schema(self, table: str) -> str:
        if table in INITIAL:
            return INITIAL[table]
        cols, by_batch, by_day = TABLES[table]
        parts = [cols] + ([DAY] if by_day else []) + ([BATCH] if by_batch else [])
        return ", ".join(parts)

    def read(self, table: str, runs: Mapping[int, str] | None = None) -> DataFrame:
        """A table as published, or of the given run per batch; only their folders are listed."""
        return self._read(table, runs, [])

    def located(self, table: str) -> DataFrame:
        """The published rows of a table, with the file that holds each and its place there."""
        return self._read(table, None, [
            F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_bytes"),
            F.col("_metadata.row_index").alias("_row"),
        ])

    def _read(self, table: str, runs: Mapping[int, str] | None, places: list[Column]) -> DataFrame:
        schema = _schema(self.spark, self.full_schema(table))
        reader, merged = self.spark.read.schema(schema), {}
        if table in TABLES and TABLES[table][1]:
            runs = self.published() if runs is None else runs
            for batch, run in runs.items():
                if run.startswith(MERGED):
                    merged.setdefault(self._merged_path(table, run), {})[batch] = run
            paths = self._existing([self.path(table, batch, run) for batch, run in runs.items() if not run.startswith(MERGED)])
        else:
            paths = self._existing([self.path(table)])
        found = [reader.option("basePath", self.path(table)).parquet(*paths).select(*schema.names, *places)] if paths else []
        for folder in self._existing(list(merged)):
            own = merged[folder]
            rows = self._merged_rows(table, folder).where(F.col("batch_id").isin(list(own)))
            counts = F.col(OWN_RUN).isNull() | F.col(OWN_RUN).isin(sorted(set(own.values())))
            found.append(rows.where(counts).select(*schema.names, *places))
        if found:
            return reduce(DataFrame.unionByName, found)
        empty = self.spark.createDataFrame([], schema)
        kinds = {"_file": "string", "_bytes": "bigint", "_row": "bigint"} if places else {}
        return empty.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in kinds.items()])

    def _merged_path(self, table: str, run: str) -> str:
        """The folder of a merged run, or of one that is stored in it."""
        merged = "-".join(run.split("-")[:2])
        return f"{self.root}/{table}-by-day/run={merged}"

    def _merged_rows(self, table: str, folder: str) -> DataFrame:
        schema = _schema(self.spark, f"{self.full_schema(table)}, {OWN_RUN} string")
        return self.spark.read.schema(schema).parquet(folder)

    def day_files(self, table: str) -> DataFrame:
        """event_date, row_count, files and bytes of the published rows; only file footers and batches are read."""
        files = self.located(table).groupBy("event_date", "_file", "_bytes").agg(F.count(F.lit(1)).alias("n"))
        return files.groupBy("event_date").agg(
            F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("files"), F.sum("_bytes").alias("bytes")
        )

    def rows_per_run(self, table: str, job: str) -> DataFrame:
        """run, n: the rows that each run of one job wrote; their names begin with the job's."""
        if job.startswith(MERGED):
            written = self._merged_rows(table, self._merged_path(table, job)).withColumnRenamed(OWN_RUN, "run")
        else:
            schema = _schema(self.spark, f"{self.full_schema(table)}, run string")
            written = self.spark.read.schema(schema).parquet(self.path(table)).where(F.col("run").startswith(job))
        return written.groupBy("run").agg(F.count(F.lit(1)).alias("n"))

    def read_run(self, table: str, run: str) -> DataFrame:
        """What one run wrote to a table, whichever batches those rows belong to."""
        schema = _schema(self.spark, f"{self.full_schema(table)}, run string")
        return self.spark.read.schema(schema).parquet(self.path(table)).where(F.col("run") == run).drop("run")

    # -- writes ---------------------------------------------------------------

    def _columns(self, table: str) -> list[str]:
        cols, _, by_day = TABLES[table] if table in TABLES else (INITIAL[table], False, False)
        names = _schema(self.spark, cols).fieldNames()
        return names + (["event_date"] if by_day else [])

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace a whole unpartitioned table (increments, registries), even with no rows."""
        (
            df.select(*self._columns(table))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .parquet(self.path(table))
        )

    def write_batch(self, table: str, batch_id: int, run: str, df: DataFrame) -> None:
        """Write one run's rows of one batch, by day where the table has days."""
        _, by_batch, by_day = TABLES[table]
        assert by_batch, f"{table} is not stored per batch"
        out = df.select(*self._columns(table))
        if by_day:
            # Rows of one day go to one writer; adaptive execution splits a hot
            # day and merges small ones, so files stay few and evenly sized.
            out = out.hint("rebalance", "event_date")
        writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if by_day:
            writer = writer.partitionBy("event_date")
        writer.parquet(self.path(table, batch_id, run))

    def write_batches(self, table: str, run: str | Column, df: DataFrame) -> None:
        """Write rows of many batches at once; run: one name, or each row's."""
        _, by_batch, by_day = TABLES[table]
        days = ["event_date"] if by_day else []
        (
            df.select(*self._columns(table), "batch_id", F.lit(run).alias("run"))
            .hint("rebalance", "batch_id", *days)
            .write.mode("append")
            .partitionBy("batch_id", "run", *days)
            .parquet(self.path(table))
        )

    def write_merged(self, table: str, merged: str, df: DataFrame, run: Column | None = None) -> None:
        """Write rows of many batches as one merged run; run: each row's own, if it holds several.

        Tables without event days are written as they come, without a shuffle.
        """
        own = [] if run is None else [run.alias(OWN_RUN)]
        out = df.select(*self._columns(table), "batch_id", *own)
        if not TABLES[table][2]:
            out.write.parquet(self._merged_path(table, merged))
            return
        # Batches lie together in a day's files, so that readers of one batch skip most of them.
        days = out.hint("rebalance", "event_date").sortWithinPartitions("event_date", "batch_id")
        days.write.partitionBy("event_date").parquet(self._merged_path(table, merged))

    def write_days(self, table: str, run: str, located: DataFrame, days: DataFrame) -> None:
        """Write rows of many batches as one merged run with few files per event day.

        ``located`` comes from another warehouse's ``located``, ``days`` from its
        ``day_files``. A row's place in its file decides which file of a large day it
        goes to, so a task that runs again deals its rows alike.
        """
        wanted = days.select(
            F.col("event_date").alias("_day"), (F.lit(1) + F.floor(F.col("bytes") / DAY_FILE_BYTES)).alias("_files")
        )
        dealt = located.join(F.broadcast(wanted), F.col("event_date").eqNullSafe(F.col("_day")))
        part = F.pmod(F.xxhash64("_file", "_row"), F.col("_files")).alias("_part")
        (
            dealt.select(*self._columns(table), "batch_id", part)
            .repartition("event_date", "_part").drop("_part")
            .sortWithinPartitions("event_date", "batch_id")
            .write.partitionBy("event_date").parquet(self._merged_path(table, run))
        )

    def initialise(self, known_brands: DataFrame, known_consumers: DataFrame, backlog: DataFrame) -> None:
        """The state before the first batch: initial registries and ledger backlog."""
        known_brands.select("brand_id").write.mode("overwrite").parquet(self.path("known_brands"))
        known_consumers.select("user_id").write.mode("overwrite").parquet(self.path("known_consumers"))
        self.replace(table="brand_registry", df=self.read("known_brands"))
        self.replace(table="consumer_registry", df=self.read("known_consumers"))
        run = self.new_run()
        self.write_batch("action_ledger", 0, run, backlog)
        self.commit(backlog.agg(F.max("event_date").alias("latest_day")).select(
            F.lit(0).alias("batch_id"), F.lit(run).alias("run"), "latest_day", F.lit(None).alias("run_as_of")
        ))
