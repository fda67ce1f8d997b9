"""The nightly job: one landing batch against the warehouse state.

Steps, in order (each writes one or more tables):

1. ``event_archive``   valid rows, 62 raw columns, by event day; invalid
                       rows unchanged, with their reason, to the quarantine;
2. ``brands``          brand history, then increment, against the registry
                       as it stood; then the brand registry is rebuilt;
3. ``consumers``       the same for customers, from all rows of the batch;
4. ``facts``           distinct action facts: history, then increment;
5. ``ledger``          every valid row appended to the ledger *before* grading,
                       so the batch counts toward its own grades;
6. ``grades``          activity summary over the horizon, global cut points,
                       grades stored per batch (never joined across runs);
7. ``profiles``        this batch's facts joined to this run's grades;
8. ``insights``        distinct audience-insight rows.

Every run writes folders of its own and publishes them after its last step;
registries, grades and readers see the newest published run of each batch. So a
rerun after a stop at any step, or a second full run, ends with the same tables,
and a stopped run never counts, whatever ran in between. ``steps`` runs some of
the steps only, which publishes nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from audienceflow.functions.feed_columns import blank_to_null, is_valid_business, iso_day
from audienceflow.operators import dimensions, facts, profiles, quality, scoring
from audienceflow.plans.warehouse import OUTPUT_TABLES, TABLES, Warehouse, materialize
from audienceflow.sources.landing import FEED_COLUMNS, typed_feed

log = logging.getLogger(__name__)

STEPS = ("event_archive", "brands", "consumers", "facts", "ledger", "grades", "profiles", "insights")
# Output tables stored per batch, where an earlier run of a batch can be found.
BATCH_TABLES = tuple(t for t in OUTPUT_TABLES if TABLES[t][1])


class NightlyRun:
    """One run of the nightly job over one batch."""

    def __init__(
        self,
        warehouse: Warehouse,
        landing: DataFrame,
        batch_id: int,
        as_of: dt.date,
        horizon_days: int = scoring.HORIZON_DAYS,
    ) -> None:
        self.wh = warehouse
        self.spark: SparkSession = warehouse.spark
        self.batch_id = int(batch_id)
        self.as_of = as_of
        self.horizon_days = horizon_days
        self.landing = landing
        self.counts: dict[str, int] = {}
        self.prior_output: dict = {"tables": [], "committed": False}
        published = warehouse.published()
        self.finished_before = self.batch_id in published
        self.others = {batch: run for batch, run in published.items() if batch != self.batch_id}
        self.own = {self.batch_id: warehouse.new_run()}
        # The batch is read once and reused by every step; spilled to disk when large.
        raw = landing.select(*FEED_COLUMNS).withColumn("batch_id", F.lit(self.batch_id).cast("bigint"))
        self.raw = raw.persist(StorageLevel.MEMORY_AND_DISK)
        self.typed = typed_feed(self.raw)
        self.valid = self.typed.where(F.col("valid"))

    # -- helpers ----------------------------------------------------------------

    # Rows are counted while they are written (an observed metric, no extra
    # job). A plan the optimizer proved empty reports no metric; its table is
    # then counted from storage.

    @staticmethod
    def _observed(obs: Observation) -> int | None:
        try:
            return int(obs.get["rows"])
        except Exception:
            return None

    def _write(self, table: str, df: DataFrame) -> None:
        self.wh.write_batch(table, self.batch_id, self.own[self.batch_id], df)

    def _written(self, table: str) -> DataFrame:
        """What this run wrote."""
        return self.wh.read(table, self.own)

    def _write_batch(self, table: str, df: DataFrame) -> None:
        obs = Observation(f"{table}-{self.batch_id}")
        self._write(table, df.observe(obs, F.count(F.lit(1)).alias("rows")))
        n = self._observed(obs)
        self.counts[table] = n if n is not None else self._written(table).count()

    def _replace(self, table: str, df: DataFrame) -> None:
        obs = Observation(f"{table}-{self.batch_id}")
        self.wh.replace(table, df.observe(obs, F.count(F.lit(1)).alias("rows")))
        n = self._observed(obs)
        self.counts[table] = n if n is not None else self.wh.read(table).count()

    def _registry_before(self, history: str, key: str, initial: str) -> DataFrame:
        """Initial ids plus the ids of the other batches, as published."""
        return self.wh.read(initial).select(key).unionByName(self.wh.read(history, self.others).select(key))

    # -- steps ----------------------------------------------------------------

    def event_archive(self) -> None:
        """Valid rows to the archive; the others, unchanged, to the quarantine."""
        keep = is_valid_business(blank_to_null(F.col("businesstype")))
        day = iso_day(blank_to_null(F.col("analysis_date"))).alias("event_date")
        self._write_batch("event_archive", self.raw.where(keep).select(*FEED_COLUMNS, day))
        self._write("event_quarantine", quality.quarantine_rows(self.raw))

    def brands(self) -> None:
        registry = self._registry_before("brand_history", "brand_id", "known_brands")
        self._write_batch("brand_history", dimensions.new_brands(self.valid, registry))
        written = self._written("brand_history")
        self._replace("brand_increment", written)
        self._replace(
            "brand_registry",
            dimensions.registry(self.wh.read("known_brands"), self.wh.read("brand_history", self.others | self.own), "brand_id"),
        )

    def consumers(self) -> None:
        registry = self._registry_before("consumer_history", "user_id", "known_consumers")
        self._write_batch("consumer_history", dimensions.new_consumers(self.typed, registry))
        written = self._written("consumer_history")
        self._replace("consumer_increment", written)
        self._replace(
            "consumer_registry",
            dimensions.registry(
                self.wh.read("known_consumers"), self.wh.read("consumer_history", self.others | self.own), "user_id"
            ),
        )

    def facts(self) -> None:
        self._write_batch("action_history", facts.action_facts(self.valid))
        self._replace("action_increment", self._written("action_history"))

    def ledger(self) -> None:
        self._write_batch("action_ledger", facts.ledger_append(self.valid))

    def grades(self) -> None:
        ledger = self.wh.read("action_ledger", self.others | self.own)
        # The summary feeds both quartile sets and the grading: read the ledger once.
        summary = materialize(scoring.activity_summary(ledger, self.as_of, self.horizon_days))
        # Commits hold the latest day of every other batch: no second look at the ledger.
        earlier = F.lit(self.wh.latest_day(without=self.batch_id)).cast("date")
        own = scoring.recency_anchor(self._written("action_ledger"))
        anchor = own.select(F.greatest("anchor_date", earlier).alias("anchor_date"))
        self._write_batch("rfm_scores", scoring.grade(summary, scoring.thresholds(summary, anchor=anchor)))

    def profiles(self) -> None:
        batch_facts = self._written("action_history")
        grades = self._written("rfm_scores")
        self._write_batch("profile_history", profiles.latest_graded_activity(batch_facts, grades))
        self._replace("profile_increment", self._written("profile_history"))

    def insights(self) -> None:
        self._write_batch("insight_history", facts.insight_rows(self.valid))
        self._replace("insight_increment", self._written("insight_history"))

    def detect_prior_output(self) -> dict:
        """What an earlier run of this batch left behind: tables and whether it finished."""
        # A finished run wrote every table, maybe together with other batches.
        tables = [t for t in BATCH_TABLES if self.finished_before or self.wh.has_batch(t, self.batch_id)]
        return {"tables": tables, "committed": self.finished_before}

    def publish(self) -> None:
        """Make this run the one that counts for its batch."""
        day = scoring.recency_anchor(self._written("action_ledger")).withColumnRenamed("anchor_date", "latest_day")
        self.wh.commit(day.select(
            F.lit(self.batch_id).alias("batch_id"), F.lit(self.own[self.batch_id]).alias("run"), "latest_day",
            F.lit(self.as_of).alias("run_as_of"),
        ))

    # -- running the steps --------------------------------------------------------

    def run(self, steps: Sequence[str] = STEPS, parallel: int = 4) -> dict[str, int]:
        """Run the given steps; returns rows written per table.

        Steps that do not depend on each other are submitted as concurrent
        Spark jobs; grading waits for the ledger, profiles for facts and
        grades. ``parallel=1`` runs them strictly in job order.
        """
        wanted = [s for s in STEPS if s in steps]
        first = [s for s in wanted if s not in ("grades", "profiles")]
        later = [s for s in wanted if s in ("grades", "profiles")]
        self.prior_output = self.detect_prior_output()
        if self.prior_output["tables"]:
            log.info(
                "batch %s: replacing earlier %s output in %s",
                self.batch_id,
                "complete" if self.prior_output["committed"] else "partial",
                ", ".join(self.prior_output["tables"]),
            )
        try:
            if parallel > 1 and len(first) > 1:
                with ThreadPoolExecutor(max_workers=parallel) as pool:
                    for f in [pool.submit(getattr(self, s)) for s in first]:
                        f.result()
            else:
                for s in first:
                    getattr(self, s)()
            for s in later:
                getattr(self, s)()
            if len(wanted) == len(STEPS):
                self.publish()
        finally:
            self.raw.unpersist()
        return dict(self.counts)


def run_batch(
    warehouse: Warehouse,
    landing: DataFrame,
    batch_id: int,
    as_of: dt.date,
    steps: Sequence[str] = STEPS,
) -> dict[str, int]:
    """Process one batch of landing rows; returns rows written per output table."""
    return NightlyRun(warehouse, landing, batch_id, as_of).run(steps)


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """The run report: one row per output table with the rows it wrote or holds."""
    rows = [(t, int(counts.get(t, 0))) for t in OUTPUT_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def table_sizes(warehouse: Warehouse) -> DataFrame:
    """Rows each output table holds, as one small frame (one count per table)."""
    parts = [
        warehouse.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in OUTPUT_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
