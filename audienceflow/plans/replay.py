"""Run-by-run history of the nightly job, computed as one set-based plan.

The run log lists every attempt. Replaying it means: take the successful runs
in start order; run r processes the landing rows of its batch with "today" =
its run day, against the state earlier runs left; failed attempts are skipped
and a batch run again replaces its own earlier effects.

Instead of executing the nightly job once per run (rescanning the ledger every
time), every history here is derived in one pass from the run schedule:

* a batch enters the ledger at its first successful run, so ledger rows are
  tagged with that run's sequence number and belong to every later run whose
  horizon contains their day. Rows are summed per group, batch and day first; a
  group's daily totals then lie side by side, and the horizon slides over them
  from run to run without copying them between tasks;
* a brand id or customer is registered by the first batch, in run order, that
  brings it; later batches -- and replays, which see the same registry minus
  their own rows -- never add it again;
* per-batch outputs (facts, insights, profiles) come from the batch's last
  successful run, which replaces the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audienceflow.operators import dimensions, facts, profiles, scoring
from audienceflow.operators.facts import LEDGER_COLUMNS
from audienceflow.operators.scoring import GRADES, HORIZON_DAYS, K
from audienceflow.plans.warehouse import materialize


def run_schedule(runs: DataFrame) -> DataFrame:
    """Successful runs in start order.

    Columns: run_id, batch_id, as_of (the run day), seq (1, 2, ... in start
    order), first_seq / last_seq (the batch's first and last successful run)
    and last_run_id. The run log has one row per nightly attempt, so the
    ordering window over it is small.
    """
    ok = runs.where(F.col("status") == "succeeded").select(
        "run_id", "batch_id", F.col("run_date").alias("as_of"), "started_at"
    )
    seq = F.row_number().over(Window.orderBy("started_at", "run_id"))
    by_batch = Window.partitionBy("batch_id")
    with_seq = ok.withColumn("seq", seq)
    return with_seq.select(
        "run_id",
        "batch_id",
        "as_of",
        "seq",
        F.min("seq").over(by_batch).alias("first_seq"),
        F.max("seq").over(by_batch).alias("last_seq"),
        F.max_by("run_id", "seq").over(by_batch).alias("last_run_id"),
    )


SUMMARY = ("event_count", "total_amount", "last_date", "first_date")


def _once(value: Column) -> Column:
    """The value, worked out once per row however often later columns use it."""
    return F.explode(F.array(value))


def _summary(days: Column) -> list[Column]:
    """The summary of an array of daily totals."""
    money = "decimal(28,2)"
    return [c.alias(name) for name, c in zip(SUMMARY, (
        F.aggregate(days, F.lit(0).cast("long"), lambda a, day: a + day["n"]),
        F.aggregate(days, F.lit(None).cast(money), lambda a, day: F.coalesce((a + day["amount"]).cast(money), a, day["amount"])),
        F.array_max(days["day"]), F.array_min(days["day"]),
    ), strict=True)]


class Replay:
    """All run-by-run histories over one set of inputs.

    ``typed`` is the typed landing feed (every batch), ``backlog`` the ledger
    rows written before the first batch, ``known_brands`` and
    ``known_consumers`` the initial registries and ``runs`` the run log.
    """

    def __init__(
        self,
        typed: DataFrame,
        backlog: DataFrame,
        known_brands: DataFrame,
        known_consumers: DataFrame,
        runs: DataFrame,
        horizon_days: int = HORIZON_DAYS,
    ) -> None:
        self.typed = typed
        self.backlog = backlog.select(*LEDGER_COLUMNS)
        self.known_brands = known_brands.select("brand_id")
        self.known_consumers = known_consumers.select("user_id")
        self.runs = runs
        self.horizon_days = horizon_days
        self.schedule = run_schedule(runs)
        self.batches = self.schedule.select(
            "batch_id", "first_seq", "last_seq", "last_run_id"
        ).distinct()
        self._days: DataFrame | None = None
        self._cuts: DataFrame | None = None

    # -- inputs per batch ---------------------------------------------------

    def landed(self) -> DataFrame:
        """Typed landing rows of batches that ran successfully, with first_seq."""
        return self.typed.join(self.batches.select("batch_id", "first_seq"), "batch_id")

    def landed_valid(self) -> DataFrame:
        return self.landed().where(F.col("valid"))

    def ledger(self) -> DataFrame:
        """The final ledger: backlog plus every processed batch's valid rows once."""
        return self.backlog.unionByName(self.landed_valid().select(*LEDGER_COLUMNS))

    def _ledger_by_seq(self, backlog: DataFrame | None = None) -> DataFrame:
        backlog = (self.backlog if backlog is None else backlog).withColumn("seq", F.lit(0))
        batch_rows = self.landed_valid().select(*LEDGER_COLUMNS, F.col("first_seq").alias("seq"))
        return backlog.unionByName(batch_rows)

    # -- grading per run ----------------------------------------------------

    def _groups(self) -> DataFrame:
        """Per K its daily totals in one row, written once: every run's summary comes from them."""
        if self._days is None:
            self._days = materialize(self._groups_plan())
        return self._days

    def _groups_plan(self) -> DataFrame:
        first_run = self.schedule.agg(F.min("as_of")).first()[0]  # one scalar from the small run log
        # Landed rows stay however old they are: they tell which batches a group was active in.
        backlog = self.backlog.where(scoring.horizon_filter(first_run, self.horizon_days))
        daily = (
            self._ledger_by_seq(backlog)
            .where(F.col("event_date").isNotNull())
            .groupBy(*K, "seq", F.col("event_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").cast("decimal(28,2)").alias("amount"))
        )
        # A fixed number of partitions: adaptive execution would merge groups that are small
        # now, but a row for every run comes out of each.
        spread = daily.repartition(int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions")), *K)
        # At most one element per batch and day, however many rows a group has.
        return spread.join(F.broadcast(self._horizon_changes()), "day", "left").groupBy(*K).agg(
            F.collect_list(F.struct("seq", "day", "n", "amount", "changes")).alias("days")
        )

    def _starts(self) -> DataFrame:
        return self.schedule.select("seq", "first_seq", F.date_sub("as_of", self.horizon_days).alias("start"))

    def _horizon_changes(self) -> DataFrame:
        """day, changes: the runs at which a day leaves the horizon, or is in it again (one row per day)."""
        starts = self._starts().withColumn("before", F.lag("start").over(Window.orderBy("seq")))
        low, high = F.least("before", "start"), F.greatest("before", "start")
        moved = starts.where("before <> start").select("seq", F.explode(F.sequence(F.date_add(low, 1), high)).alias("day"))
        return moved.groupBy("day").agg(F.collect_list("seq").alias("changes"))

    def summary_history(self) -> DataFrame:
        """Activity summary per (run_id, K) over that run's ledger and horizon.

        Made from the groups' daily totals whenever it is read, never stored: it has
        a row for every run that a group was active before.
        """
        return self._per_run(self._groups())

    def _summary_plan(self) -> DataFrame:
        return self._per_run(self._groups_plan())

    def _per_run(self, groups: DataFrame, own_batch: bool = False) -> DataFrame:
        """The summary of every group and run; ``own_batch``: where the run's batch has rows of the group."""
        spans = self._spans(groups, own_batch).select(*K, F.inline("spans")).where("event_count > 0")
        runs = F.broadcast(self.schedule.select("run_id", "seq"))
        return spans.select(*K, *SUMMARY, F.explode("runs").alias("seq")).join(runs, "seq").select(
            "run_id", *K, *SUMMARY, F.datediff("last_date", "first_date").alias("span_days")
        )

    def _spans(self, groups: DataFrame, own_batch: bool = False) -> DataFrame:
        """Per K, an array of spans of runs that see the same rows of the group, with their summary.

        A summary only changes when a batch brings rows or a day leaves the horizon,
        so it is worked out once for all runs in between.
        """
        runs = F.sort_array(F.collect_list(F.struct("seq", "first_seq", "start"))).alias("all_runs")
        changes = F.concat(F.transform("days.seq", lambda seq: F.greatest(seq, F.lit(1))), F.flatten(
            F.transform("days.changes", lambda seqs: F.coalesce(seqs, F.array().cast("array<int>")))
        ))
        points = groups.crossJoin(F.broadcast(self._starts().agg(runs))).select(
            *K, "days", "all_runs", _once(F.sort_array(F.array_distinct(changes))).alias("points")
        )

        def span(first: Column, i: Column) -> Column:
            last = F.coalesce(F.get("points", i + 1) - 1, F.size("all_runs"))
            seqs, start = F.sequence(first, F.greatest(first, last)), F.get("all_runs", first - 1)["start"]
            if own_batch:
                seqs = F.filter(seqs, lambda seq: F.array_contains("days.seq", F.get("all_runs", seq - 1)["first_seq"]))
            return F.struct(first.alias("first"), seqs.alias("runs"), start.alias("start"))

        seen = F.transform(F.transform("points", span), lambda s: F.struct(s.alias("span"), F.filter(
            "days", lambda day: (day["seq"] <= s["first"]) & (day["day"] > s["start"])
        ).alias("days")))
        return points.select(*K, _once(F.transform(seen, lambda s: F.struct(
            s["span"]["first"].alias("first"), s["span"]["runs"].alias("runs"), *_summary(s["days"])
        ))).alias("spans"))

    def anchor_history(self) -> DataFrame:
        """The latest ledger day as each run saw it (no horizon)."""
        per_seq = self._ledger_by_seq().groupBy("seq").agg(F.max("event_date").alias("day"))
        # One row per run and one for the backlog.
        so_far = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        runs = self.schedule.select("run_id", "seq").join(per_seq, "seq", "full_outer")
        return runs.withColumn("anchor_date", F.max("day").over(so_far)).where(F.col("run_id").isNotNull()).select("run_id", "anchor_date")

    def thresholds_history(self) -> DataFrame:
        """The cut points of every run (written once)."""
        if self._cuts is None:
            self._cuts = materialize(scoring.thresholds(self.summary_history(), by=["run_id"], anchor=self.anchor_history()))
        return self._cuts

    def score_history(self, own_batch: bool = False) -> DataFrame:
        """Grades per (run_id, K) as each successful run computed them.

        ``own_batch``: only of groups that the run's own batch has rows of.
        """
        summary = self._per_run(self._groups(), own_batch)
        return scoring.grade(summary, self.thresholds_history(), by=["run_id"])

    def thresholds_report(self) -> DataFrame:
        cuts = self.thresholds_history()
        return self.schedule.select("run_id", "as_of").join(cuts, "run_id", "left").select(
            "run_id",
            "as_of",
            F.date_sub("as_of", self.horizon_days).alias("horizon_start"),
            "fq1", "fmedian", "fq3", "mq1", "mmedian", "mq3", "anchor_date",
        )

    def _paired_grades(self) -> DataFrame:
        """Each run's grades next to the previous successful run's, per K.

        Both come from the group's own row, so nothing is joined but the cut points.
        Runs before and after which it has no grades are left out.
        """
        spans = self._spans(self._groups())
        # A span's first run follows the last one of the span before.
        spans = spans.select(*K, F.inline(F.transform("spans", lambda s, i: F.struct(
            s.alias("now"), F.when(i > 0, F.get("spans", i - 1)).alias("before")
        )))).where("now.event_count > 0 OR before.event_count > 0")
        runs = F.when(F.col("now.event_count") > 0, F.col("now.runs")).otherwise(F.array("now.first"))
        cuts = F.struct("fq1", "fq3", "mq1", "mq3", "anchor_date")
        exact = scoring.in_cents(self.thresholds_history())
        graded = self.schedule.select("run_id", "seq").join(exact, "run_id").select("run_id", "seq", cuts.alias("cuts"))
        graded = graded.withColumn("cuts_before", F.lag("cuts").over(Window.orderBy("seq"))).where("seq > 1")
        pairs = spans.select(*K, *[F.struct(*[F.col(side)[c].alias(c) for c in SUMMARY]).alias(side) for side in ("now", "before")],
                             F.col("now.first").alias("first"), F.explode(runs).alias("seq")).join(F.broadcast(graded), "seq")
        prev = F.when(F.col("seq") == F.col("first"), F.col("before")).otherwise(F.col("now"))

        def side(name: str, summary: Column, cuts: str) -> list[Column]:
            found = scoring.grades(lambda c: summary[c] if c in SUMMARY else F.col(cuts)[c])
            return [F.when(summary["event_count"] > 0, c).alias(f"{name}_{g}") for c, g in zip(found, GRADES, strict=True)]

        pairs = pairs.select("run_id", *K, "now", "cuts", "cuts_before", _once(prev).alias("prev"))
        both = F.struct(*side("prev", F.col("prev"), "cuts_before"), *side("new", F.col("now"), "cuts"))
        return pairs.select("run_id", *K, _once(both).alias("both")).select("run_id", *K, "both.*")

    def grade_transitions(self) -> DataFrame:
        p = self._paired_grades()
        changed = None
        for g in GRADES:
            c = ~F.col(f"prev_{g}").eqNullSafe(F.col(f"new_{g}"))
            changed = c if changed is None else changed | c
        return p.where(changed).select(
            "run_id", *K,
            F.col("prev_monetary_grade").alias("prev_monetary"),
            F.col("prev_recency_grade").alias("prev_recency"),
            F.col("prev_frequency_grade").alias("prev_frequency"),
            F.col("new_monetary_grade").alias("new_monetary"),
            F.col("new_recency_grade").alias("new_recency"),
            F.col("new_frequency_grade").alias("new_frequency"),
        )

    def segment_migration(self) -> DataFrame:
        p = self._paired_grades()

        def segment(side: str):
            parts = [F.col(f"{side}_{g}") for g in GRADES]
            return F.when(parts[0].isNotNull(), F.concat_ws("-", *parts))

        return (
            p.select("run_id", segment("prev").alias("prev_segment"), segment("new").alias("new_segment"))
            .groupBy("run_id", "prev_segment", "new_segment")
            .agg(F.count(F.lit(1)).alias("groups"))
        )

    def segment_trend(self) -> DataFrame:
        """Groups and customers per grade combination at every successful run."""
        scores = self.score_history().join(self.schedule.select("run_id", "as_of"), "run_id")
        segment = F.concat_ws("-", *[F.col(g) for g in GRADES])
        return scores.groupBy("run_id", "as_of", segment.alias("segment")).agg(
            F.count(F.lit(1)).alias("groups"), F.countDistinct("user_id").alias("users")
        )

    # -- dimensions ---------------------------------------------------------

    def brand_history(self) -> DataFrame:
        """Each brand id registered once, by the first batch in run order that brings it."""
        per_batch = dimensions.new_brands(self.landed_valid(), self.known_brands, by=("batch_id",))
        with_seq = per_batch.join(self.batches.select("batch_id", "first_seq"), "batch_id")
        first = F.min("first_seq").over(Window.partitionBy("brand_id"))
        return (
            with_seq.withColumn("_first", first)
            .where(F.col("first_seq") == F.col("_first"))
            .select("batch_id", "brand_id", "brand_name", "event_date")
        )

    def consumer_history(self) -> DataFrame:
        """Each customer registered once, by the first batch in run order that brings it."""
        per_batch = dimensions.new_consumers(self.landed(), self.known_consumers, by=("batch_id",))
        with_seq = per_batch.join(self.batches.select("batch_id", "first_seq"), "batch_id")
        first = F.min("first_seq").over(Window.partitionBy("user_id"))
        return (
            with_seq.withColumn("_first", first)
            .where(F.col("first_seq") == F.col("_first"))
            .select("batch_id", *dimensions.CONSUMER_COLUMNS, "event_date")
        )

    def brand_registry(self) -> DataFrame:
        return dimensions.registry(self.known_brands, self.brand_history(), "brand_id")

    def consumer_registry(self) -> DataFrame:
        return dimensions.registry(self.known_consumers, self.consumer_history(), "user_id")

    # -- facts, insights, profiles -----------------------------------------

    def action_history(self) -> DataFrame:
        return facts.action_facts(self.landed_valid(), by=("batch_id",))

    def insight_history(self) -> DataFrame:
        return facts.insight_rows(self.landed_valid(), by=("batch_id",))

    def profile_by_run(self) -> DataFrame:
        """profile_increment of every successful run: its batch's facts, its own grades."""
        facts_by_batch = self.action_history()
        facts_by_run = facts_by_batch.join(self.schedule.select("run_id", "batch_id"), "batch_id")
        prof = profiles.latest_graded_activity(
            facts_by_run.drop("batch_id"), self.score_history(own_batch=True), by=["run_id"]
        )
        return prof.join(self.schedule.select("run_id", "batch_id"), "run_id")

    def profile_history(self) -> DataFrame:
        """Each batch's profile rows from its last successful run."""
        last = self.batches.select("batch_id", F.col("last_run_id").alias("run_id"))
        return self.profile_by_run().join(last, ["run_id", "batch_id"], "left_semi").select(
            "batch_id", *profiles.PROFILE_COLUMNS
        )

    def current_profile(self) -> DataFrame:
        """Each customer's latest day across the whole profile history, merged per type."""
        return profiles.latest_profile(self.profile_history())

    def customer_overview(self) -> DataFrame:
        attrs = self.consumer_history().select(
            "user_id", "gender", "province", "city", "created_date", "birth_date"
        )
        return self.current_profile().join(attrs, "user_id", "left")
