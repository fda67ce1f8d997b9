"""One job per published table or report.

Every function takes a SparkSession and the folder holding the input tables
(``landing_events``, ``ledger_backlog``, ``known_consumers``, ``known_brands``
and ``landing_runs`` as Parquet) and returns a DataFrame. Histories, registries,
the ledger and grades are written to a new warehouse under the shared checkpoint
folder and read back from there. Nothing is collected except the run day, a
single scalar from the small run log.

Single-run jobs treat the whole feed as one batch against the initial state,
with "today" = the latest run day of the run log. Replay jobs (``*_history``,
registries, ``current_profile`` ...) follow the run log: successful runs in
start order, failed attempts skipped, a batch run again replacing itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audienceflow.functions.quartile_aggregate import register_quartiles
from audienceflow.operators import affinity, attribution, dimensions, facts, forecast, identities, profiles, quality, reporting, scoring
from audienceflow.operators.quartiles import approx_quartiles
from audienceflow.operators.relational import not_in
from audienceflow.plans.replay import Replay
from audienceflow.plans.warehouse import Warehouse, materialize, scratch_root
from audienceflow.sources import tables
from audienceflow.sources.landing import typed_feed


# -- shared inputs -----------------------------------------------------------


def _typed(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return typed_feed(tables.landing(spark, folder), extra)


def _valid(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return _typed(spark, folder, extra).where(F.col("valid"))


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return facts.ledger_with_backlog(tables.ledger_backlog(spark, folder), _valid(spark, folder))


def _as_of(spark: SparkSession, folder: str):
    return tables.latest_run_date(tables.landing_runs(spark, folder))


def _summary(spark: SparkSession, folder: str) -> DataFrame:
    """The activity summary, materialized once: quartiles read it several times."""
    return materialize(scoring.activity_summary(_ledger(spark, folder), _as_of(spark, folder)))


def _graded(spark: SparkSession, folder: str, approximate: bool = False) -> DataFrame:
    ledger = _ledger(spark, folder)
    return scoring.rfm_scores(
        ledger, _as_of(spark, folder), approximate=approximate, summary=_summary(spark, folder)
    )


def _replay(spark: SparkSession, folder: str) -> Replay:
    return Replay(
        _typed(spark, folder),
        tables.ledger_backlog(spark, folder),
        tables.known_brands(spark, folder),
        tables.known_consumers(spark, folder),
        tables.landing_runs(spark, folder),
    )


def _stored(table: str, rows: DataFrame) -> DataFrame:
    """Write a table's rows by batch and day, and return what is stored.

    Rows without a batch belong to one batch, the whole feed.
    """
    spark = rows.sparkSession
    wh = Warehouse(spark, scratch_root(spark, table))
    run = wh.new_run()
    by_batch = rows if "batch_id" in rows.columns else rows.withColumn("batch_id", F.lit(0))
    wh.write_batches(table, run, by_batch)
    return wh.read_run(table, run).select(*rows.columns)


def _stored_registry(table: str, ids: DataFrame) -> DataFrame:
    wh = Warehouse(ids.sparkSession, scratch_root(ids.sparkSession, table))
    wh.replace(table, ids)
    return wh.read(table)


# -- feed and quality --------------------------------------------------------


def feed_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing row with its analytic columns typed once."""
    return _typed(spark, folder)


def invalid_events(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the rows the job ignores, then count them per batch and raw value."""
    wh = Warehouse(spark, scratch_root(spark, "quarantine"))
    run = wh.new_run()
    wh.write_batches("event_quarantine", run, quality.quarantine_rows(tables.landing(spark, folder)))
    return quality.invalid_events(wh.read_run("event_quarantine", run))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals(_typed(spark, folder))


def duplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_events(tables.landing(spark, folder))


def user_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.user_attribute_conflicts(tables.landing(spark, folder))


def brand_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.brand_name_conflicts(_valid(spark, folder))


def run_health(spark: SparkSession, folder: str) -> DataFrame:
    return quality.run_health(tables.landing_runs(spark, folder))


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_files(tables.landing(spark, folder), tables.landing_runs(spark, folder))


# -- dimensions --------------------------------------------------------------


def brand_increment(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.new_brands(_valid(spark, folder), tables.known_brands(spark, folder)).select(
        "brand_id", "brand_name"
    )


def consumer_increment(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.new_consumers(
        _typed(spark, folder), tables.known_consumers(spark, folder)
    ).select(*dimensions.CONSUMER_COLUMNS)


def consumer_variants(spark: SparkSession, folder: str, with_date: bool = False) -> DataFrame:
    """with_date: tell combinations apart by event day as well."""
    return dimensions.consumer_variants(_typed(spark, folder), tables.known_consumers(spark, folder), with_date)


def consumer_versions(spark: SparkSession, folder: str) -> DataFrame:
    """How each customer's attributes changed from batch to batch."""
    return dimensions.consumer_versions(_typed(spark, folder))


def unseen_users_null_aware(spark: SparkSession, folder: str) -> DataFrame:
    candidates = _typed(spark, folder).select("user_id").distinct()
    return not_in(candidates, tables.known_consumers(spark, folder), "user_id")


def customer_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids grouped to persons by shared phones and messaging accounts."""
    return identities.customer_identities(tables.landing(spark, folder))


# -- facts, ledger and grading ----------------------------------------------


def action_increment(spark: SparkSession, folder: str) -> DataFrame:
    return facts.action_facts(_valid(spark, folder))


def action_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return _stored("action_ledger", _ledger(spark, folder))


def activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.activity_summary(_ledger(spark, folder), _as_of(spark, folder))


def frequency_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.frequency_quartiles(_summary(spark, folder))


def monetary_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.monetary_quartiles(_summary(spark, folder))


def recency_anchor(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.recency_anchor(_ledger(spark, folder))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: how recent, frequent and valuable is each customer's activity?"""
    return _stored("rfm_scores", _graded(spark, folder))


def approx_frequency_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_quartiles(scoring.frequency_values(_summary(spark, folder)), "v")


def approx_monetary_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_quartiles(scoring.monetary_values(_summary(spark, folder)), "v")


def approx_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return _graded(spark, folder, approximate=True)


def profile_increment(spark: SparkSession, folder: str) -> DataFrame:
    grades = _graded(spark, folder)
    return profiles.latest_graded_activity(facts.action_facts(_valid(spark, folder)), grades)


def insight_increment(spark: SparkSession, folder: str) -> DataFrame:
    return facts.insight_rows(_valid(spark, folder))


# -- reports -----------------------------------------------------------------


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.daily_active_users(_typed(spark, folder, extra=("order_amount",)))


def approx_daily_users(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.approx_daily_users(_typed(spark, folder))


def brand_activity(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.brand_activity(_typed(spark, folder))


def approx_brand_reach(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.approx_brand_reach(_typed(spark, folder))


def audience_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.audience_breakdown(insight_increment(spark, folder))


def approx_audience_reach(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.approx_audience_reach(insight_increment(spark, folder))


def channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.channel_mix(_typed(spark, folder))


def daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.daily_spend(_ledger(spark, folder))


def user_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.user_activity_span(_ledger(spark, folder))


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first month came back in later months."""
    return reporting.customer_retention(_ledger(spark, folder))


def campaign_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with the last campaign its customer met before it."""
    return attribution.campaign_attribution(tables.landing(spark, folder))


def trailing_audience_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Customers each audience group reached in the last 30 days, from stored daily sketches."""
    path = f"{scratch_root(spark, 'audience-reach')}/daily"
    sketches = reporting.audience_sketches(insight_increment(spark, folder))
    sketches.write.partitionBy("event_date").parquet(path)
    return reporting.trailing_reach(spark.read.schema(sketches.schema).parquet(path))


def brand_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Which brands share more customers than chance would give?"""
    return affinity.brand_affinity(_valid(spark, folder))


def brand_order_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Typical order amounts per brand, in whole units, by the quartiles that SQL text can call."""
    register_quartiles(spark)
    orders = _valid(spark, folder).where("brand_id IS NOT NULL AND amount <> 0")
    return spark.sql(
        """
        WITH units AS (
          SELECT brand_id, CAST(amount AS BIGINT) AS units, count(*) AS copies FROM {orders} GROUP BY ALL),
        counted AS (SELECT *, sum(copies) OVER (PARTITION BY brand_id) AS amounts FROM units),
        found AS (SELECT brand_id, amounts, quartiles(units, copies) AS q FROM counted GROUP BY brand_id, amounts)
        SELECT brand_id, amounts, q[0] AS q1, q[1] AS median, q[2] AS q3 FROM found
        """,
        orders=orders,
    )


def customer_value_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast and actual spend of every customer in the last 30 days of the run log."""
    return forecast.value_forecast(_ledger(spark, folder), _as_of(spark, folder))


def grade_distribution(spark: SparkSession, folder: str) -> DataFrame:
    ledger = _ledger(spark, folder)
    summary = _summary(spark, folder)
    graded = scoring.grade(summary, scoring.thresholds(summary, ledger), keep=("total_amount",))
    return reporting.grade_distribution(graded)


# -- run-by-run histories ----------------------------------------------------


def brand_history(spark: SparkSession, folder: str) -> DataFrame:
    return _stored("brand_history", _replay(spark, folder).brand_history())


def brand_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The ids known before the first batch and those of the stored history."""
    history = brand_history(spark, folder)
    return _stored_registry("brand_registry", dimensions.registry(tables.known_brands(spark, folder), history, "brand_id"))


def consumer_history(spark: SparkSession, folder: str) -> DataFrame:
    return _stored("consumer_history", _replay(spark, folder).consumer_history())


def consumer_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The ids known before the first batch and those of the stored history."""
    history = consumer_history(spark, folder)
    return _stored_registry("consumer_registry", dimensions.registry(tables.known_consumers(spark, folder), history, "user_id"))


def action_history(spark: SparkSession, folder: str) -> DataFrame:
    return _stored("action_history", _replay(spark, folder).action_history())


def insight_history(spark: SparkSession, folder: str) -> DataFrame:
    return _stored("insight_history", _replay(spark, folder).insight_history())


def activity_summary_history(spark: SparkSession, folder: str) -> DataFrame:
    return _replay(spark, folder).summary_history()


def rfm_thresholds_history(spark: SparkSession, folder: str) -> DataFrame:
    return _replay(spark, folder).thresholds_report()


def rfm_score_history(spark: SparkSession, folder: str) -> DataFrame:
    return _replay(spark, folder).score_history()


def grade_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return _replay(spark, folder).grade_transitions()


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    return _replay(spark, folder).segment_migration()


def segment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every grade combination (groups and customers) run by run."""
    return _replay(spark, folder).segment_trend()


def profile_history(spark: SparkSession, folder: str) -> DataFrame:
    return _stored("profile_history", _replay(spark, folder).profile_history())


def profile_history_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Profile rows of every successful run, replays included: what did a replay change?"""
    return _replay(spark, folder).profile_by_run().select("run_id", "batch_id", *profiles.PROFILE_COLUMNS)


def current_profile(spark: SparkSession, folder: str) -> DataFrame:
    return _replay(spark, folder).current_profile()


def customer_overview(spark: SparkSession, folder: str) -> DataFrame:
    return _replay(spark, folder).customer_overview()
