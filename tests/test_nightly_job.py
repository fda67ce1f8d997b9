"""The nightly job end to end on a hand-checked batch, and its replay safety."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from audienceflow.operators import scoring
from audienceflow.plans.nightly import STEPS, run_batch, table_sizes
from audienceflow.plans.warehouse import Warehouse
from audienceflow.sources.landing import FEED_COLUMNS
from tests.rows import GOLDEN, GOLDEN_HEADER, empty_ids, empty_ledger, landing

AS_OF = dt.date(2024, 6, 30)


def fresh_warehouse(spark, known_brands=None, known_consumers=None) -> Warehouse:
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="audienceflow-wh-"))
    wh.initialise(
        known_brands if known_brands is not None else empty_ids(spark, "brand_id"),
        known_consumers if known_consumers is not None else empty_ids(spark, "user_id"),
        empty_ledger(spark),
    )
    return wh


def sizes(wh: Warehouse) -> dict[str, int]:
    return {r["table_name"]: r["row_count"] for r in table_sizes(wh).collect()}


@pytest.fixture(scope="module")
def golden(spark):
    wh = fresh_warehouse(spark)
    counts = run_batch(wh, landing(spark, GOLDEN_HEADER, GOLDEN), 1, AS_OF)
    return wh, counts


def test_golden_row_counts(golden):
    _, counts = golden
    assert counts["event_archive"] == 12
    assert counts["action_ledger"] == 12
    assert counts["action_increment"] == 11
    assert counts["insight_increment"] == 11
    assert counts["brand_increment"] == 3
    assert counts["consumer_increment"] == 6
    assert counts["rfm_scores"] == 6
    assert counts["profile_increment"] == 4


def test_golden_brands_take_the_greatest_id_as_text(golden):
    wh, _ = golden
    got = {(r["brand_id"], r["brand_name"]) for r in wh.read("brand_increment").collect()}
    assert got == {("9", "Alpha"), ("20", "Beta"), ("30", "Gamma")}


def test_golden_consumers_include_users_whose_rows_are_all_invalid(golden):
    wh, _ = golden
    got = {r["user_id"] for r in wh.read("consumer_increment").collect()}
    assert got == {"u1", "u2", "u3", "u4", "u5", "u6"}


def test_golden_grades(golden):
    wh, _ = golden
    got = {
        (r["user_id"], r["business_type"], r["action_type"]): (
            r["monetary_grade"], r["recency_grade"], r["frequency_grade"])
        for r in wh.read("rfm_scores").collect()
    }
    assert got == {
        ("u1", "1", "1"): ("1", "1", "1"),
        ("u1", "1", "2"): ("3", "1", "3"),
        ("u1", "2", "1"): ("2", "1", "2"),
        ("u2", "1", "1"): ("2", "2", "1"),
        ("u3", "1", "1"): ("3", "2", "3"),
        ("u4", "2", "2"): ("2", "3", "3"),
    }


def test_golden_cut_points(spark, golden):
    wh, _ = golden
    ledger = wh.read("action_ledger")
    summary = scoring.activity_summary(ledger, AS_OF)
    cuts = scoring.thresholds(summary, ledger).collect()[0]
    assert (cuts["fq1"], cuts["fmedian"], cuts["fq3"]) == (1, 1.5, 3)
    assert (cuts["mq1"], cuts["mmedian"], cuts["mq3"]) == (30, 60, 145.5)
    assert cuts["anchor_date"] == AS_OF


def test_golden_profile_keeps_each_users_latest_day_and_worst_grades(golden):
    wh, _ = golden
    got = {
        (r["user_id"], r["business_type"]): (
            r["action_type"], r["channel_code"], r["brand_id"], r["amount"],
            r["monetary_grade"], r["recency_grade"], r["frequency_grade"], r["event_date"])
        for r in wh.read("profile_increment").collect()
    }
    assert got == {
        ("u1", "1"): ("2", "2", "9", Decimal("120.50"), "3", "1", "3", dt.date(2024, 6, 30)),
        ("u2", "1"): ("1", "1", "20", Decimal("30.00"), "2", "2", "1", dt.date(2024, 6, 23)),
        ("u3", "1"): ("1", "2", "0", Decimal("0.00"), "3", "2", "3", dt.date(2024, 5, 31)),
        ("u4", "2"): ("2", "2", "30", Decimal("60.00"), "2", "3", "3", dt.date(2024, 5, 30)),
    }


def test_golden_quarantine_holds_the_invalid_row_unchanged(golden):
    wh, _ = golden
    rows = wh.read("event_quarantine").collect()
    assert [(r["shoulv_userid"], r["businesstype"], r["reason"]) for r in rows] == [("u6", "0", "zero")]


def _second_batch(spark):
    header = ("shoulv_userid", "businesstype", "actiontype", "ent_id", "ent_name", "order_amount",
              "analysis_date", "city")
    rows = [
        ("u1", "1", "1", "9", "Renamed", "10.00", "2024-07-01", "Elsewhere"),
        ("u7", "1", "3", "11", "Alpha", None, "2024-07-01", "Lakeside"),
        (None, "2", "1", "12", "Nameless", None, "2024-07-01", None),
    ]
    return landing(spark, header, rows, batch_id=2)


def test_second_batch_adds_only_unseen_keys(spark, golden):
    wh = fresh_warehouse(spark)
    run_batch(wh, landing(spark, GOLDEN_HEADER, GOLDEN), 1, AS_OF)
    run_batch(wh, _second_batch(spark), 2, dt.date(2024, 7, 2))
    brands = {(r["brand_id"], r["brand_name"]) for r in wh.read("brand_increment").collect()}
    # A known id under a new name adds nothing; a known name with a new greatest id returns.
    assert brands == {("11", "Alpha"), ("12", "Nameless")}
    users = {r["user_id"] for r in wh.read("consumer_increment").collect()}
    assert users == {"u7"}
    # A known customer keeps the attributes of its first batch.
    u1 = wh.read("consumer_history").where(F.col("user_id") == "u1").collect()
    assert len(u1) == 1 and u1[0]["city"] is None


def test_rerunning_a_finished_batch_changes_nothing(spark):
    wh = fresh_warehouse(spark)
    run_batch(wh, landing(spark, GOLDEN_HEADER, GOLDEN), 1, AS_OF)
    run_batch(wh, _second_batch(spark), 2, dt.date(2024, 7, 2))
    before = sizes(wh)
    run_batch(wh, _second_batch(spark), 2, dt.date(2024, 7, 2))
    assert sizes(wh) == before


@pytest.mark.parametrize("stopped_after", range(1, len(STEPS)))
def test_a_stopped_run_is_replaced_by_the_next_one(spark, stopped_after):
    clean = fresh_warehouse(spark)
    run_batch(clean, landing(spark, GOLDEN_HEADER, GOLDEN), 1, AS_OF)
    run_batch(clean, _second_batch(spark), 2, dt.date(2024, 7, 2))

    wh = fresh_warehouse(spark)
    run_batch(wh, landing(spark, GOLDEN_HEADER, GOLDEN), 1, AS_OF)
    run_batch(wh, _second_batch(spark), 2, dt.date(2024, 7, 2), steps=STEPS[:stopped_after])
    run_batch(wh, _second_batch(spark), 2, dt.date(2024, 7, 2))
    assert sizes(wh) == sizes(clean)


def test_an_empty_batch_empties_the_increments_and_keeps_the_histories(spark):
    wh = fresh_warehouse(spark)
    run_batch(wh, landing(spark, GOLDEN_HEADER, GOLDEN), 1, AS_OF)
    counts = run_batch(wh, landing(spark, GOLDEN_HEADER, []), 2, dt.date(2024, 7, 1))
    after = sizes(wh)
    for t in ("brand_increment", "consumer_increment", "action_increment", "insight_increment",
              "profile_increment"):
        assert after[t] == 0 and counts[t] == 0
    assert after["action_history"] == 11 and after["event_archive"] == 12
    assert after["rfm_scores"] == 12  # the batch is graded again against the unchanged ledger


def test_a_known_null_user_never_blocks_new_users(spark):
    known = spark.createDataFrame([(None,), ("u1",)], "user_id string")
    wh = fresh_warehouse(spark, known_consumers=known)
    run_batch(wh, landing(spark, GOLDEN_HEADER, GOLDEN), 1, AS_OF)
    users = {r["user_id"] for r in wh.read("consumer_increment").collect()}
    assert users == {"u2", "u3", "u4", "u5", "u6"}


def test_csv_columns_bind_by_header_name(spark):
    from audienceflow.sources.landing import read_landing_csv

    folder = tempfile.mkdtemp(prefix="audienceflow-csv-")
    header = list(reversed(FEED_COLUMNS))
    with open(os.path.join(folder, "feed.csv"), "w") as f:
        f.write(",".join(header) + "\n")
        for r in GOLDEN:
            values = dict(zip(GOLDEN_HEADER, r))
            f.write(",".join(values.get(c) or "" for c in header) + "\n")
    df = read_landing_csv(spark, folder, batch_id=1)
    def key(row):
        return tuple("" if v is None else v for v in row)

    got = sorted((tuple(r[c] or None for c in GOLDEN_HEADER) for r in df.collect()), key=key)
    assert got == sorted(GOLDEN, key=key)


def test_a_rerun_detects_what_the_stopped_run_left(spark):
    from audienceflow.plans.nightly import NightlyRun

    wh = fresh_warehouse(spark)
    batch = landing(spark, GOLDEN_HEADER, GOLDEN)
    NightlyRun(wh, batch, 1, AS_OF).run(steps=STEPS[:2])
    rerun = NightlyRun(wh, batch, 1, AS_OF)
    rerun.run()
    assert rerun.prior_output["committed"] is False
    assert set(rerun.prior_output["tables"]) == {"event_archive", "brand_history"}
    again = NightlyRun(wh, batch, 1, AS_OF)
    again.run()
    assert again.prior_output["committed"] is True
