"""Physical plans: no Python evaluation, filters at the scan, no single-task sorts."""

from __future__ import annotations

import pytest

from audienceflow import jobs


def plan_text(df) -> str:
    """The formatted physical plan, with every scan's pushed filters and schema."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

ALL_JOBS = [
    "rfm_scores", "activity_summary", "frequency_quartiles", "monetary_quartiles",
    "profile_increment", "insight_increment", "brand_increment", "consumer_increment",
    "daily_active_users", "duplicate_events", "user_attribute_conflicts",
    "rfm_score_history", "grade_transitions", "current_profile", "customer_overview",
]


@pytest.mark.parametrize("name", ALL_JOBS)
def test_no_python_evaluation(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for node in PYTHON_NODES:
        assert node not in text, f"{name} evaluates Python: {node}"


def test_horizon_filter_reaches_the_ledger_scan(spark, sf0001):
    text = plan_text(jobs.activity_summary(spark, sf0001))
    assert "PushedFilters: [IsNotNull(event_date), GreaterThan(event_date," in text


def test_run_by_run_summaries_slide_over_daily_totals(spark, sf0001):
    text = plan_text(jobs._replay(spark, sf0001)._summary_plan())
    assert "GreaterThan(event_date," in text
    # The run schedule meets each group once; no row is matched with a range of runs.
    conditions = [line for line in text.splitlines() if "Join condition:" in line]
    assert conditions and all(line.endswith("None") for line in conditions)


def test_scan_reads_only_used_columns(spark, sf0001):
    text = plan_text(jobs.activity_summary(spark, sf0001))
    # The landing scan reads the five columns grading needs, not all 65.
    assert "ReadSchema: struct<shoulv_userid:string,businesstype:string,order_amount:string," \
           "actiontype:string,analysis_date:string>" in text
    assert "kw:string" not in text


def test_bucketed_quartiles_never_sort_all_values_in_one_partition(spark, sf0001):
    from audienceflow.operators.quartiles import median_of_halves
    from audienceflow.operators.scoring import frequency_values

    values = frequency_values(jobs.activity_summary(spark, sf0001))
    text = plan_text(median_of_halves(values, "v"))
    # The running count over values is partitioned by bucket; the only
    # unpartitioned window runs over per-bucket totals (one row per bucket).
    windows = [line for line in text.splitlines() if "windowspecdefinition(" in line]
    over_values = [w for w in windows if "v#" in w.split("windowspecdefinition(")[1].split("ASC")[0]]
    assert over_values
    assert all("windowspecdefinition(bucket#" in w for w in over_values)


def test_grade_transitions_never_shuffle_activity_groups_per_run(spark, sf0001):
    shuffles = [line for line in plan_text(jobs.grade_transitions(spark, sf0001)).splitlines() if line.startswith("Arguments: hashpartitioning(")]
    assert not [line for line in shuffles if "user_id#" in line]
