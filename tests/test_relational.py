"""Anti joins with registries, NOT IN semantics and latest-day selection."""

from __future__ import annotations

import datetime as dt

import pytest

from audienceflow.operators.relational import keep_latest_day, not_in, unseen_keys


def _ids(spark, values):
    return spark.createDataFrame([(v,) for v in values], "user_id string")


@pytest.mark.parametrize(
    "registry,expected",
    [
        ([], {"a", "b", None}),
        (["a"], {"b"}),
        (["a", None], set()),
    ],
)
def test_not_in_follows_three_valued_logic(spark, registry, expected):
    got = not_in(_ids(spark, ["a", "b", None]), _ids(spark, registry), "user_id")
    assert {r[0] for r in got.collect()} == expected


def test_plain_anti_join_ignores_null_registry_entries(spark):
    got = unseen_keys(_ids(spark, ["a", "b"]), _ids(spark, ["a", None]), "user_id")
    assert {r[0] for r in got.collect()} == {"b"}


def test_latest_day_keeps_ties_and_never_picks_null_days(spark):
    d1, d2 = dt.date(2024, 6, 1), dt.date(2024, 6, 2)
    df = spark.createDataFrame(
        [("u1", "x", d1), ("u1", "y", d2), ("u1", "z", d2), ("u2", "w", None), ("u3", "v", d1)],
        "user_id string, tag string, event_date date",
    )
    got = {(r["user_id"], r["tag"]) for r in keep_latest_day(df, ["user_id"]).collect()}
    assert got == {("u1", "y"), ("u1", "z"), ("u3", "v")}
