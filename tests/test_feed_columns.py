"""Typing of raw feed text: codes, days, money and epoch milliseconds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from audienceflow.functions.feed_columns import (
    amount_cents,
    business_code,
    channel_code,
    epoch_ms_to_day,
    is_valid_business,
    iso_day,
    platform_code,
    three_band_grade,
)


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_business_codes_keep_whole_nonzero_numbers_only(spark):
    values = ["1", "-2", "0", "00", "1.5", "x", None, "", " 1", "\t1", "+3", "99999999999", "1\n"]
    valid = _one_column(spark, values, is_valid_business)
    assert valid == [True, True, False, False, False, False, False, False, True, False, True, False, False]
    codes = _one_column(spark, values, business_code)
    assert codes[:4] == [1, -2, 0, 0] and codes[4] is None and codes[8] == 1


def test_event_days_must_read_year_month_day(spark):
    values = ["2024-06-15", "20240615", "2024-6-1", "2024-02-30", "2024-06-15T01", None, "", "2024-06-15\n"]
    got = _one_column(spark, values, iso_day)
    assert got == [dt.date(2024, 6, 15), None, None, None, None, None, None, None]


def test_amounts_round_half_up_and_default_missing_to_zero(spark):
    values = ["12.305", "-12.305", "12", "12.3", None, "", "abc", "1,280.00", "N/A", "0.005"]
    got = _one_column(spark, values, amount_cents)
    assert got == [
        Decimal("12.31"), Decimal("-12.31"), Decimal("12.00"), Decimal("12.30"),
        Decimal("0.00"), Decimal("0.00"), None, None, None, Decimal("0.01"),
    ]


def test_epoch_milliseconds_truncate_toward_zero_as_utc_day(spark):
    values = ["1704038400000", "-1", "-86400000", "-86400001", "x", "unknown", "0000-00-00", None]
    got = _one_column(spark, values, epoch_ms_to_day)
    assert got == [
        dt.date(2023, 12, 31), dt.date(1970, 1, 1), dt.date(1969, 12, 31), dt.date(1969, 12, 31),
        None, None, None, None,
    ]


def test_epoch_days_do_not_depend_on_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        got = _one_column(spark, ["1704038400000"], epoch_ms_to_day)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.date(2023, 12, 31)]


def test_channel_and_platform_codes_compare_exact_text(spark):
    assert _one_column(spark, ["online", "Online", " online", None, "offline"], channel_code) == [
        "1", "2", "2", "2", "2",
    ]
    assert _one_column(spark, ["APP", "H5", "app", "web", None], platform_code) == [
        "1", "2", "3", "3", "3",
    ]


def test_cut_points_are_inclusive_to_the_cent(spark):
    df = spark.createDataFrame(
        [(Decimal(v),) for v in ("30.00", "30.01", "99.99", "100.00")], "t decimal(28,2)"
    )
    grade = three_band_grade(F.col("t"), F.lit(30.0), F.lit(100.0))
    assert [r[0] for r in df.select(grade).collect()] == ["3", "2", "2", "1"]


def test_equal_cut_points_give_the_best_grade_on_the_value(spark):
    df = spark.createDataFrame([(5,), (4,), (6,)], "n long")
    grade = three_band_grade(F.col("n"), F.lit(5.0), F.lit(5.0))
    assert [r[0] for r in df.select(grade).collect()] == ["1", "3", "1"]
