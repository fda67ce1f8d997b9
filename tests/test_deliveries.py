"""Deliveries by file: CSV text arrives unchanged, and old files still count."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from audienceflow.functions.feed_columns import epoch_ms_to_day
from audienceflow.sources.landing import FEED_COLUMNS, read_landing_csv


def test_csv_columns_are_bound_by_name_and_text_is_kept(spark, tmp_path):
    # Made-up values with every character that CSV treats specially.
    values = ['a,b', 'say "hi"', "two\nlines", " edge ", "back\\slash", None, "", "plain"]
    rows = [(v, "1") for v in values]
    frame = spark.createDataFrame(rows, "kw string, businesstype string")
    shuffled = frame.select(*[c if c in frame.columns else F.lit(None).cast("string").alias(c) for c in sorted(FEED_COLUMNS)])
    shuffled.write.options(
        header=True, escape='"', quoteAll=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(str(tmp_path / "day"))
    read = read_landing_csv(spark, str(tmp_path), 20240501)
    assert sorted((r.kw or "") for r in read.collect()) == sorted((v or "") for v in values)
    assert read.where("kw = ''").count() == 0 and read.where("businesstype = '1' and batch_id = 20240501").count() == len(values)


def test_days_out_of_range_are_null(spark):
    days = spark.createDataFrame([("1546300800000000000",), ("1546300800000",)], "ms string").select(epoch_ms_to_day("ms").alias("d"))
    assert [str(r.d) for r in days.collect()] == ["None", "2019-01-01"]
