"""Median-of-halves quartiles: fixed vectors, and any input under any partitioning."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from audienceflow.operators.quartiles import approx_quartiles, median_of_halves


def brute_force(values):
    """Plain-Python median of halves, the rule the job follows."""
    v = sorted(x for x in values if x is not None)
    n = len(v)
    if n == 0:
        return (None, None, None)
    h = max(n // 2, 1)

    def mean(a, b):
        return (v[a] + v[b]) / 2

    return (
        mean((h - 1) // 2, h // 2),
        mean((n - 1) // 2, n // 2),
        mean(n - 1 - h // 2, n - 1 - (h - 1) // 2),
    )


VECTORS = [
    ([], (None, None, None)),
    ([7], (7, 7, 7)),
    ([1, 2], (1, 1.5, 2)),
    ([1, 2, 3], (1, 2, 3)),
    ([1, 2, 3, 4], (1.5, 2.5, 3.5)),
    ([1, 2, 3, 4, 5], (1.5, 3, 4.5)),
    ([1, 2, 3, 4, 5, 6], (2, 3.5, 5)),
    ([1, 2, 3, 4, 5, 6, 7], (2, 4, 6)),
    ([1, 2, 3, 4, 5, 6, 7, 8], (2.5, 4.5, 6.5)),
    ([1, 2, 3, 4, 5, 6, 7, 8, 9], (2.5, 5, 7.5)),
    ([10, 9, None, -3, 9], (3, 9, 9.5)),
]


def _quartiles(spark, values, partitions, buckets=64):
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(partitions)
    row = median_of_halves(df, "v", buckets=buckets).collect()
    assert len(row) == 1
    return tuple(row[0])


@pytest.mark.parametrize("values,expected", VECTORS)
@pytest.mark.parametrize("partitions", [1, 3])
def test_fixed_vectors(spark, values, expected, partitions):
    assert _quartiles(spark, values, partitions) == expected


def test_truncated_totals_follow_the_rule(spark):
    # Totals 0.5, 2.9 and -1.9 truncate to 0, 2 and -1.
    assert _quartiles(spark, [0, 2, -1], 2) == (-1, 0, 2)


@settings(max_examples=25, deadline=None)
@given(
    values=st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60),
    partitions=st.integers(min_value=1, max_value=5),
    buckets=st.sampled_from([2, 4, 64]),
)
def test_any_sample_any_partitioning(spark, values, partitions, buckets):
    assert _quartiles(spark, values, partitions, buckets) == brute_force(values)


def test_grouped_quartiles_match_each_group(spark):
    rows = [(g, v) for g in range(3) for v in range(g * 7 + 1)]
    df = spark.createDataFrame(rows, "g int, v long")
    q = median_of_halves(df, "v", ["g"])
    got = {r["g"]: (r["q1"], r["median"], r["q3"]) for r in q.collect()}
    for g in range(3):
        assert got[g] == brute_force(list(range(g * 7 + 1)))


def test_a_hot_value_does_not_change_the_answer(spark):
    values = [1] * 300 + list(range(2, 60))
    assert _quartiles(spark, values, 4) == brute_force(values)


def test_approximate_quartiles_stay_within_one_percent_of_rank(spark):
    values = list(range(1000))
    df = spark.createDataFrame([(v,) for v in values], "v long")
    q1, med, q3 = approx_quartiles(df, "v").collect()[0]
    for p, got in ((0.25, q1), (0.5, med), (0.75, q3)):
        lo = values[max(0, int((p - 0.01) * 1000))]
        hi = values[min(999, int((p + 0.01) * 1000) + 1)]
        assert lo <= got <= hi
