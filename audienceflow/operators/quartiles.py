"""Exact quartiles by the median-of-halves rule, and approximate quartiles.

Median of halves: sort the n values ascending (duplicates kept, positions from
0) and let h = max(n div 2, 1). Each result is the mean of the values at two
positions:

    q1      (h-1) div 2      and  h div 2
    median  (n-1) div 2      and  n div 2
    q3      n-1 - (h div 2)  and  n-1 - ((h-1) div 2)

so q1 and q3 are the medians of the lower and upper halves, leaving out the
middle value when n is odd. One value gives itself three times; no values give
NULLs. On 1..5 this gives (1.5, 3, 4.5), which Spark's ``percentile`` does not.

Distributed plan for groups with many distinct values (no global sort, no
collect, no single task holding all values):

1. approximate splitters per group (a mergeable quantile sketch) cut the
   values into buckets whose value ranges are ordered;
2. a histogram of distinct values per bucket with their multiplicity
   (map-side combined);
3. bucket totals (small) give each bucket's first and last position;
4. only the buckets that hold one of the six wanted positions get a running
   sum, partitioned by bucket, to find the exact value at each position.

A hot value (say, a third of all rows) is one histogram row with a large count,
so skew never reaches a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The six order statistics the rule needs, by name.
POSITION_NAMES = ("q1_lo", "q1_hi", "med_lo", "med_hi", "q3_lo", "q3_hi")


def _positions(n: Column) -> Column:
    half = F.greatest(F.floor(n / 2), F.lit(1)).cast("long")
    last = n - 1
    exprs = {
        "q1_lo": F.floor((half - 1) / 2),
        "q1_hi": F.floor(half / 2),
        "med_lo": F.floor(last / 2),
        "med_hi": F.floor(n / 2),
        "q3_lo": last - F.floor(half / 2),
        "q3_hi": last - F.floor((half - 1) / 2),
    }
    return F.array(
        *[F.struct(F.lit(k).alias("which"), v.cast("long").alias("pos")) for k, v in exprs.items()]
    )


def _join(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    if by:
        return left.join(right, list(by), how)
    # Ungrouped: the right side is one global row, or one row per bucket.
    return left.crossJoin(F.broadcast(right))


def _pick(picked: DataFrame, by: list[str]) -> DataFrame:
    def at(name: str) -> Column:
        return F.max(F.when(F.col("which") == name, F.col("v").cast("double")))

    aggs = [
        ((at("q1_lo") + at("q1_hi")) / 2).alias("q1"),
        ((at("med_lo") + at("med_hi")) / 2).alias("median"),
        ((at("q3_lo") + at("q3_hi")) / 2).alias("q3"),
    ]
    if by:
        return picked.groupBy(*by).agg(*aggs)
    return picked.agg(*aggs)


def median_of_halves(
    values: DataFrame,
    value: str,
    by: Sequence[str] = (),
    buckets: int = 32,
    copies: str | None = None,
) -> DataFrame:
    """Exact (q1, median, q3) of ``value`` per group of ``by``.

    NULL values are skipped. Without ``by`` the result is always one row
    (NULLs when there are no values); with ``by`` there is one row per group
    that has at least one value.

    ``copies`` names a column with how often a value occurs, for values that
    are counted already: one row per group and value.

    Every group's distinct values are cut into ordered buckets, and only the
    buckets that hold the wanted positions get a running count.
    """
    by = list(by)
    v = values.select(*by, F.col(value).alias("v"), *([F.col(copies).alias("c")] if copies else [])).where(F.col("v").isNotNull())
    # Rank-balanced splitters from a mergeable sketch: buckets of similar size.
    fractions = [i / buckets for i in range(1, buckets)]
    sketch = F.percentile_approx("v", fractions, 1000).alias("splits")
    splits = v.groupBy(*by).agg(sketch) if by else v.agg(sketch)
    # Distinct values with their multiplicity (map-side combined), each placed
    # in its bucket: the number of splitters below it.
    distinct = v if copies else v.groupBy(*by, "v").agg(F.count(F.lit(1)).alias("c"))
    bucket = F.size(F.filter("splits", lambda s: s < F.col("v")))
    hist = _join(distinct, splits, by).select(*by, bucket.alias("bucket"), "v", "c")

    # Each bucket's first position and the group size; the positions wanted
    # from a bucket are those inside its range (six per group in total).
    totals = hist.groupBy(*by, "bucket").agg(F.sum("c").alias("bc"))
    running = Window.partitionBy(*by).orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranges = totals.select(
        *by,
        "bucket",
        (F.sum("bc").over(running) - F.col("bc")).alias("lo"),
        F.sum("bc").over(running).alias("hi"),
        F.sum("bc").over(Window.partitionBy(*by)).alias("n"),
    )
    targets = (
        ranges.select(*by, "bucket", "lo", "hi", F.explode(_positions(F.col("n"))).alias("p"))
        .select(*by, "bucket", "lo", "hi", "p.which", "p.pos")
        .where((F.col("lo") <= F.col("pos")) & (F.col("pos") < F.col("hi")))
    )
    if not by:
        # Six rows at most.
        targets = F.broadcast(targets)

    # Running count inside the wanted buckets only, one window per bucket.
    within = Window.partitionBy(*by, "bucket", "which").orderBy("v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    candidates = hist.join(targets, [*by, "bucket"])
    cum = F.col("lo") + F.sum("c").over(within)
    picked = candidates.withColumn("cum", cum).where(
        (F.col("cum") - F.col("c") <= F.col("pos")) & (F.col("pos") < F.col("cum"))
    )
    return _pick(picked, by)


def approx_quartiles(
    values: DataFrame, value: str, by: Sequence[str] = (), accuracy: int = 10000
) -> DataFrame:
    """Quartiles from Spark's mergeable quantile sketch.

    ``accuracy`` bounds the rank error at about n / accuracy, so the default
    keeps it near 0.01% of n, well inside a 1% monitoring budget. Each result
    is one of the input values.
    """
    by = list(by)
    q = F.percentile_approx(F.col(value), [0.25, 0.5, 0.75], accuracy)
    src = values.where(F.col(value).isNotNull())
    if by:
        agg = src.groupBy(*by).agg(q.alias("qs"))
    else:
        agg = src.agg(q.alias("qs"))
    return agg.select(
        *by,
        F.col("qs")[0].cast("double").alias("q1"),
        F.col("qs")[1].cast("double").alias("median"),
        F.col("qs")[2].cast("double").alias("q3"),
    )
