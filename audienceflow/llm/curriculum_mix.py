"""Mixing sources to target weights along a curriculum.

Each source has a weight at the start and one at the end of training, linear
in between. The integral of that schedule is the source's share of the mix and
its cumulative demand over time. Documents queue within their source in a fixed
random order, again and again while words are due; the place of each copy in the
queue, taken through the inverse of the demand curve, is its position in
training. Sorting copies by position gives the curriculum.

Defined results: a null text has no words and is never taken; a null source is
a source of its own, last in order; rows with the same id are neighbours in the
queue; without words every target is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audienceflow.llm.texts import WORD


def word_count(text: Column | str) -> Column:
    """The number of words of a text (null: 0)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), epochs: int = 3, budget: float = 1.0
) -> DataFrame:
    """The words to take from every source: columns source, source_size, target.

    ``sizes`` has columns source and size. Sources in code-point order, null
    last, weigh ``weights``, repeating, and share ``budget`` times all words.
    No target exceeds ``epochs`` times its source; what is cut off goes to the
    others by weight, until none is above. One row per source from the first
    step on.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weighed = total.withColumn("weight", F.element_at(
        F.array(*map(F.lit, map(float, weights))), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    )).withColumns({"cap": F.col("source_size") * float(epochs), "due": F.sum("source_size").over(everything) * float(budget)})
    # Sources reach their cap in order of cap / weight. The level is what one unit of weight
    # gets once the caps before it are paid; the first source that it doesn't fill fixes it.
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    after = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("due") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct("place", "level"))
    return (
        weighed.withColumns({"level": level, "place": F.row_number().over(filled)})
        .withColumn("level", F.min(fits).over(everything)["level"])
        .select("source", "source_size", F.coalesce(F.least("cap", F.col("level") * F.col("weight")), "cap").alias("target"))
    )


def mix(
    docs: DataFrame, targets: DataFrame, key: str = "doc_id", slope: float = 0.5, buckets: int = 4096,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Every document with the words the mix takes from it and its positions in training.

    ``docs`` has columns key, source and size, and keeps any others. ``sizes`` can
    name the same rows with these three only, where they are cheaper to read. Adds
    source_size, target, taken (words, repeats counted), positions (0 to 1, one
    for each copy) and position, the first of them; both are null if nothing is taken.
    The copy in which a source meets its target counts up to the last word due.
    Sources in code-point order, null last, alternate between falling and rising
    weight: a weight w runs from w * (1 + slope) to w * (1 - slope), or the other way round.

    A queue can hold a third of all rows, so no window spans one: rows are
    summed by source and hash bucket first, and only a bucket is sorted.
    """
    spread = F.xxhash64(F.col(key))
    bucket = F.pmod(spread, F.lit(buckets)).cast("int")
    sums = (docs if sizes is None else sizes).groupBy("source", bucket.alias("_bucket")).agg(F.sum("size").alias("_sum"))
    docs = docs.withColumns({"_spread": spread, "_bucket": bucket})
    starts = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(starts), F.lit(0)))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sums = sums.join(
        targets.withColumn("_falls", turn % 2 == 1).withColumnRenamed("source", "_name"),
        F.col("source").eqNullSafe(F.col("_name")),
    ).select(F.col("source").alias("_source"), F.col("_bucket").alias("_slot"), "_before", "_falls", "source_size", "target")
    queue = Window.partitionBy("source", "_bucket").orderBy("_spread", key, "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = docs.withColumn("_inside", F.coalesce(F.sum("size").over(queue), F.lit(0))).join(
        sums, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_slot"))
    )
    due, whole = F.round("target").cast("long"), F.col("source_size")
    first = F.col("_before") + F.col("_inside")
    rounds = F.when(whole > 0, F.floor(due / whole)).otherwise(0)
    rest = F.greatest(F.lit(0), F.least(F.col("size"), due - rounds * whole - first))
    taken = (rounds * F.col("size") + rest).cast("long")
    # Demand up to time t, as a share: (1 + s) t - s t^2, with s < 0 where the weight rises.
    s = F.when(F.col("_falls"), F.lit(float(slope))).otherwise(F.lit(-float(slope)))

    def position(copy: Column) -> Column:
        share = F.least(F.lit(1.0), (copy * whole + first) / F.col("target"))
        return 2 * share / ((1 + s) + F.sqrt(F.greatest(F.lit(0.0), (1 + s) * (1 + s) - 4 * s * share)))

    last = rounds - F.when(rest > 0, 0).otherwise(1)
    positions = F.when(taken > 0, F.transform(F.sequence(F.lit(0).cast("long"), last.cast("long")), position))
    return (
        placed.withColumns({"taken": taken, "positions": positions})
        .withColumn("position", F.col("positions")[0])
        .drop("_spread", "_bucket", "_source", "_slot", "_before", "_inside", "_falls")
    )


def in_training_order(mixed: DataFrame, partitions: int | None = None) -> DataFrame:
    """Sort a mix by position over the whole cluster."""
    ranged = mixed.repartitionByRange(partitions, "position") if partitions else mixed.repartitionByRange("position")
    return ranged.sortWithinPartitions("position")
