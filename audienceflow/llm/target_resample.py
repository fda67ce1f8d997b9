"""Importance resampling: draw the documents that look most like a target collection.

Every run of words falls into one of a fixed number of buckets, by its CRC-32.
A bucket that is more frequent in the target than in the documents has a
positive gain, and a document weighs the sum of its buckets' gains. Gumbel noise,
fixed by document id, is added before the greatest scores are taken. This draws
without replacement, in proportion to the importance weights.

Defined results: a null text has no words and weighs 0; documents with too few
words have a score but are never drawn; rows with the same id and text have the
same score and ranks of their own; without a target every gain comes from the
documents' counts alone; other columns of the documents are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from audienceflow.llm.span_crc32 import crc32_of_spans
from audienceflow.llm.texts import gather, slices, utf8
from audienceflow.llm.word_spans import LETTERS_AND_DIGITS, word_spans
from audienceflow.plans.warehouse import materialize

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def feature_buckets(texts: pa.Array, buckets: int, longest: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of 1 to ``longest`` words, its text, and each text's number of words.

    Words are lower-cased (A-Z) runs of letters, digits and non-ASCII characters.
    """
    data, bounds = utf8(texts)
    data = _LOWER[data]
    starts, ends, counts = word_spans(data, bounds, LETTERS_AND_DIGITS)
    owner = np.repeat(np.arange(len(texts)), counts)
    if longest > 1:
        # Words follow each other with one space in between, so that a run of words is one span.
        sizes = ends - starts + 1
        data = gather(np.append(data, np.uint8(0x20)), starts, sizes)
        ends = np.cumsum(sizes) - 1
        starts = ends - sizes + 1
        data[ends] = 0x20
    found, whose = [], []
    for more in range(min(longest, len(starts))):
        whole = np.flatnonzero(owner[: len(owner) - more] == owner[more:])
        found.append(crc32_of_spans(data, starts[whole], ends[whole + more]) % np.uint32(buckets))
        whose.append(owner[whole])
    return np.concatenate([np.zeros(0, np.uint32), *found]), np.concatenate([np.zeros(0, np.int64), *whose]), counts


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = 10_000, longest: int = 1) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket; ``buckets`` bounds what the driver gets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                total += np.bincount(feature_buckets(part, buckets, longest)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    sums = docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, np.int64)
    counts[sums["bucket"].to_numpy(np.int64)] = sums["n"]
    return counts


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much more frequent each bucket is in the target."""
    most, least, size = int(docs.sum()), int(target.sum()), len(docs)
    pairs = zip(docs.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * (most + size) / ((s + 1) * (least + size)))) for s, t in pairs], np.int64)


def weight_of(text: Column | str, gains: np.ndarray, longest: int = 1) -> Column:
    """words, features and weight of every text."""

    @arrow_udf("words long, features long, weight long")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [np.zeros((3, 0), np.int64)]
            for part in slices(texts):
                buckets, owner, words = feature_buckets(part, len(gains), longest)
                # Runs are grouped by length, then by text; sums stay whole numbers.
                order = np.argsort(owner, kind="stable") if longest > 1 else slice(None)
                sums = np.append(0, np.cumsum(gains[buckets[order]]))
                ends = np.searchsorted(owner[order], np.arange(len(part) + 1))
                found.append(np.stack([words, np.diff(ends), np.diff(sums[ends])]))
            yield pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)], ["words", "features", "weight"])

    return weigh(text)


def _noise(key: str, seed: int) -> Column:
    """Gumbel noise in thousandths, from the first 32 bits of a SHA-256 of seed and id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def resample(
    docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 10,
    least_words: int = 20, buckets: int = 10_000, longest: int = 1, seed: int = 2024,
) -> DataFrame:
    """Every document's key, n_features, weight, score and rank in the draw (null: not drawn).

    Draws ``percent`` of the documents with ``least_words`` or more; ``target``
    has the same text column.
    """
    gains = bucket_gains(*(bucket_counts(rows, text, buckets, longest) for rows in (docs, target)))
    weighed = docs.select(F.col(key).alias("id"), weight_of(text, gains, longest).alias("w"))
    scored = materialize(weighed.select(
        "id", "w.features", "w.weight", (F.col("w.weight") + _noise("id", seed)).alias("score"), (F.col("w.words") >= least_words).alias("fit")
    ))
    # Ranges of scores are numbered one by one, each from the number of rows in the ranges before.
    order = [F.col("fit").desc(), F.col("score").desc(), F.col("id").asc()]
    ranges = materialize(scored.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range").agg(F.count("*").alias("rows"), F.count_if("fit").alias("fit_rows")).select(
        "range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"),
        F.floor(F.sum("fit_rows").over(Window.partitionBy()) * percent / 100).alias("drawn"),
    )
    place = F.col("start") + F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return ranges.join(F.broadcast(starts), "range").withColumn("place", place).select(
        F.col("id").alias(key), F.col("features").alias("n_features"), "weight", "score",
        F.when(F.col("fit") & (F.col("place") <= F.col("drawn")), F.col("place")).alias("rank"),
    )
