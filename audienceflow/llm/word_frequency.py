"""Log probabilities of texts by the frequency of their words in a training corpus.

The plain yardstick for a language model. All words of all training texts are
counted. The most frequent ones go to every task; the others meet their counts
in a join, so neither the vocabulary nor its counts have to fit anywhere.

Words are lower-cased (A-Z) and known by a 64-bit hash. Every text ends in one
end token, which is counted and scored like a word. Ids of documents are unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from audienceflow.llm.texts import most_frequent, slices, word_hashes
from audienceflow.plans.warehouse import materialize

END = np.uint64(1)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each with its end, and the text of every token."""
    hashes, per_text = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), per_text)
    return np.append(hashes, np.full(len(texts), END)), np.append(owner, np.arange(len(texts)))


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """word (hash) and its count over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                words, counts = np.unique(_tokens(part)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    return docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_scores(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text", common: int = 60_000) -> DataFrame:
    """key, n_tokens, n_known, train_tokens and base_score of every document.

    A token seen c times has probability (c + 1/2) / (N + (V + 1) / 2), with N
    training tokens of V kinds. ``common`` bounds the counts sent to every task.
    """
    counts = materialize(word_counts(training, text))
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = most_frequent(counts, common).toPandas().sort_values("word")
    words, times = top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64)
    below = np.log10(total + 0.5 * (kinds + 1))

    @arrow_udf("n long, known long, score double, rare array<struct<word:long,n:int>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = []
            for part in slices(texts):
                tokens, owner = _tokens(part)
                tokens = tokens.view(np.int64)
                at = np.minimum(np.searchsorted(words, tokens), max(len(words) - 1, 0))
                hit = words[at] == tokens if len(words) else np.zeros(len(tokens), bool)
                known = np.bincount(owner[hit], minlength=len(part))
                sums = np.bincount(owner[hit], np.log10(times[at[hit]] + 0.5) - below, len(part)) if hit.any() else np.zeros(len(part))
                order = np.lexsort([tokens[~hit], owner[~hit]])
                rare, whose = tokens[~hit][order], owner[~hit][order]
                new = np.flatnonzero(np.append(True, (rare[1:] != rare[:-1]) | (whose[1:] != whose[:-1]))[: len(rare)])
                repeats = np.diff(np.append(new, len(rare))).astype(np.int32)
                offsets = pa.array(np.searchsorted(whose[new], np.arange(len(part) + 1)), pa.int32())
                pairs = pa.StructArray.from_arrays([pa.array(rare[new]), pa.array(repeats)], ["word", "n"])
                sizes = np.bincount(owner, minlength=len(part))
                columns = [pa.array(sizes), pa.array(known), pa.array(sums), pa.ListArray.from_arrays(offsets, pairs)]
                parts.append(pa.StructArray.from_arrays(columns, ["n", "known", "score", "rare"]))
            if parts:
                yield pa.concat_arrays(parts)

    scored = materialize(docs.select(key, score(text).alias("s")).select(key, "s.*"))
    rare = scored.select(key, F.inline("rare").alias("word", "times")).join(counts, "word", "left")
    rare = rare.groupBy(key).agg(
        F.sum(F.col("times") * (F.log10(F.coalesce("n", F.lit(0)) + 0.5) - F.lit(float(below)))).alias("rest"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("found"),
    )
    return scored.drop("rare").join(rare, key, "left").select(
        key, F.col("n").alias("n_tokens"), (F.col("known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"), (F.col("score") + F.coalesce("rest", F.lit(0.0))).alias("base_score"),
    )
