"""Exact top-k inner-product search over vectors grouped by length.

Stored vectors are dealt at random to groups that one task can hold, and the
queries to blocks. A task sorts its group's vectors into buckets of similar
length and searches the longest first, so each query soon knows the k-th best
score it has to beat. That score, divided by the lengths of the query and of
the bucket's longest vector, is the cosine a vector of the bucket needs:

* above 1, no vector of the bucket can do, and it is skipped;
* if high, only vectors whose coordinate in the query's strongest direction
  lies in the range that such a cosine allows are looked at;
* otherwise only those long enough to reach the score.

The products of what is left are computed in full, and a window keeps each
query's best over all groups.

Defined results: vectors that are null or hold null or non-finite components
take no part; only vectors of equal dimension meet; ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = 1024
#: From this needed cosine on, coordinates prune better than lengths.
NARROW = 0.7
FOUND = "query_id long, vec_id long, score long"


def whole_vectors(rows: DataFrame, vector: str, scale: int = 256) -> DataFrame:
    """Rows whose vector is complete and finite, each component x as floor(scale * x)."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf"))
    return rows.where(F.col(vector).isNotNull() & ~F.exists(vector, bad)).withColumn(
        vector, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    )


def top_products(
    queries: DataFrame, stored: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding",
    queries_per_task: int = 8192, stored_per_task: int = 8192,
) -> DataFrame:
    """The k greatest inner products of each query with stored vectors of another id.

    Components are whole numbers (see whole_vectors). Columns: query_id, rank
    (from 1), vec_id, score.
    """
    blocks = -(-queries.count() // queries_per_task) or 1
    groups = -(-stored.count() // stored_per_task) or 1
    deal = lambda n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    columns = [F.col(key).alias("id"), F.col(vector).alias("v"), F.size(vector).alias("width")]
    asked = queries.select(*columns, deal(blocks).alias("block"), every(groups).alias("group"))
    kept = stored.select(*columns, deal(groups).alias("group"), every(blocks).alias("block"))

    def search(asked: pa.Table, kept: pa.Table) -> pa.Table:
        found = _search(*_matrix(asked), *_matrix(kept), k) if len(asked) and len(kept) else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(["query_id", "vec_id", "score"], found, strict=True)))

    place = ["width", "group", "block"]
    found = asked.groupBy(*place).cogroup(kept.groupBy(*place)).applyInArrow(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = table["v"].combine_chunks()
    return table["id"].to_numpy(), vectors.flatten().to_numpy().reshape(len(table), -1)


def _search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[np.ndarray]:
    lengths, asked = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    order = np.lexsort([ids, -lengths])
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    directions = vectors / np.maximum(lengths, 1e-300)[:, None]
    strongest = np.abs(queries).argmax(1) if queries.shape[1] else np.zeros(len(queries), int)
    best_scores = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    for start in range(0, len(ids), BUCKET):
        part = slice(start, start + BUCKET)
        needed = best_scores[:, -1] / np.maximum(asked * lengths[start], 1e-300)  # local cosine thresholds
        needed[asked * lengths[start] == 0] = -1
        for rows in np.array_split(np.flatnonzero(needed <= 1 + 1e-9), max(1, len(queries) // 256)):
            if not len(rows):
                continue
            scores = queries[rows] @ vectors[part].T
            if np.abs(scores).max(initial=0) >= 2.0**52:
                raise OverflowError("inner products beyond 2^52 aren't exact")
            can = asked[rows, None] * lengths[None, part] * (1 + 1e-9) >= best_scores[rows, -1:]
            narrow = np.flatnonzero(needed[rows] > NARROW)
            if len(narrow):
                at = strongest[rows[narrow]]
                own = queries[rows[narrow], at] / asked[rows[narrow]]
                angle, spread = np.arccos(np.clip(own, -1, 1)), np.arccos(np.clip(needed[rows[narrow]], -1, 1)) + 1e-6
                other = np.arccos(np.clip(directions[part][:, at].T, -1, 1))
                can[narrow] &= np.abs(other - angle[:, None]) <= spread[:, None]
            scores[~can | (query_ids[rows, None] == ids[None, part])] = -np.inf
            _keep_best(best_scores, best_ids, rows, scores, ids[part], k)
    rows, places = np.nonzero(best_scores > -np.inf)
    return [query_ids[rows], best_ids[rows, places], best_scores[rows, places].astype(np.int64)]


def _keep_best(best_scores: np.ndarray, best_ids: np.ndarray, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> None:
    """Merge new scores into each row's k best, greater scores and then smaller ids first."""
    least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(rows), -np.inf)
    row, place = np.nonzero((scores >= np.maximum(least, best_scores[rows, -1])[:, None]) & (scores > -np.inf))
    touched = np.unique(row)
    every = np.concatenate([row, np.repeat(touched, k)])
    values = np.concatenate([scores[row, place], best_scores[rows[touched]].ravel()])
    names = np.concatenate([ids[place], best_ids[rows[touched]].ravel()])
    order = np.lexsort([names, -values, every])
    every, values, names = every[order], values[order], names[order]
    rank = np.arange(len(every)) - np.searchsorted(every, every)
    keep = rank < k
    best_scores[rows[every[keep]], rank[keep]] = values[keep]
    best_ids[rows[every[keep]], rank[keep]] = names[keep]
