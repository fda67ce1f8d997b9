"""Small helpers shared by the text operators: samples, words, bounded batches."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WORD_END = re.compile(r"\S(?=\s)")
SPACE_BYTES = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def id_fold(key: str, folds: int = 5) -> Column:
    """Which of ``folds`` parts a row belongs to, by the CRC-32 of its id as text (null: -1)."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds, F.lit(-1))


def sample_per_label(
    rows: DataFrame, label: str, key: str, per_label: int, text: str = "text", max_bytes: int = 1 << 20
) -> pd.DataFrame:
    """About ``per_label`` rows of each label, for fitting a model on the Spark driver.

    Rows are chosen by a hash of ``key``, so reruns choose the same ones. A
    sampled text longer than ``max_bytes`` is passed over: the two parameters
    bound what reaches the driver. Null labels and texts are never chosen.
    """
    rows = rows.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    counts = rows.groupBy(label).count().collect()  # one row per label
    if not counts:
        return pd.DataFrame({text: [], label: []})
    steps = 1 << 20
    share = F.lit(0)
    for value, count in counts:
        share = F.when(F.col(label) == value, min(steps, round(steps * per_label / count) + 1)).otherwise(share)
    return (
        rows.where(F.pmod(F.xxhash64(key), F.lit(steps)) < share)
        .where(F.octet_length(text) <= max_bytes)
        .orderBy(key)
        .select(text, label)
        .toPandas()
    )


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """Rows with the greatest n, at most ``most`` of them, never a part of equal counts.

    A histogram of the counts in steps of about a tenth finds where to cut, so
    no partition has to send its own best rows to the driver.
    """
    step = F.floor(F.log2("n") * 8)
    left, cut = most, None
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), key=lambda r: -r["step"]):
        if row["count"] > left:
            break
        left, cut = left - row["count"], row["step"]
    return counts.where(step >= cut) if cut is not None else counts.limit(0)


def slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Consecutive parts of a string column, each at most ``max_bytes`` or one text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column end to end, and each text's start plus the end (null: empty)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def pieces(text: str, size: int = 1 << 20) -> Iterator[str]:
    """A text in parts of about ``size`` characters, cut only where white space begins."""
    start = 0
    while len(text) - start > size and (cut := WORD_END.search(text, start + size)):
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


#: An odd multiplier and its inverse, so that sums over bytes can be shifted to a span's start.
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash (uint64) of every span of bytes; equal bytes have equal hashes."""
    powers = np.full(len(data) + 1, _STEP, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    back = np.full(len(data) + 1, _BACK, np.uint64)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    return mixed((sums[ends] - sums[starts]) * back[starts])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """values[start:start+size] of all pairs, end to end."""
    places = np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    return values[places]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every lower-cased (A-Z) word of all texts, and each text's number of words."""
    data, bounds = utf8(texts)
    data = _LOWER[data]
    space = SPACE_BYTES[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = space[1:] != space[:-1]
    edge[bounds] = True
    edges = np.flatnonzero(edge)
    spoken = ~space[edges[:-1]] if len(data) else np.zeros(0, bool)
    starts, ends = edges[:-1][spoken[: len(edges) - 1]], edges[1:][spoken[: len(edges) - 1]]
    return span_hashes(data, starts, ends), np.diff(np.searchsorted(starts, bounds))
