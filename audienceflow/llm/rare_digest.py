"""Document fingerprints from the byte windows that are least likely in the corpus.

Every window of 32 bytes has an entropy. How often each entropy occurs in the
whole corpus says how rare a window is, and in each neighbourhood of windows
the rarest wins. Windows that win often are the text's features. They are hashed
into Bloom filters of 64 features each, chained in text order. Fingerprints are
compared by the bits that filters share beyond what chance gives.

Defined results: a null or empty text has the empty fingerprint; a text shorter
than a window is one feature; two empty fingerprints are alike (1), an empty and
another one are not (0). Equal texts have equal fingerprints.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from audienceflow.llm.texts import mixed, slices, utf8

WINDOW = 32
LEVELS = 256  # steps of entropy
NEAR = 32  # windows in a neighbourhood, a power of two
WINS = 8
FILTER_BYTES, PER_FILTER, PROBES = 128, 64, 4
_SHARE = np.arange(WINDOW + 1) * np.log2(np.maximum(np.arange(WINDOW + 1), 1))
#: What the n-th equal byte adds to the sum over n * log2(n), in thousandths.
_ADDS = np.round(1000 * np.diff(_SHARE, prepend=0)).astype(np.int32)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The entropy, in LEVELS steps, of the window that starts at each byte."""
    if len(data) < WINDOW:
        return np.zeros(0, np.int64)
    ahead, behind = np.ones((2, len(data)), np.uint8)  # equal bytes in the window that starts or ends here
    for lag in range(1, WINDOW):
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        ahead[:-lag] += same
        behind[lag:] += same
    total = np.empty(len(data) - WINDOW + 1, np.int64)
    total[0] = np.round(1000 * _SHARE[np.bincount(data[:WINDOW])].sum())
    np.cumsum(_ADDS[behind[WINDOW:]] - _ADDS[ahead[:-WINDOW]], out=total[1:])
    total[1:] += total[0]
    top = 1000 * _SHARE[WINDOW]
    return np.clip((top - total) * (LEVELS - 1) / top, 0, LEVELS - 1).astype(np.int64)


def _inside(bounds: np.ndarray, windows: int, width: int) -> np.ndarray:
    """Whether width bytes from each place lie within one text."""
    inside = np.ones(windows + width, bool)
    for back in range(1, width):
        cuts = bounds[1:-1] - back
        inside[cuts[cuts >= 0]] = False
    return inside[:windows]


def rarity(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The rank of every entropy level, rarest first, from all windows of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for part in slices(batch.column(0), 1 << 19):
                data, bounds = utf8(part)
                levels = entropy_levels(data)
                counts += np.bincount(levels[_inside(bounds, len(levels), WINDOW)], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(counts)], ["level", "n"])

    counts = np.zeros(LEVELS, np.int64)
    for level, n in docs.select(text).mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n")).collect():
        counts[level] = n
    return np.argsort(np.argsort(counts, kind="stable"), kind="stable")


def _features(data: np.ndarray, bounds: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of every feature, in text order."""
    levels = entropy_levels(data)
    places = np.arange(len(levels))
    inside = _inside(bounds, len(levels), WINDOW)
    rare = np.where(inside, ranks[levels], LEVELS) << 40 | places
    least, width = rare, 1
    while width < NEAR:  # the leftmost rarest of 2, 4, 8, ... windows
        least = np.minimum(least, np.append(least[width:], np.full(min(width, len(least)), np.iinfo(np.int64).max)))
        width *= 2
    winners = least & ((1 << 40) - 1)
    # Near the end of a text a neighbourhood is cut short by windows that rank last.
    wins = np.bincount(winners[inside], minlength=len(levels))
    owner = np.searchsorted(bounds, places, side="right") - 1
    chosen = (wins >= WINS) & inside
    few = np.setdiff1d(np.flatnonzero(np.diff(bounds) >= WINDOW), owner[chosen])
    for text in few:
        windows = slice(bounds[text], bounds[text + 1] - WINDOW + 1)
        chosen[bounds[text] + rare[windows].argmin()] = True
    at = np.flatnonzero(chosen)
    words = data[at[:, None] + np.arange(WINDOW)].view(np.uint64) if len(at) else np.zeros((0, WINDOW // 8), np.uint64)
    hashes = np.zeros(len(at), np.uint64)
    for column in range(WINDOW // 8):
        hashes = mixed(hashes + words[:, column] + np.uint64(column + 1))
    short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < WINDOW))
    padded = np.zeros((len(short), WINDOW), np.uint8)
    for row, text in enumerate(short):
        padded[row, : bounds[text + 1] - bounds[text]] = data[bounds[text] : bounds[text + 1]]
    whole = np.full(len(short), 7, np.uint64)
    for column in range(WINDOW // 8):
        whole = mixed(whole + padded.view(np.uint64)[:, column])
    owner, hashes = np.concatenate([owner[at], short]), np.concatenate([hashes, whole])
    _, first = np.unique(np.stack([owner.astype(np.uint64), hashes]), axis=1, return_index=True) if len(owner) else (None, np.zeros(0, int))
    first = np.sort(first)
    order = np.argsort(owner[first], kind="stable")
    return owner[first][order], hashes[first][order]


def fingerprints(texts: pa.Array, ranks: np.ndarray) -> list[str]:
    data, bounds = utf8(texts)
    owner, hashes = _features(data, bounds, ranks)
    counts = np.bincount(owner, minlength=len(texts))
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    filters = -(-counts // PER_FILTER)
    first = np.cumsum(filters) - filters
    chain = np.zeros((int(filters.sum()), FILTER_BYTES * 8), bool)
    for probe in range(PROBES):
        bit = (hashes >> np.uint64(16 * probe)) % np.uint64(FILTER_BYTES * 8)
        chain[first[owner] + number // PER_FILTER, bit.astype(np.int64)] = True
    packed = np.packbits(chain, axis=1)
    return [base64.b64encode(packed[a : a + n].tobytes()).decode() for a, n in zip(first, filters, strict=True)]


def likeness(one: str, other: str) -> float:
    """0 to 1: how many bits the filters share, where 0 is chance and 1 all they could.

    Every filter of the shorter chain counts with its best partner.
    """
    if one == other:
        return 1.0
    a, b = sorted((np.frombuffer(base64.b64decode(x), np.uint64).reshape(-1, FILTER_BYTES // 8) for x in (one, other)), key=len)
    if not len(a):
        return 0.0
    set_a, set_b = (np.bitwise_count(x).sum(1, dtype=np.int64) for x in (a, b))
    best = np.zeros(len(a))
    for row in range(len(a)):
        shared = np.bitwise_count(a[row] & b).sum(1, dtype=np.int64)
        chance = set_a[row] * set_b / (FILTER_BYTES * 8)
        most = np.minimum(set_a[row], set_b)
        best[row] = np.clip((shared - chance) / np.maximum(most - chance, 1e-9), 0, 1).max()
    return float(np.average(best, weights=set_a))


def fingerprint_of(text: Column | str, ranks: np.ndarray) -> Column:
    """The fingerprint of each whole text; ranks: from rarity, of the corpus to compare in."""

    @arrow_udf("string")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([x for part in slices(texts, 1 << 19) for x in fingerprints(part, ranks)], pa.string())

    return fingerprint(text)


def likeness_of(one: Column | str, other: Column | str) -> Column:
    """likeness of two fingerprints; a null counts as the empty one."""

    @arrow_udf("double")
    def alike(one: pa.Array, other: pa.Array) -> pa.Array:
        pairs = zip(one.to_pylist(), other.to_pylist(), strict=True)
        return pa.array([likeness(a or "", b or "") for a, b in pairs], pa.float64())

    return alike(one, other)
