"""Where the words of a string column lie in its UTF-8 bytes."""

from __future__ import annotations

import numpy as np

from audienceflow.llm.texts import SPACE_BYTES, span_hashes

#: Bytes of words that are runs of anything but ASCII white space.
NOT_SPACE = ~SPACE_BYTES
#: Bytes of words that are runs of a-z, digits and all non-ASCII characters.
LETTERS_AND_DIGITS = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])


def word_spans(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word of all texts, and each text's number of words.

    ``data`` and ``bounds`` come from ``texts.utf8``; no word crosses a text's end.
    """
    spoken = word_bytes[data]
    first, last = spoken.copy(), spoken.copy()
    first[1:] &= ~spoken[:-1]
    last[:-1] &= ~spoken[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    first[inner], last[inner - 1] = spoken[inner], spoken[inner - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.diff(np.searchsorted(starts, bounds))


def groups_of_spans(sizes: np.ndarray, most: int = 1 << 19) -> list[tuple[int, int]]:
    """Consecutive spans in groups (first, stop) of about ``most`` bytes, or of one span."""
    ends = np.cumsum(sizes)
    groups, first = [], 0
    while first < len(sizes):
        before = int(ends[first - 1]) if first else 0
        stop = max(first + 1, int(np.searchsorted(ends, before + most, side="right")))
        groups.append((first, stop))
        first = stop
    return groups


def hashed_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every span, in bounded memory; the spans follow each other."""
    hashes = np.zeros(len(starts), np.uint64)
    for first, stop in groups_of_spans(ends - starts):
        low, high = starts[first], ends[stop - 1]
        hashes[first:stop] = span_hashes(data[low:high], starts[first:stop] - low, ends[first:stop] - low)
    return hashes
