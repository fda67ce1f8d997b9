"""Periodic runs in texts: stretches of words that repeat with a period, and texts without the repeats.

A run is a stretch of words with smallest period q, at least 2 * q and at least
``least`` words long, that neither neighbour extends. Runs are found in two steps:

1. A run repeats half its least length word for word, inside itself. Words in no
   repeated sequence of that length leave, and what remains falls apart into
   stretches that are examined again on their own, until nothing more leaves.
2. Each stretch goes into a suffix automaton. Then every word, in order,
   accesses the suffix links from its prefix to the root, as in a link-cut tree:
   the path takes the word's place as its last occurrence, and the segments it
   replaces name the occurrence before. A segment whose longest sequence is at least
   as long as the distance between both places is a square. It is a run if
   the next word breaks the period.

Defined results: a null text is empty and has no runs; words are exact, case
included; other columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from audienceflow.llm.texts import mixed, slices, utf8
from audienceflow.llm.word_spans import NOT_SPACE, hashed_spans, word_spans


class SuffixAutomaton:
    """Of a list of words: the length and suffix link of every state, and the state of every prefix."""

    def __init__(self, words: list[int]):
        self.lengths, self.links, self.prefixes = [0], [-1], []
        after: list[dict[int, int]] = [{}]
        last = 0
        for word in words:
            new = len(after)
            self.lengths.append(self.lengths[last] + 1)
            self.links.append(0)
            after.append({})
            state = last
            while state >= 0 and word not in after[state]:
                after[state][word] = new
                state = self.links[state]
            if state >= 0:
                found = after[state][word]
                if self.lengths[found] > self.lengths[state] + 1:
                    found = self._split(after, state, word, found)
                self.links[new] = found
            self.prefixes.append(new)
            last = new

    def _split(self, after: list[dict[int, int]], state: int, word: int, found: int) -> int:
        """Give the shorter sequences of a state one of their own."""
        part = len(after)
        after.append(dict(after[found]))
        self.lengths.append(self.lengths[state] + 1)
        self.links.append(self.links[found])
        self.links[found] = part
        while state >= 0 and after[state].get(word) == found:
            after[state][word] = part
            state = self.links[state]
        return part

    def heads(self) -> list[int]:
        """The top of every state's heavy path in the tree of suffix links."""
        by_length = sorted(range(1, len(self.links)), key=self.lengths.__getitem__)
        sizes, heavy = [1] * len(self.links), [0] * len(self.links)
        for state in reversed(by_length):
            above = self.links[state]
            sizes[above] += sizes[state]
            if not heavy[above] or sizes[state] > sizes[heavy[above]]:
                heavy[above] = state
        heads = list(range(len(self.links)))
        for state in by_length:
            if self.links[state] and heavy[self.links[state]] == state:
                heads[state] = heads[self.links[state]]
        return heads


def runs_of(words: list[int], least: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start, then period."""
    automaton = SuffixAutomaton(words)
    lengths, links, heads = automaton.lengths, automaton.links, automaton.heads()
    # On each heavy path: (longest sequence, last place) of its segments, the topmost segment last.
    segments: list[list[tuple[int, int]]] = [[] for _ in lengths]
    found = []
    for place, state in enumerate(automaton.prefixes):
        below = -1
        while state:
            head = heads[state]
            path, reach = segments[head], lengths[state]
            replaced = []
            while path and path[-1][0] <= reach:
                replaced.append(path.pop())
            if path and (not replaced or replaced[-1][0] < reach):
                replaced.append((reach, path[-1][1]))
            path.append((reach, place))
            for length, before in reversed(replaced):
                # A segment that goes on from the path below has its longest sequence there.
                if before != below:
                    below, period = before, place - before
                    if period <= length and length + period >= least and (
                        place + 1 == len(words) or words[place + 1] != words[place + 1 - period]
                    ):
                        found.append((place + 1 - length - period, length + period, period))
            state = links[head]
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeated_stretches(words: np.ndarray, owner: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Stretches (first, stop) of words that may hold runs; a stretch lies in one text."""
    half = least // 2
    places, group = np.arange(len(words)), owner
    while len(places) >= least:
        sequence = group[: len(places) - half + 1].astype(np.uint64)
        for i in range(half):
            sequence = mixed(sequence ^ words[places[i : len(places) - half + 1 + i]])
        whole = group[: len(group) - half + 1] == group[half - 1 :]
        at = np.flatnonzero(whole)
        _, same, times = np.unique(sequence[at], return_inverse=True, return_counts=True)
        covered = np.zeros(len(places) + 1, np.int64)
        again = at[times[same] > 1]
        np.add.at(covered, again, 1)
        np.add.at(covered, again + half, -1)
        stay = np.cumsum(covered[:-1]) > 0
        # What is left in one piece is a group of its own; groups shorter than a run leave too.
        new = np.ones(len(places), bool)
        new[1:] = ~stay[:-1] | (group[1:] != group[:-1])
        group = np.cumsum(new)
        stay &= np.bincount(group[stay], minlength=int(group[-1]) + 1)[group] >= least
        if stay.all():
            edges = np.flatnonzero(np.append(new, True))
            return [(int(places[a]), int(places[b - 1]) + 1) for a, b in zip(edges, edges[1:], strict=False)]
        places, group = places[stay], group[stay]
    return []


def collapsed_runs(texts: pa.Array, least: int) -> pa.StructArray:
    """The runs of every text, and its words without the repeats, joined by one space."""
    data, bounds = utf8(texts)
    starts, ends, counts = word_spans(data, bounds, NOT_SPACE)
    firsts = np.append(0, np.cumsum(counts))
    words, owner = hashed_spans(data, starts, ends), np.repeat(np.arange(len(texts)), counts)
    runs, whose, kept, bytes_kept = [], [], np.ones(len(words), bool), NOT_SPACE[data]
    for first, stop in repeated_stretches(words, owner, least):
        text = owner[first]
        for start, length, period in runs_of(np.unique(words[first:stop], return_inverse=True)[1].tolist(), least):
            runs.append((first + start - firsts[text], length, period))
            whose.append(text)
            again, end = first + start + period, first + start + length
            kept[again:end] = False
            bytes_kept[starts[again] : ends[end - 1]] = False
    # The white space before each word but a text's first becomes one space.
    left, theirs = starts[kept], owner[kept]
    spaced = left[1:][theirs[1:] == theirs[:-1]] - 1
    data = data.copy()
    data[spaced], bytes_kept[spaced] = 0x20, True
    sizes = np.append(0, np.cumsum(bytes_kept))[bounds]
    joined = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[bytes_kept]))
    columns = np.array(runs, np.int64).reshape(-1, 3).T
    fields = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
    offsets = np.searchsorted(np.array(whose, np.int64), np.arange(len(texts) + 1))
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), fields), joined.cast(pa.string())], ["runs", "collapsed"])


def find_runs(text: Column | str, least: int = 12) -> Column:
    """Runs (start, length, period; by start, then period) and collapsed text of every text.

    A word is dropped from the collapsed text if a run holds it after that run's first period.
    """

    @arrow_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [collapsed_runs(part, least) for part in slices(texts)]
            yield pa.concat_arrays(parts or [collapsed_runs(texts, least)])

    return find(text)


def run_digests(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 12) -> DataFrame:
    """Per document: the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = docs.select(F.col(key), find_runs(text, least).alias("f")).select(key, "f.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    digest = lambda value: F.sha2(value.cast("binary"), 256)
    named = found.withColumn("longest", longest).withColumns({
        "start": -F.col("longest.col2"), "length": F.col("longest.length"), "period": -F.col("longest.col3"),
    })
    return named.select(
        key, F.size("runs").cast("long").alias("n_runs"), "start", "length", "period",
        F.floor(1000 * F.col("length") / F.col("period")).alias("exponent_milli"),
        digest(F.array_join(lines, "")).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"),
    )
