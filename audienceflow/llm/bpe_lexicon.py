"""Byte-pair encoding with a compiled lexicon of frequent words.

The most frequent words of a corpus are encoded once and compiled into a
minimal acyclic transducer: words share prefixes and suffixes, and the
numbers on the path of a word add up to the place of its ids. The transducer
is one flat file, handed to every machine and memory-mapped by its Python
workers. Any other word is merged pair by pair, exactly as the vocabulary's
merge ranks say, so the lexicon changes speed and never a result.

Defined results: a null or empty text has no ids and decodes to the empty
text; ids outside the vocabulary are an error.
"""

from __future__ import annotations

import functools
import json
import re
import tempfile
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from audienceflow.llm.texts import gather, most_frequent, pieces, slices, span_hashes
from audienceflow.plans.warehouse import materialize, scratch_root

WHITE, LETTER, NUMBER, OTHER = range(4)
#: Endings that are split off after an apostrophe.
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")
NO_RANK = np.iinfo(np.int32).max


class Vocabulary:
    """Tokens and merge ranks of a byte-level BPE tokenizer file (JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        # Such files write each byte as a character: printable ones as themselves, the rest from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (1 + max(*ids.values(), *self.special.values()))
        for token, i in ids.items():
            self.tokens[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.byte_ids = np.array([ids[c] for c, _ in sorted(byte_of.items(), key=lambda x: x[1])], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([ids[a] * len(self.tokens) + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and how many each has; no word may be empty.

        All words advance together: in each step every word merges its pair
        of lowest rank, wherever that pair occurs, from left to right.
        """
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        rank = np.full(len(symbols), NO_RANK, np.int32)
        new = np.arange(len(symbols))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            rank[new] = self._rank(symbols, owner, new)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(owner))))
            if (ended := lowest == NO_RANK).any():
                done.append((owner[ended], symbols[ended]))
                owner, symbols, rank, lowest = (x[~ended] for x in (owner, symbols, rank, lowest))
            here = rank == lowest
            if (here[1:] & here[:-1]).any():  # overlapping pairs (a a a): every other one merges
                places = np.arange(len(here))
                here &= (places - np.maximum.accumulate(np.where(here, -1, places))) % 2 == 1
            at = np.flatnonzero(here)
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(here), bool)
            keep[at + 1] = False
            owner, symbols, rank = owner[keep], symbols[keep], rank[keep]
            at -= np.arange(len(at))  # each merge before it took one place away
            changed = np.zeros(len(owner) + 1, bool)  # the last place takes what is before the first
            changed[at] = changed[at - 1] = True
            new = np.flatnonzero(changed[:-1])
        owner, symbols = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (owner, symbols)
        order = np.argsort(owner, kind="stable")
        return symbols[order], np.bincount(owner, minlength=len(words))

    def _rank(self, symbols: np.ndarray, owner: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The merge rank of the pairs that begin at the given places."""
        after = np.minimum(places + 1, len(symbols) - 1)
        key = symbols[places] * len(self.tokens) + symbols[after]
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (owner[places] == owner[after]) & (after > places), self.ranks[at], NO_RANK)


@functools.cache
def _character_classes() -> np.ndarray:
    """WHITE, LETTER, NUMBER or OTHER for every code point."""
    kinds = {"L": LETTER, "N": NUMBER, "Z": WHITE}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[[9, 10, 11, 12, 13, 0x85]] = WHITE
    return table


class Words:
    """Texts split as byte-level vocabularies expect, all at once.

    A word is a run of letters, of numbers or of other signs, with one space
    before it if there is one; the rest of the white space forms words of its
    own; an apostrophe takes a contraction's ending with it. Special tokens
    stay whole. Attributes: ``data``, the bytes of all texts; ``bounds``, where
    each word starts, plus the end; ``special``, the ids of special words by
    their number; ``per_text``, the number of words of each text.
    """

    def __init__(self, texts: list[str], special: dict[str, int]):
        segments, marks, owner = [], {}, []
        for number, text in enumerate(texts):
            parts = [text]
            if any(s in text for s in special):
                parts = re.split("(" + "|".join(map(re.escape, special)) + ")", text)
            for i, part in enumerate(parts):
                if part:
                    if i % 2:
                        marks[len(segments)] = special[part]
                    segments.append(part)
                    owner.append(number)
        joined = "".join(segments)
        self.data = np.frombuffer(joined.encode(), np.uint8)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(s) for s in segments], dtype=np.int64)
        first = np.zeros(len(points) + 1, bool)
        first[ends] = first[:1] = True
        starts = _word_starts(points, first)
        for segment in marks:
            starts[ends[segment] - len(segments[segment]) + 1 : ends[segment]] = False
        places = np.flatnonzero(starts[:-1])
        self.special = {int(np.searchsorted(places, ends[s] - len(segments[s]))): i for s, i in marks.items()}
        up_to = np.concatenate([[0], np.searchsorted(places, ends)])
        self.per_text = np.bincount(owner, np.diff(up_to), len(texts)).astype(np.int64)
        if len(self.data) > len(points):
            places = np.flatnonzero((self.data & 0xC0) != 0x80)[places]
        self.bounds = np.append(places, len(self.data))

    def __getitem__(self, numbers: np.ndarray) -> list[bytes]:
        data = self.data.tobytes()
        return [data[a:b] for a, b in zip(self.bounds[numbers].tolist(), self.bounds[numbers + 1].tolist(), strict=True)]


def _word_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether a word starts at each code point; first: whether a text does. Both end with a True."""
    kind = _character_classes()[points]
    starts = first.copy()
    starts[1:-1] |= kind[1:] != kind[:-1]
    white = kind == WHITE
    # The last white space before a word stands alone, or opens the word if it is a space.
    last = white & starts[1:] & ~first[1:]
    starts[:-1] |= last
    starts[1:] &= ~(last & (points == 0x20))
    quotes = np.flatnonzero((points == 0x27) & starts[:-1] & starts[1:] & ~first[1:])
    for at in quotes.tolist():
        after = points[at + 1 : at + 3].tolist()
        for ending in CONTRACTIONS:
            stop = at + 1 + len(ending)
            if after[: len(ending)] == [ord(c) for c in ending] and not first[at + 1 : stop].any():
                starts[at + 1 : stop] = False
                starts[stop] = True
                break
    return starts


class Lexicon:
    """A minimal acyclic transducer from words (bytes) to token ids, in one flat int32 array.

    Layout: number of states, byte classes, words and ids; class of each
    byte; next state and number to add by state and class; whether a state
    ends a word; where each word's ids start; the ids.
    """

    def __init__(self, flat: np.ndarray):
        states, classes, words, ids = (int(x) for x in flat[:4])
        cuts = np.cumsum([4, 256, states * classes, states * classes, states, words + 1, ids])
        self.byte_class, self.next, self.add, self.ends, self.starts, self.ids = (
            flat[a:b] for a, b in zip(cuts, cuts[1:], strict=False)
        )
        self.classes = classes

    @staticmethod
    def compile(words: list[bytes], vocabulary: Vocabulary) -> np.ndarray:
        words = sorted(set(words) - {b""})
        used = sorted({b for w in words for b in w})
        byte_class = np.zeros(256, np.int32)
        byte_class[used] = np.arange(1, len(used) + 1)
        register: dict[tuple, int] = {}
        states: list[tuple] = [(False, ())]  # state 0 accepts nothing
        accepted = [0]

        def state(low: int, high: int, depth: int) -> int:
            """The state for words[low:high], which agree in their first depth bytes."""
            ends = low < high and len(words[low]) == depth
            at, edges = low + ends, []
            while at < high:
                byte, stop = words[at][depth], at + 1
                while stop < high and words[stop][depth] == byte:
                    stop += 1
                edges.append((byte, state(at, stop, depth + 1)))
                at = stop
            key = (ends, tuple(edges))
            if key not in register:
                register[key] = len(states)
                states.append(key)
                accepted.append(high - low)
            return register[key]

        root = state(0, len(words), 0)
        classes = len(used) + 1
        table, add = np.zeros((2, len(states), classes), np.int32)
        for number, (ends, edges) in enumerate(states):
            before = int(ends)
            for byte, child in edges:
                table[number, byte_class[byte]], add[number, byte_class[byte]] = child, before
                before += accepted[child]
        # The root takes the last number, so that a reader finds it without a field of its own.
        assert root == len(states) - 1
        ids, counts = vocabulary.merge(words) if words else (np.zeros(0), np.zeros(0))
        starts = np.concatenate([[0], np.cumsum(counts)])
        head = [len(states), classes, len(words), len(ids)]
        ends = [ends for ends, _ in states]
        return np.concatenate([np.asarray(x, np.int32).ravel() for x in (head, byte_class, table, add, ends, starts, ids)])

    def find(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The number of each word data[start:start+size], -1 where the lexicon lacks it."""
        found = np.full(len(starts), -1, np.int64)
        left = np.arange(len(starts))
        state = np.full(len(starts), len(self.ends) - 1, np.int64)
        total = np.zeros(len(starts), np.int64)
        depth = 0
        while len(left):
            over = sizes[left] == depth
            if over.any():
                hit = over & (self.ends[state] == 1)
                found[left[hit]] = total[hit]
                left, state, total = left[~over], state[~over], total[~over]
            edge = state * self.classes + self.byte_class[data[starts[left] + depth]]
            state = self.next[edge].astype(np.int64)
            total += self.add[edge]
            alive = state > 0
            left, state, total = left[alive], state[alive], total[alive]
            depth += 1
        return found


class Encoder:
    """Encodes texts by the lexicon first and exact merging for other words.

    ``memo_words`` bounds how many merged words are remembered between texts.
    """

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon, memo_words: int = 100_000):
        self.vocabulary, self.lexicon, self.memo_words = vocabulary, lexicon, memo_words
        self._forget()

    def _forget(self) -> None:
        self.memo: dict[bytes, int] = {}
        self.ids, self.starts = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each text has."""
        words = Words(texts, self.vocabulary.special)
        number = self.lexicon.find(words.data, words.bounds[:-1], np.diff(words.bounds))
        number[list(words.special)] = -1
        missing = np.flatnonzero(number < 0)
        unseen = words[missing]
        self._learn(unseen)
        number[missing] = np.fromiter(map(self.memo.__getitem__, unseen), np.int64, len(unseen)) + len(self.lexicon.starts)
        starts = np.concatenate([self.lexicon.starts, self.starts + len(self.lexicon.ids)])
        counts = starts[number + 1] - starts[number]
        ids = gather(np.concatenate([self.lexicon.ids, self.ids]), starts[number], counts)
        if words.special:  # merged above as plain text: put the token's own id in their place
            keep = np.ones(len(ids), bool)
            ends = np.cumsum(counts)
            for word, token in words.special.items():
                keep[ends[word] - counts[word] + 1 : ends[word]] = False
                ids[ends[word] - counts[word]], counts[word] = token, 1
            ids = ids[keep]
        per_text = np.concatenate([[0], np.cumsum(words.per_text)])
        if len(self.memo) > self.memo_words:
            self._forget()
        return ids, np.diff(np.concatenate([[0], np.cumsum(counts)])[per_text])

    def encode_long(self, text: str) -> np.ndarray:
        """Ids of one text of any length, in bounded steps."""
        return np.concatenate([self.encode([part])[0] for part in pieces(text)])

    def _learn(self, words: list[bytes]) -> None:
        new = [w for w in dict.fromkeys(words) if w not in self.memo]
        if new:
            ids, counts = self.vocabulary.merge(new)
            self.memo.update(zip(new, range(len(self.memo), len(self.memo) + len(new)), strict=True))
            self.ids = np.concatenate([self.ids, ids])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)])


def frequent_words(docs: DataFrame, text: str = "text", most: int = 60_000, longest: int = 24) -> list[bytes]:
    """The most frequent words of all texts; ``most`` bounds what the driver gets.

    Words of more than ``longest`` bytes are left out: they are rare and
    would make the lexicon large.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for part in slices(batch.column(0)):
                for piece in [list(pieces(part[0].as_py() or ""))] if len(part) == 1 else [part.fill_null("").to_pylist()]:
                    words = Words(piece, {})
                    hashes = span_hashes(words.data, words.bounds[:-1], words.bounds[1:])
                    _, places, times = np.unique(hashes, return_index=True, return_counts=True)
                    short = np.diff(words.bounds)[places] <= longest
                    for word, n in zip(words[places[short]], times[short].tolist(), strict=True):
                        counts[word] += n
                if len(counts) > 200_000:  # hand on what is there: memory stays bounded, nothing is lost
                    yield _counted(counts)
                    counts.clear()
        yield _counted(counts)

    words = docs.select(text).mapInArrow(count, "word binary, n long")
    counts = materialize(words.groupBy("word").agg(F.sum("n").alias("n")))
    return [bytes(row.word) for row in most_frequent(counts, most).select("word").collect()]


def _counted(counts: Counter) -> pa.RecordBatch:
    columns = [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["word", "n"])


def share_lexicon(spark: SparkSession, words: list[bytes], vocabulary: Vocabulary) -> str:
    """Compile a lexicon, hand its file to every machine and return the file's name.

    The file is written to the shared checkpoint folder, from where Spark
    brings it to each executor, also to one that joins later.
    """
    flat = Lexicon.compile(words, vocabulary)
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{scratch_root(spark, 'lexicon')}/{name}")
    with tempfile.SpooledTemporaryFile(max_size=1 << 30) as buffer:
        np.save(buffer, flat)
        buffer.seek(0)
        out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
        while block := buffer.read(1 << 20):
            out.write(bytearray(block))
        out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def encode(text: Column | str, vocabulary: Vocabulary, lexicon: str) -> Column:
    """Token ids (array of int) of each whole text; lexicon: a name from share_lexicon."""

    @arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary, Lexicon(np.load(SparkFiles.get(lexicon), mmap_mode="r")))
        for texts in batches:
            for part in slices(texts):
                if len(part) == 1:
                    found = encoder.encode_long(part[0].as_py() or "")
                    counts = np.array([len(found)])
                else:
                    found, counts = encoder.encode(part.fill_null("").to_pylist())
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                yield pa.ListArray.from_arrays(offsets, pa.array(found, pa.int32()))

    return ids(text)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """The text of each list of ids (null: empty); bytes that are no UTF-8 become U+FFFD."""

    @arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sizes = np.array([len(t) for t in vocabulary.tokens])
        starts, data = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
        for lists in batches:
            for part in (lists.slice(i, 256) for i in range(0, len(lists), 256)):
                texts: list[str] = []
                for row in part:
                    own = row.values.to_numpy(zero_copy_only=False) if row.is_valid else np.zeros(0, np.int64)
                    texts.append(gather(data, starts[own], sizes[own]).tobytes().decode("utf-8", "replace"))
                yield pa.array(texts, pa.string())

    return text(ids)
