"""A small causal self-attention language model, trained and run in numpy.

Texts are lower-cased, their words joined by single spaces, and cut into the
subwords of a given vocabulary file. The model reads the last subwords through
one layer of masked attention with a learned weight for every distance, and
predicts the next subword in two steps: its class, then the subword within its
class, by what followed the last subword in the corpus. The commonest subwords
have classes of their own. Frequencies count every training text. Attention
starts from a sample and then learns from every training text: each task trains
the weights on its texts, and the mean of all tasks is what remains.

A text is scored in overlapping windows: each covers SPAN new subwords, and CONTEXT
earlier ones that are read but not scored again, so every subword counts once.

Defined results: a null or empty text is only its end, which is scored as well.
"""

from __future__ import annotations

import base64
import copy
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from audienceflow.llm.texts import gather, slices

CONTEXT, SPAN = 8, 24
PRIOR = 5  # how many sightings the plain frequency of a subword counts for
#: The documented split of the vocabulary files: contractions, letters, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Subwords:
    """Subword ids of normalised texts, from a file of byte-pair ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.end = max(self.ranks.values()) + 1
        self.encoding = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"encoding": None}

    def cut(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words end to end, each word with a space before it, and how many each has."""
        if self.encoding is None:
            self.encoding = tiktoken.Encoding("subwords", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
            self.opens = np.zeros(self.end, bool)
            self.opens[[i for token, i in self.ranks.items() if token.startswith(b" ")]] = True
        ids = np.array(self.encoding.encode_ordinary("".join(f" {w}" for w in words)), np.int64)
        starts = np.flatnonzero(self.opens[ids])
        if len(starts) == len(words):
            return ids, np.diff(np.append(starts, len(ids)))
        # Some other white space took a word's space along: cut the words one by one.
        each = [np.array(self.encoding.encode_ordinary(f" {w}"), np.int64) for w in words]
        return np.concatenate([np.zeros(0, np.int64), *each]), np.array([len(x) for x in each], np.int64)

    def ids(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The ids of each text and its end. A word that occurs again is cut only once."""
        number: defaultdict[bytes, int] = defaultdict()
        number.default_factory = number.__len__
        # Bytes are lower-cased (A-Z) and split at ASCII white space only, as words are defined.
        spoken = [np.array([number[w] for w in (text or "").encode().lower().split()], np.int64) for text in texts]
        flat, counts = self.cut([w.decode() for w in number])
        starts = np.cumsum(counts) - counts
        return [np.append(gather(flat, starts[own], counts[own]), self.end) for own in spoken]


def count_pairs(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """before, after and n: how often an id follows another one. A text follows an end."""
    after = np.concatenate(texts)
    size = int(after.max()) + 1
    pairs, counts = np.unique(np.append(after[-1], after[:-1]) * size + after, return_counts=True)
    return pairs // size, pairs % size, counts


def subword_ids(text: Column | str, subwords: Subwords) -> Column:
    """The ids of each text and its end."""

    @arrow_udf("array<int>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [pa.array([], pa.list_(pa.int32()))]
            for part in slices(texts, 4 << 20):
                ids = subwords.ids(part.to_pylist())
                ends = np.cumsum([0, *map(len, ids)])
                parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32())))
            yield pa.concat_arrays(parts)

    return cut(text)


def id_lists(column: pa.Array, most: int = 1 << 18) -> Iterator[list[np.ndarray]]:
    """The ids of consecutive texts, each list with at most ``most`` ids or one text."""
    flat, ends = column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy(), dtype=np.int64)
    start = 0
    while start < len(ends):
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield np.split(flat[before : ends[stop - 1]].astype(np.int64), ends[start : stop - 1] - before)
        start = stop


def pair_counts(docs: DataFrame, subwords: Subwords, text: str = "text") -> DataFrame:
    """before, after, n over all texts."""
    return id_pair_counts(docs.select(subword_ids(text, subwords).alias("ids")))


def id_pair_counts(docs: DataFrame, ids: str = "ids") -> DataFrame:
    """before, after, n over all texts, given as subword_ids."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in id_lists(batch.column(0), 1 << 20):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in count_pairs(texts)], ["before", "after", "n"])

    return docs.select(ids).mapInArrow(count, "before long, after long, n long").groupBy("before", "after").agg(F.sum("n").alias("n"))


class Inventory:
    """Each id's row of the input table, its class, and its log share of the class, by frequency.

    ``counts`` has one number for every id. Half the classes are single common
    ids; the rest of the ids share the others. Row 0 stands for all rarer ids.
    """

    def __init__(self, counts: np.ndarray, classes: int = 64, entries: int = 3072):
        self.classes, self.entries, size = classes, entries, len(counts)
        counts = counts + 0.05
        by_count = np.argsort(-counts, kind="stable")
        self.entry, self.target = np.zeros((2, size), np.int64)
        self.common = by_count[: entries - 1]
        self.entry[self.common] = np.arange(1, len(self.common) + 1)
        alone = classes // 2
        self.target[by_count[:alone]] = np.arange(min(alone, size))
        rest = by_count[alone:]
        mass = np.cumsum(counts[rest])
        if len(rest):
            self.target[rest] = alone + np.minimum(classes - alone - 1, ((classes - alone) * mass / mass[-1]).astype(np.int64))
        self.mass = np.bincount(self.target, counts, classes)
        self.inside = np.log(counts / self.mass[self.target]).astype(np.float32)

    @classmethod
    def of(cls, pairs: DataFrame, size: int) -> Inventory:
        """From pair_counts; size: the number of ids there are, which bounds what the driver gets."""
        counts = np.zeros(size)
        found = pairs.groupBy("after").agg(F.sum("n").alias("n")).toPandas()
        counts[found["after"].to_numpy(np.int64)] = found["n"]
        return cls(counts)

    def follows(self, pairs: DataFrame) -> tuple[np.ndarray, ...]:
        """Pair counts by row before, row after and class after: at most entries * (entries + classes) sums of 10 bytes."""
        spark = pairs.sparkSession
        rows = spark.createDataFrame(pd.DataFrame({"id": np.arange(len(self.entry)), "row": self.entry, "class": self.target}))
        before = F.broadcast(rows.select(F.col("id").alias("before"), F.col("row").alias("first")))
        after = F.broadcast(rows.select(F.col("id").alias("after"), F.col("row").alias("second"), "class"))
        sums = pairs.join(before, "before").join(after, "after").groupBy("first", "second", "class").agg(F.sum("n").alias("n"))
        small = sums.select(*[F.col(c).cast("short") for c in ("first", "second", "class")], F.col("n").cast("float")).toArrow()
        return tuple(column.to_numpy().astype(np.int64) for column in small.columns)


def project(x: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Every row of all windows times a matrix, as one product."""
    return (x.reshape(-1, x.shape[2]) @ matrix).reshape(*x.shape[:2], -1)


def row_sums(x: np.ndarray) -> np.ndarray:
    """Sums along the last axis, which stays: a product is faster than many short sums."""
    return project(x, np.ones((x.shape[2], 1), x.dtype))


def shares(x: np.ndarray) -> None:
    """Turn log weights into shares of one along the last axis, in place."""
    # Beyond this weight exp would overflow; most rows stay far below it.
    if x.max() > 60:
        x -= x.max(2, keepdims=True)
    np.exp(x, out=x)
    x /= np.maximum(row_sums(x), np.float32(1e-30))


class AttentionModel:
    def __init__(self, weights: dict[str, np.ndarray], inventory: Inventory):
        self.weights, self.entry, self.target, self.inside = weights, inventory.entry, inventory.target, inventory.inside

    @classmethod
    def fit(
        cls, texts: Iterable[np.ndarray], inventory: Inventory, follows: tuple[np.ndarray, ...], width: int = 16,
        steps: int = 800, batch: int = 128, rate: float = 0.01, seed: int = 3,
    ) -> AttentionModel:
        """Train attention on the ids of a bounded sample of texts; ``train`` goes on with all.

        inventory and follows (see Inventory.follows) come from the whole corpus.
        """
        texts = [np.array([len(inventory.entry) - 1]), *texts]
        classes, entries, known = inventory.classes, inventory.entries, inventory.common
        draw = np.random.default_rng(seed)
        near = lambda *shape: draw.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        w = {"e": draw.normal(0, 0.5, (entries, width)).astype(np.float32), "far": np.zeros(CONTEXT + SPAN, np.float32)}
        w |= {k: near(width, width) for k in ("q", "k", "v", "r")} | {"u": near(width, classes)}
        w |= {"b": np.zeros(width, np.float32), "c": np.log(inventory.mass / inventory.mass.sum() + 1e-9).astype(np.float32)}
        model = cls(w, inventory)
        inputs, targets, scored = model.windows(texts)
        # Within a class, the subword before decides: what followed it in the corpus, and else frequency.
        own, target = np.exp(inventory.inside), inventory.target
        first, second, group, times = follows
        in_class = np.bincount(first * classes + group, times, entries * classes).reshape(entries, classes)
        # Subwords without a row share, by frequency, what was counted for all of them in their class.
        rarer = np.bincount(target[inventory.entry == 0], own[inventory.entry == 0], classes)
        others = np.bincount((first * classes + group)[second == 0], times[second == 0], entries * classes).reshape(entries, classes)
        model.unseen = np.log((others / np.where(rarer > 0, rarer, 1) + PRIOR) / (in_class + PRIOR)).astype(np.float32)
        model.after = np.zeros((entries, entries), np.float32)
        np.add.at(model.after, (first[second > 0], second[second > 0]), times[second > 0].astype(np.float32))
        for few in np.array_split(np.arange(entries), 16):  # the whole table at once would need many times its size
            seen = model.after[few, 1 : len(known) + 1]
            model.after[few, 1 : len(known) + 1] = np.log((seen + PRIOR * own[known]) / (in_class[few][:, target[known]] + PRIOR))
        # Classes start from the same counts; attention learns what they miss.
        share = np.exp(w["c"])
        w["g"] = np.log((in_class + PRIOR * share) / (in_class.sum(1, keepdims=True) + PRIOR)).astype(np.float32)
        w["c"] = np.zeros(classes, np.float32)
        w["u"] *= np.float32(0.1)
        descent = Descent(model)
        for step in range(1, steps + 1):
            rows = draw.integers(0, len(inputs), min(batch, len(inputs)))
            descent.step(inputs[rows], targets[rows], scored[rows], rate * (1 - step / (steps + 1)))
        return model

    def train(self, docs: DataFrame, ids: str = "ids", passes: int = 1, batch: int = 128, rate: float = 0.003, seed: int = 3) -> None:
        """Train attention on all texts, given as subword_ids.

        In a pass every task starts from the same weights and takes steps over
        all its texts. The new weights are the mean over tasks, by subwords read.
        """
        names = sorted(self.weights.keys() - {"g"})
        for _ in range(passes):
            start = copy.copy(self)
            start.after = start.unseen = None  # large, and not needed to learn

            def learn(batches: Iterator[pa.RecordBatch], start: AttentionModel = start) -> Iterator[pa.RecordBatch]:
                own, draw, seen = copy.copy(start), np.random.default_rng(seed), 0
                own.weights = {k: v.copy() for k, v in start.weights.items()}
                descent = Descent(own)
                for arrived in batches:
                    for texts in id_lists(arrived.column(0)):
                        inputs, targets, scored = own.windows(texts)
                        order = draw.permutation(len(inputs))
                        for rows in np.array_split(order, -(-len(order) // batch)):
                            descent.step(inputs[rows], targets[rows], scored[rows], rate)
                        seen += int(scored.sum())
                if seen:
                    moved = np.concatenate([(own.weights[k] - start.weights[k]).ravel() for k in names]).astype(np.float64)
                    yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([(moved * seen).tobytes()], pa.binary())], ["seen", "moved"])

            def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                seen, moved = 0, 0
                for arrived in batches:
                    for n, part in zip(*map(pa.Array.to_pylist, arrived.columns), strict=True):
                        seen, moved = seen + n, moved + np.frombuffer(part)
                if seen:
                    yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([moved.tobytes()], pa.binary())], ["seen", "moved"])

            kind = "seen long, moved binary"
            sums = docs.select(ids).mapInArrow(learn, kind).repartition(8).mapInArrow(add, kind).collect()
            if sums:
                mean = sum(np.frombuffer(row["moved"]) for row in sums) / sum(row["seen"] for row in sums)
                ends = np.cumsum([self.weights[k].size for k in names])
                for k, part in zip(names, np.split(mean, ends[:-1]), strict=True):
                    self.weights[k] = (self.weights[k] + part.reshape(self.weights[k].shape)).astype(np.float32)

    def windows(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Input rows, target classes and which targets count, one line per window of all texts."""
        sizes = np.array([len(t) for t in texts])
        blocks = -(-sizes // SPAN)
        first = CONTEXT * np.arange(1, len(texts) + 1) + SPAN * (np.cumsum(blocks) - blocks)
        flat = np.full(int(first[-1] + SPAN * blocks[-1]) + 1, len(self.entry) - 1)  # ends of texts in between
        counts = np.zeros(len(flat), bool)
        for start, text in zip(first, texts, strict=True):
            flat[start + 1 : start + 1 + len(text)] = text
            counts[start + 1 : start + 1 + len(text)] = True
        starts = np.repeat(first, blocks) + SPAN * (np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks))
        read = flat[starts[:, None] + np.arange(-CONTEXT, SPAN)]
        predicted = starts[:, None] + np.arange(1, SPAN + 1)
        return self.entry[read], flat[predicted], counts[predicted]

    def _attend(self, rows: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = w["e"].take(rows, 0)
        late = np.ascontiguousarray(x[:, CONTEXT:])
        q, k, v = project(late, w["q"]), project(x, w["k"]), project(x, w["v"])
        distance = np.arange(CONTEXT, CONTEXT + SPAN)[:, None] - np.arange(CONTEXT + SPAN)
        a = q @ k.transpose(0, 2, 1)
        a *= np.float32(x.shape[2] ** -0.5)
        a += np.where(distance >= 0, w["far"][distance], np.float32(-1e9))
        shares(a)
        h = project(late, w["r"])
        h += a @ v
        h += w["b"]
        np.tanh(h, out=h)
        logits = project(h, w["u"])
        logits += w["c"]
        logits += w["g"].take(rows[:, CONTEXT:], 0)
        return {"x": x, "late": late, "q": q, "k": k, "v": v, "a": a, "h": h, "distance": distance, "logits": logits}

    def log_probabilities(self, rows: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Natural logs for every target of every window."""
        logits = self._attend(rows)["logits"]
        own = np.take_along_axis(logits, self.target[ids][:, :, None], 2)[:, :, 0]
        before, entry = rows[:, CONTEXT:], self.entry[ids]
        within = np.where(entry > 0, self.after[before, entry], self.inside[ids] + self.unseen[before, self.target[ids]])
        return own - np.log(row_sums(np.exp(logits, out=logits))[:, :, 0]) + within

    def gradients(self, rows: np.ndarray, ids: np.ndarray, scored: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log probability of the scored classes."""
        w, f = self.weights, self._attend(rows)
        x, late, a, h, p = f["x"], f["late"], f["a"], f["h"], f["logits"]
        shares(p)
        flat = lambda y: y.reshape(-1, y.shape[-1])
        flat(p)[np.arange(ids.size), self.target[ids].ravel()] -= 1
        p *= (scored / scored.sum())[:, :, None].astype(np.float32)
        dz = project(p, w["u"].T)
        dz *= 1 - h * h
        ds = dz @ f["v"].transpose(0, 2, 1)
        ds -= row_sums(ds * a)
        ds *= a
        scale = np.float32(x.shape[2] ** -0.5)
        dq, dk, dv = ds @ f["k"] * scale, ds.transpose(0, 2, 1) @ f["q"] * scale, a.transpose(0, 2, 1) @ dz
        dx = project(dk, w["k"].T)
        dx += project(dv, w["v"].T)
        dx[:, CONTEXT:] += project(dz, w["r"].T) + project(dq, w["q"].T)
        width = x.shape[2]
        places = (rows.reshape(-1, 1) * width + np.arange(width)).ravel()
        de = np.bincount(places, dx.ravel(), w["e"].size).reshape(w["e"].shape).astype(np.float32)
        near = f["distance"] >= 0
        return {
            "e": de, "far": np.bincount(f["distance"][near], ds.sum(0)[near], CONTEXT + SPAN).astype(np.float32),
            "q": flat(late).T @ flat(dq), "k": flat(x).T @ flat(dk), "v": flat(x).T @ flat(dv), "r": flat(late).T @ flat(dz),
            "b": flat(dz).sum(0), "u": flat(h).T @ flat(p), "c": flat(p).sum(0),
        }

    def scores(self, texts: list[np.ndarray], batch: int = 128) -> np.ndarray:
        """The log10 probability of each text, given as ids with its end."""
        if not texts:
            return np.zeros(0)
        rows, ids, scored = self.windows(texts)
        logs = np.concatenate([
            (self.log_probabilities(rows[i : i + batch], ids[i : i + batch]) * scored[i : i + batch]).sum(1, dtype=np.float64)
            for i in range(0, len(rows), batch)
        ])
        owner = np.repeat(np.arange(len(texts)), [-(-len(t) // SPAN) for t in texts])
        return np.bincount(owner, logs, len(texts)) / np.log(10)


class Descent:
    """Steps down the gradient of a model's weights (Adam). What was counted stays as it is."""

    def __init__(self, model: AttentionModel):
        self.model, self.steps = model, 0
        self.m, self.s = ({k: np.zeros_like(v) for k, v in model.weights.items() if k != "g"} for _ in range(2))

    def step(self, rows: np.ndarray, ids: np.ndarray, scored: np.ndarray, rate: float) -> None:
        self.steps += 1
        w, m, s = self.model.weights, self.m, self.s
        for k, g in self.model.gradients(rows, ids, scored).items():
            m[k] += 0.1 * (g - m[k])
            s[k] += 0.01 * (g * g - s[k])
            w[k] -= (rate * (m[k] / (1 - 0.9**self.steps)) / (np.sqrt(s[k] / (1 - 0.99**self.steps)) + 1e-6)).astype(np.float32)


def log_probability(ids: Column | str, model: AttentionModel) -> Column:
    """The log10 probability of each whole text, given as subword_ids."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            yield pa.array(np.concatenate([np.zeros(0), *map(model.scores, id_lists(column))]), pa.float64())

    return score(ids)
