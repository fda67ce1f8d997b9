"""Near-duplicate documents by an exact similarity join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold; linked documents, directly or through others, form a component.

1. Documents with equal sets form a class, and only its first document goes on.
2. Sets of similar size are cut into the same parts, by hash. Linked sets
   differ in at most so many shingles, each of which spoils one part. So of the
   parts with the most shingles, one more than can be spoiled, they agree in one.
   Of the classes that agree in such a part, those whose outlines (shingles
   counted by hash) are close enough are candidates, and the components of
   candidates are blocks. Without outlines, texts that share a phrase or two would
   chain ever more documents of a growing corpus into one block.
3. Each block's sets, commonest shingle first, go into a prefix tree. A set
   walks the tree with the overlap of a shared prefix counted once, and leaves a
   branch when its remaining length can't reach the threshold. A block too
   large for one task is dealt out so that any two of its documents meet in one.

Nothing is estimated: the parts only skip pairs that can't link.

Defined results: a text without words, or null, has an empty set and links with
nothing; one with fewer words than a shingle is one shingle; repeated ids count
as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from audienceflow.llm.texts import mixed, slices, word_hashes
from audienceflow.operators.components import components
from audienceflow.operators.relational import broadcast_if_small
from audienceflow.plans.warehouse import materialize

#: Sizes of one group differ by this factor at most.
GROWTH = 2.0
#: Bytes of text cut into shingles at a time. Arrays of this size go back to the system when freed.
PIECE = 1 << 18
#: Counts in a set's outline, one byte each.
OUTLINE = 256
#: Rows of outlines compared in one call, and the most that one part may bring there.
ROWS = 20_000


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, counts = word_hashes(texts)
    places = np.concatenate([[0], np.cumsum(counts)])
    shingles = np.zeros(len(hashes), np.uint64)
    for i in range(min(words, len(hashes))):
        shingles[: len(hashes) - i] = mixed(shingles[: len(hashes) - i] + hashes[i:])
    for start, stop in zip(places.tolist(), places[1:].tolist(), strict=False):
        if stop - start >= words:
            yield np.unique(shingles[start : stop - words + 1])
        elif stop > start:
            whole = np.uint64(stop - start)
            for h in hashes[start:stop]:
                whole = mixed(np.array([whole + h], np.uint64))[0] if whole < ~h else mixed(np.array([whole ^ h], np.uint64))[0]
            yield np.array([whole], np.uint64)
        else:
            yield np.zeros(0, np.uint64)


def part_keys(shingles: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Keys of a set's largest parts: two different sets that link have a key in common.

    Sets that link differ in at most (sum of sizes) * (1 - t) / (1 + t)
    shingles, each of which spoils one part. Both sets take their parts in one
    order, by number of shingles, then key. Before the first part that they share,
    neither can have more parts than are spoiled, so one more is enough. Large parts
    don't match by chance. There are more parts than needed, so that parts with
    one shingle or none are left out.
    """
    size, step = len(shingles), float(np.log(GROWTH))
    if not size:
        return np.zeros(0, np.int64)
    apart = (1 - threshold) / (1 + threshold)
    keys = []
    # A set also joins the size groups above its own where a set can be similar enough.
    for group in range(int(np.log(size) / step + 1e-9), int(np.log(float(size / threshold)) / step + 1e-9) + 1):
        most = int(GROWTH ** (group + 1)) + 1
        differ = int(2 * most * apart)
        if not differ:
            continue  # only equal sets link
        parts = 5 + differ * 27 // 20
        place = ((shingles >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
        sums = np.zeros(parts, np.uint64)
        np.add.at(sums, place, mixed(shingles))
        own = mixed(sums + np.arange(parts, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95) + np.uint64(group))
        spoiled = int(min(size + most, size + size / threshold) * apart)
        keys.append(own[np.lexsort([own, -np.bincount(place, minlength=parts)])[: spoiled + 1]])
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)


def outline(shingles: np.ndarray) -> bytes:
    """How many shingles have each last byte, up to 255. Outlines differ by no more than their sets do."""
    return np.minimum(np.bincount((shingles % np.uint64(OUTLINE)).astype(np.int64), minlength=OUTLINE), 255).astype(np.uint8).tobytes()


def close_outlines(outlines: np.ndarray, sizes: np.ndarray, threshold: Fraction) -> list[tuple[int, int]]:
    """Pairs that connect all sets which can be similar, directly or through others, by their outlines."""
    top, bottom = threshold.numerator, threshold.denominator
    left, links = np.arange(len(sizes)), []
    while len(left) > 1:
        found, left = [left[0]], left[1:]
        while found and len(left):
            one = found.pop()
            others = outlines[left]
            apart = (np.maximum(others, outlines[one]) - np.minimum(others, outlines[one])).sum(1, dtype=np.int64)
            close = (bottom + top) * apart <= (bottom - top) * (sizes[left] + sizes[one])
            links += [(int(one), int(other)) for other in left[close]]
            found.extend(left[close])
            left = left[~close]
    return links


class PrefixTree:
    """Sets of numbers in ascending order, stored by shared prefixes, that finds similar ones.

    ``link`` is told of sets whose similarity reaches the threshold. Sets
    known to be connected already aren't compared again.
    """

    class Node:
        __slots__ = ("branches", "label", "least", "member", "most", "one")

        def __init__(self, label: np.ndarray, size: int, member: int):
            self.label, self.branches, self.member = label, {}, member
            self.least = self.most = size
            self.one = member  # a member, if all below are known to be connected; else -1

    def __init__(self, universe: int, count: int, threshold: Fraction):
        self.top, self.bottom = threshold.numerator, threshold.denominator
        self.mask = np.zeros(universe, bool)
        self.root = self.Node(np.zeros(0, np.int64), 0, -1)
        self.root.least, self.root.most = 1 << 60, 0
        self.parent = list(range(count))

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def add(self, number: int, values: np.ndarray) -> None:
        """Link a set with similar earlier ones, then store it."""
        self.mask[values] = True
        size, own = len(values), number
        stack = [(node, 0) for node in self.root.branches.values()]
        while stack:
            node, missing = stack.pop()
            if node.one >= 0 and self.find(node.one) == own:
                continue
            # The overlap is at most all of the longest set below but what it lacks, and all of this one.
            if self.bottom * size < self.top * node.least or self.bottom * (node.most - missing) < self.top * (size + missing):
                continue
            missing += len(node.label) - int(np.count_nonzero(self.mask[node.label]))
            if self.bottom * (node.most - missing) < self.top * (size + missing):
                continue
            if node.member >= 0:
                # node.most is that set's size only at a leaf; its own size is found on the way down.
                length = self.sizes[node.member]
                if self.bottom * (length - missing) >= self.top * (size + missing):
                    self.parent[own] = own = self.find(node.member)
            stack.extend((branch, missing) for branch in node.branches.values())
        self.mask[values] = False
        self._store(number, values)

    def _store(self, number: int, values: np.ndarray) -> None:
        size, node, own = len(values), self.root, self.find(number)
        while True:
            node.least, node.most = min(node.least, size), max(node.most, size)
            if node.one >= 0 and self.find(node.one) != own:
                node.one = -1
            if not len(values):
                node.member = number
                return
            branch = node.branches.get(int(values[0]))
            if branch is None:
                node.branches[int(values[0])] = self.Node(values, size, number)
                return
            shared = min(len(values), len(branch.label))
            differ = np.flatnonzero(values[:shared] != branch.label[:shared])
            shared = int(differ[0]) if len(differ) else shared
            if shared < len(branch.label):  # split the edge
                upper = self.Node(branch.label[:shared], branch.least, -1)
                upper.least, upper.most, upper.one = branch.least, branch.most, branch.one
                branch.label = branch.label[shared:]
                upper.branches[int(branch.label[0])] = branch
                node.branches[int(values[0])] = branch = upper
            node, values = branch, values[shared:]

    def join(self, sets: list[np.ndarray]) -> list[int]:
        """The first member of every set's component."""
        self.sizes = [len(s) for s in sets]
        renewed = 64
        for number, values in enumerate(sets):
            self.add(number, values)
            if number == renewed:
                self._renew()
                renewed *= 2
        return [self.find(i) for i in range(len(sets))]

    def _renew(self) -> None:
        """Notice branches whose sets have been connected since they were stored."""
        order, stack = [], [self.root]
        while stack:
            order.append(node := stack.pop())
            stack.extend(node.branches.values())
        for node in reversed(order):
            below = [b.one for b in node.branches.values()] + [node.member] * (node.member >= 0)
            node.one = below[0] if below and min(below) >= 0 and len({self.find(x) for x in below}) == 1 else -1


def similar_groups(sets: list[np.ndarray], threshold: Fraction) -> list[int]:
    """For each distinct set, the number of one set that stands for its component.

    A shingle that only one set holds is in no overlap. Sets that can't reach
    the threshold without such shingles leave first, again and again.
    """
    sizes = np.array([len(s) for s in sets])
    left, values = np.flatnonzero(sizes), np.concatenate([np.zeros(0, np.uint64), *sets])
    heads = list(range(len(sets)))
    while len(left):
        values, places, counts = np.unique(values, return_inverse=True, return_counts=True)
        starts = np.cumsum(sizes[left]) - sizes[left]
        overlap = np.add.reduceat((counts[places] > 1).astype(np.int64), starts)
        stay = threshold.denominator * overlap >= threshold.numerator * sizes[left]
        if stay.all():
            order = np.argsort(-counts, kind="stable")
            rank = np.empty_like(order)
            rank[order] = np.arange(len(order))
            ranked = [np.sort(r) for r in np.split(rank[places], starts[1:])]
            for number, head in zip(left, PrefixTree(len(values), len(left), threshold).join(ranked), strict=True):
                heads[number] = int(left[head])
            break
        values = values[places[np.repeat(stay, sizes[left])]]
        left = left[stay]
    return heads


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, similarity: str = "0.8",
    task_bytes: int = 16 << 20,
) -> DataFrame:
    """One row per document: key, n_shingles, component_id (the least key it is linked with).

    ``similarity`` is exact decimal text. ``task_bytes`` bounds the text that one
    task joins: a larger block of candidates is split, and its documents are
    sent to as many more tasks as it has parts.
    """
    threshold = Fraction(similarity)

    @arrow_udf("n long, one long, two long, outline binary")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [(*_digest(s), outline(s)) for part in slices(texts, PIECE) for s in shingle_sets(part, words)]
            columns = [pa.array(np.array([r[i] for r in rows], np.uint64).view(np.int64)) for i in range(3)]
            yield pa.StructArray.from_arrays([*columns, pa.array([r[3] for r in rows], pa.binary())], ["n", "one", "two", "outline"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: set[int] = set()
            for part in slices(batch.column(0), PIECE):
                owners, keys = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for shingles in shingle_sets(part, words):
                    owner = int(_digest(shingles)[1])
                    if owner not in seen:
                        seen.add(owner)
                        keys.append(part_keys(shingles, threshold))
                        owners.append(np.full(len(keys[-1]), owner, np.uint64))
                columns = [np.concatenate(keys), np.concatenate(owners).view(np.int64)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["part", "owner"])

    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    sketches = materialize(docs.select("id", sketch("text").alias("s")).select("id", "s.*"))
    classes = materialize(sketches.where("n > 0").groupBy("one", "two", "n").agg(F.min("id").alias("first")))
    # Most keys belong to one class only, and many of the others to two, which make a link.
    # Keys are never stored: the few that more classes share meet them again, made anew.
    keys = docs.select("text").mapInArrow(cut, "part long, owner long")
    shared = materialize(keys.groupBy("part").agg(
        F.min("owner").alias("least"), F.max("owner").alias("owner"), F.count("*").alias("rows")
    ).where("least != owner"))
    often = broadcast_if_small(shared.where("rows > 2").select("part", "least", (F.col("rows") > ROWS).alias("crowd")))
    # A part with too many classes for one task connects them all, each with the least.
    alone = F.when(F.col("crowd"), F.col("owner"))
    owners = F.array_sort(F.array_union(F.collect_set("owner"), F.array("least"))).alias("owners")
    met = keys.join(often, "part").groupBy("part", "least", "crowd", alone).agg(owners).select("owners", "crowd")
    met = met.unionByName(shared.where("rows = 2").select(F.array("least", "owner").alias("owners"), F.lit(False).alias("crowd")))
    met = materialize(met.where("size(owners) > 1").distinct())
    crowds = met.where("crowd").select(F.col("owners")[1].alias("owner"), F.col("owners")[0].alias("least"))
    near = components(_close_classes(met.where("NOT crowd").select("owners"), sketches, threshold).unionByName(crowds))
    near = near.unionByName(near.select(F.col("root").alias("id"), "root").distinct())
    blocks = materialize(classes.join(near, F.col("one") == F.col("id")).select(F.col("first").alias("id"), "root"))
    links = _join_blocks(docs, blocks, words, threshold, task_bytes)
    linked = components(links)
    members = sketches.select("id", "n", "one", "two").join(classes, ["one", "two", "n"], "left")
    return members.join(linked.select(F.col("id").alias("first"), "root"), "first", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("root", "first", "id").alias("component_id")
    )


def _digest(shingles: np.ndarray) -> tuple[int, np.uint64, np.uint64]:
    """Size and two hashes of a set."""
    once = mixed(shingles)
    return len(shingles), once.sum(dtype=np.uint64), mixed(once + np.uint64(1)).sum(dtype=np.uint64)


def _close_classes(met: DataFrame, sketches: DataFrame, threshold: Fraction) -> DataFrame:
    """Links (owner, least) between classes that met in a part and can be similar by their outlines."""
    members = materialize(met.select(F.xxhash64("owners").alias("meeting"), F.explode("owners").alias("one")))
    classes = sketches.join(members.select("one").distinct(), "one").dropDuplicates(["one"]).select("one", "n", "outline")
    calls = members.count() // ROWS + 1

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("meeting")
        meeting, one, sizes = (group[c].to_numpy() for c in ("meeting", "one", "n"))
        outlines = np.frombuffer(b"".join(group["outline"].to_pylist()), np.uint8).reshape(-1, OUTLINE)
        starts = np.flatnonzero(np.diff(meeting, prepend=meeting[:1] - 1))
        links = [
            (start + a, start + b) for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(one)], strict=True)
            for a, b in close_outlines(outlines[start:stop], sizes[start:stop], threshold)
        ]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"owner": one[a], "least": one[b]})

    dealt = members.join(classes, "one").withColumn("call", F.pmod("meeting", F.lit(calls)))
    return dealt.groupBy("call").applyInArrow(compare, "owner long, least long")


def _join_blocks(docs: DataFrame, blocks: DataFrame, words: int, threshold: Fraction, task_bytes: int) -> DataFrame:
    """Links (a, b) that connect the similar documents of every block."""
    members = materialize(docs.join(broadcast_if_small(blocks), "id").dropDuplicates(["id"]))
    sizes = members.groupBy("root").agg(F.ceil(F.sum(F.octet_length("text")) / task_bytes).cast("int").alias("split"))
    own = F.pmod(F.xxhash64("id"), F.col("split")).cast("int")
    # Any two parts of a split block meet in one task.
    dealt = members.join(sizes, "root").withColumn("own", own).withColumn(
        "other", F.explode(F.when(F.col("split") > 1, F.array_remove(F.sequence(F.lit(0), F.col("split") - 1), F.col("own"))).otherwise(F.array(F.lit(0))))
    )

    def join(group: pa.Table) -> pa.Table:
        ids = group["id"].to_numpy()
        sets = [s for part in slices(group["text"].combine_chunks(), PIECE) for s in shingle_sets(part, words)]
        heads = similar_groups(sets, threshold)
        linked = [(a, b) for a, b in enumerate(heads) if a != b]
        return pa.table({"a": pa.array([ids[a] for a, _ in linked], pa.int64()), "b": pa.array([ids[b] for _, b in linked], pa.int64())})

    meeting = dealt.select("root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "text")
    return meeting.groupBy("root", "low", "high").applyInArrow(join, "a long, b long")
