"""Streamed copies, target resampling and periodic runs against plain versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from audienceflow.llm.span_crc32 import crc32_of_spans
from audienceflow.llm.streamed_copies import CopyRegister, sha256
from audienceflow.llm.target_resample import resample
from audienceflow.llm.word_runs import find_runs, run_digests, runs_of

DOCS = "doc_id long, text string, digest string, file string, start long, rank int, words string"
ODD_TEXTS = [None, "", " \n\t", "a", "A b", "a\vB", "日本 é 😀 ½²", "ha " * 3000, "x" * 70_000]


def documents(spark, rows):
    """Documents with more columns, whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "d", "f", 1, 2, "w") for i, t in rows], DOCS)


def plain_groups(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i is None, i or 0))
    return groups


@pytest.mark.parametrize("digest", [sha256, lambda text: (F.crc32(text.cast("binary")) % 3).cast("string")])
def test_copies_are_found_as_files_arrive(spark, tmp_path, digest):
    # The second digest makes different texts meet, which only their bytes tell apart.
    draw = random.Random(5)
    texts = ["one two", "onetwo", " one\ttwo  ", "three", "thr ee", "é", *ODD_TEXTS]
    rows = [(i, draw.choice(texts)) for i in range(60)] + [(7, "one two"), (7, "one two"), (None, "lone"), (None, "l one")]
    register = CopyRegister(spark, f"{tmp_path}/docs", f"{tmp_path}/register", digest=digest)
    for part in (rows[:30], rows[30:]):
        documents(spark, part).repartition(3).write.mode("append").parquet(f"{tmp_path}/docs")
        register.update(state_partitions=2)
        register.update(state_partitions=2)  # nothing new
    found = register.members().collect()
    groups = plain_groups(rows)
    text_of = {**dict(rows), 7: None}
    assert len(found) == len(rows)
    assert Counter(r.group_size for r in found) == Counter(len(g) for g in groups.values() for _ in g)
    assert sum(r.kept for r in found) == len(groups)
    for row in found:
        if row.id not in (7, None):
            group = groups[re.sub(r"[\x20\x09-\x0D]", "", text_of[row.id] or "")]
            assert row.group_size == len(group) and row.keep_id == min(group)[2]


def test_no_documents_have_no_copies(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/docs")
    register = CopyRegister(spark, f"{tmp_path}/docs", f"{tmp_path}/register")
    register.update(state_partitions=2)
    assert register.members().count() == 0


def test_checksums_of_spans_of_any_length():
    draw = random.Random(2)
    data = np.frombuffer(draw.randbytes(70_000), np.uint8)
    starts = np.array([draw.randrange(len(data) - 1) for _ in range(300)])
    sizes = np.array([draw.choice([1, 5, 63, 64, 65, 128, 129, 4097, 70_000]) for _ in starts])
    ends = np.minimum(starts + sizes, len(data))
    expected = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
    assert crc32_of_spans(data, starts, ends).tolist() == expected


def plain_draw(texts, target, percent, least_words, longest, buckets):
    def features(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    found = {i: features(t) for i, t in texts}
    s, t = Counter(b for _, f in found.values() for b in f), Counter(b for text in target for b in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = {}
    for i, (_, f) in found.items():
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        rows[i] = (len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    fit = sorted((i for i in rows if found[i][0] >= least_words), key=lambda i: (-rows[i][2], i))
    ranks = {i: n + 1 for n, i in enumerate(fit[: percent * len(fit) // 100])}
    return {i: (*row, ranks.get(i)) for i, row in rows.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_a_plain_one(spark, longest):
    draw = random.Random(9)
    vocabulary = ["Red", "blue", "été", "x1", "日本", "w" * 200, "it's", "-"]
    text = lambda: " ".join(draw.choices(vocabulary, k=draw.randint(0, 30)))
    rows = [*enumerate([text() for _ in range(150)] + ODD_TEXTS)]
    target = [text() for _ in range(5)] + [None, "red red red"]
    drawn = resample(documents(spark, rows), documents(spark, enumerate(target)), percent=30, least_words=10, buckets=50, longest=longest)
    found = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in drawn.collect()}
    assert found == plain_draw(rows, target, 30, 10, longest, 50)


def test_draw_with_empty_tables_and_repeated_rows(spark):
    none = documents(spark, [])
    assert resample(none, none).count() == 0
    rows = documents(spark, [(1, "a b c")] * 4 + [(None, "a b c")])
    ranks = [r["rank"] for r in resample(rows, none, percent=100, least_words=1).collect()]
    assert sorted(ranks) == [1, 2, 3, 4, 5]


def plain_runs(words, least):
    found = set()
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            part = words[start : start + length]
            smaller = any(all(part[k] == part[k + d] for k in range(length - d)) for d in range(1, q))
            if i > start and length >= max(least, 2 * q) and not smaller:
                found.add((start, length, q))
            i += i == start
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_plain_search(spark):
    draw = random.Random(4)
    texts = []
    for _ in range(400):
        n, kinds = draw.randint(0, 50), draw.randint(1, 4)
        words = [draw.choice("abAé"[:kinds]) for _ in range(n)]
        if n and draw.random() < 0.5:
            start, period = draw.randrange(n), draw.randint(1, 12)
            words = [w if i < start else words[start + (i - start) % min(period, n - start)] for i, w in enumerate(words)]
        assert runs_of([ord(w) for w in words], 5) == plain_runs(words, 5)
        texts.append(words)
    rows = [(i, draw.choice([" ", "\n\t "]).join(words) + " ") for i, words in enumerate(texts)]
    for row in documents(spark, rows).select("doc_id", find_runs("text").alias("f")).collect():
        words = texts[row.doc_id]
        runs = plain_runs(words, 12)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.f.runs] == runs
        assert row.f.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_run_digests_of_odd_texts(spark):
    found = {r.doc_id: r for r in run_digests(documents(spark, enumerate(ODD_TEXTS))).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in enumerate(ODD_TEXTS):
        if text != "ha " * 3000:
            assert tuple(found[i])[1:6] == (0, None, None, None, None)
            assert found[i].runs_sha256 == digest("")
            assert found[i].collapsed_sha256 == digest(" ".join(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
        else:
            assert tuple(found[i])[1:] == (1, 0, 3000, 1, 3_000_000, digest("0,3000,1\n"), digest("ha"))
    assert run_digests(documents(spark, [])).count() == 0
