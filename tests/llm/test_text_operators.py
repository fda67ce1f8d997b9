"""Each text operator against a plain version, a round trip or held-out accuracy.

All texts, conversations and vectors here are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from audienceflow.llm import (
    attention_lm, bpe_lexicon, chat_format, curriculum_mix, jobs, rare_digest, shard_ring, shingle_join, topk_search,
)
from audienceflow.llm.language_id import LanguageModel, language_of
from audienceflow.llm.passage_quality import PassageModel
from audienceflow.llm.texts import WORD
from audienceflow.llm.word_frequency import word_scores
from audienceflow.operators.components import components

ODD_TEXTS = [None, "", " \n", "a", "One two", "it's  we'll\n\n x \t", "<|endoftext|> hi<|endoftext|>", "日本 é 😀 ½²", "ha " * 3000, "x" * 5000]
DOCS = "doc_id long, text string, lang string, source string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], DOCS)


def tokenizer_file(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_conversations_read_back_as_they_were(spark):
    turns = [
        (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<\\s> <\\\\/s> [\\INST] \\ <"), (1, 2, None, None),
        (2, None, "a [/INST]b", "é😀" * 400), (2, 3, "assistant", ""), (2, 3, "assistant", ""), (None, 0, "user", "no id"),
    ]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("piece", F.lit("extra"))
    for piece_bytes in (50, 1 << 20):
        formatted = chat_format.format_conversations(rows, piece_bytes=piece_bytes)
        found, loss = {}, {}
        for row in sorted(formatted.collect(), key=lambda r: (r.conv_id or 0, r.piece)):
            found.setdefault(row.conv_id, []).extend(chat_format.read_turns(row.text))
            data = row.text.encode()
            loss.setdefault(row.conv_id, []).extend(chat_format.restored(data[s.start : s.stop].decode()) for s in row.loss)
        for conversation in (1, 2, None):
            own = [(r or "", t or "") for c, _, r, t in turns if c == conversation]
            assert found[conversation] == own
            assert loss[conversation] == [t for r, t in own if r == "assistant"]
        digests = chat_format.digest_conversations(formatted).collect()
        assert {(d.conv_id, d.n_turns) for d in digests} == {(1, 3), (2, 3), (None, 1)}


def test_languages_of_unseen_words(spark):
    draw = random.Random(1)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["str", "ung", "och"]}
    word = lambda language: "".join(draw.choices(syllables[language], k=draw.randint(1, 5)))
    text = lambda language: " ".join(word(language) for _ in range(30))
    labels = ["aa", "bb"] * 60
    model = LanguageModel.fit([text(x) for x in labels], labels)
    rows = documents(spark, [text(x) for x in labels] + ODD_TEXTS).select("doc_id", language_of("text", model).alias("f"))
    found = [r.f for r in rows.orderBy("doc_id").collect()]
    assert [f.lang for f in found[: len(labels)]] == labels
    assert all(0 <= f.score <= 1 for f in found)
    assert [f.lang for f in found[len(labels) :]][:3] == ["und"] * 3
    assert LanguageModel.fit([], []).languages == []


def test_shards_are_even_and_gapless(spark):
    rows = documents(spark, ["t"] * 1003)
    before, after = ({r.doc_id: (r.shard, r.slot) for r in shard_ring.assign_shards(rows, n).collect()} for n in (10, 11))
    counts = np.bincount([s for s, _ in before.values()])
    assert len(before) == 1003 and counts.max() - counts.min() <= 1
    assert len(set(before.values())) == 1003 and max(slot for _, slot in before.values()) == counts.max() - 1
    assert np.mean([before[i][0] != after[i][0] for i in before]) < 0.35
    assert shard_ring.assign_shards(rows.limit(0), 4).count() == 0


def test_mix_meets_targets(spark):
    sizes = [(i, s, n) for i, (s, n) in enumerate([("a", 5), ("a", 0), ("b", 400), ("b", 300), ("b", 700), (None, 90), ("c", 200)] * 3)]
    rows = spark.createDataFrame(sizes, "doc_id long, source string, size long")
    targets = {r.source: r for r in curriculum_mix.source_targets(rows).collect()}
    # Weights a 5, b 2, c 1, null 5: a and null stop at three times their size, b and c share the rest.
    assert targets["a"].target == 45 and targets[None].target == 810
    total = sum(n for _, _, n in sizes)
    assert sum(t.target for t in targets.values()) == pytest.approx(total)
    assert targets["b"].target == pytest.approx(2 * targets["c"].target)
    mixed = curriculum_mix.mix(rows, curriculum_mix.source_targets(rows)).collect()
    for source, target in targets.items():
        assert abs(sum(r.taken for r in mixed if r.source == source) - target.target) <= 1
    assert all(r.taken <= 3 * r.size and (r.position is None) == (r.taken == 0) for r in mixed)
    assert len(mixed) == len(rows.collect())


def test_every_copy_of_a_document_has_its_own_position(spark):
    sizes = [(i, s, 10) for i, s in enumerate("a" * 20 + "b" * 200)]
    rows = spark.createDataFrame(sizes, "doc_id long, source string, size long")
    mixed = curriculum_mix.mix(rows, curriculum_mix.source_targets(rows), slope=0).collect()
    for source, copies in (("a", 60), ("b", 160)):
        # Under a constant weight, copies are evenly spread from the start of training to its end.
        found = sorted(p for r in mixed if r.source == source for p in r.positions or [])
        assert found == pytest.approx([i / copies for i in range(copies)])
    assert all(r.position == (r.positions or [None])[0] for r in mixed)


def test_repeated_rows_are_one_document(spark):
    import corpus_pipeline

    rows = [(i, t, None, "s", 0) for i, t in [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, "g"), (3, "g"), (4, None), (None, "h"), (None, "i")]]
    docs = spark.createDataFrame(rows, f"{DOCS}, n_chars long")
    found = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(found, key=str) == [(1, "a b c d e f"), (3, "g"), (4, None), (None, "h"), (None, "i")]


def test_repeated_rows_are_mixed_like_others(spark):
    import corpus_pipeline

    rows = [(i, "one two three", None, "s", 13) for i in [1, 1, 1, 2, 3, None, None]]
    docs = spark.createDataFrame(rows, f"{DOCS}, n_chars long")
    found = [r.doc_id for r in corpus_pipeline.mix_sources(spark, docs, "").collect()]
    assert sorted(found, key=str) == [1, 1, 1, 2, 3, None, None]


def test_words_are_counted_between_ascii_spaces(spark):
    rows = documents(spark, [*ODD_TEXTS, "a b\x0bc"]).select(curriculum_mix.word_count("text").alias("n")).collect()
    assert [r.n for r in rows][:5] == [0, 0, 0, 1, 2] and rows[-1].n == 2


def test_top_products_match_all_products(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(0, 1, (300, 8)) * draw.choice([0.1, 1, 5], (300, 1))
    vectors[10:40] = vectors[9]  # ties
    vectors[50] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [1.0, None] * 4), (1000, [float("nan")] * 8)]
    whole = topk_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "embedding")
    found = topk_search.top_products(whole.where("vec_id % 10 = 0"), whole, queries_per_task=9, stored_per_task=70)
    numbers = np.floor(vectors * 256).astype(int)
    expected = set()
    for query in range(0, 300, 10):
        scores = sorted((-int(numbers[query] @ numbers[i]), i) for i in range(300) if i != query)[:5]
        expected |= {(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores)}
    assert {tuple(r) for r in found.collect()} == expected


def test_fingerprints_follow_the_share_of_equal_text(spark):
    draw = random.Random(2)
    text = lambda n: "".join(draw.choices("abcdefgh ijklmnop", k=n))
    base, other = text(6000), text(6000)
    rows = documents(spark, [base, base, base[:3000] + other[3000:], other, *ODD_TEXTS])
    prints = [r[0] for r in rows.select(rare_digest.fingerprint_of("text", rare_digest.rarity(rows))).collect()]
    assert prints[0] == prints[1] and prints[4] == prints[5] == ""
    assert 0.3 < rare_digest.likeness(prints[0], prints[2]) < 0.7
    assert rare_digest.likeness(prints[0], prints[3]) < 0.15
    assert rare_digest.likeness("", "") == 1 and rare_digest.likeness("", prints[0]) == 0


@pytest.mark.parametrize(("words", "similarity"), [(3, "0.9"), (5, "0.8"), (1, "0.5")])
def test_near_duplicates_match_brute_force(spark, words, similarity):
    draw = random.Random(words)
    texts = [None, "", " ", "One", "one", "one two", "one  TWO"]
    for size in (4, 12, 40, 150):
        for _ in range(6):
            base = [str(draw.randint(0, 60)) for _ in range(size)]
            for edits in (0, 0, 1, 2, size // 12, size // 6):
                copy = list(base)
                for _ in range(edits):
                    copy[draw.randrange(size)] = str(draw.randint(0, 60))
                texts.append(" ".join(copy))
    sets = []
    for text in texts:
        tokens = (text or "").lower().split()
        grams = {tuple(tokens[i : i + words]) for i in range(len(tokens) - words + 1)}
        sets.append(grams or ({tuple(tokens)} if tokens else set()))
    root = list(range(len(texts)))
    for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2):
        if a and b and len(a & b) >= Fraction(similarity) * len(a | b):
            root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    for task_bytes in (1 << 20, 2000):  # blocks in one task, and split
        found = shingle_join.near_duplicates(documents(spark, texts), words=words, similarity=similarity, task_bytes=task_bytes)
        assert {tuple(r) for r in found.collect()} == {(i, len(s), root[i]) for i, s in enumerate(sets)}


def test_unrelated_short_texts_are_no_candidates():
    draw = np.random.default_rng(1)
    for size in (9, 20, 60):
        sets = [np.unique(draw.integers(0, 1 << 63, size).astype(np.uint64)) for _ in range(8000)]
        keys = np.concatenate([np.unique(shingle_join.part_keys(s, Fraction("0.8"))) for s in sets])
        assert np.unique(keys, return_counts=True)[1].max() <= (30 if size < 10 else 2)


def test_texts_that_share_a_half_are_not_joined_in_one_block(spark, monkeypatch):
    draw = random.Random(5)
    halves = [" ".join(str(draw.randint(0, 10**6)) for _ in range(60)) for _ in range(80)]
    texts = [f"{a} {b}" for a, b in itertools.pairwise(halves)]
    texts += [f"{text} more" for text in texts[:30]]
    roots, join_blocks = [], shingle_join._join_blocks

    def spy(docs, blocks, *args):
        roots.append([r["root"] for r in blocks.collect()])
        return join_blocks(docs, blocks, *args)

    monkeypatch.setattr(shingle_join, "_join_blocks", spy)
    expected = {(i, i - 79 if i >= 79 else i) for i in range(len(texts))}
    for rows in (shingle_join.ROWS, 2):  # parts compared in one task, and too large for one
        monkeypatch.setattr(shingle_join, "ROWS", rows)
        found = shingle_join.near_duplicates(documents(spark, texts), words=5, similarity="0.8").collect()
        assert {(r["doc_id"], r["component_id"]) for r in found} == expected
    assert max(map(roots[0].count, roots[0])) == 2


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (5, 5)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(1, 41)} | {(100, 90)}


def test_one_bad_passage_tells(spark):
    draw = random.Random(3)
    clean = lambda n: " ".join("".join(draw.choices("abcdefg", k=5)) for _ in range(n))
    texts = [clean(500) if good else clean(250) + " ###$$$" * 60 + clean(150) for good in [1, 0] * 60]
    model = PassageModel.fit(texts[:80], [1, 0] * 40)
    scores = model.scores(pa.array(texts[80:] + ODD_TEXTS, pa.string()))
    assert ((scores[:40] >= 0.5) == np.array([1, 0] * 20)).all() and ((scores >= 0) & (scores <= 1)).all()
    assert PassageModel.fit([], []).scores(pa.array(["a"])).tolist() == [0.5]


def test_token_ids_equal_the_library_and_decode_back(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    texts = [*ODD_TEXTS, *(f"a{chr(c)}b {chr(c)}{chr(c)} {chr(c)}1 '{chr(c)}" for c in range(1, 0x500)), "'re 'S ''s don't've", "aaaa aaaaaaa"]
    encoded, vocabulary = jobs.encoded(documents(spark, texts))
    rows = encoded.select("doc_id", "ids", bpe_lexicon.decode("ids", vocabulary).alias("back")).orderBy("doc_id").collect()
    library = Tokenizer.from_file(path)
    for row, text in zip(rows, texts, strict=True):
        assert row.ids == library.encode(text or "", add_special_tokens=False).ids
        assert row.back == (text or "")


def test_lexicon_finds_its_words_only():
    vocabulary = bpe_lexicon.Vocabulary(tokenizer_file("byte_bpe_50k.json"))
    words = [b"tap", b"taps", b"top", b"tops", b" tops"]
    lexicon = bpe_lexicon.Lexicon(bpe_lexicon.Lexicon.compile(words, vocabulary))
    asked = [*words, b"ta", b"tapss", b"x", b"t"]
    ends = np.cumsum([len(w) for w in asked])
    found = lexicon.find(np.frombuffer(b"".join(asked), np.uint8), ends - [len(w) for w in asked], np.array([len(w) for w in asked]))
    assert found.tolist() == [sorted(words).index(w) if w in words else -1 for w in asked]


def test_language_model_learns_and_scores_every_subword_once(spark):
    draw = random.Random(5)
    pattern = [3, 4, 5, 6]
    texts = [np.array([pattern[(i + s) % 4] for i in range(60)] + [9]) for s in draw.choices(range(4), k=200)]
    before, after, times = attention_lm.count_pairs(texts)
    inventory = attention_lm.Inventory(np.bincount(after, times, 10), classes=6, entries=8)
    follows = inventory.entry[before], inventory.entry[after], inventory.target[after], times
    model = attention_lm.AttentionModel.fit(texts, inventory, follows, steps=200)
    assert model.scores(texts[:1])[0] > 61 * np.log10(0.5)
    # Probabilities of all continuations of a text sum to one.
    rows, _, _ = model.windows([np.array([3, 4, 9])])
    every = [model.log_probabilities(rows, np.full((1, attention_lm.SPAN), i))[0, 1] for i in range(10)]
    assert np.exp(every).sum() == pytest.approx(1, abs=0.02)
    # A text's score doesn't depend on those scored with it.
    assert model.scores([texts[0], texts[1][:7], texts[2]])[1] == pytest.approx(model.scores([texts[1][:7]])[0], rel=1e-4)


def test_probabilities_sum_to_one_where_rare_subwords_follow():
    draw = np.random.default_rng(6)
    texts = [np.append(draw.integers(0, 40, 50), 40) for _ in range(100)]
    before, after, times = attention_lm.count_pairs(texts)
    inventory = attention_lm.Inventory(np.bincount(after, times, 41), classes=6, entries=8)
    follows = inventory.entry[before], inventory.entry[after], inventory.target[after], times
    model = attention_lm.AttentionModel.fit(texts, inventory, follows, steps=5)
    rows, _, _ = model.windows(texts[:1])
    every = [model.log_probabilities(rows, np.full((len(rows), attention_lm.SPAN), i)) for i in range(41)]
    assert np.exp(every).sum(0) == pytest.approx(1, abs=1e-3)


def test_attention_learns_from_all_texts(spark):
    # Which of 6 and 7 follows a 5 depends on the subword before it, so pair counts can't tell. The sample has no 5.
    draw = random.Random(7)
    texts = [np.array([x for _ in range(20) for x in draw.choice([(3, 5, 6), (4, 5, 7)])] + [9]) for _ in range(3000)]
    before, after, times = attention_lm.count_pairs(texts)
    inventory = attention_lm.Inventory(np.bincount(after, times, 10), classes=16, entries=16)
    follows = inventory.entry[before], inventory.entry[after], inventory.target[after], times
    model = attention_lm.AttentionModel.fit([np.array([3, 4, 3, 9])], inventory, follows, steps=20)
    sampled = model.scores(texts[:50]).sum()
    rows = spark.createDataFrame([(t.tolist(),) for t in texts], "ids array<int>").repartition(3)
    model.train(rows, passes=4, batch=16, rate=0.01)
    assert model.scores(texts[:50]).sum() > 0.8 * sampled
    model.train(rows.limit(0))


def test_subwords_are_those_of_each_word(spark):
    import tiktoken

    subwords = attention_lm.Subwords(tokenizer_file("byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=attention_lm.SPLIT, mergeable_ranks=subwords.ranks, special_tokens={})
    texts = [*ODD_TEXTS, "One two ONE", "a\u00a0 \u00a0b \u3000 c"]
    expected = [[i for w in re.findall(WORD, (t or "").lower()) for i in plain.encode_ordinary(f" {w}")] + [subwords.end] for t in texts]
    for some in (texts, texts[:-1]):
        assert [x.tolist() for x in subwords.ids(some)] == expected[: len(some)]
    pairs = attention_lm.pair_counts(documents(spark, texts), subwords).collect()
    assert sum(p.n for p in pairs) == sum(map(len, expected))


def test_word_scores_match_plain_counts(spark):
    texts = ["b a A", "a c c", None, "zz a", ""]
    docs = documents(spark, texts)
    for common in (1, 100):
        rows = word_scores(docs, docs.where("doc_id < 3"), common=common).orderBy("doc_id").collect()
        counts = {"a": 3, "b": 1, "c": 2, None: 3}
        for row, text in zip(rows, texts, strict=True):
            tokens = [*(text or "").lower().split(), None]
            score = sum(np.log10((counts.get(t, 0) + 0.5) / (9 + 0.5 * 5)) for t in tokens)
            assert (row.n_tokens, row.train_tokens, row.n_known) == (len(tokens), 9, sum(t in counts for t in tokens))
            assert row.base_score == pytest.approx(score)


def test_token_ids_tell_their_training_order(spark, tmp_path):
    import corpus_pipeline

    tokenizer_file("byte_bpe_50k.json")
    # Later files are larger, so they are read first.
    rows = [(i, "word " * (1 + i * i), None, "s", 0) for i in range(60)]
    docs = spark.createDataFrame(rows, f"{DOCS}, n_chars long").repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id")
    docs.write.parquet(f"{tmp_path}/docs")
    corpus_pipeline.tokenize(spark, spark.read.parquet(f"{tmp_path}/docs"), "").write.parquet(f"{tmp_path}/ids")
    found = spark.read.parquet(f"{tmp_path}/ids").orderBy("position").collect()
    assert [(r.doc_id, r.position) for r in found] == [(i, i) for i in range(60)]
    assert corpus_pipeline.tokenize(spark, spark.read.parquet(f"{tmp_path}/docs").limit(0), "").count() == 0


def test_pipeline_handles_odd_tables(spark, odd):
    import corpus_pipeline

    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, odd)
        assert result.columns == docs.columns
        assert stage(spark, docs.limit(0), odd).count() == 0


def test_sources_take_turns_in_falling_and_rising_weight(spark):
    docs = spark.range(1200).selectExpr("id AS doc_id", "substr('abcdef', CAST(id % 6 AS INT) + 1, 1) AS source", "10L AS size")
    mixed = curriculum_mix.mix(docs, curriculum_mix.source_targets(docs, weights=(1,)))
    means = [r[1] for r in mixed.groupBy("source").agg(F.avg("position")).orderBy("source").collect()]
    # A source whose weight falls comes early in training, one whose weight rises late.
    assert [m < 0.5 for m in means] == [True, False] * 3
