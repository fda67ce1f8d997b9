"""Ready-made queries over a folder of text tables, each of (spark, folder).

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``conversations`` (conv_id, turn, role, text), ``embeddings`` (vec_id,
embedding), ``benchmark`` (text). Models learn from a fixed part of the documents, by id, so that the
others measure them. Vocabulary files are read from the folder that TOKENIZER_DIR
names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audienceflow.llm import attention_lm, bpe_lexicon, curriculum_mix, shard_ring, topk_search
from audienceflow.llm.language_id import LanguageModel, language_of
from audienceflow.llm.passage_quality import PassageModel, quality_of
from audienceflow.llm.shingle_join import near_duplicates
from audienceflow.llm.streamed_copies import CopyRegister
from audienceflow.llm.target_resample import resample
from audienceflow.llm.texts import id_fold, sample_per_label
from audienceflow.llm.word_frequency import word_scores
from audienceflow.plans.warehouse import materialize, scratch_root
from audienceflow.sources.tables import read_input

#: From this score on a document counts as good.
GOOD = 0.3


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fit_languages(docs: DataFrame, per_language: int = 1000) -> LanguageModel:
    """Learn from about per_language documents of each language outside fold 0."""
    sample = sample_per_label(docs.where(id_fold("doc_id") != 0), "lang", "doc_id", per_language)
    return LanguageModel.fit(sample["text"], sample["lang"])


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 2000) -> PassageModel:
    """Learn from about per_label documents of either label outside fold 0."""
    labels = labels.where((id_fold("doc_id") != 0) & F.col("quality").isNotNull()).select("doc_id", "quality")
    counts = {row["quality"]: row["count"] for row in labels.groupBy("quality").count().collect()}
    steps = 1 << 20
    share = F.lit(0)
    for label, count in counts.items():
        share = F.when(F.col("quality") == label, min(steps, steps * per_label // count + 1)).otherwise(share)
    # Only about per_label ids of each label are left to meet the texts.
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < share)
    sample = sample_per_label(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "quality", "doc_id", per_label)
    return PassageModel.fit(sample["text"], sample["quality"])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and how sure it is."""
    docs = read_input(spark, folder, "documents")
    found = docs.select("doc_id", (id_fold("doc_id") == 0).alias("held_out"), language_of("text", fit_languages(docs)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    docs = read_input(spark, folder, "documents")
    model = fit_quality(docs, read_input(spark, folder, "labels"))
    scored = docs.select("doc_id", (id_fold("doc_id") == 0).alias("held_out"), quality_of("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Equally many documents for every shard."""
    docs = read_input(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return shard_ring.assign_shards(docs, shards, ties=("size", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int"), F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of all sources takes, and when, in training order."""
    docs = read_input(spark, folder, "documents")
    sizes = document_sizes(docs)
    mixed = curriculum_mix.mix(sizes, materialize(curriculum_mix.source_targets(sizes)))
    columns = mixed.select("doc_id", "size", "source_size", "target", "taken", "position", "positions")
    return curriculum_mix.in_training_order(columns)


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size in words, counted once."""
    return materialize(docs.select("doc_id", "source", curriculum_mix.word_count("text").alias("size")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector, the five greatest inner products with other vectors."""
    vectors = topk_search.whole_vectors(read_input(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding")
    return topk_search.top_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles, directly or through others."""
    return near_duplicates(read_input(spark, folder, "documents"), words=3, similarity="0.9")


def encoded(
    docs: DataFrame, file: str = "byte_bpe_50k.json", counted: DataFrame | None = None
) -> tuple[DataFrame, bpe_lexicon.Vocabulary]:
    """Documents with the token ids of their text, and the vocabulary that made them.

    ``counted`` can name the same documents where they are cheaper to read, to count words.
    """
    vocabulary = bpe_lexicon.Vocabulary(vocabulary_file(file))
    lexicon = bpe_lexicon.share_lexicon(docs.sparkSession, bpe_lexicon.frequent_words(docs if counted is None else counted), vocabulary)
    return docs.withColumn("ids", bpe_lexicon.encode("text", vocabulary, lexicon)), vocabulary


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs, vocabulary = encoded(read_input(spark, folder, "documents").select("doc_id", "text"))
    joined = F.array_join(F.col("ids").cast("array<string>"), ",")
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(bpe_lexicon.decode("ids", vocabulary).cast("binary"), 256).alias("decoded_sha256"),
    )


def document_likelihood(spark: SparkSession, folder: str, sample: int = 4000) -> DataFrame:
    """The log10 probability of every document, by a language model and by word frequency.

    Both learn from all documents outside fold 1. The language model's attention
    starts from about ``sample`` of them.
    """
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    training = docs.where(id_fold("doc_id") != 1)
    subwords = attention_lm.Subwords(vocabulary_file("byte_bpe_50k.tiktoken"))
    texts = sample_per_label(training.withColumn("all", F.lit(1)), "all", "doc_id", sample)["text"]
    cut = materialize(docs.select("doc_id", attention_lm.subword_ids("text", subwords).alias("ids")))
    learned = cut.where(id_fold("doc_id") != 1)
    pairs = materialize(attention_lm.id_pair_counts(learned))
    inventory = attention_lm.Inventory.of(pairs, subwords.end + 1)
    model = attention_lm.AttentionModel.fit(subwords.ids(texts), inventory, inventory.follows(pairs))
    model.train(learned)
    scores = cut.select("doc_id", (id_fold("doc_id") == 1).alias("held_out"), attention_lm.log_probability("ids", model).alias("score"))
    return scores.join(word_scores(docs, training), "doc_id").select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that every document belongs to, and the document that stays."""
    register = CopyRegister(spark, f"{folder.rstrip('/')}/documents.parquet", scratch_root(spark, "copies"))
    register.update()
    return register.members().select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight towards the benchmark's words, and a tenth of them drawn by it."""
    return resample(read_input(spark, folder, "documents"), read_input(spark, folder, "benchmark"))
