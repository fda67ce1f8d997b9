"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, folder) and returns a DataFrame. Its result is
written as Parquet and read again as the next stage's documents. All but the
last keep the columns doc_id, text, lang, source and n_chars. The last adds each
row's position in training, since files may be read back in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audienceflow.llm import jobs
from audienceflow.llm.curriculum_mix import in_training_order, mix, source_targets, word_count
from audienceflow.llm.language_id import UNDETERMINED, language_of
from audienceflow.llm.passage_quality import quality_of
from audienceflow.llm.shingle_join import near_duplicates
from audienceflow.plans.warehouse import materialize, scratch_root
from audienceflow.sources.tables import read_input


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model scores below its threshold."""
    model = jobs.fit_quality(docs, read_input(spark, folder, "labels"))
    return docs.withColumn("_score", quality_of("text", model)).where(F.col("_score") >= jobs.GOOD).drop("_score")


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language, and fill in languages that are missing."""
    # Exploded from an array of one, the result is used twice but worked out once.
    found = docs.select("*", F.explode(F.array(language_of("text", jobs.fit_languages(docs)))).alias("_found"))
    found = found.where(F.col("_found.lang") != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "_found.lang")).drop("_found")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document, by id, of every group of near duplicates, once.

    Rows with the same id are one document; the one with the greatest text stays.
    Rows without an id are documents of their own.
    """
    groups = near_duplicates(docs, words=5, similarity="0.8")
    row = F.struct("text", *(c for c in docs.columns if c not in ("doc_id", "text")))
    once = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(row).alias("_row")).select("doc_id", "_row.*")
    first = once.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti")
    return first.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents to meet the sources' targets, in training order.

    A document that the mix begins again is there again, whole.
    """
    sizes = jobs.document_sizes(docs)
    mixed = mix(docs.withColumn("size", word_count("text")), materialize(source_targets(sizes)), sizes=sizes)
    copies = mixed.select(*docs.columns, F.explode("positions").alias("position"))
    return in_training_order(copies).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document with its position in training, from 0, and sorted by it.

    ``docs`` are read from Parquet files that were written in training order.
    """
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = placed.groupBy("_file").agg((F.max("_row") + 1).alias("_rows"))
    # Files are numbered in order; a longer name has more digits.
    before = Window.orderBy(F.length("_file"), "_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    placed = placed.join(F.broadcast(starts), "_file").withColumn("position", F.col("_start") + F.col("_row"))
    return jobs.encoded(in_training_order(placed), counted=docs)[0].select("doc_id", "source", "lang", "ids", "position")


STAGES = [
    ("quality classifier", keep_good),
    ("language identification", keep_languages),
    ("near-duplicate join", drop_near_copies),
    ("source mix", mix_sources),
    ("token encoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table documents; each stage's result stays in the shared folder."""
    docs, target = read_input(spark, folder, "documents"), scratch_root(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
