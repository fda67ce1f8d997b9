"""Exact duplicates among documents that keep arriving, by a streaming query with lasting state.

The state is on disk, keyed by the digest of a text without its white space, and
never expires. For every digest it holds the number of rows, the stable id of
the row to keep and the place of that row's content: file and row in it. New
files only change the digests they bring. Rows of one digest are combined before
they are sent to its state, so a text with very many copies is no hot spot.

Equal digests are a hit, not yet a proof. The full texts of all rows with a
repeated digest are fetched by their places and compared. Texts that differ in
spite of equal digests are told apart by their bytes.

Defined results: a null text counts as empty; of equal texts the row with the
most characters stays, then the least id (null last), then the first place in
the files; rows repeated with their id are copies like others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audienceflow.operators.relational import broadcast_if_small
from audienceflow.plans.warehouse import materialize

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def without_space(text: Column | str) -> Column:
    """A text without ASCII white space (null: empty)."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for a query that starts inside the block."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class CopyRegister:
    """Groups of equal texts in the Parquet files of one path; all it knows is kept in ``folder``."""

    def __init__(
        self, spark: SparkSession, path: str, folder: str, key: str = "doc_id", text: str = "text",
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        self.spark, self.path, self.folder = spark, path, folder.rstrip("/")
        self.key, self.text, self.digest = key, text, digest

    def _placed(self, files: DataFrame) -> DataFrame:
        """id, text, and the place of every row."""
        place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]
        return files.select(F.col(self.key).alias("id"), F.col(self.text).alias("text"), *place)

    def _digested(self, placed: DataFrame) -> DataFrame:
        """Every row's digest, with what ranks it among its copies: the least comes first."""
        first = F.struct(
            (-F.coalesce(F.char_length("text"), F.lit(0))).alias("fewer"), F.col("id").isNull().alias("unnamed"), "id", "file", "row"
        )
        return placed.select(self.digest(without_space("text")).alias("digest"), first.alias("first"))

    def update(self, state_partitions: int | None = None, files_per_step: int = 100_000) -> None:
        """Take in all files that have arrived since the last update.

        ``state_partitions`` is fixed by the first update. A stopped update goes
        on where it was; a step done twice writes the same folder again.
        """
        schema = self.spark.read.parquet(self.path).select(self.key, self.text).schema
        files = self.spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_step).option("maxFileAge", "36500d")
        # As a pattern, the path may name a single file too.
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        groups = self._digested(self._placed(files.parquet(f"{parent}{slash}{{{name}}}"))).groupBy("digest").agg(
            F.count("*").alias("rows"), F.min("first").alias("first")
        )

        def write(changed: DataFrame, step: int) -> None:
            changed.write.mode("overwrite").parquet(f"{self.folder}/groups/step={step}")

        settings = {
            "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
            # Many small partitions would each reserve megabytes of disk for their logs.
            "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
            "spark.sql.shuffle.partitions": str(state_partitions or self.spark.sparkContext.defaultParallelism),
        }
        with _settings(self.spark, settings):
            query = (
                groups.writeStream.outputMode("update").foreachBatch(write)
                .option("checkpointLocation", f"{self.folder}/progress").trigger(availableNow=True).start()
            )
            query.awaitTermination()

    def groups(self) -> DataFrame:
        """digest, rows and first row of every group, as the latest step that changed it left them."""
        steps = self.spark.read.parquet(f"{self.folder}/groups")
        return steps.groupBy("digest").agg(F.max_by(F.struct("rows", "first"), "step").alias("g")).select("digest", "g.*")

    def members(self) -> DataFrame:
        """One row per document: id, digest, keep_id, group_size and kept."""
        placed = self._placed(self.spark.read.parquet(self.path))
        # A text without copies is its own group, so that only repeated digests take part in the join.
        # They are written first: Spark can then split the rows of a very common digest over tasks.
        repeated = materialize(self.groups().where("rows > 1").withColumnRenamed("first", "keep"))
        found = materialize(self._digested(placed).join(repeated, "digest", "left"))
        copies = broadcast_if_small(found.where("rows > 1").select("digest", "first.file", "first.row"), 100_000)
        # Places are unique: however many copies a text has, its rows are spread evenly here.
        texts = placed.join(copies, ["file", "row"]).select("digest", without_space("text").alias("bytes"), "id", "text", "file", "row")
        differ = materialize(
            texts.groupBy("digest").agg(F.min("bytes").alias("least"), F.max("bytes").alias("most")).where("least != most").select("digest")
        )
        if not differ.isEmpty():
            found = self._told_apart(found, texts.join(differ, "digest", "left_semi"))
        return found.select(
            F.col("first.id").alias("id"), "digest", F.when(F.col("rows") > 1, F.col("keep.id")).otherwise(F.col("first.id")).alias("keep_id"),
            F.coalesce("rows", F.lit(1)).cast("long").alias("group_size"),
            F.coalesce((F.col("keep.file") == F.col("first.file")) & (F.col("keep.row") == F.col("first.row")), F.lit(True)).alias("kept"),
        )

    def _told_apart(self, found: DataFrame, texts: DataFrame) -> DataFrame:
        """Regroup rows whose digests are equal though their texts aren't."""
        rows = self._digested(texts).select("first").join(
            texts.select("bytes", F.col("file").alias("f"), F.col("row").alias("r")), (F.col("first.file") == F.col("f")) & (F.col("first.row") == F.col("r"))
        )
        groups = rows.groupBy("bytes").agg(F.count("*").alias("own_rows"), F.min("first").alias("own_keep"))
        own = rows.join(groups, "bytes").select("f", "r", "own_rows", "own_keep")
        joined = found.join(own, (F.col("first.file") == F.col("f")) & (F.col("first.row") == F.col("r")), "left")
        return joined.withColumns({"rows": F.coalesce("own_rows", "rows"), "keep": F.coalesce("own_keep", "keep")})
