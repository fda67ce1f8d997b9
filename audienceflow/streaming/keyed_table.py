"""A Parquet table keyed by columns and upserted one micro-batch at a time.

Rows are spread over hash buckets of the key (a partition column). An upsert
reads only the buckets the micro-batch touches (dynamic partition pruning on
the bucket column), merges, and rewrites just those buckets with dynamic
partition overwrite. The merged frame is checkpointed to the shared checkpoint
folder first, so the rewrite never reads the files it replaces.

Merges used here are idempotent -- applying the same micro-batch twice gives
the same table -- so a micro-batch retried after a failure, even one that had
already replaced some buckets, converges to the right result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from audienceflow.plans.warehouse import materialize

BUCKET = "_bucket"


class KeyedTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType,
        buckets: int = 64,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.buckets = buckets

    def _exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf).exists(p)

    def bucket_of(self) -> F.Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def _stored(self) -> DataFrame:
        full = StructType(list(self.schema.fields)).add(BUCKET, IntegerType())
        if not self._exists():
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.path)

    def read(self) -> DataFrame:
        """The current rows, one per key."""
        return self._stored().drop(BUCKET)

    def upsert(
        self,
        changes: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ) -> None:
        """Merge ``changes`` into the table; by default a changed key's row replaces the old one."""
        changes = changes.select(*self.schema.fieldNames()).withColumn(BUCKET, self.bucket_of())
        touched = changes.select(BUCKET).distinct()
        existing = self._stored().join(touched, BUCKET, "left_semi")
        if merge is None:
            # NULL parts of a key are equal to each other.
            e, c = existing.alias("e"), changes.select(*self.keys, BUCKET).alias("c")
            cond = F.col(f"e.{BUCKET}") == F.col(f"c.{BUCKET}")
            for k in self.keys:
                cond = cond & F.col(f"e.{k}").eqNullSafe(F.col(f"c.{k}"))
            kept = e.join(c, cond, "left_anti")
            merged = kept.unionByName(changes)
        else:
            merged = merge(existing, changes).withColumn(BUCKET, self.bucket_of())
        # Materialise before overwriting the buckets it was read from. Rows of a bucket go to
        # one writer, or every task would leave a small file in every bucket.
        merged = materialize(merged)
        (
            merged.select(*self.schema.fieldNames(), BUCKET)
            .repartition(BUCKET)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET)
            .parquet(self.path)
        )
