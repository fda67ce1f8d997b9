"""Sharding on a consistent-hash ring with bounded loads, in built-in functions only.

Every shard owns many points of a ring. A row hashes to a place on the ring
and belongs to the next point's shard; once a shard is full, rows that reach it
go on clockwise to the next shard with room. Shards hold equally many rows, at
most one apart, so a row moves only when its own shard overflows.

The ring is cut into cells. Only the row count of every cell reaches the Spark
driver, which decides what part of a cell goes to which shard; rows find their
shard by their rank within their cell.

Defined results: null texts have no bytes; rows with the same key are
neighbours on the ring, in the order of size and checksum.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GRANTS = "array<struct<cell:int,start:bigint,stop:bigint,shard:int,slot:bigint>>"


def assign_shards(
    rows: DataFrame, shards: int, key: str = "doc_id", ties: tuple[str, ...] = (), points: int = 64, cells: int = 4096
) -> DataFrame:
    """Adds shard (0 to shards - 1) and slot (0, 1, ... within the shard) to every row."""
    spark = rows.sparkSession
    placed = rows.withColumn("_place", F.xxhash64(key)).withColumn("_cell", F.pmod("_place", F.lit(cells)).cast("int"))
    counts = {r["_cell"]: r["count"] for r in placed.groupBy("_cell").count().collect()}  # a row per cell at most
    marks = spark.range(shards * points).select(
        F.pmod(F.xxhash64(F.lit("point"), "id"), F.lit(cells)).cast("int").alias("cell"), F.floor(F.col("id") / points).cast("int").alias("shard")
    )
    owners = {r.cell: r.shard for r in marks.groupBy("cell").agg(F.min("shard").alias("shard")).collect()}
    grants = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(_grants(counts, owners, shards, cells))), GRANTS)))
    rank = F.row_number().over(Window.partitionBy("_cell").orderBy("_place", key, *ties)) - 1
    return (
        placed.withColumn("_rank", rank)
        .join(F.broadcast(grants), (F.col("_cell") == F.col("cell")) & (F.col("_rank") >= F.col("start")) & (F.col("_rank") < F.col("stop")))
        .withColumn("slot", F.col("slot") + F.col("_rank") - F.col("start"))
        .drop("_place", "_cell", "_rank", "cell", "start", "stop")
    )


def _grants(counts: dict[int, int], owners: dict[int, int], shards: int, cells: int) -> list[dict]:
    """Which ranks of every cell go to which shard, and the slot of the first of them."""
    clockwise, owner = [0] * cells, owners[min(owners)]
    for cell in reversed(range(cells)):
        owner = clockwise[cell] = owners.get(cell, owner)
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled = [0] * shards
    grants = []

    def grant(cell: int, shard: int, start: int, stop: int) -> int:
        stop = min(stop, start + room[shard] - filled[shard])
        if stop > start:
            grants.append({"cell": cell, "start": start, "stop": stop, "shard": shard, "slot": filled[shard]})
            filled[shard] += stop - start
        return stop

    reached = {cell: grant(cell, clockwise[cell], 0, count) for cell, count in sorted(counts.items())}
    for cell, count in sorted(counts.items()):
        step = cell
        while reached[cell] < count:
            step = (step + 1) % cells
            if step == cell:  # shards without a point of their own
                for shard in range(shards):
                    reached[cell] = grant(cell, shard, reached[cell], count)
                break
            reached[cell] = grant(cell, clockwise[step], reached[cell], count)
    return grants
