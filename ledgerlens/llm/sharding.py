"""Dealing rows into shards that stay put when the number of shards changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .stored import stored

SHARDS = 40
#: Rows numbered together; the numbering never brings more of a shard into one task.
CHUNK_ROWS_LOG2 = 18


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard from 0 on with the highest score for ``key``.

    Every shard draws a number for every key, scaled so that shards win in
    proportion to their weights. A new shard only takes keys for which it now
    has the highest score; no other key moves. Null keys share a shard, shards
    of weight 0 get nothing.
    """
    def score(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / F.lit(float(1 << 53))
        return F.struct((F.lit(float(weight)) / -F.log(uniform)).alias("score"), F.lit(shard).alias("shard"))

    scores = [score(shard, weight) for shard, weight in enumerate(weights) if weight > 0]
    if not scores:
        raise ValueError("at least one shard needs a weight above 0")
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def assign_shards(rows: DataFrame, key: Column, weights: Sequence[float]) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, numbered without gaps from 0.

    Columns named ``shard`` or ``slot`` are replaced. Equal rows each get a slot
    of their own. The rows are stored once with their shard; then the
    chunks of a shard are counted and numbered apart, so a shard of any size or a
    frequent key never meets in one task.
    """
    placed = stored(
        rows.drop("shard", "slot").withColumn("shard", rendezvous_shard(key, weights))
        .withColumn("_row", F.monotonically_increasing_id()), "shards")
    chunked = placed.withColumn("_chunk", F.shiftright("_row", CHUNK_ROWS_LOG2))
    counts = chunked.groupBy("shard", "_chunk").agg(F.count("*").alias("_count"))
    before = Window.partitionBy("shard").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_chunk", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("shard", "_chunk").orderBy("_row"))
    return (chunked.withColumn("_place", within).join(starts, ["shard", "_chunk"])
            .withColumn("slot", F.col("_start") + F.col("_place") - 1)
            .select(*placed.drop("_row").columns, "slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 equal shards by ``doc_id``, and each one's shard if there were 41."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    digests = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))
    return assign_shards(digests, F.col("doc_id"), [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
