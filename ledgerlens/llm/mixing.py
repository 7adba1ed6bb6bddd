"""Mixing sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total: float, most: float) -> DataFrame:
    """The size each source should have in the mix.

    ``sizes`` has a row per ``source`` (null is a source) with its ``source_size``.
    Sources in code-point order, null last, have the weights in turn and share
    ``total`` times all sizes; one that would exceed ``most`` times its own size
    stops there, and the excess is shared out again by weight until none is
    above. Adds ``target``. The table has one row per source, so it is small.
    """
    if not 0 <= total <= most:
        raise ValueError("the mix can't be larger than all sources at their limits")
    by_name = Window.orderBy(F.col("source").cast("binary").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    sized = sizes.withColumn("_weight", weight).withColumn("_limit", F.col("source_size") * F.lit(float(most)))
    # the sources that stop are those whose limit per weight is lowest
    by_level = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").cast("binary"))
    earlier, later = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    level = ((F.sum("source_size").over(everything) * F.lit(float(total)) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0)))
             / F.sum("_weight").over(later))
    levelled = sized.withColumn("_level", level)
    # the first source that its share does not fill sets the level for it and all after it
    open_level = F.min(F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"),
                              F.struct(F.col("_limit") / F.col("_weight"), "_level"))).over(everything)["_level"]
    return levelled.withColumn(
        "target", F.least("_limit", F.coalesce(open_level * F.col("_weight"), F.col("_limit")))
    ).select("source", "source_size", "target")


def with_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = 1.5, most: float = 2.0,
                seed: int = 0) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes each document.

    A source's rate is its target over its size. Each of its documents is taken
    floor(rate) times, and once more with the remaining fraction as probability,
    drawn from a hash of its id and text: the same documents are taken in every
    run, and equal rows share their draw. Empty and null texts have size 0. Needs
    ``doc_id``, ``text`` and ``source``; columns of the added names are replaced.
    """
    sized = docs.drop("size", "source_size", "target", "copies").withColumn("size", word_count(F.col("text")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, total, most).withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (sized.join(targets, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int"))
            .drop("_source"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents: every document as many times as :func:`with_copies` says, with the columns of ``docs``."""
    copies = with_copies(docs, **options)
    return copies.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(
        *[f"`{c}`" for c in docs.columns])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words that a mix of 150 % of all words takes of it, repeats counted.

    Sources weigh 5, 2 and 1 in turn, and none is repeated more than twice.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    return with_copies(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
