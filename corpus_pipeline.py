"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix, encode.

Each stage takes the session, the documents the stage before it kept and the
folder with the tables, and returns the documents it keeps; the last returns
the index of the written tokens. ``run`` stores every stage, so a failure never
repeats earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, jaccard_join, mixing, quality, token_output
from ledgerlens.llm.stored import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality model, learned from the labelled ones, rejects."""
    weights = quality.train_quality_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality.score_quality(docs, weights).where("score >= 0.5").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares 0.8 of its 5-word shingles."""
    return jaccard_join.drop_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut benchmark passages of 10 words and more out of the texts."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    cut = decontamination.remove_benchmark_passages(docs, benchmark)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin each source's documents until the sources have their target shares."""
    return mixing.mix_sources(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write all texts as token ids; return each document's place among them."""
    return token_output.tokenized(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", cut_benchmark_passages),
    ("mixing sources to target weights", mix),
    ("token-ID output", write_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns what the last one does."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, tables_dir), f"stage-{number}")
    return docs
