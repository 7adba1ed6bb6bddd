"""Scoring documents for toxicity with a sparse linear model over hashed n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .ftrl import Settings, sigmoid, train
from .quality import held_out
from .words import ALPHANUMERIC, Words, hash_spans, iter_words

SETTINGS = Settings(bits=20, rate=0.4, l1=4.0, l2=0.1, passes=5)
#: First bytes of a word that also count as terms, so that inflected and compound forms share weights.
STEMS = (4, 6)
TOXIC_FROM = 0.7
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed terms and the texts they are in: words, word stems, neighbouring pairs, and pairs with one word skipped."""
    text = words.text_of_word
    drop = np.uint64(64 - SETTINGS.bits)
    yield text, (words.hashes >> drop).astype(np.int64)
    for length in STEMS:
        stem = hash_spans(words.data, words.starts, np.minimum(words.ends, words.starts + length))
        yield text, ((stem * _STEP + np.uint64(length)) * _STEP >> drop).astype(np.int64)
    for gap in (1, 2):
        if len(text) > gap:
            inside = text[gap:] == text[:-gap]
            pair = (words.hashes[:-gap] * _STEP + words.hashes[gap:] + np.uint64(gap)) * _STEP
            yield text[:-gap][inside], (pair[inside] >> drop).astype(np.int64)


def toxicity_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct terms; a term counts once, however long the text."""
    found = [np.zeros(0, np.int64)]
    for words in iter_words(texts, ALPHANUMERIC):
        found.append(np.unique(np.concatenate([((text + words.first_text) << 32) | term for text, term in _terms(words)])))
    keys = np.concatenate(found)
    return keys >> 32, keys & 0xFFFFFFFF, np.ones(len(keys))


def _scorer(text_col: str, weights: np.ndarray):
    kept = np.flatnonzero(weights[:-1])
    values, intercept = weights[kept], weights[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(1 << SETTINGS.bits, dtype=bool)
        known[kept] = True
        for batch in batches:
            scores = np.full(batch.num_rows, intercept)
            for words in iter_words(batch[text_col], ALPHANUMERIC):
                found = []
                for text, term in _terms(words):
                    weighted = known[term]
                    found.append((text[weighted] << 32) | term[weighted])
                keys = np.unique(np.concatenate(found))
                scores[words.first_text:words.first_text + len(words)] += np.bincount(
                    keys >> 32, weights=values[np.searchsorted(kept, keys & 0xFFFFFFFF)], minlength=len(words))
            yield pa.RecordBatch.from_arrays(batch.columns + [pa.array(sigmoid(scores))],
                                             names=batch.schema.names + ["score"])
    return run


def train_toxicity_model(docs: DataFrame, labels: DataFrame, sample: int = 24_000) -> np.ndarray:
    """Learn from documents whose ``toxic`` label is 0 or 1, about ``sample`` of them at most.

    Both tables need ``doc_id``; rows with a null id, text or label teach nothing.
    """
    examples = docs.select("doc_id", "text").join(labels.select("doc_id", F.col("toxic").alias("label")), "doc_id")
    return train(examples.select(F.xxhash64("doc_id").alias("order"), "text", "label"), toxicity_features, SETTINGS, sample)


def score_toxicity(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a document is toxic; a column of that name is replaced.

    Only the few weighted terms travel to the tasks. The whole text counts. A null
    text or one without words gets the model's intercept.
    """
    docs = docs.drop("score")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + ["score double"])
    return docs.mapInArrow(_scorer(text_col, weights), schema)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, from a model that never saw the held-out third."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(1))
    scored = score_toxicity(docs, train_toxicity_model(docs, labels))
    return scored.select("doc_id", held_out(1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
