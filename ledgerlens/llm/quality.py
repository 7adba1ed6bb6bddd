"""Scoring documents for quality with a linear model over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .ftrl import Settings, sigmoid, train
from .words import SPACED, Words, iter_words, mix

SETTINGS = Settings(rate=1.0, l1=0.02, l2=0.01)
#: Term shares are small; this scale gives a text of one repeated term a value of 8.
SCALE = 8.0
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _kinds() -> np.ndarray:
    kinds = np.full(256, 5, dtype=np.uint8)
    kinds[0x80:] = 1
    kinds[ord("a"):ord("z") + 1] = 1
    kinds[ord("A"):ord("Z") + 1] = 2
    kinds[ord("0"):ord("9") + 1] = 3
    kinds[[ord(c) for c in ".,;:?'-"]] = 4
    return kinds


_KINDS = _kinds()


def _shapes(words: Words) -> np.ndarray:
    """What a word looks like: its length, its first, second and last characters' kinds, and whether it repeats."""
    first, last = words.starts, words.ends - 1
    shape = np.minimum(last - first, 15).astype(np.uint64)
    for at in (first, np.minimum(first + 1, last), np.maximum(last - 1, first), last):
        shape = shape * np.uint64(8) + _KINDS[words.data[at]]
    # symbols ending a word are told apart, as "!!" and "|" are
    shape = shape * np.uint64(256) + np.where(_KINDS[words.data[last]] == 5, words.data[last], 0)
    again = np.zeros(len(shape), dtype=np.uint64)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    return mix(shape * np.uint64(2) + again + np.uint64(1))


def _terms(words: Words, bits: int) -> Iterator[np.ndarray]:
    """Hashed terms that start at each word: the word, word pairs, and one to three neighbouring shapes."""
    shape = _shapes(words)
    pair, shapes, longer = words.hashes.copy(), shape.copy(), shape.copy()
    pair[:-1] = pair[:-1] * _STEP + words.hashes[1:]
    shapes[:-1] = shapes[:-1] * _STEP + shape[1:]
    longer[:-2] = shapes[:-2] * _STEP + shape[2:]
    drop = np.uint64(64 - bits)
    for salt, term in enumerate((words.hashes, pair, shape, shapes, longer)):
        yield (((term + np.uint64(salt)) * _STEP) >> drop).astype(np.int64)


def quality_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's terms with their share of the text's words."""
    found = [(np.zeros(0, np.int64),) * 3]
    for words in iter_words(texts, SPACED):
        text = words.text_of_word + words.first_text
        keys = np.concatenate([(text << 32) | term for term in _terms(words, SETTINGS.bits)])
        keys, counts = np.unique(keys, return_counts=True)
        text = keys >> 32
        found.append((text, keys & 0xFFFFFFFF, SCALE * counts / words.counts[text - words.first_text]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _scorer(text_col: str, weights: np.ndarray):
    table = weights[:-1].astype(np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.full(batch.num_rows, weights[-1])
            for words in iter_words(batch[text_col], SPACED):
                total = np.zeros(len(words.hashes) + 1)
                for term in _terms(words, SETTINGS.bits):
                    total[1:] += table[term]
                np.cumsum(total, out=total)
                sums = total[words.bounds[1:]] - total[words.bounds[:-1]]
                scores[words.first_text:words.first_text + len(words)] += SCALE * sums / np.maximum(words.counts, 1)
            yield pa.RecordBatch.from_arrays(batch.columns + [pa.array(sigmoid(scores))],
                                             names=batch.schema.names + ["score"])
    return run


def train_quality_model(docs: DataFrame, labels: DataFrame, sample: int = 24_000) -> np.ndarray:
    """Learn from documents whose ``quality`` label is 0 or 1, about ``sample`` of them at most.

    Both tables need ``doc_id``; rows with a null id, text or label teach nothing.
    """
    examples = docs.select("doc_id", "text").join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    return train(examples.select(F.xxhash64("doc_id").alias("order"), "text", "label"), quality_features, SETTINGS, sample)


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a document is good; a column of that name is replaced.

    The whole text counts. A null text or one without words gets the model's intercept.
    """
    docs = docs.drop("score")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + ["score double"])
    return docs.mapInArrow(_scorer(text_col, weights), schema)


def held_out(remainder: int, parts: int = 3):
    """Whether a document is kept from learning, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == remainder, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, from a model that never saw the held-out third."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(1))
    scored = score_quality(docs, train_quality_model(docs, labels))
    return scored.select("doc_id", held_out(1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
