"""Telling a text's language with filters that answer for all languages at once.

Every language has the set of its commonest character n-grams. The sets share
one bit-sliced Bloom filter: a slot holds a bit per language, so combining the
slots of an n-gram gives all languages that contain it. The languages' counts
over a text, less the hits expected by chance, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .quality import held_out

SIZE = 4
#: N-grams kept per language; equal numbers keep a language with more text from winning by size.
KEPT = 3000
SLOT_BITS = 18
HASHES = 3
#: Documents per language to learn from, about; their texts are read whole.
SAMPLE = 4000
UNKNOWN = "und"
TEXTS_AT_ONCE = 512

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0x80 else 32 for b in range(256))
_STEPS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


def _grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """N-grams of a few texts at a time: first text, n-grams, whether each counts, and the texts' bounds.

    Anything but letters counts as a space; n-grams of spaces mostly do not count.
    """
    blank = pa.scalar(" ", pa.large_string())
    for first in range(0, len(texts), TEXTS_AT_ONCE):
        part = pc.binary_join_element_wise(
            blank, texts.slice(first, TEXTS_AT_ONCE).cast(pa.large_string()).fill_null(""), pa.scalar("  ", pa.large_string()), blank)
        _, offsets, data = part.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[part.offset:part.offset + len(part) + 1]
        folded = np.frombuffer(data.to_pybytes()[:offsets[-1]].translate(_FOLD), dtype=np.uint8)
        grams = np.zeros(len(folded), dtype=np.uint32)
        letters = folded != 32
        use = np.zeros(len(folded), dtype=bool)
        last = len(folded) - SIZE + 1
        for step in range(SIZE):
            grams[:last] |= folded[step:step + last].astype(np.uint32) << np.uint32(8 * step)
        use[:last] = letters[1:1 + last] & (letters[:last] | letters[2:2 + last])
        yield first, grams, use, offsets


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        code = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        for first, grams, use, offsets in _grams(batch["text"]):
            lang = np.repeat(code[first:first + len(offsets) - 1], np.diff(offsets))
            keys, counts = np.unique((lang[use] << 32) | grams[use], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(keys >> 32)), pa.array(keys & 0xFFFFFFFF), pa.array(counts)],
                names=["lang", "gram", "n"])


@dataclass
class LanguageFilter:
    """``slots[i]`` has a bit for each language with an n-gram there; ``chance`` is each language's false hit rate."""

    names: list[str]
    slots: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilter:
        names = sorted(grams)
        slots = np.zeros((1 << SLOT_BITS, max(1, -(-len(names) // 64))), dtype=np.uint64)
        for number, name in enumerate(names):
            for places in _places(grams[name].astype(np.uint32)):
                np.bitwise_or.at(slots[:, number // 64], places, np.uint64(1) << np.uint64(number % 64))
        filled = [np.mean(slots[:, n // 64] >> np.uint64(n % 64) & np.uint64(1)) for n in range(len(names))]
        return cls(names, slots, np.array(filled) ** HASHES)

    def decide(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text, and the share of its n-grams beyond chance that the language contains."""
        found, scores = [], []
        for _, grams, use, offsets in _grams(texts):
            grams = grams[use]
            bounds = np.concatenate(([0], np.cumsum(use)))[offsets]
            total = np.diff(bounds)
            best, winner = np.full(len(total), -1.0), np.zeros(len(total), dtype=np.int64)
            places = _places(grams)
            for block in range(self.slots.shape[1]):
                common = np.bitwise_and.reduce([self.slots[p, block] for p in places])
                for number in range(block * 64, min(len(self.names), block * 64 + 64)):
                    hits = np.concatenate(([0], np.cumsum(common >> np.uint64(number % 64) & np.uint64(1), dtype=np.int64)))
                    share = (hits[bounds[1:]] - hits[bounds[:-1]]) / np.maximum(total, 1)
                    share = np.clip((share - self.chance[number]) / (1 - self.chance[number]), 0.0, 1.0)
                    winner[share > best] = number
                    best = np.maximum(best, share)
            found += [self.names[w] if self.names else UNKNOWN for w in winner.tolist()]
            scores.append(np.maximum(best, 0.0))
        return found, np.concatenate(scores) if scores else np.zeros(0)


def _places(grams: np.ndarray) -> list[np.ndarray]:
    spread = grams ^ (grams >> np.uint32(15))
    return [(spread * step) >> np.uint32(32 - SLOT_BITS) for step in _STEPS]


def _predictor(text_col: str, known: LanguageFilter):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = known.decide(batch[text_col])
            lettered = pc.match_substring_regex(batch[text_col].fill_null(""), r"\pL").to_numpy(zero_copy_only=False)
            langs = np.where(lettered, np.array(langs, dtype=object), UNKNOWN)
            yield pa.RecordBatch.from_arrays(
                batch.columns + [pa.array(langs, pa.string()), pa.array(np.where(lettered, scores, 0.0))],
                names=batch.schema.names + ["lang_pred", "score"])
    return run


def train_language_filter(docs: DataFrame, sample: int = SAMPLE) -> LanguageFilter:
    """Learn from ``text`` and ``lang``, about ``sample`` documents a language; null rows teach nothing.

    Only the kept n-grams of each language reach the driver.
    """
    known = docs.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("order"))
    share = known.groupBy("lang").agg(F.least(F.lit(1.0), F.lit(float(sample)) / F.count("*")).alias("share"))
    drawn = known.join(F.broadcast(share), "lang").where(F.pmod("order", F.lit(1_000_000)) < F.col("share") * 1_000_000)
    counted = (drawn.select("lang", "text").mapInArrow(_counts, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    commonest = (counted.withColumn("place", place).where(F.col("place") <= KEPT)
                 .groupBy("lang").agg(F.collect_list("gram").alias("grams")))
    return LanguageFilter.build({r["lang"]: np.array(r["grams"], dtype=np.int64) for r in commonest.collect()})


def predict_language(docs: DataFrame, known: LanguageFilter, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1; columns of these names are replaced.

    The whole text counts. A null text or one without letters is ``und`` with
    score 0. Equal counts go to the first language by name.
    """
    docs = docs.drop("lang_pred", "score")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + ["lang_pred string, score double"])
    return docs.mapInArrow(_predictor(text_col, known), schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language, from a filter that never saw the held-out quarter."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    known = train_language_filter(docs.where(~held_out(2, 4)))
    return predict_language(docs.select("doc_id", "text"), known).select(
        "doc_id", held_out(2, 4).alias("held_out"), "lang_pred", "score")
