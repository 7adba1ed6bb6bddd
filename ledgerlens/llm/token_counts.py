"""Counting tokens with a table of frequent pieces and a cache in every worker.

A tokenizer that drops white space and never joins letters, digits and
punctuation gives a text as many tokens as its pieces have together. So texts
are cut into such pieces, and a piece's length in tokens is looked up twice:
first in a compact table of the corpus's frequent pieces, broadcast to all
tasks, then in the worker's own cache. Only pieces missing from both are
encoded. Texts stay where they are; no piece but the frequent ones is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import SLICE_BYTES, hash_spans, text_bytes

TOKENIZER_FILE = "word_bpe_49k.json"
#: Slots of both tables, as powers of two: 12 bytes a slot.
FREQUENT_BITS, CACHE_BITS = 18, 21
#: A task names so many of the most frequent pieces in each batch of pieces, none longer than so many bytes.
NAMED, COUNTED_AT_ONCE, LONGEST_NAMED = 4096, 2_000_000, 64

_SPACE, _LETTER, _DIGIT, _SIGN, _JOINING = range(5)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _SIGN, dtype=np.uint8)
    kinds[[0x20, *range(0x09, 0x0E)]] = _SPACE
    kinds[ord("0"):ord("9") + 1] = _DIGIT
    kinds[ord("A"):ord("Z") + 1] = kinds[ord("a"):ord("z") + 1] = _LETTER
    # apostrophes start contractions, these brackets special tokens; other scripts may combine with their neighbours
    kinds[[ord(c) for c in "'<|>"]] = _JOINING
    kinds[0x80:] = _JOINING
    return kinds


_KINDS = _byte_kinds().tobytes()


def cut_pieces(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last-plus-one byte of every piece of consecutive texts.

    Pieces end at white space and where letters, digits and signs meet, but
    never next to a byte that may join them.
    """
    kinds = np.frombuffer(data.tobytes().translate(_KINDS), dtype=np.uint8)
    change = np.ones(len(kinds) + 1, dtype=bool)
    before, after = kinds[:-1], kinds[1:]
    change[1:-1] = (before != after) & (((before != _JOINING) & (after != _JOINING)) | (before == _SPACE) | (after == _SPACE))
    change[text_starts] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    words = kinds[starts] != _SPACE if len(starts) else np.zeros(0, dtype=bool)
    return starts[words], ends[words]


class PieceLengths:
    """A hash table of fixed size from a piece's hash to its number of tokens.

    Pieces that fall into one slot replace each other, so the table never grows;
    a lookup compares the whole 64-bit hash.
    """

    def __init__(self, bits: int):
        self.mask = np.uint64((1 << bits) - 1)
        self.hashes = np.zeros(1 << bits, dtype=np.uint64)
        self.lengths = np.full(1 << bits, -1, dtype=np.int32)

    def put(self, hashes: np.ndarray, lengths: np.ndarray) -> None:
        slots = hashes & self.mask
        # of equal slots the last assignment holds for both arrays alike
        _, last = np.unique(slots[::-1], return_index=True)
        last = len(slots) - 1 - last
        self.hashes[slots[last]], self.lengths[slots[last]] = hashes[last], lengths[last]

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """The lengths, -1 where a piece isn't in the table."""
        slots = hashes & self.mask
        return np.where(self.hashes[slots] == hashes, self.lengths[slots], np.int32(-1))


class PieceEncoder:
    """The tokenizer of a worker process and the lengths it has found so far."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cache = PieceLengths(CACHE_BITS)

    def encoded(self, texts: list[str]) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(map(len, found), np.int32, len(found))

    def lengths(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, frequent: PieceLengths) -> np.ndarray:
        """The number of tokens of every piece."""
        hashes = hash_spans(data, starts, ends, fold=False)
        out = frequent.get(hashes)
        rest = np.flatnonzero(out < 0)
        if len(rest):
            out[rest] = self.cache.get(hashes[rest])
            rest = rest[out[rest] < 0]
        if len(rest):
            distinct, first, which = np.unique(hashes[rest], return_index=True, return_inverse=True)
            first = rest[first]
            content = data.tobytes()
            found = self.encoded([content[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())])
            self.cache.put(distinct, found)
            out[rest] = found[which]
        return out


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> PieceEncoder:
    """The encoder of this worker process, so that the tasks it runs in turn share what it has learned."""
    return PieceEncoder(tokenizer_json)


def _slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive texts of a few megabytes: the first, the one after the last, their bytes and their bounds."""
    data, offsets = text_bytes(texts)
    text = 0
    while text < len(texts):
        after = max(text + 1, int(np.searchsorted(offsets, offsets[text] + SLICE_BYTES, side="right")) - 1)
        yield text, after, data[offsets[text]:offsets[after]], offsets[text:after + 1] - offsets[text]
        text = after


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most frequent pieces among every few million, with their counts."""
    hashes, places, held = [], [], 0

    def most_frequent() -> pa.RecordBatch:
        distinct, first, counts = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
        top = np.argsort(-counts, kind="stable")[:NAMED]
        bounds = np.cumsum([0] + [len(h) for h in hashes])
        names = []
        for at in first[top].tolist():
            part = int(np.searchsorted(bounds, at, side="right")) - 1
            data, starts, ends = places[part]
            names.append(data[starts[at - bounds[part]]:ends[at - bounds[part]]].tobytes().decode())
        return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(counts[top], pa.int64())], names=["piece", "n"])

    for batch in batches:
        for _, _, data, bounds in _slices(batch["text"]):
            starts, ends = cut_pieces(data, bounds)
            short = ends - starts <= LONGEST_NAMED
            starts, ends = starts[short], ends[short]
            hashes.append(hash_spans(data, starts, ends, fold=False))
            places.append((data, starts, ends))
            held += len(starts)
            if held >= COUNTED_AT_ONCE:
                yield most_frequent()
                hashes, places, held = [], [], 0
    if held:
        yield most_frequent()


def frequent_lengths(docs: DataFrame, tokenizer_json: str, text_col: str = "text") -> PieceLengths:
    """The table of the pieces found most often in all texts; its size is fixed, so that it can be broadcast."""
    named = docs.select(F.col(text_col).alias("text")).mapInArrow(_named, "piece string, n long")
    top = named.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(1 << FREQUENT_BITS - 1)
    pieces = [row["piece"] for row in top.collect()][::-1]  # the most frequent last, so that they keep their slots
    table = PieceLengths(FREQUENT_BITS)
    if pieces:
        data, offsets = text_bytes(pa.array(pieces))
        lengths = PieceEncoder(tokenizer_json).encoded(pieces)
        table.put(hash_spans(data, offsets[:-1], offsets[1:], fold=False), lengths)
    return table


def _counted(frequent, tokenizer_json):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer_json.value)
        for batch in batches:
            tokens = np.zeros(batch.num_rows, dtype=np.int64)
            for text, after, data, bounds in _slices(batch["text"]):
                starts, ends = cut_pieces(data, bounds)
                before = np.concatenate(([0], np.cumsum(encoder.lengths(data, starts, ends, frequent.value), dtype=np.int64)))
                tokens[text:after] = np.diff(before[np.searchsorted(starts, bounds)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(tokens)], names=[*batch.schema.names[:-1], "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id, ``n_bytes`` of its text in UTF-8 and ``n_tokens``, without begin and end tokens.

    ``tokenizer_json`` is the content of the tokenizer's file. Special tokens
    spelled out in a text count as the tokenizer reads them. Null and empty
    texts have no bytes and no tokens; very long ones are read whole. Rows that
    are equal stay separate, and other columns are left out.
    """
    context = docs.sparkSession.sparkContext
    frequent = context.broadcast(frequent_lengths(docs, tokenizer_json, text_col))
    rows = docs.select(F.col(id_col), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                       F.col(text_col).alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(_counted(frequent, context.broadcast(tokenizer_json)), f"`{id_col}` {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_folder: str | None = None, limit: int = 2048) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it has more than ``limit`` tokens.

    The tokenizer's folder defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer_json = file.read()
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return count_tokens(docs, tokenizer_json).withColumn("over_limit", F.col("n_tokens") > limit)
