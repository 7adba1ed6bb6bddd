"""Writing documents as token ids in a compact binary form, and reading them back.

A written folder holds segments in ascending id order. A segment row has the
ids and lengths of its documents, the frequency table of its token ids, and
the coded blocks (see ``id_coder``).
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import work_path

from .id_coder import Frequencies, decode_blocks, encode_blocks
from .words import SLICE_BYTES, hash_spans, text_bytes

TOKENIZER_FILE = "byte_bpe_50k.json"
END = 0
#: Slots of the table of known pieces, as a power of two, and the ids that it may point to before it starts afresh.
KNOWN_BITS, KNOWN_IDS = 20, 8_000_000
LEARNED_AT_ONCE = 4096

SEGMENT = ("shard int, segment int, doc_ids array<long>, lengths array<long>, ids array<int>, starts array<int>, "
           "blocks array<struct<n:int,crc32:long,data:binary>>")
_SEGMENT_TYPES = pa.schema([
    ("shard", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("ids", pa.list_(pa.int32())), ("starts", pa.list_(pa.int32())),
    ("blocks", pa.list_(pa.struct([("n", pa.int32()), ("crc32", pa.int64()), ("data", pa.binary())])))])


class CachedEncoder:
    """Encodes texts piece by piece, each different piece once while it is remembered.

    The byte-level tokenizer never joins a space to the character before it, and
    its special tokens have no spaces. So cutting a text before single spaces
    between printable ASCII characters leaves its ids as they are.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(1 << KNOWN_BITS, dtype=np.uint64)
        self.place = np.full(1 << KNOWN_BITS, -1, dtype=np.int32)
        self.bounds, self.ids = np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int32)

    def _learn(self, texts: list[str]) -> None:
        """Append the ids of some pieces, a few thousand at a time, as the tokenizer's results are large."""
        counts, ids = [], [self.ids]
        for start in range(0, len(texts), LEARNED_AT_ONCE):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[start:start + LEARNED_AT_ONCE], add_special_tokens=False)]
            counts.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.int32, int(counts[-1].sum())))
        self.bounds = np.concatenate((self.bounds, self.bounds[-1] + np.cumsum(np.concatenate(counts))))
        self.ids = np.concatenate(ids)

    def _places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the ids of each piece are remembered; new ones are encoded first."""
        if len(self.ids) > KNOWN_IDS:
            self._forget()
        pieces = hash_spans(data, starts, ends, fold=False)
        slots = pieces & np.uint64(len(self.known) - 1)
        place = np.where(self.known[slots] == pieces, self.place[slots], -1)
        new = np.flatnonzero(place < 0)
        if len(new):
            distinct, first, which = np.unique(pieces[new], return_index=True, return_inverse=True)
            first, content, before = new[first], data.tobytes(), len(self.bounds) - 1
            self._learn([content[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())])
            place[new] = before + which
            # pieces that share a slot replace each other
            self.place[slots[new]] = place[new]
            self.known[slots[new]] = distinct[self.place[slots[new]] - before]
        return place

    def encode(self, data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of consecutive texts in one array, each text followed by the end id, and their lengths."""
        printable = (data > 0x20) & (data < 0x7F)
        cut = np.zeros(len(data), dtype=bool)
        cut[1:-1] = (data[1:-1] == 0x20) & printable[:-2] & printable[2:]
        cut[text_starts[:-1][np.diff(text_starts) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        place = self._places(data, starts, ends)
        first = self.bounds[place]
        counts = self.bounds[place + 1] - first
        after = np.cumsum(counts)
        # the texts' pieces, and so their ids, follow each other; an end id comes after each text
        bounds = np.concatenate(([0], after))[np.searchsorted(starts, text_starts)]
        ids = self.ids[np.repeat(first - after + counts, counts) + np.arange(bounds[-1])]
        return np.insert(ids.astype(np.uint32), bounds[1:], END), np.diff(bounds) + 1


def _segments(tokenizer_json: str):
    """Encode a partition, a segment for every few megabytes of text, so that little is held at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, segment = CachedEncoder(tokenizer_json), TaskContext.get().partitionId(), 0
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            text = 0
            while text < batch.num_rows:
                after = max(text + 1, int(np.searchsorted(offsets, offsets[text] + SLICE_BYTES, side="right")) - 1)
                ids, lengths = encoder.encode(data[offsets[text]:offsets[after]], offsets[text:after + 1] - offsets[text])
                table = Frequencies.of(ids)
                blocks = [{"n": n, "crc32": crc, "data": coded} for n, crc, coded in encode_blocks(ids, table)]
                row = [shard, segment, batch["doc_id"].slice(text, after - text).to_pylist(), lengths, table.ids, table.starts, blocks]
                yield pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, _SEGMENT_TYPES)],
                                                 schema=_SEGMENT_TYPES)
                text, segment = after, segment + 1
    return run


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode segments: a row per document with its first id's place in the segment."""
    for batch in batches:
        for row in batch.to_pylist():
            table = Frequencies(np.array(row["ids"], np.int64), np.array(row["starts"], np.int64))
            ids = decode_blocks([(b["n"], b["crc32"], b["data"]) for b in row["blocks"]], table).astype("<u4")
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
            same = lambda value: pa.array(np.full(len(ends), value, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [same(row["shard"]), same(row["segment"]), pa.array(row["doc_ids"], pa.int64()), pa.array(starts),
                 pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64())],
                names=["shard", "segment", "doc_id", "place", "n_tokens", "ids_crc32"])


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str) -> None:
    """Encode every whole text, add the end id 0, and write all ids to ``path`` in ascending ``doc_id`` order.

    ``tokenizer_json`` is the content of a byte-level tokenizer's file; special
    tokens spelled out in a text get their own ids, as the tokenizer reads them. A null or empty text has only
    the end id. Null ids come first; documents of equal id are all kept. Columns
    other than ``doc_id`` and ``text`` are not written. ``path`` must not exist.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("_text"))
    ordered = rows.repartitionByRange("doc_id", "_text").sortWithinPartitions("doc_id", "_text").select("doc_id", "text")
    ordered.mapInArrow(_segments(tokenizer_json), SEGMENT).write.parquet(path)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Decode a written folder: per document its ``start`` among all ids, ``n_tokens`` and the ids' checksum."""
    segments = spark.read.schema(SEGMENT).parquet(path)
    sizes = segments.select("shard", "segment", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    before = Window.orderBy("shard", "segment").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("shard", "segment", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    found = segments.mapInArrow(_documents, "shard int, segment int, doc_id long, place long, n_tokens long, ids_crc32 long")
    return found.join(first, ["shard", "segment"]).select(
        "doc_id", (F.col("first") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer's file from ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def tokenized(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Write ``docs`` as token ids to the session's shared folder and return the index read back from it."""
    path = work_path(docs.sparkSession, "llm/tokens")
    write_tokens(docs, path, tokenizer_json(tokenizer_folder))
    return read_token_index(docs.sparkSession, path)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, number and checksum of token ids, read back from the written files."""
    return tokenized(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
