"""Finding and removing benchmark passages in training documents.

Each shard of documents is indexed once (see ``phrase_index``) and every
benchmark phrase is searched in the index. Only runs of words that occur in the
benchmark can hold a phrase, so the index covers those runs alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .phrase_index import PhraseIndex
from .words import ALPHANUMERIC, Words, iter_words

WINDOW = 10
#: Benchmark words sent to the tasks at a time; a longer benchmark is searched in several passes.
BLOCK_WORDS = 4_000_000


class Phrases:
    """All windows of some benchmark items, as word ids, with the items each window belongs to."""

    def __init__(self, items: list[int], words: list[np.ndarray], window: int):
        self.items = np.array(items, dtype=np.int64)
        self.vocabulary = np.unique(np.concatenate(words)) if words else np.zeros(0, np.uint64)
        by_length: dict[int, tuple[list, list]] = {}
        for item, hashes in enumerate(words):
            if len(hashes):
                length = min(window, len(hashes))
                ids = np.searchsorted(self.vocabulary, hashes) + 1
                windows = np.lib.stride_tricks.sliding_window_view(ids, length)
                rows, owners = by_length.setdefault(length, ([], []))
                rows.append(windows)
                owners.append(np.full(len(windows), item))
        self.windows = {}
        for length, (rows, owners) in by_length.items():
            distinct, phrase = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
            pairs = np.unique(np.stack((phrase.reshape(-1), np.concatenate(owners)), axis=1), axis=0)
            self.windows[length] = distinct, np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1)), pairs[:, 1]
        self.shortest = min(self.windows, default=0)

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Word ids from 1 on; 0 for words that no item has."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Which words are inside an occurring window, and the (text, item) pairs found."""
        hit = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        pairs = [np.zeros((0, 2), dtype=np.int64)]
        ids = self.ids(words.hashes)
        text_of_word = words.text_of_word
        known = np.flatnonzero(ids)
        if len(known):
            new_run = np.concatenate(([True], (np.diff(known) > 1) | (np.diff(text_of_word[known]) > 0)))
            run = np.cumsum(new_run) - 1
            known, run = known[long := np.bincount(run)[run] >= self.shortest], run[long]
        if len(known):
            # every run is followed by a separator
            run = np.concatenate(([0], np.cumsum(np.diff(run) > 0)))
            place = np.arange(len(known)) + run
            text = np.zeros(len(known) + run[-1] + 1, dtype=np.int64)
            text[place] = ids[known]
            word_at = np.zeros(len(text), dtype=np.int64)
            word_at[place] = known
            index = PhraseIndex(text)
            for length, (phrases, first_owner, owners) in self.windows.items():
                phrase, position = index.find(phrases)
                start = word_at[position]
                np.add.at(hit, start, 1)
                np.add.at(hit, start + length, -1)
                found = np.unique(np.stack((text_of_word[start], phrase), axis=1), axis=0)
                counts = first_owner[found[:, 1] + 1] - first_owner[found[:, 1]]
                owner = np.repeat(first_owner[found[:, 1]] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                pairs.append(np.stack((np.repeat(found[:, 0], counts), owners[owner]), axis=1))
        return np.cumsum(hit[:-1]) > 0, np.unique(np.concatenate(pairs), axis=0)


def _hit_spans(words: Words, hit: np.ndarray) -> list[list[dict]]:
    """Per text the byte spans covered by neighbouring hit words."""
    spans: list[list[dict]] = [[] for _ in range(len(words))]
    at = np.flatnonzero(hit)
    if len(at):
        text = words.text_of_word[at]
        breaks = np.flatnonzero((np.diff(at) > 1) | (np.diff(text) > 0))
        first, last = np.append(0, breaks + 1), np.append(breaks, len(at) - 1)
        for a, b in zip(first.tolist(), last.tolist()):
            start = words.text_starts[text[a]]
            spans[text[a]].append({"first": int(at[a] - words.bounds[text[a]]), "last": int(at[b] - words.bounds[text[a]]),
                                   "start": int(words.starts[at[a]] - start), "end": int(words.ends[at[b]] - start)})
    return spans


_FOUND = "n_words long, spans array<struct<first:int,last:int,start:int,end:int>>, items array<long>"
_FOUND_TYPES = [pa.int64(), pa.list_(pa.struct([(n, pa.int32()) for n in ("first", "last", "start", "end")])),
                pa.list_(pa.int64())]


def _searcher(text_col: str, phrases: Phrases):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, spans, items = [], [], []
            for words in iter_words(batch[text_col], ALPHANUMERIC):
                hit, pairs = phrases.search(words)
                n_words.append(words.counts)
                spans += _hit_spans(words, hit)
                found: list[list[int]] = [[] for _ in range(len(words))]
                for text, item in pairs.tolist():
                    found[text].append(int(phrases.items[item]))
                items += found
            counts = np.concatenate(n_words) if n_words else np.zeros(0, np.int64)
            columns = [pa.array(c, type=t) for c, t in zip((counts, spans, items), _FOUND_TYPES)]
            yield pa.RecordBatch.from_arrays(batch.columns + columns, names=batch.schema.names + ["n_words", "spans", "items"])
    return run


def _cut(text_col: str):
    """Remove the byte spans from the texts that have any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, spans in zip(batch[text_col], batch["spans"]):
                if not len(spans):
                    texts.append(text.as_py())
                    continue
                raw, kept, end = text.as_py().encode(), [], 0
                for span in sorted(spans.as_py(), key=lambda s: s["start"]):
                    kept.append(raw[end:max(end, span["start"])])
                    end = max(end, span["end"])
                texts.append(b"".join([*kept, raw[end:]]).decode())
            names = [n for n in batch.schema.names if n != "spans"]
            columns = [pa.array(texts, pa.string()) if n == text_col else batch[n] for n in names]
            yield pa.RecordBatch.from_arrays(columns, names=names)
    return run


def _phrase_blocks(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> Iterator[Phrases]:
    """The benchmark in blocks of bounded size, streamed item by item."""
    items, words, held = [], [], 0
    for row in benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("text")).toLocalIterator():
        if row["item"] is None or row["text"] is None:
            continue
        hashes = np.concatenate([w.hashes for w in iter_words(pa.array([row["text"]]), ALPHANUMERIC)])
        items.append(row["item"])
        words.append(hashes)
        held += len(hashes)
        if held >= BLOCK_WORDS:
            yield Phrases(items, words, window)
            items, words, held = [], [], 0
    if items or not held:
        yield Phrases(items, words, window)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Add to each document its word count, its benchmark passages and their items.

    Words are runs of ASCII letters, digits and characters outside ASCII, with
    A-Z lower-cased. ``window`` consecutive words of an item, or all of a shorter
    one, make a phrase; a document word inside any occurrence of a phrase is hit.
    ``n_words`` counts the words, ``spans`` gives each run of hit words by its
    first and last word and its byte range, ``items`` the items found. Texts
    that are null or have no words have zero words and no spans; items without
    an id or without words are not searched. Columns named ``n_words``,
    ``spans`` or ``items`` are replaced.
    """
    docs = docs.drop("n_words", "spans", "items")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + [_FOUND])
    for number, phrases in enumerate(_phrase_blocks(benchmark, item_col, item_text_col, window)):
        if number == 0:
            found = docs.mapInArrow(_searcher(text_col, phrases), schema)
        else:
            earlier = found.withColumnRenamed("spans", "old_spans").withColumnRenamed("items", "old_items").drop("n_words")
            wider = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in earlier.schema] + [_FOUND])
            found = (earlier.mapInArrow(_searcher(text_col, phrases), wider)
                     .withColumn("spans", F.concat("old_spans", "spans"))
                     .withColumn("items", F.array_union("old_items", "items")).drop("old_spans", "old_items")
                     .select(*docs.columns, "n_words", "spans", "items"))
    return found


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The documents with every benchmark passage cut out of their text; no document is dropped.

    Takes the options of :func:`find_benchmark_passages`. Texts without a passage stay as they are.
    """
    found = find_benchmark_passages(docs, benchmark, text_col, **options)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found.drop("spans").schema)
    return found.mapInArrow(_cut(text_col), schema).select(*[f"`{c}`" for c in docs.columns])


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of words, of words in benchmark passages, and the items found.

    ``items_sha256`` digests the comma-joined ids of the items found, sorted as strings.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = find_benchmark_passages(docs, benchmark)
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"])))
    items = F.array_sort(F.array_distinct(F.transform("items", lambda i: i.cast("string"))))
    return found.select(
        "doc_id", "n_words", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))
