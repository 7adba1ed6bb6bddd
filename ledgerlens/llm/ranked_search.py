"""Ranking all documents for each query by the words they share (BM25), with Block-Max MaxScore.

1. One pass over the texts writes an inverted index: a row per shard of
   documents, with compressed posting blocks and their maxima (see ``postings``).
2. The number of documents, of words, and of documents per term come from the index.
3. Every shard answers each query term by term, the term that can add most first.
   Once the terms left can't lift a new document among the best found so far, they
   are not essential: documents found only there are never looked at. Of the
   others, most fall out because the maxima of the blocks that might hold them
   don't suffice, so that few blocks of the frequent words are decompressed.
4. A task keeps each query's best documents from shard to shard; their union is ranked.

Scores are integers, so every machine ranks alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from .postings import Postings
from .stored import stored
from .words import ALPHANUMERIC, iter_words

#: A shard has at most so many documents and indexed words, but one document at least.
SHARD_DOCUMENTS, SHARD_WORDS = 1 << 14, 3_000_000
#: Queries are answered in blocks of so many terms. If one block holds all, only its terms are indexed.
TERMS_AT_ONCE = 1_000_000

_INDEX_TYPES = {"terms": pa.int64(), "found": pa.int32(), "first_block": pa.int32(), "first_doc": pa.int32(), "count": pa.int32(),
                "most": pa.int32(), "shortest": pa.int32(), "offset": pa.int32(), "widths": pa.int32()}
_INDEX = pa.schema([("documents", pa.int64()), ("words", pa.int64()), ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                    *[(name, pa.list_(kind)) for name, kind in _INDEX_TYPES.items()], ("data", pa.binary())])
_INDEX_DDL = ("documents long, words long, ids array<long>, lengths array<long>, terms array<long>, "
              + ", ".join(f"{name} array<int>" for name in list(_INDEX_TYPES)[1:]) + ", data binary")


def _index_row(ids: list, lengths: list, hashes: list, docs: list) -> pa.RecordBatch:
    lengths = np.concatenate(lengths)
    index = Postings.of(np.concatenate(hashes), np.concatenate(docs), lengths).columns()
    data = index.pop("data")
    row = [int((lengths > 0).sum()), int(lengths.sum()), pa.chunked_array(ids).combine_chunks().to_pylist(), lengths,
           *index.values(), data.tobytes()]
    return pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, _INDEX)], schema=_INDEX)


def _indexed(only, most: int):
    """An index row for every shard of a partition; ``only`` may hold the sorted hashes of the terms to index."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = only.value if only else None
        ids, lengths, hashes, docs, documents, held = [], [], [], [], 0, 0
        for batch in batches:
            for words in iter_words(batch["text"], ALPHANUMERIC):
                start = 0
                while start < len(words):
                    room = words.bounds[start] + max(SHARD_WORDS - held, 0)
                    end = min(int(np.searchsorted(words.bounds, room, side="right")) - 1, start + most - documents)
                    end = max(end, start + (not documents))
                    part = slice(words.bounds[start], words.bounds[end])
                    found, doc = words.hashes[part].view(np.int64), np.repeat(np.arange(end - start) + documents, words.counts[start:end])
                    if terms is not None:
                        wanted = terms[np.minimum(np.searchsorted(terms, found), len(terms) - 1)] == found
                        found, doc = found[wanted], doc[wanted]
                    ids.append(batch["id"].slice(words.first_text + start, end - start))
                    lengths.append(words.counts[start:end])
                    hashes.append(found)
                    docs.append(doc)
                    documents, held = documents + end - start, held + len(found)
                    start = end
                    if start < len(words):
                        yield _index_row(ids, lengths, hashes, docs)
                        ids, lengths, hashes, docs, documents, held = [], [], [], [], 0, 0
        if documents:
            yield _index_row(ids, lengths, hashes, docs)
    return run


def impact(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What ``tf`` occurrences in a document of length ``norm`` add for each unit of a term's weight."""
    return 1_000_000_000 * tf // (1000 * tf + 20 * norm)


class _Best:
    """The best ``k`` documents of a query so far, and the score that a new one must reach."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids, self.least = k, np.zeros(0, np.int64), np.zeros(0, np.int64), 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate((self.scores, scores)), np.concatenate((self.ids, ids))
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.least = int(self.scores[-1])


def _raised(least: int, scores: np.ndarray, k: int) -> int:
    """The score to reach, given partial scores: the k-th best document has at least its own."""
    return max(least, int(np.partition(scores, -k)[-k])) if len(scores) >= k else least


def search_shard(index: Postings, norms: np.ndarray, bounds: np.ndarray, terms: np.ndarray, weights: np.ndarray,
                 least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a shard that may be among a query's best ``k``, with their full scores.

    ``norms`` are the documents' lengths relative to the mean, ``bounds`` the most
    that a posting of each block adds for a unit of weight. Only documents that
    reach ``least`` matter.
    """
    place = np.searchsorted(index.terms, terms)
    known = place < len(index.terms)
    known[known] = index.terms[place[known]] == terms[known]
    place, weights = place[known], weights[known]
    blocks = [slice(index.first_block[p], index.first_block[p + 1]) for p in place.tolist()]
    most = np.array([int(bounds[b].max()) for b in blocks], dtype=np.int64) * weights
    order = np.argsort(-most, kind="stable").tolist()
    left = int(most.sum())

    scores = np.zeros(len(norms), dtype=np.int64)
    done = 0
    while done < len(order) and left >= least:  # the essential lists
        term = order[done]
        docs, tf = index.read(np.arange(blocks[term].start, blocks[term].stop))
        scores[docs] += weights[term] * impact(tf, norms[docs])
        left -= int(most[term])
        done += 1
        if left < scores.max(initial=0):
            least = _raised(least, scores, k)

    docs = np.flatnonzero(scores + left >= least)
    docs = docs[scores[docs] > 0]
    rest = order[done:]
    # the block of each further list that might hold each document, and what it could add
    at = np.empty((len(rest), len(docs)), dtype=np.int64)
    could = np.empty((len(rest), len(docs)), dtype=np.int64)
    for row, term in enumerate(rest):
        block = blocks[term].start + np.searchsorted(index.first_doc[blocks[term]], docs, side="right") - 1
        at[row] = block
        could[row] = np.where(block >= blocks[term].start, weights[term] * bounds[block], 0)
    open_sum = could.sum(axis=0)
    for row, term in enumerate(rest):
        keep = scores[docs] + open_sum >= least
        docs, at, could, open_sum = docs[keep], at[:, keep], could[:, keep], open_sum[keep]
        held = np.unique(at[row][could[row] > 0])
        if len(held):
            found, tf = index.read(held)
            inside = np.isin(found, docs, assume_unique=True)
            scores[found[inside]] += weights[term] * impact(tf[inside], norms[found[inside]])
        open_sum = open_sum - could[row]
        least = _raised(least, scores[docs], k)
    docs = docs[scores[docs] >= least]
    return docs, scores[docs]


def _answers(queries, documents: int, words: int, k: int, id_type: pa.DataType):
    """Every query's best documents of a partition of the index."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, terms, weights = queries.value
        best = [_Best(k) for _ in names]
        for batch in batches:
            for row in range(batch.num_rows):
                lists = {name: batch[name][row].values.to_numpy(zero_copy_only=False) for name in ("lengths", *_INDEX_TYPES)}
                lengths, ids = lists.pop("lengths"), batch["ids"][row].values
                index = Postings(**lists, data=np.frombuffer(batch["data"][row].as_buffer(), dtype=np.uint8))
                norm = lambda n: 50 + 50 * n.astype(np.int64) * documents // words
                norms, bounds = norm(lengths), impact(index.most.astype(np.int64), norm(index.shortest))
                for query, found in enumerate(best):
                    docs, scores = search_shard(index, norms, bounds, terms[query], weights[query], found.least, k)
                    found.add(scores, ids.take(pa.array(docs)).to_numpy())
        for name, found in zip(names, best):
            n = len(found.ids)
            if n:
                yield pa.RecordBatch.from_arrays([pa.array([name] * n, id_type), pa.array(found.ids), pa.array(found.scores)],
                                                 names=["item_id", "doc_id", "score"])
    return run


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in iter_words(batch["text"], ALPHANUMERIC):
            items = batch["item_id"].take(pa.array(words.text_of_word + words.first_text))
            yield pa.RecordBatch.from_arrays([items, pa.array(words.hashes.view(np.int64))], names=["item_id", "term"])


def _blocks(items: DataFrame) -> Iterator[list]:
    """The queries with their terms, so many at a time that the driver and each task can hold them."""
    block, held = [], 0
    for row in items.toLocalIterator():
        if block and held + len(row["terms"]) > TERMS_AT_ONCE:
            yield block
            block, held = [], 0
        block.append(row)
        held += len(row["terms"])
    if block:
        yield block


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, shard_documents: int = SHARD_DOCUMENTS) -> DataFrame:
    """The ``k`` best documents of every item, by the distinct words they share with it.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored. Words are runs of ASCII letters and digits and all other
    characters, with A-Z lower-cased. Rarer words weigh more, repeats and long
    documents less. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``. Equal
    scores rank by ``doc_id``. Items that share an id are one item with all their
    words; null texts and texts without words match nothing, and such items have
    no rows. Documents without ``doc_id`` are left out. Repeated documents all rank.
    """
    spark = docs.sparkSession
    id_field = items.schema["item_id"]
    terms = items.select("item_id", "text").mapInArrow(_item_terms, f"item_id {id_field.dataType.simpleString()}, term long")
    queries = stored(terms.groupBy("item_id").agg(F.sort_array(F.collect_set("term")).alias("terms")), "search-terms")
    asked = queries.agg(F.sum(F.size("terms"))).first()[0] or 0
    only = None
    if asked <= TERMS_AT_ONCE:
        wanted = [row[0] for row in queries.select(F.explode("terms")).distinct().collect()]
        only = spark.sparkContext.broadcast(np.sort(np.array(wanted or [0], dtype=np.int64)))
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    index = stored(texts.mapInArrow(_indexed(only, shard_documents), _INDEX_DDL), "search-index")
    totals = index.agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).first()

    answers = spark.createDataFrame([], f"item_id {id_field.dataType.simpleString()}, doc_id long, score long")
    for block in _blocks(queries) if totals["words"] else ():
        ids = spark.createDataFrame(
            [(int(t),) for t in np.unique(np.concatenate([row["terms"] for row in block]))], "term long")
        found = (index.select(F.explode(F.arrays_zip("terms", "found")).alias("t")).groupBy(F.col("t.terms").alias("term"))
                 .agg(F.sum("t.found").alias("df")).join(ids, "term"))
        weight = {row["term"]: math.floor(1000 * math.log((2 * totals["documents"] + 2) / (2 * row["df"] + 1)))
                  for row in found.collect()}
        known = [np.array([t for t in row["terms"] if t in weight], dtype=np.int64) for row in block]
        shared = spark.sparkContext.broadcast(([row["item_id"] for row in block], known,
                                               [np.array([weight[t] for t in own.tolist()], dtype=np.int64) for own in known]))
        search = _answers(shared, totals["documents"], totals["words"], k, to_arrow_type(id_field.dataType))
        answers = answers.unionByName(stored(index.mapInArrow(search, answers.schema), "search-answers"))
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (answers.where("score > 0").withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents closest in words to each benchmark item."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return rank_documents(docs, benchmark)
