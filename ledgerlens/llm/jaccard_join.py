"""Joining documents whose word n-grams overlap, with trees over count vectors.

Two documents are linked when the Jaccard similarity of their sets of distinct
word n-grams reaches a threshold. The join is exact:

1. Every n-gram is counted over all documents. An n-gram of a single document
   cannot be shared, so a document with too few shared n-grams has no partner
   and leaves. Of the others, the rarest shared n-grams serve as entry keys:
   linked documents always have one in common.
2. N-grams are hashed into groups, and a document becomes the point of its
   group counts. The sum of two points' coordinate minima bounds the overlap.
3. The most complete document under each entry key is compared with all others
   there, which already joins most near copies to one component.
4. The points under each key that still has several components form a tree (an
   R-tree, see ``vector_tree``), which is joined with itself. Pairs that its bounds
   and the components leave are verified on the sets: the likeliest few of each
   component at first, and more in further rounds, when most have grown together.
   The last round holds nothing back, so no link between components is lost.

Large groups of near copies are thus compared with one of them, never pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .stored import checkpointed, stored
from .vector_tree import best_of_each, possible_pairs
from .words import SPACED, Words, iter_words, runs

GROUPS = 16
#: An n-gram in this share of all documents is frequent; so at most 1 / share times the mean
#: number of n-grams of a document are, which bounds the broadcast list.
FREQUENT_SHARE = 1 / 500
FREQUENT_SALTS = 256
#: N-grams that a task holds before it passes them on, and those counted together later.
COUNTED_AT_ONCE = 2_000_000
BUCKET_NGRAMS = 1_000_000
#: Points whose trees a task joins together; one key's points stay together.
POINTS_AT_ONCE = 500_000
#: Pairs that a task proposes for each component, round by round; the last round verifies all that are left.
PAIRS_PER_ROUND = (2, 8, 64, None)


def _distinct_ngrams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, sorted, as (text, hash) arrays.

    A text with fewer words than ``size`` has its whole sequence as its one n-gram.
    """
    hashes, room = runs(words, size)
    counts = words.counts
    for length in range(1, size):
        short = words.bounds[:-1][counts == length]
        if len(short):
            hashes[short] = runs(words, length)[0][short]
            room[short] = True
    first = np.zeros(len(hashes), dtype=bool)
    first[words.bounds[:-1][counts > 0]] = True
    for start, count in zip(words.bounds[:-1].tolist(), counts.tolist()):
        if count > size:
            hashes[start:start + count - size + 1].sort()
    first[1:] |= hashes[1:] != hashes[:-1]
    keep = first & room
    return words.text_of_word[keep], hashes[keep].view(np.int64)


def _frequent_in(hashes: list[np.ndarray], texts: int) -> tuple[np.ndarray, np.ndarray]:
    values = np.sort(np.concatenate(hashes)) if hashes else np.zeros(0, np.int64)
    edges = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, int)
    counts = np.diff(np.append(edges, len(values)))
    often = counts >= max(4, texts * FREQUENT_SHARE)
    return values[edges[often]], counts[often]


def _sizes(size: int):
    """Per text its number of distinct n-grams; besides, n-grams frequent among neighbouring texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, held, texts = [], 0, 0

        def frequent() -> pa.RecordBatch:
            values, counts = _frequent_in(gathered, texts)
            none = pa.nulls(len(values), pa.int64())
            return pa.RecordBatch.from_arrays(
                [none, none, pa.nulls(len(values), pa.int32()), pa.array(values), pa.array(counts.astype(np.int64))],
                names=["id", "row", "n", "ngram", "texts"])

        for batch in batches:
            n = np.zeros(batch.num_rows, dtype=np.int32)
            for words in iter_words(batch["text"], SPACED):
                text, hashes = _distinct_ngrams(words, size)
                n[words.first_text:words.first_text + len(words)] = np.bincount(text, minlength=len(words))
                gathered.append(hashes)
                held, texts = held + len(hashes), texts + len(words)
                if held >= COUNTED_AT_ONCE:
                    yield frequent()
                    gathered, held, texts = [], 0, 0
            none = pa.nulls(batch.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["row"], pa.array(n), none, none],
                                             names=["id", "row", "n", "ngram", "texts"])
        yield frequent()
    return run


def _packed(hashes: np.ndarray, texts: np.ndarray, buckets: int, rows: np.ndarray,
            first_bucket: int) -> Iterator[pa.RecordBatch]:
    """N-grams of some texts as one row per bucket of the hash range.

    Sorted hashes lie close together, so that six bytes hold their differences;
    where one is longer, the bucket keeps whole hashes.
    """
    order = np.argsort(hashes)
    hashes, texts = hashes[order].view(np.uint64), texts[order].astype(np.uint32)
    width = np.uint64((1 << 64) // buckets) if buckets > 1 else np.uint64((1 << 64) - 1)
    bucket = np.minimum(hashes // width, np.uint64(buckets - 1)).astype(np.int64)
    edges = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1], [True]))) if len(bucket) else np.zeros(1, int)
    numbers, own, first, steps, owners = [], [], [], [], []
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        part = hashes[start:end]
        gaps = np.diff(part, prepend=part[:1])
        far = int(gaps.max()) >> 48
        packed = part.tobytes() if far else gaps.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()
        used, index = np.unique(texts[start:end], return_inverse=True)
        numbers.append(first_bucket + int(bucket[start]))
        own.append(rows[used])
        first.append(int(part.view(np.int64)[0]))
        steps.append(packed)
        owners.append(index.astype(np.uint16 if len(used) < 1 << 16 else np.uint32).tobytes())
    yield pa.RecordBatch.from_arrays(
        [pa.array(numbers, pa.int64()), pa.array(own, pa.list_(pa.int64())), pa.array(first, pa.int64()),
         pa.array(steps, pa.binary()), pa.array(owners, pa.binary())], names=["bucket", "rows", "first", "steps", "owners"])


def _unpacked(rows: np.ndarray, first: int, steps: bytes, owners: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hashes and rows of one packed row."""
    width = 2 if len(rows) < 1 << 16 else 4
    owner = np.frombuffer(owners, dtype=f"u{width}")
    if len(steps) == 8 * len(owner):
        return np.frombuffer(steps, dtype=np.int64), rows[owner]
    gaps = np.zeros((len(owner), 8), dtype=np.uint8)
    gaps[:, :6] = np.frombuffer(steps, dtype=np.uint8).reshape(-1, 6)
    return np.cumsum(gaps.view(np.uint64).reshape(-1), dtype=np.uint64).view(np.int64) + np.int64(first), rows[owner]


def _packed_ngrams(size: int, frequent: np.ndarray, buckets: int):
    """All distinct n-grams of each text, packed by bucket; those in the sorted list ``frequent`` in buckets of their own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, owners, rows, held, texts = [], [], [], 0, 0

        def flush() -> Iterator[pa.RecordBatch]:
            hashes, text, row = np.concatenate(found), np.concatenate(owners), np.concatenate(rows)
            often = np.zeros(len(hashes), dtype=bool)
            if len(frequent):
                often = frequent[np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)] == hashes
            yield from _packed(hashes[~often], text[~often], buckets, row, 0)
            yield from _packed(hashes[often], text[often], 1, row, buckets + int(row[0]) % FREQUENT_SALTS)

        for batch in batches:
            row = batch["row"].to_numpy()
            for words in iter_words(batch["text"], SPACED):
                text, hashes = _distinct_ngrams(words, size)
                found.append(hashes)
                owners.append(text + texts)
                rows.append(row[words.first_text:words.first_text + len(words)])
                held, texts = held + len(hashes), texts + len(words)
                if held >= COUNTED_AT_ONCE:
                    yield from flush()
                    found, owners, rows, held, texts = [], [], [], 0, 0
        if texts:
            yield from flush()
    return run


def _shared(buckets: int):
    """Of a bucket, the n-grams found in several rows, with their number of rows."""
    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, hashes, rows = key[0].as_py() >= buckets, [], []

        def out(hashes: np.ndarray, rows: np.ndarray, texts: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(rows), pa.array(hashes), pa.array(texts.astype(np.int32))],
                                              names=["row", "ngram", "texts"])

        for batch in batches:
            for own, first, steps, owners in zip(*(batch[n] for n in ("rows", "first", "steps", "owners"))):
                part = _unpacked(own.values.to_numpy(), first.as_py(), steps.as_py(), owners.as_py())
                if frequent:
                    yield out(*part, np.full(len(part[0]), 2**31 - 1))
                else:
                    hashes.append(part[0])
                    rows.append(part[1])
        if hashes:
            hashes, rows = np.concatenate(hashes), np.concatenate(rows)
            order = np.argsort(hashes)
            hashes = hashes[order]
            edges = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1], [True])))
            texts = np.repeat(np.diff(edges), np.diff(edges))
            several = texts > 1
            yield out(hashes[several], rows[order[several]], texts[several])
    return run


def _needed(n: Column, percent: int) -> Column:
    """The least overlap a set of ``n`` n-grams must have with any partner."""
    return F.ceil(n * F.lit(percent) / F.lit(100))


def _candidates(shared: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Sets that share enough n-grams to have a partner: n, shared n-grams, entry keys."""
    sets = (
        shared.repartition("row").groupBy("row").agg(
            F.sort_array(F.collect_set(F.struct("texts", "ngram"))).alias("entries"))
        .join(sizes, "row")
        .withColumn("ngrams", F.col("entries.ngram"))
        .withColumn("spare", F.size("ngrams") - _needed(F.col("n"), percent))
        .where("spare >= 0")
    )
    whole = F.size("ngrams") == F.col("n")
    return sets.select(
        "row", "n",
        F.when(whole, F.xxhash64("n", "ngrams")).otherwise(F.xxhash64("row", F.lit("part"))).alias("set"),
        "ngrams", F.slice("ngrams", 1, (F.col("spare") + 1).cast("int")).alias("keys"))


def _with_counts(sets: DataFrame) -> DataFrame:
    group = lambda g: F.size(F.filter("ngrams", lambda x: F.pmod(x, F.lit(GROUPS)) == g))
    return sets.withColumn("counts", F.array(*[group(g) for g in range(GROUPS)]))


def _prefixed(df: DataFrame, side: str) -> DataFrame:
    return df.select(F.col("set").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in df.columns if c != "set"])


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose similarity reaches the threshold."""
    whole = sets.select("set", "n", "ngrams")
    overlap = F.size(F.array_intersect("a_ngrams", "b_ngrams"))
    return (pairs.join(_prefixed(whole, "a"), "a").join(_prefixed(whole, "b"), "b")
            .where(overlap * (100 + percent) >= (F.col("a_n") + F.col("b_n")) * percent).select("a", "b"))


def _tree_join(percent: int, most: int | None):
    """Join the tree of each key with itself; a row without sets tells that pairs were held back."""
    def joined(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.combine_chunks()
        sets = table["set"].to_numpy()
        counts = table["counts"].combine_chunks().flatten().to_numpy().reshape(-1, GROUPS)
        leaf = table["leaf"].to_numpy()
        a, b, room = possible_pairs(table["key"].to_numpy(), leaf, table["n"].to_numpy(), counts, percent)
        # two sets often meet under many keys
        pairs, first = np.unique(np.sort(np.stack((sets[a], sets[b]), axis=1), axis=1), axis=0, return_index=True)
        now = np.ones(len(pairs), dtype=bool) if most is None else best_of_each(leaf[a[first]], leaf[b[first]], room[first], most)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[now, 0]), pa.array(pairs[now, 1])], names=["a", "b"])
        if not now.all():
            yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64())] * 2, names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= POINTS_AT_ONCE:
                table = pa.Table.from_batches(held)
                keys = table["key"].to_numpy()
                whole = int(np.argmax(keys == keys[-1]))  # the last key may go on
                if whole:
                    yield from joined(table.slice(0, whole))
                    held, rows = table.slice(whole).to_batches(), rows - whole
        if rows:
            yield from joined(pa.Table.from_batches(held))
    return run


def _component_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect every component: around the centre of each key first, then between components."""
    entries = sets.select("set", "n", F.size("ngrams").alias("shared"), F.explode("keys").alias("key"))
    centres = entries.groupBy("key").agg(
        F.max(F.struct((F.col("shared") / F.col("n")).alias("share"), "n", "set"))["set"].alias("b"))
    around = (entries.join(centres, "key").where("set <> b")
              .select(F.col("set").alias("a"), "b").distinct())
    links = checkpointed(_verified(around, sets, percent))
    for most in PAIRS_PER_ROUND:
        leaves = (sets.select("set", "n", "counts", "keys").join(connected_components(links), F.col("set") == F.col("node"), "left")
                  .select("set", "n", "counts", F.coalesce("component", "set").alias("leaf"), F.explode("keys").alias("key")))
        points = stored(leaves, "ngram-entries")
        open_keys = points.groupBy("key").agg(F.min("leaf").alias("low"), F.max("leaf").alias("high")).where("low < high").select("key")
        under = (points.join(open_keys, "key").select("key", "leaf", "set", "n", "counts")
                 .repartition("key").sortWithinPartitions("key", "leaf", "n"))
        pairs = checkpointed(under.mapInArrow(_tree_join(percent, most), "a long, b long").distinct())
        links = checkpointed(links.unionByName(_verified(pairs.where("a is not null"), sets, percent)))
        if pairs.where("a is null").isEmpty():
            break
    return links


def ngram_jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked, directly or through others, by n-gram similarity.

    Words are runs of anything but white space, with A-Z lower-cased. A text of
    fewer than ``size`` words has its whole sequence as its only n-gram; a null
    text or one without words has none and is linked with nothing. Two documents
    link when their distinct n-grams overlap by ``percent`` of their union.

    Returns one row per input row: the id column, ``row`` (the hash that tells
    the row apart), ``n_ngrams``, ``component_id``, the smallest id of the
    component, which is the row's own id if it has no links, and ``first``,
    whether the row stands for its component. Rows equal in id and
    text are one document and get equal results; rows that share only the id are
    told apart. Null ids are left out of the minimum. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(id_col, text_col).alias("row"),
                        F.col(text_col).alias("text"))
    sized = stored(texts.mapInArrow(_sizes(size), "id long, row long, n int, ngram long, texts long"), "ngram-sizes")
    rows = sized.where("n is not null").select("id", "row", "n")
    totals = rows.agg(F.count("*").alias("texts"), F.sum("n").alias("ngrams")).first()
    frequent = _frequent_ngrams(spark, sized, totals["texts"])
    buckets = max(1, ceil((totals["ngrams"] or 0) / BUCKET_NGRAMS))
    packed = texts.mapInArrow(_packed_ngrams(size, frequent, buckets),
                              "bucket long, rows array<long>, first long, steps binary, owners binary")
    shared = packed.groupBy("bucket").applyInArrow(_shared(buckets), "row long, ngram long, texts int")
    found = stored(_candidates(shared, rows.select("row", "n").distinct(), percent), "ngram-sets")
    distinct_sets = found.groupBy("set").agg(F.min(F.struct("n", "ngrams", "keys")).alias("s")).select("set", "s.*")
    sets = stored(_with_counts(distinct_sets), "ngram-points")
    clusters = connected_components(_component_links(sets, percent))
    member = (found.select("row", "set").distinct()
              .join(clusters, F.col("set") == F.col("node"), "left")
              .select("row", F.coalesce("component", "set").alias("component")))
    placed = checkpointed(rows.join(member, "row", "left"))
    lowest = placed.where("component is not null").groupBy("component").agg(
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("lowest"))
    return (placed.join(lowest, "component", "left")
            .select(F.col("id").alias(id_col), "row", F.col("n").alias("n_ngrams"),
                    F.coalesce("lowest.id", "id").alias("component_id"),
                    F.coalesce(F.col("lowest.row") == F.col("row"), F.lit(True)).alias("first")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One document of each component of :func:`ngram_jaccard_components`, the one with the smallest id.

    Documents without words all stay. Of rows equal in id and text, one stays.
    """
    groups = ngram_jaccard_components(docs, id_col, text_col, **options)
    kept = checkpointed(groups.where("first").groupBy(F.col("row").alias("_row")).agg(F.count("*").alias("_rows")))
    marked = docs.withColumn("_row", F.xxhash64(id_col, text_col))
    single = marked.join(kept.where("_rows = 1"), "_row", "left_semi").drop("_row")
    repeated = kept.where("_rows > 1")
    if repeated.isEmpty():
        return single
    return single.unionByName(marked.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row"))


def _frequent_ngrams(spark: SparkSession, sized: DataFrame, documents: int) -> np.ndarray:
    """The n-grams found in a fixed share of all documents, sorted."""
    found = (sized.where("ngram is not null").groupBy("ngram").agg(F.sum("texts").alias("texts"))
             .where(F.col("texts") >= max(4.0, documents * FREQUENT_SHARE)).select("ngram"))
    return np.sort(found.toPandas()["ngram"].to_numpy(dtype=np.int64))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of distinct 5-word shingles and its near-duplicate group.

    Documents link at a Jaccard similarity of 0.8; ``component_id`` is the
    smallest ``doc_id`` reachable over links.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return ngram_jaccard_components(docs).select(
        "doc_id", F.col("n_ngrams").cast("long").alias("n_shingles"), "component_id")
