"""Grouping near-equal embeddings with Euclidean locality-sensitive hashing.

For vectors of length 1, a high cosine is a small Euclidean distance. Each of
several tables projects a vector on random normal directions and cuts the
results into cells; near vectors share all cells of a table with good odds.
Pairs that share a table's cells are checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .stored import checkpointed, stored

#: Vectors of one table cell compared in a task at a time.
BLOCK = 2048
#: Entries of small cells that a task compares in one call.
BUNDLE = 16_384
#: What tells one comparison of two blocks from another.
_PAIR = ["table", "cell", "first", "second"]


def same_cell(distance: float, width: float) -> float:
    """Odds that two vectors at a distance fall into the same cell of one projection."""
    ratio = width / distance
    below = (1 + erf(-ratio / sqrt(2))) / 2
    return 1 - 2 * below - 2 / (sqrt(2 * pi) * ratio) * (1 - exp(-ratio * ratio / 2))


@dataclass(frozen=True)
class Plan:
    """``tables`` of ``projections`` each; cells are ``width`` wide."""

    tables: int
    projections: int
    width: float

    @classmethod
    def for_size(cls, vectors: int, cosine: float, recall: float = 0.99, width: float = 1.2) -> Plan:
        """Enough projections that unrelated vectors rarely meet, and enough tables to find links at the threshold."""
        near, far = same_cell(sqrt(2 - 2 * cosine), width), same_cell(sqrt(2.0), width)
        projections = max(4, ceil(log(max(vectors, 2)) / -log(far)))
        return cls(ceil(log(1 - recall) / log(1 - near**projections)), projections, width)


def _hashed(plan: Plan, seed: int):
    """Vectors scaled to length 1, with the hash of their cells in each table; both null where unusable."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch["vector"]
            lengths = np.diff(column.offsets.to_numpy())
            starts = column.offsets.to_numpy()[:-1] - column.offsets.to_numpy()[0]
            values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            rest = batch["label"].is_null().to_numpy(zero_copy_only=False) | column.is_null().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths).tolist():
                directions, shifts, odd = _projections(plan, seed, length)
                rows = np.flatnonzero((lengths == length) & ~rest)
                for first in range(0, len(rows), BLOCK):
                    part = rows[first:first + BLOCK]
                    vectors = values[starts[part][:, None] + np.arange(length)]
                    peak = np.abs(vectors).max(axis=1, initial=0.0)
                    good = np.isfinite(peak) & (peak > 0)
                    rest[part[~good]] = True
                    part = part[good]
                    # scaled by the largest component first, so that no square overflows or vanishes
                    vectors = vectors[good] / peak[good, None]
                    vectors /= np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
                    cells = np.floor((vectors @ directions + shifts) / plan.width).astype(np.int64).view(np.uint64)
                    keys = (cells.reshape(-1, plan.tables, plan.projections) * odd).sum(axis=2, dtype=np.uint64).view(np.int64)
                    yield _rows(batch, part, _lists(vectors), _lists(keys))
            rows = np.flatnonzero(rest)
            yield _rows(batch, rows, pa.nulls(len(rows), pa.list_(pa.float64())), pa.nulls(len(rows), pa.list_(pa.int64())))
    return run


def _projections(plan: Plan, seed: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    random = np.random.default_rng([seed, length])
    directions = random.standard_normal((length, plan.tables * plan.projections))
    shifts = random.uniform(0, plan.width, plan.tables * plan.projections)
    return directions, shifts, (random.integers(1, 1 << 62, plan.projections) * 2 + 1).astype(np.uint64)


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.reshape(-1)))


def _rows(batch: pa.RecordBatch, rows: np.ndarray, vectors: pa.Array, keys: pa.Array) -> pa.RecordBatch:
    own = [batch[name].take(pa.array(rows)) for name in ("row_id", "label")]
    return pa.RecordBatch.from_arrays([*own, vectors, keys], names=["row_id", "label", "vector", "keys"])


def _compare(cosine: float):
    """Links within and between the blocks of each table cell, pairs met in an earlier table left out.

    Per vector: how many other rows it links with, and a vector that stands for its group here.
    """
    def run(_: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches)).sort_by([(name, "ascending") for name in _PAIR])
        if not len(rows):
            return
        pairs = np.stack([rows[name].to_numpy() for name in _PAIR])
        edges = np.flatnonzero(np.concatenate(([True], (pairs[:, 1:] != pairs[:, :-1]).any(axis=0), [True])))
        for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
            table, _, first, second = pairs[:, start].tolist()
            yield _linked(rows.slice(start, end - start), table, first, second, cosine)
    return run


def _linked(rows: pa.Table, table: int, first: int, second: int, cosine: float) -> pa.RecordBatch:
    """Compare two blocks of one cell, or a block with itself."""
    ids, block, copies = (rows[name].to_numpy() for name in ("id", "block", "copies"))
    size = len(rows)
    vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(size, -1)
    keys = rows["keys"].combine_chunks().flatten().to_numpy().reshape(size, -1)
    left = np.flatnonzero(block == first)
    right = np.flatnonzero(block == second)
    near = vectors[left] @ vectors[right].T >= cosine
    near &= ids[left][:, None] != ids[right][None, :]
    a, b = np.nonzero(near)
    new = (keys[left[a], :table] != keys[right[b], :table]).all(axis=1)
    links = np.zeros(size, dtype=np.int64)
    np.add.at(links, left[a[new]], copies[right[b[new]]])
    if first != second:
        np.add.at(links, right[b[new]], copies[left[a[new]]])
    group = np.arange(size)
    a, b = left[a], right[b]
    while True:  # the lowest row reachable within these blocks
        lower = group.copy()
        np.minimum.at(lower, a, group[b])
        np.minimum.at(lower, b, group[a])
        lower = lower[lower]
        if (lower == group).all():
            break
        group = lower
    linked = np.flatnonzero((links > 0) | (group != np.arange(size)))
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[group[linked]])],
                                      names=["id", "links", "near"])


def embedding_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     cosine: float = 0.98, seed: int = 7) -> DataFrame:
    """Link vectors of the same label whose cosine, in double precision, reaches ``cosine``.

    Returns per row its id, ``n_links`` (rows linked directly), ``component_id``
    (smallest id reachable over links, its own included) and ``kept`` (whether it
    is that one). Rows with a null label, and vectors that are null, empty, zero
    or hold null, NaN or infinite components, link with nothing. Equal vectors
    are compared once and counted with their copies. Vectors of different
    lengths never link. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).alias("row_id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    types = dict(rows.dtypes)
    size = rows.count()
    plan = Plan.for_size(size, cosine)
    hashed = rows.mapInArrow(_hashed(plan, seed), f"row_id {types['row_id']}, label {types['label']}, "
                                                  "vector array<double>, keys array<long>")
    rows = stored(hashed.withColumn("id", F.when(F.col("vector").isNotNull(), F.xxhash64("label", "vector"))), "vectors")
    points = stored(rows.where("id is not null").groupBy("id").agg(
        F.min(F.struct("label", "vector", "keys")).alias("v"), F.count("*").alias("copies")).select("id", "v.*", "copies"), "vector-points")

    entries = points.select("id", F.posexplode("keys").alias("table", "cell"), "label", F.size("vector").alias("length"))
    crowded = (entries.groupBy("table", "label", "length", "cell").agg(F.count("*").alias("size")).where("size > 1")
               .withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int")).drop("size"))
    placed = (entries.join(crowded, ["table", "label", "length", "cell"])
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("id", "table", F.xxhash64("label", "length", "cell").alias("cell"), "block", "blocks",
                      F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")))
    # small cells travel in bundles; each pair of blocks of a large cell is a call of its own
    bundles = ceil(max(size, 1) * plan.tables / BUNDLE)
    bundle = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("table", "cell"), F.lit(bundles))).otherwise(F.xxhash64(*_PAIR))
    found = checkpointed(
        placed.join(points.select("id", "vector", "copies", "keys"), "id")
        .groupBy(bundle.alias("bundle")).applyInArrow(_compare(cosine), "id long, links long, near long"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    counted = (points.select("id", "copies").join(links, "id", "left")
               .join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select("id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "id").alias("component")))
    placed_rows = checkpointed(rows.select("row_id", "id").join(counted, "id", "left"))
    lowest = placed_rows.where("component is not null").groupBy("component").agg(F.min("row_id").alias("lowest"))
    component = F.coalesce("lowest", "row_id")
    return placed_rows.join(lowest, "component", "left").select(
        F.col("row_id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("row_id")).alias("kept"))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates of the same label and its group."""
    return embedding_groups(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
