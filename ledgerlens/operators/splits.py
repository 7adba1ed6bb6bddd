"""Chronological splits, sampling and class rebalancing.

Split boundaries, class counts and weights are scalars computed by one small
aggregate and applied as literals, so no payment-sized data meets the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import running_totals
from ledgerlens.schema import DATE, LABEL, TXN_ID

SPLITS = ("train", "validation", "test")


def date_split(date_col, last_date, validation_days: int = 70, test_days: int = 35) -> F.Column:
    """'test' from ``last_date - test_days`` on, 'validation' from ``last_date - validation_days``, else 'train'."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    m = F.lit(last_date).cast("date")
    return (F.when(d >= F.date_sub(m, test_days), "test")
            .when(d >= F.date_sub(m, validation_days), "validation")
            .otherwise("train"))


def add_date_split(df: DataFrame, validation_days: int = 70, test_days: int = 35, last_date=None) -> DataFrame:
    """Add ``split`` by offsets from the last payment date (or ``last_date``)."""
    if last_date is None:
        last_date = df.agg(F.max(DATE)).first()[0]
    return df.withColumn("split", date_split(DATE, last_date, validation_days, test_days))


def snapshot_split_sizes(n: int, val: float = 0.17, test: float = 0.13) -> tuple[int, int, int]:
    """Train, validation and test window counts; products taken in double precision."""
    n_train = math.floor(n * (1 - val - test))
    n_val = math.floor(n * val)
    return n_train, n_val, n - n_train - n_val


def snapshot_split(window_index_col: str, n_windows: int, val: float = 0.17, test: float = 0.13) -> F.Column:
    n_train, n_val, _ = snapshot_split_sizes(n_windows, val, test)
    i = F.col(window_index_col)
    return F.when(i < n_train, "train").when(i < n_train + n_val, "validation").otherwise("test")


def sample_rows(df: DataFrame, n: int, seed: int = 42, key: str = TXN_ID) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, uniformly without replacement, reproducible by seed.

    Every row gets a seeded 64-bit hash of its key; the n smallest hashes
    win. ``orderBy().limit()`` keeps n rows per task before the merge, so
    nothing larger than n rows moves to one place. Ties between equal
    hashes are broken by the key itself.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")


def class_weights(df: DataFrame, power: float = 0.7, label: str = LABEL) -> DataFrame:
    """Row weight ``c(y) ** -power``, c(y) the number of rows with the row's label."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    weight = F.lit(None).cast("double")
    for y, c in counts.items():
        weight = F.when(F.col(label) == F.lit(y), F.lit(float(c) ** -power)).otherwise(weight)
    return df.withColumn("weight", weight)


def weighted_resample(df: DataFrame, seed: int, n: int | None = None, power: float = 0.7,
                      label: str = LABEL, key: str = TXN_ID) -> DataFrame:
    """``n`` draws with replacement (default: as many as rows), each row with probability ∝ its class weight.

    A row's probability is the class's share of the total weight spread
    evenly over the class, so each draw first picks a class by its weight
    share and then a uniform row of that class. Rows of each class are
    numbered 0..c-1 in key order with bucketed running counts (the draw's
    position is what is random); a draw becomes the pair (class, position)
    computed from its own seeded hash, and an equi-join on that pair fetches
    the row. Draws are independent and reproducible by seed.
    """
    counts = sorted((r[0], r[1]) for r in df.groupBy(label).count().collect())
    if n is None:
        n = sum(c for _, c in counts)
    weights = [(y, c, c * float(c) ** -power) for y, c in counts]
    total = sum(w for _, _, w in weights)
    spark = df.sparkSession
    u = (F.xxhash64(F.lit(seed), F.lit(1), F.col("draw")).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53))
    v = (F.xxhash64(F.lit(seed), F.lit(2), F.col("draw")).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53))
    pick = F.lit(weights[-1][0])
    edge = 0.0
    edges = []
    for y, c, w in weights:
        edge += w / total
        edges.append((y, c, edge))
    for y, c, e in reversed(edges[:-1]):
        pick = F.when(u < e, F.lit(y)).otherwise(pick)
    size = F.lit(0)
    for y, c, _ in edges:
        size = F.when(pick == F.lit(y), F.lit(c)).otherwise(size)
    draws = spark.range(n).withColumnRenamed("id", "draw").select(
        "draw", pick.alias(label), F.floor(v * size).cast("long").alias("_pos"))
    numbered = running_totals(df.select(key, label).withColumn("_one", F.lit(1)), [label], key, ["_one"])
    numbered = numbered.select(key, label, (F.col("cum__one") - 1).cast("long").alias("_pos"))
    return draws.join(numbered, [label, "_pos"]).select("draw", key, label)
