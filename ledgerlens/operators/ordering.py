"""Global running totals, medians and as-of matching without single-task windows.

A window with no partition key runs in one task, as does a window over one huge
group. ``running_totals`` range-partitions the rows instead, accumulates within
each range in parallel, and adds the totals of the earlier ranges, which form a
small table (at most groups + partitions rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root

# Largest side, in rows of a few numbers each, joined by broadcast; beyond it a shuffle join.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, rows: int, limit: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when its counted ``rows`` are within ``limit``
    (``BROADCAST_ROWS`` by default), else unchanged for a shuffle join."""
    return F.broadcast(df) if rows <= (BROADCAST_ROWS if limit is None else limit) else df


def _joined(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` in which null equals null; the right side's keys are left out."""
    same = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    return left.join(renamed, same).drop(*[f"_right_{k}" for k in keys])


def running_totals(df: DataFrame, keys: list[str], order_col: str, sum_cols: list[str]) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows of the same ``keys`` up to this one.

    Rows are ordered by ``order_col`` ascending, which must be unique within a
    group (aggregate to distinct values first). Groups may be many and small,
    a few huge ones, or the whole table (``keys=[]``). The ranges are
    checkpointed, so that their totals and their rows always agree.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*keys, order_col).withColumn("_range", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy(*keys, "_range").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols])
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_range", *[
        F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols])
    within = Window.partitionBy(*keys, "_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(c).over(within).alias(f"_loc_{c}") for c in sum_cols])
    return _joined(local, offsets, [*keys, "_range"]).select(*df.columns, *[
        (F.col(f"_loc_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in sum_cols])


def dense_index(values: DataFrame, col: str, index_col: str = "index") -> DataFrame:
    """Number the distinct values of ``col`` from 0 in ascending order, without gaps."""
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct().withColumn("_one", F.lit(1))
    ranked = running_totals(distinct, [], col, ["_one"])
    return ranked.select(col, (F.col("cum__one") - 1).cast("long").alias(index_col))


def asof_match(queries: DataFrame, right: DataFrame, by: list[str], on: str,
               payload: str, direction: str = "forward") -> DataFrame:
    """For each distinct (by, on) of ``queries``, the nearest ``right`` row per key.

    ``forward`` takes the right row with the smallest ``on`` at or after the
    query's; ``backward`` the largest at or before. ``right`` must be unique in
    (by, on) and carry one struct column ``payload``; the result has
    (by, on, payload), payload null when nothing matches. Both directions
    use a running frame (linear per key) over at most one row per key and
    day on each side.
    """
    q = (queries.select(*by, on).distinct()
         .select(*by, on, F.lit(1).alias("_side"), F.lit(None).cast(right.schema[payload].dataType).alias(payload)))
    r = right.select(*by, on, F.lit(0).alias("_side"), payload)
    order = F.col(on).desc() if direction == "forward" else F.col(on).asc()
    w = Window.partitionBy(*by).orderBy(order, F.col("_side").asc()).rowsBetween(Window.unboundedPreceding, 0)
    return (q.unionByName(r)
            .select(*by, on, "_side", F.last(payload, ignorenulls=True).over(w).alias(payload))
            .where(F.col("_side") == 1).drop("_side"))


def smallest(df: DataFrame, n: int, key: str) -> DataFrame:
    """The ``n`` rows of ``df`` with the smallest ``key``, null first, in order; all if there are fewer.

    A limit alone would bring ``n`` rows of every task to one place. So an
    approximate quantile, a little above the ``n``-th key, first leaves out the
    rows that cannot be among them.
    """
    return up_to_rank(df, n, key).orderBy(key).limit(n)


def up_to_rank(df: DataFrame, n: int, key: str, accuracy: int = 100_000) -> DataFrame:
    """The rows of ``df`` up to a key at or a little above the ``n``-th smallest; null keys count as smallest."""
    rows = df.select(key).where(F.col(key).isNotNull())
    count = rows.count()
    rank = n + 1 + 4 * count // accuracy  # the quantile may be wrong by one part in ``accuracy``
    if rank >= count:
        return df
    bound = rows.agg(F.percentile_approx(key, rank / count, accuracy)).first()[0]
    within = F.col(key) <= F.lit(bound)
    return df.where(F.col(key).isNull() | within) if rows.where(within).count() >= n else df


def exact_medians(df: DataFrame, keys: list[str], value: str, alias: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for an even count).

    Distinct values are counted and ranked by running totals, so a huge group
    is spread over many tasks like any other rows. Nulls are ignored; a group
    of nulls only has no row.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_k"))
    ranked = running_totals(counts, keys, value, ["_k"])
    sizes = ranked.groupBy(*keys).agg(F.max("cum__k").alias("_n"))
    low, high = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    holds = lambda rank: (F.col("cum__k") >= rank) & (F.col("cum__k") - F.col("_k") < rank)
    middle = _joined(ranked, sizes, keys).where(holds(low) | holds(high))
    return middle.groupBy(*keys).agg((F.min(value) * 0.5 + F.max(value) * 0.5).alias(alias))
