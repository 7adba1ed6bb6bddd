"""Simple directed payment cycles per calendar month, counted per account.

Each month has its own graph: an edge a -> b when some payment that month goes
from a to b (parallel payments collapse to one edge; a self-payment is a loop,
itself a cycle of length 1). Every simple cycle is enumerated exactly once by
growing paths only from its smallest account and only through larger,
unvisited accounts, one join per step:

1. Accounts without an incoming or an outgoing edge in a month cannot lie on
   a cycle; they are trimmed repeatedly (receive-only merchants and send-only
   payroll accounts, the hubs of a payment network, disappear here).
2. Paths are extended by joining their last account to the edges on
   (month, account). A path closes into a cycle when an edge returns to its
   start.
3. The frontier of open paths is checkpointed every round (to the session's
   checkpoint folder), so the lineage stays short and a lost executor only
   repeats one round. Trimming rounds are checkpointed the same way.

The work is the number of simple paths through the trimmed graph, which is
small when cycles stay short and local, as in payment networks. There is no
silent cap: ``max_length`` is an explicit definition of which cycles count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.schema import DATE, RECEIVER, SENDER, TXN_ID
from ledgerlens.session import checkpoint_root


def monthly_edges(payments: DataFrame) -> DataFrame:
    return (payments.select(F.trunc(DATE, "month").alias("month"),
                            F.col(SENDER).alias("src"), F.col(RECEIVER).alias("dst"))
            .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & F.col("month").isNotNull())
            .distinct())


def trim_acyclic(edges: DataFrame, max_rounds: int = 20) -> DataFrame:
    """Drop edges touching accounts with no in-edge or no out-edge, repeatedly.

    One aggregation per round finds the accounts with both. Each round is
    checkpointed: the round reads the previous table twice, so without
    cutting the plan it would double every round. Stopping early only
    leaves more edges, never changes the cycles found.
    """
    checkpoint_root(edges.sparkSession)
    current = edges.checkpoint()
    size = current.count()
    for _ in range(max_rounds):
        ends = (current.select("month", F.col("src").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("in"))
                .unionByName(current.select("month", F.col("dst").alias("node"), F.lit(0).alias("out"),
                                            F.lit(1).alias("in"))))
        keep = (ends.groupBy("month", "node").agg(F.max("out").alias("o"), F.max("in").alias("i"))
                .where((F.col("o") == 1) & (F.col("i") == 1)).select("month", "node"))
        trimmed = (current
                   .join(keep.withColumnRenamed("node", "src"), ["month", "src"], "left_semi")
                   .join(keep.withColumnRenamed("node", "dst"), ["month", "dst"], "left_semi")
                   .select("month", "src", "dst")
                   .checkpoint())
        new_size = trimmed.count()
        current = trimmed
        if new_size == size:
            break
        size = new_size
    return current


def enumerate_cycles(edges: DataFrame, max_length: int | None = None) -> DataFrame:
    """Every simple cycle of each month's graph as (month, nodes array), smallest node first."""
    loops = edges.where(F.col("src") == F.col("dst")).select("month", F.array("src").alias("nodes"))
    found = [loops]
    frontier = (edges.where(F.col("dst") > F.col("src"))
                .select("month", F.col("src").alias("start"), F.col("dst").alias("last"),
                        F.array("src", "dst").alias("nodes"))
                .checkpoint())
    length = 2
    out_edges = edges.where(F.col("dst") != F.col("src")).select(
        "month", F.col("src").alias("last"), F.col("dst").alias("next"))
    while max_length is None or length <= max_length:
        if frontier.isEmpty():
            break
        step = frontier.join(out_edges, ["month", "last"])
        closed = step.where(F.col("next") == F.col("start")).select("month", "nodes")
        found.append(closed.checkpoint())
        if max_length is not None and length == max_length:
            break
        frontier = (step.where((F.col("next") > F.col("start")) & ~F.array_contains("nodes", F.col("next")))
                    .select("month", "start", F.col("next").alias("last"),
                            F.concat("nodes", F.array("next")).alias("nodes"))
                    .checkpoint())
        length += 1
    cycles = found[0]
    for part in found[1:]:
        cycles = cycles.unionByName(part)
    return cycles


def cycles_per_account(payments: DataFrame, max_length: int | None = None) -> DataFrame:
    """(month, account, n_cycles) for every account on at least one cycle that month."""
    if max_length is not None and max_length < 1:
        raise ValueError("max_length must be at least 1")
    edges = trim_acyclic(monthly_edges(payments))
    cycles = enumerate_cycles(edges, max_length)
    return (cycles.select("month", F.explode("nodes").alias("account"))
            .groupBy("month", "account").agg(F.count("*").alias("n_cycles")))


def add_cycle_counts(df: DataFrame, max_length: int | None = None,
                     name: str = "circular_transaction_count") -> DataFrame:
    """Cycles through the payment's sender in the payment's calendar month; 0 if none."""
    counts = cycles_per_account(df, max_length).select(
        F.col("month").alias("_month"), F.col("account").alias(SENDER), F.col("n_cycles").alias(name))
    keyed = df.withColumn("_month", F.trunc(DATE, "month"))
    return (keyed.join(counts, ["_month", SENDER], "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("long")).drop("_month"))


def monthly_cycle_counts(payments: DataFrame, max_length: int | None = None) -> DataFrame:
    return add_cycle_counts(payments, max_length).select(TXN_ID, "circular_transaction_count")
