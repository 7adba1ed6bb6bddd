"""Connected accounts: components of many separate graphs at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root


def _linked_to_smallest(links: DataFrame, keys: list[str], down: bool) -> DataFrame:
    """Move the links of each node ``a`` to the smallest node around it.

    ``down`` moves the larger neighbours of every node there; otherwise the
    smaller ones and the node itself move. A hub's smallest neighbour comes from a
    partial aggregation, and it joins the hub's links as a single row, so adaptive
    execution can split them over several tasks.
    """
    around = links.unionByName(links.select(*keys, F.col("b").alias("a"), F.col("a").alias("b"))) if down else links
    smallest = around.groupBy(*keys, "a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = (around.join(smallest, [*keys, "a"]).where(F.col("b") > F.col("a") if down else F.lit(True))
             .select(*keys, F.col("b").alias("a"), F.col("low").alias("b")))
    if not down:
        moved = moved.unionByName(smallest.select(*keys, "a", F.col("low").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame, keys: list[str], a: str, b: str, name: str = "component") -> DataFrame:
    """Every node of each graph with the smallest node that links lead to.

    ``keys`` tell the graphs apart; the nodes ``a`` and ``b`` of a link are bigints,
    and its direction doesn't matter. A node linked only with itself is its own
    component. Links with a null node are left out. Returns ``keys``, ``node`` and
    the component. The number of steps grows with the logarithm of the largest
    component; each is checkpointed, so a lost executor repeats one step.
    """
    checkpoint_root(links.sparkSession)
    known = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    nodes = known.select(*keys, F.explode(F.array(a, b)).alias("node")).distinct()
    current = (known.where(F.col(a) != F.col(b))
               .select(*keys, F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint())
    seen = None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64(*keys, "a", "b"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        current = _linked_to_smallest(_linked_to_smallest(current, keys, down=True), keys, down=False).checkpoint()
    found = current.withColumnsRenamed({"a": "node", "b": name})
    return nodes.join(found, [*keys, "node"], "left").withColumn(name, F.coalesce(name, "node"))
