"""Turning scores into probabilities with the best-fitting function that never falls.

The fit pools neighbouring scores until their shares of positives rise
(pool-adjacent-violators). Pooling parts of the score range first gives the
same result as pooling all of it, so ranges of scores are pooled in parallel
and only the pools that are left meet in one task per model. Shares of whole
numbers that keep rising are few: n rows leave some n^(2/3) pools at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import running_totals


def pool(rows, pools: list[list] | None = None) -> list[list]:
    """Pools as [first score, positives, rows] after adding ``rows`` of that kind in ascending order of score."""
    pools = [] if pools is None else pools
    for score, positives, count in rows:
        pools.append([score, int(positives), int(count)])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            _, more, rest = pools.pop()
            pools[-1][1] += more
            pools[-1][2] += rest
    return pools


def fit_steps(rows: DataFrame, key: str) -> DataFrame:
    """(key, score, probability): from each ``score`` on, up to the next one, the probability of label 1.

    ``rows`` have the ``key`` (a text, such as the model's name), ``score`` and ``label`` 0 or 1, none null.
    """
    schema = f"{key} string, score double, positives long, count long"
    columns = ["score", "positives", "count"]

    def frame(name, pools) -> pd.DataFrame:
        return pd.DataFrame(pools, columns=columns).assign(**{key: name})[[key, *columns]]

    def pool_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, pools = None, []
        for batch in batches:
            for own, part in batch.groupby(key):
                if own != name:
                    yield frame(name, pools)
                    name, pools = own, []
                pool(part[columns].itertuples(index=False), pools)
        yield frame(name, pools)

    def pool_all(part: pd.DataFrame) -> pd.DataFrame:
        return frame(part[key].iloc[0], pool(part.sort_values("score")[columns].itertuples(index=False)))

    counts = rows.groupBy(key, "score").agg(F.count_if(F.col("label") == 1).alias("positives"), F.count("*").alias("count"))
    ranges = counts.repartitionByRange(key, "score").sortWithinPartitions(key, "score").mapInPandas(pool_range, schema)
    return (ranges.groupBy(key).applyInPandas(pool_all, schema)
            .select(key, "score", (F.col("positives") / F.col("count")).alias("probability")))


def apply_steps(rows: DataFrame, steps: DataFrame, key: str) -> DataFrame:
    """Add ``probability``: that of the last step not above the row's score, or of the first if all are above it.

    Rows whose ``key`` has no steps are left out.
    """
    marks = (rows.select(key, "score", F.lit(0).alias("step")).unionByName(steps.select(key, "score", F.lit(1).alias("step")))
             .groupBy(key, "score").agg(F.max("step").alias("step")))
    # a score's step is the number of steps up to it, so a hot model needs no task of its own
    placed = running_totals(marks, [key], "score", ["step"])
    numbered = placed.where("step = 1").join(steps, [key, "score"]).select(key, F.col("cum_step").alias("number"), "probability")
    at = placed.select(key, "score", F.greatest("cum_step", F.lit(1)).alias("number")).join(numbered, [key, "number"])
    return rows.join(at.select(key, "score", "probability"), [key, "score"])
