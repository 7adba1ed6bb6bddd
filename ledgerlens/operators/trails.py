"""Money passed on from account to account: each payment's onward payment, and the trails they form.

An onward payment has to match in time and in amount at once. Payments are
dealt by account, stretch of time and band of amounts, so even the busiest
account is spread over many tasks, and within a task a tree over the payments in
time order finds the first one in an amount range in logarithmic time. No pairs
are formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import time_part
from ledgerlens.schema import AMOUNT, DATE, RECEIVER, SENDER, TIME, TXN_ID
from ledgerlens.session import checkpoint_root

#: Rows that a task searches together; a group of one account, stretch and band stays whole.
SEARCHED_TOGETHER = 500_000


class FirstInRange:
    """Finds the first of some ordered values, from a place on, that lies in a range."""

    def __init__(self, values: np.ndarray):
        self.n = len(values)
        self.values, rank = np.unique(values, return_inverse=True)
        self.span = len(self.values) + 1
        place = np.arange(self.n)
        self.top = max(self.n - 1, 0).bit_length()
        self.levels = [np.sort((place >> level) * self.span + rank) for level in range(self.top + 1)]

    def find(self, start: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The place found for each question; the number of values if there is none."""
        low, high = np.searchsorted(self.values, low), np.searchsorted(self.values, high, side="right")
        at, level = start.copy(), np.zeros(len(start), dtype=np.int64)

        def held(asked: np.ndarray) -> np.ndarray:
            out = np.zeros(len(asked), dtype=bool)
            for depth in np.unique(level[asked]):
                now = level[asked] == depth
                first = at[asked[now]] * self.span
                keys = self.levels[depth]
                out[now] = np.searchsorted(keys, first + low[asked[now]]) < np.searchsorted(keys, first + high[asked[now]])
            return out

        climbing = np.arange(len(start))
        while len(climbing):
            climbing = climbing[at[climbing] << level[climbing] < self.n]
            climbing = climbing[~held(climbing)]
            up = (at[climbing] % 2 == 0) & (level[climbing] < self.top)
            at[climbing] = np.where(up, at[climbing] // 2, at[climbing] + 1)
            level[climbing] += up
        inside = np.flatnonzero(at << level < self.n)
        while len(inside := inside[level[inside] > 0]):
            level[inside] -= 1
            at[inside] *= 2
            at[inside] += ~held(inside)
        return np.minimum(at << level, self.n)


def event_seconds() -> Column:
    """Seconds since 1970 of a payment; midnight of its date if its time is malformed."""
    clock = time_part(TIME, 0) * 3600 + time_part(TIME, 1) * 60 + time_part(TIME, 2)
    return F.unix_date(DATE).cast("long") * 86400 + F.coalesce(clock, F.lit(0))


_COLUMNS = ["account", "stretch", "band", "received", "since", "txn", "amount"]


def _onward(gap: int, share: float):
    def matched(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
        change = np.zeros(len(rows["account"]), dtype=bool)
        for name in ("account", "stretch", "band"):
            change[1:] |= rows[name][1:] != rows[name][:-1]
        when = np.cumsum(change) * (2 * gap + 1)
        sent, got = np.flatnonzero(rows["received"] == 0), np.flatnonzero(rows["received"])
        times = when[sent] + rows["since"][sent]
        at = when[got] + rows["since"][got]
        found = FirstInRange(rows["amount"][sent]).find(
            np.searchsorted(times, at, side="right"), share * rows["amount"][got], rows["amount"][got])
        # nothing beyond the gap, which also ends before the next group
        last = np.searchsorted(times, np.minimum(at + gap, when[got] + 2 * gap), side="right")
        hit = found < last
        chosen = sent[found[hit]]
        later = rows["stretch"][chosen] * gap + rows["since"][chosen]
        return pa.RecordBatch.from_arrays([pa.array(rows["txn"][got[hit]]), pa.array(later), pa.array(rows["txn"][chosen])],
                                          names=["txn", "next_time", "next_txn"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {name: np.zeros(0, dtype=np.float64 if name == "amount" else np.int64) for name in _COLUMNS}
        for batch in batches:
            held = {name: np.concatenate((held[name], batch[name].to_numpy())) for name in _COLUMNS}
            if len(held["txn"]) >= SEARCHED_TOGETHER:
                same = np.ones(len(held["txn"]), dtype=bool)
                for name in ("account", "stretch", "band"):
                    same &= held[name] == held[name][-1]
                whole = int(np.argmax(same))  # the last group may go on
                if whole:
                    yield matched({name: values[:whole] for name, values in held.items()})
                    held = {name: values[whole:] for name, values in held.items()}
        if len(held["txn"]):
            yield matched(held)
    return run


def onward_payments(payments: DataFrame, max_gap: int, min_share: float) -> DataFrame:
    """(txn, next_txn): for each payment, how its receiver passed the money on, if at all.

    The onward payment is the receiver's earliest later payment within ``max_gap``
    seconds whose amount is at most the one received and at least ``min_share`` of
    it; of equally early ones, the smallest txn_id. ``payments`` have amounts above 0.
    """
    band = lambda amount: F.floor(F.log(amount) / F.lit(-float(np.log(min_share))))
    rows = payments.select(TXN_ID, SENDER, RECEIVER, F.col(AMOUNT).alias("amount"), event_seconds().alias("at"))
    stretch = F.floor(F.col("at") / max_gap)
    # a payment also answers those received one stretch earlier
    sent = rows.select(F.col(SENDER).alias("account"), F.explode(F.array(stretch, stretch - 1)).alias("stretch"),
                       band(F.col("amount")).alias("band"), F.lit(0).cast("long").alias("received"), "at", F.col(TXN_ID).alias("txn"), "amount")
    got = rows.select(F.col(RECEIVER).alias("account"), stretch.alias("stretch"),
                      F.explode(F.sequence(band(F.col("amount") * min_share), band(F.col("amount")))).alias("band"),
                      F.lit(1).cast("long").alias("received"), "at", F.col(TXN_ID).alias("txn"), "amount")
    dealt = (sent.unionByName(got).withColumn("since", F.col("at") - F.col("stretch") * max_gap).select(*_COLUMNS)
             .repartition("account", "stretch", "band").sortWithinPartitions("account", "stretch", "band", "since", "txn"))
    found = dealt.mapInArrow(_onward(max_gap, min_share), "txn long, next_time long, next_txn long")
    return found.groupBy("txn").agg(F.min(F.struct("next_time", "next_txn"))["next_txn"].alias("next_txn"))


def trails(following: DataFrame) -> DataFrame:
    """(start, position, txn) for every trail of three or more: all that follows a ``txn`` that follows none.

    ``following`` has unique ``txn`` with their ``next_txn`` and no circles; several may
    share what follows. Jumps of 1, 2, 4, ... steps are worked out first, so a trail of
    any length takes a logarithmic number of joins, each of which is checkpointed.
    """
    checkpoint_root(following.sparkSession)
    jumps = [following.select("txn", "next_txn").checkpoint()]
    while True:
        onward = jumps[-1].select(F.col("txn").alias("next_txn"), F.col("next_txn").alias("further"))
        longer = jumps[-1].join(onward, "next_txn").select("txn", F.col("further").alias("next_txn")).checkpoint()
        if longer.isEmpty():
            break
        jumps.append(longer)
    if len(jumps) == 1:
        return jumps[0].where(F.lit(False)).select(F.col("txn").alias("start"), F.lit(0).alias("position"), "txn")
    followed = jumps[0].select(F.col("next_txn").alias("txn")).distinct()
    steps = jumps[1].join(followed, "txn", "left_anti").select(F.col("txn").alias("start"), F.lit(0).alias("position"), "txn")
    for power in reversed(range(len(jumps))):
        ahead = steps.join(jumps[power], "txn").select("start", (F.col("position") + (1 << power)).alias("position"),
                                                       F.col("next_txn").alias("txn"))
        steps = steps.unionByName(ahead).checkpoint()
    return steps
