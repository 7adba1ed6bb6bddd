"""Distinct counterparties over rolling date windows, without collecting sets.

Spark has no distinct aggregate over a sliding window frame, and
``collect_set`` over a frame is quadratic on hub accounts. Instead each
distinct ``(account, counterparty, day t)`` triple marks the query days ``d``
whose window ``[d + lo, d + hi]`` contains ``t``; those are ``[t - hi, t - lo]``.
Per (account, counterparty) the marked intervals are merged on the fly by
starting each one after the end of the previous one, so every counterparty is
counted at most once per query day. Interval starts and ends, counted per
(account, day) and run forward per account, give the distinct count on every
day. Those that fall on the triple's own day share one row with it.

Shuffles: the triples are clustered by (account, counterparty), which also
serves the merge window; deltas are pre-aggregated per (account, day) before
the running sum, so a hub account contributes at most a few rows per calendar
day no matter how many payments it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_counts_in_ranges(df: DataFrame, account: str, counterparty: str, day: str,
                              ranges: dict[str, tuple[int, int]], totals: dict[str, Column] | None = None) -> DataFrame:
    """Distinct counterparties of ``account`` within day windows around each active day.

    ``ranges`` maps an output column to ``(lo, hi)``: the window of a day d is
    ``[d + lo, d + hi]`` in calendar days, both ends included; ``(0, 30)``
    looks forward, ``(-30, 0)`` back. Returns one row per (account, day) on
    which the account appears in ``df``, with ``account`` and ``day``
    (a date) columns and one bigint column per range.

    ``totals`` may name expressions over ``df`` to be summed per (account, day);
    they travel with the counts and need no shuffle of their own. The result is
    partitioned by account.
    """
    names, totals = list(ranges), totals or {}
    rows = (df.select(F.col(account).alias("_a"), F.col(counterparty).alias("_c"),
                      F.unix_date(F.col(day)).alias("_t"), *[value.alias(n) for n, value in totals.items()])
            .where(F.col("_a").isNotNull() & F.col("_c").isNotNull() & F.col("_t").isNotNull())
            .repartition("_a", "_c"))
    triples = rows.groupBy("_a", "_c", "_t").agg(*[F.sum(n).alias(n) for n in totals]) if totals else rows.distinct()
    triples = triples.withColumn("_prev", F.lag("_t").over(Window.partitionBy("_a", "_c").orderBy("_t")))
    prev_t = F.col("_prev")

    t, none, kinds = F.col("_t"), F.lit(0), dict(triples.dtypes)
    starts = {n: F.greatest(t - hi, prev_t - lo + 1) for n, (lo, hi) in ranges.items()}  # greatest() skips a null
    ends = {n: t - lo for n, (lo, _) in ranges.items()}

    def event(at, query, started, ended):
        return F.struct(at.alias("_day"), F.lit(query).alias("_q"), *[started.get(n, none).alias(f"_start_{n}") for n in names],
                        *[ended.get(n, none).alias(f"_end_{n}") for n in names],
                        *[(F.col(n) if query else F.lit(None).cast(kinds[n])).alias(n) for n in totals])

    on_day = lambda days: {n: (day == t).cast("int") for n, day in days.items()}
    events = [event(t, 1, on_day(starts), on_day(ends))]
    for n in names:
        events.append(F.when(starts[n] != t, event(starts[n], 0, {n: F.lit(1)}, {})))
        if ranges[n][0] != 0:
            events.append(event(ends[n], 0, {}, {n: F.lit(1)}))

    deltas = (triples.select("_a", F.inline(F.filter(F.array(*events), lambda e: e.isNotNull())))
              .groupBy("_a", "_day")
              .agg(F.max("_q").alias("_q"), *[F.sum(f"_{kind}_{n}").alias(f"_{kind}_{n}") for n in names for kind in ("start", "end")],
                   *[F.sum(n).alias(n) for n in totals]))
    running = Window.partitionBy("_a").orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    # an interval still counts on the day it ends
    counts = deltas.select("_a", "_day", "_q", *[
        (F.sum(F.col(f"_start_{n}") - F.col(f"_end_{n}")).over(running) + F.col(f"_end_{n}")).cast("long").alias(n) for n in names], *totals)
    return (counts.where(F.col("_q") == 1)
            .select(F.col("_a").alias(account), F.date_from_unix_date("_day").alias(day), *names, *totals))


def strided_window_counts(df: DataFrame, account: str, counterparty: str, day: str,
                          period: int, stride: int, origin) -> DataFrame:
    """Distinct counterparties per account in windows starting every ``stride`` days.

    Window k >= 0 starts at ``origin + k * stride`` (``origin`` a date, usually
    the first payment date) and covers its start to ``period`` days later, both
    ends included. A day t lies in the windows with
    ``ceil((t - period) / stride) <= k <= floor(t / stride)`` (t counted from
    the origin), at most ``period // stride + 1`` of them, so each distinct
    triple expands to a bounded number of rows. Only windows holding a payment
    appear. Returns (account, window_start, n_counterparties).
    """
    o = F.lit(origin).cast("date")
    t = F.datediff(F.col(day), o)
    triples = (df.select(F.col(account).alias("_a"), F.col(counterparty).alias("_c"), t.alias("_t"))
               .where(F.col("_a").isNotNull() & F.col("_c").isNotNull() & F.col("_t").isNotNull())
               .distinct())
    expanded = triples.select("_a", "_c", F.explode(F.sequence(
        F.greatest(F.ceil((F.col("_t") - period) / stride), F.lit(0)).cast("int"),
        F.floor(F.col("_t") / stride).cast("int"))).alias("_k"))
    return (expanded.groupBy("_a", "_k").agg(F.count_distinct("_c").alias("n_counterparties"))
            .select(F.col("_a").alias(account),
                    F.date_add(o, (F.col("_k") * stride).cast("int")).alias("window_start"),
                    "n_counterparties"))
