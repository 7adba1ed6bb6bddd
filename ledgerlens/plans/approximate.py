"""Approximate counterpart of the 30-day fan-in for very large hub receivers.

Each (receiver, day) gets a HyperLogLog sketch of its senders (mergeable,
built with partial aggregation, a few kilobytes however many payments the
day holds). The forward 30-day count of a day merges the sketches of that day
and the next 30, a sliding frame of at most 31 rows per receiver and day, so
the cost no longer depends on the number of distinct senders. Sketches with
``lg_k = 12`` keep up to a few hundred distinct senders as an explicit
coupon set, so small counts come out exact in practice, and large ones are
within about 2% (one standard error 1.6%).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.schema import DATE, RECEIVER, SENDER, TXN_ID
from ledgerlens.sources.payments import load_current_payments


def approx_forward_distinct(df: DataFrame, account: str, counterparty: str, days: int = 30,
                            lg_k: int = 12) -> DataFrame:
    """(account, Date, estimate): distinct counterparties over dates d to d+days, from merged sketches."""
    daily = (df.groupBy(account, DATE)
             .agg(F.hll_sketch_agg(counterparty, lg_k).alias("_sketch"))
             .withColumn("_day", F.unix_date(DATE)))
    frame = Window.partitionBy(account).orderBy("_day").rangeBetween(0, days)
    return daily.select(account, DATE, F.hll_sketch_estimate(
        F.hll_union_agg("_sketch", True).over(frame)).alias("estimate"))


def approx_fan_in_30d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct senders paying each payment's receiver on dates d to d+30."""
    cur = load_current_payments(spark, tables_dir).select(TXN_ID, SENDER, RECEIVER, DATE)
    est = approx_forward_distinct(cur, RECEIVER, SENDER)
    return cur.join(est, [RECEIVER, DATE], "left").select(TXN_ID, F.col("estimate").cast("long").alias("fanin_30d_approx"))
