"""Jobs over current payments that add per-payment features.

Each job takes ``(spark, tables_dir)`` where ``tables_dir`` holds the stored
tables as ``<name>.parquet``, and returns a DataFrame keyed by ``txn_id``
unless stated otherwise. ``*_SQL`` constants state the same result in
DuckDB SQL over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.stored import stored
from ledgerlens.operators import cycles, features
from ledgerlens.plans.reference_sql import VALID_TIME_SQL, with_current
from ledgerlens.schema import (
    AMOUNT, DATE, LABEL, PAYMENT_COLUMNS, RECEIVER, SENDER, TXN_ID, TYPOLOGY,
)
from ledgerlens.sources.payments import load_current_payments


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_current_payments(spark, tables_dir)


def calendar_risk_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts, day/night and weekend flags, and rule-based risk flags per payment."""
    return features.calendar_risk_flags(current(spark, tables_dir))


CALENDAR_RISK_FLAGS_SQL = with_current(f"""
t AS (SELECT *, {VALID_TIME_SQL} AS vt FROM current_payments)""") + """
SELECT txn_id, year(Date) AS year, month(Date) AS month, day(Date) AS day_of_month,
       isodow(Date) AS day_of_week, dayofyear(Date) AS day_of_year,
       CAST(substr(vt, 1, 2) AS INT) AS hour, CAST(substr(vt, 4, 2) AS INT) AS minute,
       CAST(substr(vt, 7, 2) AS INT) AS second,
       CAST(isodow(Date) IN (6, 7) AS TINYINT) AS is_weekend,
       CAST(coalesce(CAST(substr(vt, 1, 2) AS INT) >= 22 OR CAST(substr(vt, 1, 2) AS INT) <= 5, false) AS TINYINT) AS is_night,
       CAST(coalesce(Payment_currency <> Received_currency, false) AS TINYINT) AS currency_mismatch,
       CAST(coalesce(Payment_type = 'Cross-border', false) AS TINYINT) AS cross_border,
       CAST(coalesce(Sender_bank_location IN ('Mexico', 'Turkey', 'Morocco', 'UAE'), false) AS TINYINT) AS high_risk_sender,
       CAST(coalesce(Receiver_bank_location IN ('Mexico', 'Turkey', 'Morocco', 'UAE'), false) AS TINYINT) AS high_risk_receiver
FROM t
"""


def parse_payment_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date and Time text combined into one timestamp, null where the time is malformed."""
    return features.parse_payment_timestamp(current(spark, tables_dir))


PARSE_PAYMENT_TIMESTAMP_SQL = with_current(f"""
t AS (SELECT *, {VALID_TIME_SQL} AS vt FROM current_payments),
any_valid AS (SELECT bool_or(vt IS NOT NULL) AS ok FROM t)""") + """
SELECT txn_id,
       CASE WHEN a.ok THEN CAST(CAST(Date AS VARCHAR) || ' ' || vt AS TIMESTAMP)
            ELSE CAST(Date AS TIMESTAMP) END AS event_time,
       vt IS NOT NULL AS time_valid
FROM t, any_valid a
"""


def rolling_fan_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward-looking distinct counterparties over 30, 2 and 1 days, and their ratios."""
    cols = ["fanin_30d", "fanout_30d", "daily_recieve", "daily_receive",
            "fan_in_out_ratio", "fanin_intensity_ratio"]
    base = current(spark, tables_dir).select(TXN_ID, SENDER, RECEIVER, DATE)
    return features.add_rolling_fan_features(base).select(TXN_ID, *cols)


_FORWARD_COUNT = """(SELECT count(DISTINCT b.{other}) FROM current_payments b
   WHERE b.{acct} = a.{acct} AND b.Date BETWEEN a.Date + {lo} AND a.Date + {hi})"""

ROLLING_FAN_FEATURES_SQL = with_current("""
f AS (
  SELECT a.txn_id,
    """ + _FORWARD_COUNT.format(other="Sender_account", acct="Receiver_account", lo=0, hi=30) + """ AS fanin_30d,
    """ + _FORWARD_COUNT.format(other="Receiver_account", acct="Sender_account", lo=0, hi=30) + """ AS fanout_30d,
    """ + _FORWARD_COUNT.format(other="Sender_account", acct="Receiver_account", lo=0, hi=1) + """ AS daily_recieve,
    """ + _FORWARD_COUNT.format(other="Sender_account", acct="Receiver_account", lo=0, hi=0) + """ AS daily_receive
  FROM current_payments a)""") + """
SELECT txn_id, fanin_30d, fanout_30d, daily_recieve, daily_receive,
       CASE WHEN fanout_30d = 0 THEN 0.0 ELSE fanin_30d / fanout_30d END AS fan_in_out_ratio,
       CASE WHEN daily_receive = 0 THEN 0.0 ELSE fanin_30d / daily_receive END AS fanin_intensity_ratio
FROM f
"""


def trailing_fan_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct counterparties of receiver and sender over the 30 days up to each payment."""
    base = current(spark, tables_dir).select(TXN_ID, SENDER, RECEIVER, DATE)
    return features.add_trailing_fan_features(base).select(
        TXN_ID, "fanin_30d_trailing", "fanout_30d_trailing")


TRAILING_FAN_FEATURES_SQL = with_current() + """
SELECT a.txn_id,
  """ + _FORWARD_COUNT.format(other="Sender_account", acct="Receiver_account", lo=-30, hi=0) + """ AS fanin_30d_trailing,
  """ + _FORWARD_COUNT.format(other="Receiver_account", acct="Sender_account", lo=-30, hi=0) + """ AS fanout_30d_trailing
FROM current_payments a
"""


def monthly_flow_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receiver's monthly inflow, sender's monthly outflow and inflow / outflow per payment."""
    base = current(spark, tables_dir).select(TXN_ID, SENDER, RECEIVER, DATE, AMOUNT)
    return features.add_monthly_flows(base).select(
        TXN_ID, "monthly_receive", "monthly_send", "sent_to_received_ratio_monthly")


MONTHLY_FLOW_FEATURES_SQL = with_current("""
m AS (SELECT *, date_trunc('month', Date) AS mo FROM current_payments),
f AS (
  SELECT txn_id,
    sum(Amount::DECIMAL(38, 10)) OVER (PARTITION BY Receiver_account, mo)::DOUBLE AS monthly_receive,
    sum(Amount::DECIMAL(38, 10)) OVER (PARTITION BY Sender_account, mo)::DOUBLE AS monthly_send
  FROM m)""") + """
SELECT txn_id, monthly_receive, monthly_send,
       CASE WHEN monthly_send = 0 THEN 0.0 ELSE monthly_receive / monthly_send END AS sent_to_received_ratio_monthly
FROM f
"""


def daily_pair_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments of the same directed pair on the same date, this one included."""
    base = current(spark, tables_dir).select(TXN_ID, SENDER, RECEIVER, DATE)
    return features.add_daily_pair_count(base).select(TXN_ID, "back_and_forth_transfers")


DAILY_PAIR_COUNT_SQL = with_current() + """
SELECT txn_id, count(*) OVER (PARTITION BY Sender_account, Receiver_account, Date) AS back_and_forth_transfers
FROM current_payments
"""


def sender_amount_dispersion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample standard deviation of every amount the payment's sender paid."""
    base = current(spark, tables_dir).select(TXN_ID, SENDER, AMOUNT)
    return features.add_amount_dispersion(base).select(TXN_ID, "amount_dispersion_std")


SENDER_AMOUNT_DISPERSION_SQL = with_current() + """
SELECT txn_id, coalesce(stddev_samp(Amount) OVER (PARTITION BY Sender_account), 0.0) AS amount_dispersion_std
FROM current_payments
"""


def account_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments sent and received by each side on the payment's date and in its week."""
    base = current(spark, tables_dir).select(TXN_ID, SENDER, RECEIVER, DATE)
    return features.add_activity_counts(base).select(
        TXN_ID, "daily_sender_transaction", "daily_receiver_transaction",
        "weekly_sender_transaction", "weekly_receiver_transaction")


ACCOUNT_ACTIVITY_COUNTS_SQL = with_current() + """
SELECT txn_id,
  count(*) OVER (PARTITION BY Sender_account, Date) AS daily_sender_transaction,
  count(*) OVER (PARTITION BY Receiver_account, Date) AS daily_receiver_transaction,
  count(*) OVER (PARTITION BY Sender_account, date_trunc('week', Date)) AS weekly_sender_transaction,
  count(*) OVER (PARTITION BY Receiver_account, date_trunc('week', Date)) AS weekly_receiver_transaction
FROM current_payments
"""


def next_outflow_after_receipt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the receiving account next pays money onward (same day or later)."""
    base = current(spark, tables_dir).select(TXN_ID, SENDER, RECEIVER, DATE, AMOUNT)
    return features.add_next_outflow(base).select(
        TXN_ID, "next_txn_id", "next_date", "next_amount", "days_to_next")


NEXT_OUTFLOW_AFTER_RECEIPT_SQL = with_current("""
nxt AS (
  SELECT a.txn_id, b.txn_id AS next_txn_id, b.Date AS next_date, b.Amount AS next_amount,
         row_number() OVER (PARTITION BY a.txn_id ORDER BY b.Date, b.txn_id) AS k
  FROM current_payments a JOIN current_payments b
    ON b.Sender_account = a.Receiver_account AND b.Date >= a.Date)""") + """
SELECT a.txn_id, n.next_txn_id, n.next_date, n.next_amount,
       CAST(n.next_date - a.Date AS INT) AS days_to_next
FROM current_payments a LEFT JOIN nxt n ON n.txn_id = a.txn_id AND n.k = 1
"""


def strided_window_features(spark: SparkSession, tables_dir: str,
                            period: int = 30, stride: int = 7) -> DataFrame:
    """Distinct senders per receiver in 30-day windows starting every 7 days, matched forward.

    Windows start at the first payment date and every ``stride`` days after;
    each payment takes the count of its receiver's first window starting on
    or after its date, and the same for its sender's distinct receivers.
    """
    base = stored(current(spark, tables_dir).select(TXN_ID, SENDER, RECEIVER, DATE), "current_payments")
    origin = base.agg(F.min(DATE)).first()[0]
    fan_in = features.add_strided_fan_in(base, period, stride, origin, RECEIVER, SENDER, "fanin_strided")
    fan_in = fan_in.withColumnRenamed("matched_window_start", "fanin_window_start")
    both = features.add_strided_fan_in(fan_in, period, stride, origin, SENDER, RECEIVER, "fanout_strided")
    return both.select(TXN_ID, "fanin_window_start", "fanin_strided",
                       F.col("matched_window_start").alias("fanout_window_start"), "fanout_strided")


def monthly_cycle_counts(spark: SparkSession, tables_dir: str, max_length: int | None = None) -> DataFrame:
    """Simple directed payment cycles through each payment's sender within its calendar month."""
    base = current(spark, tables_dir).select(TXN_ID, SENDER, RECEIVER, DATE)
    return cycles.monthly_cycle_counts(base, max_length)


MONTHLY_CYCLE_COUNTS_SQL = with_current("""
e AS (SELECT DISTINCT date_trunc('month', Date) AS m, Sender_account AS s, Receiver_account AS r
      FROM current_payments),
paths AS (
  WITH RECURSIVE p(m, start, last, nodes) AS (
    SELECT m, s, r, [s, r] FROM e WHERE r > s
    UNION ALL
    SELECT p.m, p.start, e.r, list_append(p.nodes, e.r)
    FROM p JOIN e ON e.m = p.m AND e.s = p.last
    WHERE e.r > p.start AND NOT list_contains(p.nodes, e.r))
  SELECT * FROM p),
cyc AS (
  SELECT m, [s] AS nodes FROM e WHERE s = r
  UNION ALL
  SELECT p.m, p.nodes FROM paths p JOIN e ON e.m = p.m AND e.s = p.last AND e.r = p.start),
per_node AS (SELECT m, unnest(nodes) AS account FROM cyc),
counts AS (SELECT m, account, count(*) AS n FROM per_node GROUP BY m, account)""") + """
SELECT c.txn_id, coalesce(n.n, 0) AS circular_transaction_count
FROM current_payments c
LEFT JOIN counts n ON n.m = date_trunc('month', c.Date) AND n.account = c.Sender_account
"""


def top_fan_in_receivers(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Receivers collecting from the most distinct senders in 30 days, with their laundering counts."""
    base = current(spark, tables_dir).select(TXN_ID, SENDER, RECEIVER, DATE, LABEL)
    per_receiver = (features.add_rolling_fan_features(base)
                    .groupBy(RECEIVER)
                    .agg(F.max("fanin_30d").alias("max_fanin_30d"), F.count("*").alias("n_received"),
                         F.sum(F.when(F.col(LABEL) == 1, 1).otherwise(0)).cast("long").alias("n_positive")))
    top = per_receiver.orderBy(F.col("max_fanin_30d").desc(), F.col(RECEIVER).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("max_fanin_30d").desc(), F.col(RECEIVER).asc()))
    return top.select(rank.cast("int").alias("rank"), RECEIVER, "max_fanin_30d", "n_received", "n_positive")


TOP_FAN_IN_RECEIVERS_SQL = with_current("""
f AS (
  SELECT a.Receiver_account, a.Is_laundering,
    """ + _FORWARD_COUNT.format(other="Sender_account", acct="Receiver_account", lo=0, hi=30) + """ AS fanin_30d
  FROM current_payments a),
g AS (SELECT Receiver_account, max(fanin_30d) AS max_fanin_30d, count(*) AS n_received,
             CAST(sum(CASE WHEN Is_laundering = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_positive
      FROM f GROUP BY Receiver_account)""") + """
SELECT CAST(row_number() OVER (ORDER BY max_fanin_30d DESC, Receiver_account) AS INT) AS rank,
       Receiver_account, max_fanin_30d, n_received, n_positive
FROM g ORDER BY max_fanin_30d DESC, Receiver_account LIMIT 20
"""

FEATURE_COLUMNS = [
    "year", "month", "day_of_month", "day_of_week", "day_of_year", "hour", "minute", "second",
    "is_weekend", "is_night", "currency_mismatch", "cross_border", "high_risk_sender", "high_risk_receiver",
    "fanin_30d", "fanout_30d", "daily_recieve", "daily_receive", "back_and_forth_transfers",
    "daily_sender_transaction", "daily_receiver_transaction", "weekly_sender_transaction",
    "weekly_receiver_transaction", "circular_transaction_count", "monthly_receive", "monthly_send",
    "amount_dispersion_std", "fan_in_out_ratio", "fanin_intensity_ratio", "sent_to_received_ratio_monthly",
    "log_amount",
]


def feature_table(payments: DataFrame, max_cycle_length: int | None = None) -> DataFrame:
    """Widen current payments with every per-payment feature; one row per payment.

    Features sharing a key are assembled on aggregated key tables (per
    receiver and date, per sender and date, per directed pair and date). The
    first two are joined to the pairs, so the wide payments take one join. The
    typology column leaks the label and is left out.
    """
    narrow = payments.select(SENDER, RECEIVER, DATE, AMOUNT)
    cycle_counts = cycles.cycles_per_account(narrow, max_cycle_length).select(
        F.col("month").alias("_month"), F.col("account").alias(SENDER),
        F.col("n_cycles").alias("circular_transaction_count"))
    derived = (narrow.groupBy(SENDER, RECEIVER, DATE).agg(F.count("*").alias("back_and_forth_transfers"))
               .join(features.receiver_day_features(narrow), [RECEIVER, DATE], "left")
               .join(features.sender_day_features(narrow, cycle_counts), [SENDER, DATE], "left"))
    raw = [c for c in PAYMENT_COLUMNS if c != TYPOLOGY]
    wide = payments.select(*raw).join(derived, [SENDER, RECEIVER, DATE], "left")
    return features.add_risk_flags(features.add_calendar_parts(wide)).select(
        *raw, *features.CALENDAR_COLUMNS, *features.RISK_COLUMNS,
        F.when(F.col(AMOUNT) > -1, F.log1p(AMOUNT)).alias("log_amount"),
        "fanin_30d", "daily_recieve", "daily_receive", "fanout_30d",
        features.safe_ratio("fanin_30d", "fanout_30d").alias("fan_in_out_ratio"),
        features.safe_ratio("fanin_30d", "daily_receive").alias("fanin_intensity_ratio"),
        "back_and_forth_transfers", "daily_sender_transaction", "daily_receiver_transaction",
        "weekly_sender_transaction", "weekly_receiver_transaction", "monthly_receive", "monthly_send",
        features.safe_ratio("monthly_receive", "monthly_send").alias("sent_to_received_ratio_monthly"),
        "amount_dispersion_std",
        F.coalesce("circular_transaction_count", F.lit(0)).cast("long").alias("circular_transaction_count"))


def build_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the full per-payment feature table of the current payments; return it as stored."""
    # the features read the payments several times; stored once, their versions are sorted out once
    payments = stored(current(spark, tables_dir).select(*[c for c in PAYMENT_COLUMNS if c != TYPOLOGY]), "current_payments")
    return stored(feature_table(payments), "feature_table")


def rapid_pass_through(spark: SparkSession, tables_dir: str, days: int = 1, tolerance: float = 0.1) -> DataFrame:
    """Receiving accounts that pay money straight on, a mule pattern.

    A receipt passes through when the account's next onward payment (same
    day or later, as in ``next_outflow_after_receipt``) follows within
    ``days`` days and its amount is within ``tolerance`` of the receipt.
    Per receiving account: receipts, receipts passed through, and their share.
    """
    base = current(spark, tables_dir).select(TXN_ID, SENDER, RECEIVER, DATE, AMOUNT)
    nxt = features.add_next_outflow(base)
    passed = ((F.col("days_to_next") <= days)
              & (F.abs(F.col("next_amount") - F.col(AMOUNT)) <= F.lit(tolerance) * F.abs(F.col(AMOUNT))))
    return (nxt.groupBy(RECEIVER)
            .agg(F.count("*").alias("n_receipts"),
                 F.count_if(F.coalesce(passed, F.lit(False))).alias("n_passed_through"))
            .withColumn("share_passed_through", F.col("n_passed_through") / F.col("n_receipts")))


RAPID_PASS_THROUGH_SQL = NEXT_OUTFLOW_AFTER_RECEIPT_SQL.replace(
    "\nSELECT a.txn_id, n.next_txn_id", ",\nnx AS (SELECT a.txn_id, a.Receiver_account, a.Amount, n.next_txn_id", 1
).rstrip() + """)
SELECT Receiver_account, count(*) AS n_receipts,
       count(*) FILTER (WHERE days_to_next <= 1 AND abs(next_amount - Amount) <= 0.1 * abs(Amount)) AS n_passed_through,
       count(*) FILTER (WHERE days_to_next <= 1 AND abs(next_amount - Amount) <= 0.1 * abs(Amount)) / count(*)
         AS share_passed_through
FROM nx GROUP BY Receiver_account
"""
