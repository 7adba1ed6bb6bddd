"""Profiling and reporting jobs over the payment feed and current payments.

Each job takes ``(spark, tables_dir)``; ``*_SQL`` constants give the same
answer in DuckDB SQL for the tests.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import arrow_pair, normalize_location, time_part, trim_blank, valid_time_text
from ledgerlens.models.trees import MISSING_TIME
from ledgerlens.operators import features as feat
from ledgerlens.llm.stored import stored
from ledgerlens.operators.cycles import add_cycle_counts
from ledgerlens.operators.ordering import exact_medians
from ledgerlens.operators.profile import (
    correlation, correlations, first_seen_codes, nearest_rank_quantiles, null_profile, prune_inputs, top_k,
)
from ledgerlens.operators.splits import add_date_split
from ledgerlens.plans.features import MONTHLY_CYCLE_COUNTS_SQL, build_feature_table, feature_table
from ledgerlens.plans.reference_sql import SPLIT_CTE, VALID_TIME_SQL, with_current
from ledgerlens.schema import (
    AMOUNT, DATE, LABEL, PAY_CCY, PAYMENT_COLUMNS, PAYMENT_TYPE, RECEIVER, RECEIVER_LOC, RECV_CCY, SENDER,
    SENDER_LOC, TIME, TXN_ID, TYPOLOGY,
)
from ledgerlens.sources.payments import load_current_payments, raw_payments

def positives() -> F.Column:
    """Number of laundering payments in a group."""
    return F.sum(F.when(F.col(LABEL) == 1, 1).otherwise(0)).cast("long")


def ingest_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current payments: latest version per txn_id, quarantined payments left out."""
    return load_current_payments(spark, tables_dir)


INGEST_PAYMENTS_SQL = with_current() + "SELECT * FROM current_payments"


def payment_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect counts of the raw feed per (column_name, issue); zero counts omitted.

    Issues: ``null`` for every column; ``blank`` and ``malformed`` for Time;
    ``zero`` and ``negative`` for Amount; ``padded`` for the two location
    columns; and for ``row``: ``repeated`` (copies beyond the first of an
    identical row) and ``corrected`` (txn_ids with two or more distinct versions).
    """
    raw = raw_payments(spark, tables_dir)
    trimmed = trim_blank(TIME)
    checks = [(c, "null", F.col(c).isNull()) for c in PAYMENT_COLUMNS]
    checks += [
        (TIME, "blank", F.col(TIME).isNotNull() & (trimmed == "")),
        (TIME, "malformed", F.col(TIME).isNotNull() & (trimmed != "") & valid_time_text(TIME).isNull()),
        (AMOUNT, "zero", F.col(AMOUNT) == 0),
        (AMOUNT, "negative", F.col(AMOUNT) < 0),
        (SENDER_LOC, "padded", F.col(SENDER_LOC) != trim_blank(SENDER_LOC)),
        (RECEIVER_LOC, "padded", F.col(RECEIVER_LOC) != trim_blank(RECEIVER_LOC)),
    ]
    counts = raw.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_c{i}") for i, (_, _, cond) in enumerate(checks)])
    column_issues = counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(issue).alias("issue"), F.col(f"_c{i}").alias("n_rows"))
        for i, (c, issue, _) in enumerate(checks)])))
    versions = raw.groupBy(*PAYMENT_COLUMNS).agg(F.count("*").alias("_copies"))
    repeated = versions.agg(F.sum(F.col("_copies") - 1).cast("long").alias("n_rows")).select(
        F.lit("row").alias("column_name"), F.lit("repeated").alias("issue"), "n_rows")
    corrected = (versions.groupBy(TXN_ID).agg(F.count("*").alias("_v")).where(F.col("_v") > 1)
                 .agg(F.count("*").alias("n_rows"))
                 .select(F.lit("row").alias("column_name"), F.lit("corrected").alias("issue"), "n_rows"))
    return (column_issues.unionByName(repeated).unionByName(corrected)
            .where(F.col("n_rows") > 0).withColumn("n_rows", F.col("n_rows").cast("long")))


_QUALITY_NULLS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, 'null' AS issue, count(*) FILTER (WHERE \"{c}\" IS NULL) AS n_rows FROM payments"
    for c in PAYMENT_COLUMNS)

PAYMENT_QUALITY_REPORT_SQL = """
WITH t AS (SELECT *, regexp_replace(Time, '^[ \\t]+|[ \\t]+$', '', 'g') AS tt FROM payments),
issues AS (
""" + _QUALITY_NULLS + """
UNION ALL SELECT 'Time', 'blank', count(*) FILTER (WHERE Time IS NOT NULL AND tt = '') FROM t
UNION ALL SELECT 'Time', 'malformed', count(*) FILTER (WHERE Time IS NOT NULL AND tt <> ''
    AND NOT regexp_matches(tt, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')) FROM t
UNION ALL SELECT 'Amount', 'zero', count(*) FILTER (WHERE Amount = 0) FROM payments
UNION ALL SELECT 'Amount', 'negative', count(*) FILTER (WHERE Amount < 0) FROM payments
UNION ALL SELECT 'Sender_bank_location', 'padded', count(*) FILTER (WHERE Sender_bank_location
    <> regexp_replace(Sender_bank_location, '^[ \\t]+|[ \\t]+$', '', 'g')) FROM payments
UNION ALL SELECT 'Receiver_bank_location', 'padded', count(*) FILTER (WHERE Receiver_bank_location
    <> regexp_replace(Receiver_bank_location, '^[ \\t]+|[ \\t]+$', '', 'g')) FROM payments
UNION ALL SELECT 'row', 'repeated', (SELECT count(*) FROM payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments))
UNION ALL SELECT 'row', 'corrected', (SELECT count(*) FROM (SELECT txn_id FROM (SELECT DISTINCT * FROM payments)
    GROUP BY txn_id HAVING count(*) > 1))
)
SELECT column_name, issue, CAST(n_rows AS BIGINT) AS n_rows FROM issues WHERE n_rows > 0
"""


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the current payments: Spark type name, null count and the row count."""
    return null_profile(load_current_payments(spark, tables_dir))


def describe_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, nulls, mean, sample deviation, min, nearest-rank quartiles and max of Amount."""
    cur = load_current_payments(spark, tables_dir)
    stats = cur.agg(F.count(AMOUNT).alias("n"), F.count_if(F.col(AMOUNT).isNull()).alias("nulls"),
                    F.avg(AMOUNT).alias("mean"), F.stddev_samp(AMOUNT).alias("std"),
                    F.min(AMOUNT).alias("min"), F.max(AMOUNT).alias("max"))
    quartiles = nearest_rank_quantiles(cur, AMOUNT, {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    q = quartiles.first()
    return stats.select("n", "nulls", "mean", "std", "min",
                        *[F.lit(q[k]).cast("double").alias(k) for k in ("q25", "q50", "q75")], "max")


DESCRIBE_AMOUNTS_SQL = with_current("""
v AS (SELECT list_sort(list(Amount)) AS xs, count(Amount) AS n FROM current_payments)""") + """
SELECT (SELECT count(Amount) FROM current_payments) AS n,
       (SELECT count(*) FILTER (WHERE Amount IS NULL) FROM current_payments) AS nulls,
       (SELECT avg(Amount) FROM current_payments) AS mean,
       (SELECT stddev_samp(Amount) FROM current_payments) AS std,
       (SELECT min(Amount) FROM current_payments) AS min,
       xs[CAST(round_even(0.25 * (n - 1), 0) AS BIGINT) + 1] AS q25,
       xs[CAST(round_even(0.5 * (n - 1), 0) AS BIGINT) + 1] AS q50,
       xs[CAST(round_even(0.75 * (n - 1), 0) AS BIGINT) + 1] AS q75,
       (SELECT max(Amount) FROM current_payments) AS max
FROM v
"""


def typology_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments and positives per laundering typology, with the share of all payments."""
    cur = load_current_payments(spark, tables_dir)
    total = cur.count()
    return (cur.groupBy(TYPOLOGY).agg(F.count("*").alias("n_rows"), positives().alias("n_positive"))
            .withColumn("share", F.col("n_rows") / F.lit(total)))


TYPOLOGY_COUNTS_SQL = with_current() + """
SELECT Laundering_type, count(*) AS n_rows,
       CAST(sum(CASE WHEN Is_laundering = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_positive,
       count(*) / (SELECT count(*) FROM current_payments) AS share
FROM current_payments GROUP BY Laundering_type
"""


def payment_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments and positives per (payment type, payment currency, received currency)."""
    cur = load_current_payments(spark, tables_dir)
    return cur.groupBy(PAYMENT_TYPE, PAY_CCY, RECV_CCY).agg(
        F.count("*").alias("n_rows"), positives().alias("n_positive"))


PAYMENT_TYPE_COUNTS_SQL = with_current() + """
SELECT Payment_type, Payment_currency, Received_currency, count(*) AS n_rows,
       CAST(sum(CASE WHEN Is_laundering = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_positive
FROM current_payments GROUP BY ALL
"""


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, share (4 places) and percentage of laundering and normal payments."""
    cur = load_current_payments(spark, tables_dir)
    total = cur.count()
    return (cur.groupBy(LABEL).agg(F.count("*").alias("n_rows"))
            .select(LABEL, "n_rows", F.round(F.col("n_rows") / F.lit(total), 4).alias("share"),
                    (F.lit(100.0) * F.col("n_rows") / F.lit(total)).alias("percent")))


CLASS_BALANCE_SQL = with_current() + """
SELECT Is_laundering, count(*) AS n_rows,
       round(count(*) / (SELECT count(*) FROM current_payments), 4) AS share,
       100.0 * count(*) / (SELECT count(*) FROM current_payments) AS percent
FROM current_payments GROUP BY Is_laundering
"""


def median_amount_by_typology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median amount and payment count per laundering typology."""
    cur = load_current_payments(spark, tables_dir)
    counts = cur.groupBy(TYPOLOGY).agg(F.count("*").alias("n_rows"))
    medians = exact_medians(cur, [TYPOLOGY], AMOUNT, "median_amount")
    return counts.join(medians, counts[TYPOLOGY].eqNullSafe(medians[TYPOLOGY]), "left").select(
        counts[TYPOLOGY], "median_amount", "n_rows")


MEDIAN_AMOUNT_BY_TYPOLOGY_SQL = with_current() + """
SELECT Laundering_type, median(Amount) AS median_amount, count(*) AS n_rows
FROM current_payments GROUP BY Laundering_type
"""


def daily_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments per calendar day and class; days without payments are absent."""
    cur = load_current_payments(spark, tables_dir)
    return cur.groupBy(DATE, LABEL).agg(F.count("*").alias("n_rows"))


DAILY_CLASS_COUNTS_SQL = with_current() + """
SELECT Date, Is_laundering, count(*) AS n_rows FROM current_payments GROUP BY Date, Is_laundering
"""


def label_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments, positives and their ratio per hour of a valid Time (null hour otherwise)."""
    cur = load_current_payments(spark, tables_dir)
    return (cur.groupBy(time_part(TIME, 0).alias("hour"))
            .agg(F.count("*").alias("n_rows"), positives().alias("n_positive"))
            .withColumn("rate", F.col("n_positive") / F.col("n_rows")))


LABEL_RATE_BY_HOUR_SQL = with_current(f"""
t AS (SELECT *, CAST(substr({VALID_TIME_SQL}, 1, 2) AS INT) AS hour FROM current_payments)""") + """
SELECT hour, count(*) AS n_rows, CAST(sum(CASE WHEN Is_laundering = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_positive,
       sum(CASE WHEN Is_laundering = 1 THEN 1 ELSE 0 END) / count(*) AS rate
FROM t GROUP BY hour
"""


def label_rate_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments, positives and their ratio per day of week (Monday 0 to Sunday 6)."""
    cur = load_current_payments(spark, tables_dir)
    return (cur.groupBy(F.weekday(DATE).alias("day_of_week"))
            .agg(F.count("*").alias("n_rows"), positives().alias("n_positive"))
            .withColumn("rate", F.col("n_positive") / F.col("n_rows")))


LABEL_RATE_BY_WEEKDAY_SQL = with_current() + """
SELECT CAST(isodow(Date) - 1 AS INT) AS day_of_week, count(*) AS n_rows,
       CAST(sum(CASE WHEN Is_laundering = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_positive,
       sum(CASE WHEN Is_laundering = 1 THEN 1 ELSE 0 END) / count(*) AS rate
FROM current_payments GROUP BY 1
"""

DISTINCT_COUNT_COLUMNS = [SENDER, RECEIVER, PAY_CCY, RECV_CCY, SENDER_LOC, RECEIVER_LOC, PAYMENT_TYPE, TYPOLOGY]


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct non-null values of each categorical and account column."""
    cur = load_current_payments(spark, tables_dir)
    one = cur.agg(*[F.count_distinct(c).alias(c) for c in DISTINCT_COUNT_COLUMNS])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("n_distinct"))
        for c in DISTINCT_COUNT_COLUMNS])))


DISTINCT_COUNTS_SQL = with_current() + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct FROM current_payments"
    for c in DISTINCT_COUNT_COLUMNS)


def amount_frequency_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentile bands over how often each amount value occurs.

    The frequencies of distinct amounts take at most sqrt(2n) distinct
    values, so the exact percentile buffer over them stays small.
    """
    cur = load_current_payments(spark, tables_dir)
    freq = cur.where(F.col(AMOUNT).isNotNull()).groupBy(AMOUNT).agg(F.count("*").alias("f"))
    p05, p95 = freq.agg(F.percentile("f", F.array(F.lit(0.05), F.lit(0.95)))).first()[0]
    pad = 0.05 * (p95 - p05)
    low, high = p05 - pad, p95 + pad
    return freq.agg(
        F.lit(float(p05)).alias("p05"), F.lit(float(p95)).alias("p95"),
        F.lit(float(low)).alias("low"), F.lit(float(high)).alias("high"),
        F.count_if(F.col("f") < low).alias("n_below"), F.count_if(F.col("f") > high).alias("n_above"),
        F.max("f").cast("long").alias("max_freq"))


AMOUNT_FREQUENCY_BANDS_SQL = with_current("""
f AS (SELECT Amount, count(*) AS f FROM current_payments WHERE Amount IS NOT NULL GROUP BY Amount),
p AS (SELECT quantile_cont(f, 0.05) AS p05, quantile_cont(f, 0.95) AS p95 FROM f),
b AS (SELECT p05, p95, p05 - 0.05 * (p95 - p05) AS low, p95 + 0.05 * (p95 - p05) AS high FROM p)""") + """
SELECT b.p05, b.p95, b.low, b.high,
       count(*) FILTER (WHERE f.f < b.low) AS n_below, count(*) FILTER (WHERE f.f > b.high) AS n_above,
       max(f.f) AS max_freq
FROM f, b GROUP BY b.p05, b.p95, b.low, b.high
"""


def top_locations(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The k most frequent sender and receiver bank locations after cleaning the text."""
    cur = load_current_payments(spark, tables_dir)
    parts = []
    for side, col in (("sender", SENDER_LOC), ("receiver", RECEIVER_LOC)):
        counts = (cur.select(normalize_location(col).alias("location")).where(F.col("location").isNotNull())
                  .groupBy("location").agg(F.count("*").alias("n_rows")))
        top = top_k(counts, k, [F.col("n_rows").desc(), F.col("location").asc()])
        parts.append(top.select(F.lit(side).alias("side"), "rank", "location", "n_rows"))
    return parts[0].unionByName(parts[1])


_NORMALIZED_SQL = """list_aggr(list_transform(string_split(regexp_replace(lower(trim(regexp_replace({c}, '\\s+', ' ', 'g'))),
    '\\b(u\\.?k\\.?|gb|gbr|great britain|england|scotland|wales|northern ireland)\\b', 'united kingdom', 'g'), ' '),
    lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), 'string_agg', ' ')"""

TOP_LOCATIONS_SQL = with_current("""
s AS (SELECT 'sender' AS side, """ + _NORMALIZED_SQL.format(c="Sender_bank_location") + """ AS location FROM current_payments
      UNION ALL
      SELECT 'receiver', """ + _NORMALIZED_SQL.format(c="Receiver_bank_location") + """ FROM current_payments),
c AS (SELECT side, location, count(*) AS n_rows FROM s WHERE location IS NOT NULL GROUP BY side, location),
r AS (SELECT side, CAST(row_number() OVER (PARTITION BY side ORDER BY n_rows DESC, location) AS INT) AS rank,
             location, n_rows FROM c)""") + """
SELECT side, rank, location, n_rows FROM r WHERE rank <= 15
"""


def top_routes(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent directed routes between raw sender and receiver bank locations."""
    cur = load_current_payments(spark, tables_dir)
    counts = (cur.select(arrow_pair(SENDER_LOC, RECEIVER_LOC).alias("route"), LABEL)
              .where(F.col("route").isNotNull())
              .groupBy("route").agg(F.count("*").alias("n_rows"), positives().alias("n_positive")))
    return top_k(counts, k, [F.col("n_rows").desc(), F.col("route").asc()]).select(
        "rank", "route", "n_rows", "n_positive")


TOP_ROUTES_SQL = with_current("""
c AS (SELECT Sender_bank_location || ' → ' || Receiver_bank_location AS route, count(*) AS n_rows,
             CAST(sum(CASE WHEN Is_laundering = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_positive
      FROM current_payments WHERE Sender_bank_location IS NOT NULL AND Receiver_bank_location IS NOT NULL
      GROUP BY 1)""") + """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, route) AS INT) AS rank, route, n_rows, n_positive
FROM c ORDER BY n_rows DESC, route LIMIT 20
"""


def top_currency_pairs(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent directed (payment currency, received currency) pairs."""
    cur = load_current_payments(spark, tables_dir)
    counts = (cur.select(arrow_pair(PAY_CCY, RECV_CCY).alias("pair")).where(F.col("pair").isNotNull())
              .groupBy("pair").agg(F.count("*").alias("n_rows")))
    return top_k(counts, k, [F.col("n_rows").desc(), F.col("pair").asc()]).select("rank", "pair", "n_rows")


TOP_CURRENCY_PAIRS_SQL = with_current("""
c AS (SELECT Payment_currency || ' → ' || Received_currency AS pair, count(*) AS n_rows
      FROM current_payments WHERE Payment_currency IS NOT NULL AND Received_currency IS NOT NULL GROUP BY 1)""") + """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, pair) AS INT) AS rank, pair, n_rows
FROM c ORDER BY n_rows DESC, pair LIMIT 20
"""

CODED_COLUMNS = [PAY_CCY, RECV_CCY, SENDER_LOC, RECEIVER_LOC, PAYMENT_TYPE]


def first_seen_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of categorical values by order of first appearance (smallest txn_id)."""
    return first_seen_codes(load_current_payments(spark, tables_dir), CODED_COLUMNS, TXN_ID)


FIRST_SEEN_ENCODE_SQL = with_current("""
s AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, txn_id FROM current_payments WHERE {c} IS NOT NULL"
    for c in CODED_COLUMNS) + """),
f AS (SELECT column_name, value, min(txn_id) AS first_txn FROM s GROUP BY column_name, value)""") + """
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY first_txn, value) - 1 AS INT) AS code
FROM f
"""


def target_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation with the label of amounts, account ids and first-seen category codes."""
    cur = load_current_payments(spark, tables_dir)
    codes = first_seen_codes(cur, CODED_COLUMNS, TXN_ID)
    coded = cur.select(TXN_ID, AMOUNT, SENDER, RECEIVER, LABEL, *CODED_COLUMNS)
    for c in CODED_COLUMNS:
        lookup = codes.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("code").alias(f"_code_{c}"))
        coded = coded.join(lookup, [c], "left")
    cols = [(AMOUNT, AMOUNT), (SENDER, SENDER), (RECEIVER, RECEIVER)] + [(c, f"_code_{c}") for c in CODED_COLUMNS]
    one = coded.agg(*[correlation(src, LABEL).alias(f"_r{i}") for i, (_, src) in enumerate(cols)])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"_r{i}").alias("r")) for i, (name, _) in enumerate(cols)])))


def _sql_corr(x: str, y: str, src: str) -> str:
    return (f"(SELECT CASE WHEN stddev_samp({x}) * stddev_samp({y}) > 0 THEN covar_samp({x}, {y}) / "
            f"(stddev_samp({x}) * stddev_samp({y})) END FROM {src} WHERE {x} IS NOT NULL AND {y} IS NOT NULL)")


TARGET_CORRELATION_SQL = FIRST_SEEN_ENCODE_SQL.replace("\nSELECT column_name, value,", ",\ncodes AS (SELECT column_name, value,", 1).rstrip() + "),\n" + """
coded AS (
  SELECT c.Amount, c.Sender_account, c.Receiver_account, c.Is_laundering,
""" + ",\n".join(
    f"    (SELECT code FROM codes k WHERE k.column_name = '{c}' AND k.value = c.{c}) AS code_{c}"
    for c in CODED_COLUMNS) + """
  FROM current_payments c)
""" + "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, {_sql_corr(c, 'Is_laundering', 'coded')} AS r" for c in (AMOUNT, SENDER, RECEIVER)]
    + [f"SELECT '{c}', {_sql_corr('code_' + c, 'Is_laundering', 'coded')}" for c in CODED_COLUMNS])

CORRELATION_FEATURES = ["Amount", "hour", "day_of_week", "day_of_month", "currency_mismatch", "cross_border",
                        "high_risk_sender", "high_risk_receiver", "Is_laundering"]


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise Pearson correlations among core per-payment features (rows with a null left out)."""
    cur = load_current_payments(spark, tables_dir)
    wide = feat.add_risk_flags(feat.add_calendar_parts(cur)).select(*CORRELATION_FEATURES).dropna()
    pairs = [(a, b) for i, a in enumerate(CORRELATION_FEATURES) for b in CORRELATION_FEATURES[i + 1:]]
    one = wide.agg(*[correlation(a, b).alias(f"_r{i}") for i, (a, b) in enumerate(pairs)])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.col(f"_r{i}").alias("r"))
        for i, (a, b) in enumerate(pairs)])))


def _corr_matrix_sql() -> str:
    pairs = [(a, b) for i, a in enumerate(CORRELATION_FEATURES) for b in CORRELATION_FEATURES[i + 1:]]
    body = "\nUNION ALL\n".join(
        f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
        f"CASE WHEN stddev_samp({a}) * stddev_samp({b}) > 0 THEN covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) END AS r FROM w"
        for a, b in pairs)
    return with_current(f"""
w AS (SELECT * FROM (
  SELECT Amount, CAST(substr({VALID_TIME_SQL}, 1, 2) AS INT) AS hour, isodow(Date) AS day_of_week,
         day(Date) AS day_of_month,
         CAST(coalesce(Payment_currency <> Received_currency, false) AS INT) AS currency_mismatch,
         CAST(coalesce(Payment_type = 'Cross-border', false) AS INT) AS cross_border,
         CAST(coalesce(Sender_bank_location IN ('Mexico', 'Turkey', 'Morocco', 'UAE'), false) AS INT) AS high_risk_sender,
         CAST(coalesce(Receiver_bank_location IN ('Mexico', 'Turkey', 'Morocco', 'UAE'), false) AS INT) AS high_risk_receiver,
         Is_laundering
  FROM current_payments) WHERE hour IS NOT NULL AND Amount IS NOT NULL)""") + body


CORRELATION_MATRIX_SQL = _corr_matrix_sql()


#: The engineered inputs a model can choose from; of two that say the same, the earlier one stays.
MODEL_INPUTS = [AMOUNT, "year", "month", "day_of_month", "day_of_week", "day_of_year", "hour", "minute", "second",
                "currency_mismatch", "cross_border", "high_risk_sender", "high_risk_receiver",
                "fanin_30d", "fan_in_out_ratio", "fanin_intensity_ratio", "amount_dispersion_std",
                "sent_to_received_ratio_monthly", "back_and_forth_transfers",
                "daily_receiver_transaction", "weekly_receiver_transaction",
                "daily_sender_transaction", "weekly_sender_transaction", "circular_transaction_count"]


def model_input_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlations of every two engineered model inputs, and of each with the label, on training payments.

    Payments with a null in any input are left out; a constant column's correlations are null.
    """
    columns = [*MODEL_INPUTS, LABEL]
    table = add_date_split(build_feature_table(spark, tables_dir))
    r = correlations(table.where(F.col("split") == "train"), columns)
    pairs = [(a, b, None if np.isnan(r[i, j]) else float(r[i, j]))
             for i, a in enumerate(columns) for j, b in enumerate(columns) if i < j]
    return spark.createDataFrame(pairs, "feature_a string, feature_b string, r double")


def cycle_count_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many training payments have each cycle count of at least 1."""
    payments = load_current_payments(spark, tables_dir).select(TXN_ID, SENDER, RECEIVER, DATE)
    # cycles are those of all payments; the split only chooses whose counts are reported
    return (add_date_split(add_cycle_counts(payments))
            .where((F.col("split") == "train") & (F.col("circular_transaction_count") > 0))
            .groupBy("circular_transaction_count").agg(F.count("*").alias("n_rows")))


CYCLE_COUNT_FREQUENCIES_SQL = MONTHLY_CYCLE_COUNTS_SQL.replace(
    "\nSELECT c.txn_id", ",\ncycles AS (SELECT c.txn_id", 1).rstrip() + ")," + SPLIT_CTE + """
SELECT circular_transaction_count, count(*) AS n_rows
FROM cycles JOIN splits USING (txn_id) WHERE split = 'train' AND circular_transaction_count > 0
GROUP BY circular_transaction_count
"""


def prune_collinear(spark: SparkSession, tables_dir: str, cutoff: float = 0.9) -> DataFrame:
    """Keep each engineered model input unless it correlates beyond ``cutoff`` with an earlier kept input."""
    # payments without a valid time count too, with the value the tree model gives them
    payments = stored(load_current_payments(spark, tables_dir), "current_payments")
    inputs = feature_table(payments).fillna(MISSING_TIME, ["hour", "minute", "second"])
    return spark.createDataFrame(prune_inputs(inputs, MODEL_INPUTS, cutoff),
                                 "feature string, kept boolean, max_abs_r double, dropped_for string")


def approx_amount_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate amount percentiles per payment type from a mergeable quantile sketch."""
    qs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    cur = load_current_payments(spark, tables_dir).where(F.col(AMOUNT).isNotNull())
    sketch = cur.groupBy(PAYMENT_TYPE).agg(F.percentile_approx(AMOUNT, qs, accuracy).alias("_v"))
    return sketch.select(PAYMENT_TYPE, F.inline(F.arrays_zip(
        F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("amount"))))


def approx_monthly_active_accounts(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct senders and receivers per calendar month (HyperLogLog++)."""
    cur = load_current_payments(spark, tables_dir)
    return cur.groupBy(F.trunc(DATE, "month").alias("month")).agg(
        F.approx_count_distinct(SENDER, rsd).alias("senders"),
        F.approx_count_distinct(RECEIVER, rsd).alias("receivers"))


def _profile_sql() -> str:
    from ledgerlens.schema import PAYMENT_SCHEMA
    parts = [f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
             f"count(*) FILTER (WHERE \"{f.name}\" IS NULL) AS null_count, count(*) AS n_rows FROM current_payments"
             for f in PAYMENT_SCHEMA.fields]
    return with_current() + "\nUNION ALL\n".join(parts)


PROFILE_COLUMNS_SQL = _profile_sql()
