"""What investigators review: alerts grouped into cases, and the trails of layered money."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import exact_sum
from ledgerlens.operators.components import connected_components
from ledgerlens.operators.trails import onward_payments, trails
from ledgerlens.plans import evaluation
from ledgerlens.plans.reference_sql import with_current
from ledgerlens.schema import AMOUNT, DATE, RECEIVER, SENDER, TXN_ID
from ledgerlens.sources.payments import load_current_payments

MAX_GAP_HOURS = 120
MIN_SHARE = 0.9


def group_alerts(alerts: DataFrame) -> DataFrame:
    """Add each alert's case: the alerts of a model that common accounts connect.

    ``alerts`` has ``model``, txn_id, score, both accounts and the amount. ``case_id`` is the
    case's smallest account; the number of accounts and alerts and the total amount
    are those of the whole case.
    """
    members = connected_components(alerts, ["model"], SENDER, RECEIVER, "case_id")
    accounts = members.groupBy("model", "case_id").agg(F.count("*").alias("case_accounts"))
    # both accounts of an alert are in the same case
    placed = alerts.join(members.withColumnRenamed("node", SENDER), ["model", SENDER])
    totals = placed.groupBy("model", "case_id").agg(F.count("*").alias("case_alerts"), exact_sum(AMOUNT).alias("case_amount"))
    return (placed.join(accounts.join(totals, ["model", "case_id"]), ["model", "case_id"])
            .select("model", TXN_ID, "score", "case_id", "case_accounts", "case_alerts", "case_amount"))


def model_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored payments at or above their model's frozen threshold, with accounts and amount."""
    scored = evaluation.scored_payments(spark, tables_dir)
    thresholds = evaluation.best_threshold(spark, tables_dir).select("model", "threshold")
    payments = load_current_payments(spark, tables_dir).select(TXN_ID, SENDER, RECEIVER, AMOUNT)
    return scored.join(thresholds, "model").where("score >= threshold").select("model", TXN_ID, "score").join(payments, TXN_ID)


def alert_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's alerts with the case of connected accounts that they belong to."""
    return group_alerts(model_alerts(spark, tables_dir))


def layering(payments: DataFrame, max_gap_hours: int = MAX_GAP_HOURS, min_share: float = MIN_SHARE) -> DataFrame:
    """One row per trail of three or more payments that each pass on nearly the whole amount.

    Payments without a positive amount and those from an account to itself take no part.
    """
    moved = payments.where((F.col(AMOUNT) > 0) & ~F.isnan(AMOUNT) & (F.col(SENDER) != F.col(RECEIVER)))
    steps = trails(onward_payments(moved, max_gap_hours * 3600, min_share))
    details = moved.select(F.col(TXN_ID).alias("txn"), SENDER, RECEIVER, AMOUNT)
    along = (steps.join(details, "txn").groupBy("start")
             .agg(F.sort_array(F.collect_list(F.struct("position", "txn", SENDER, RECEIVER, AMOUNT))).alias("p")))
    first, last = F.col("p")[0], F.element_at("p", -1)
    return along.select(
        F.col("start").alias("start_txn_id"), F.size("p").alias("n_payments"), F.col("p.txn").alias("txn_ids"),
        F.concat(F.array(first[SENDER]), F.col(f"p.{RECEIVER}")).alias("accounts"),
        first[AMOUNT].alias("start_amount"), last[AMOUNT].alias("end_amount"), (last[RECEIVER] == first[SENDER]).alias("returns"))


def layering_trails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trails of current payments that pass money on within five days, keeping at least 90 % of it at each step."""
    return layering(load_current_payments(spark, tables_dir))


def recall_by_typology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which laundering typologies each model catches at its frozen threshold, and what it misses."""
    laundering = evaluation.scored_payments(spark, tables_dir).where("label = 1 and split in ('validation', 'test')")
    thresholds = evaluation.best_threshold(spark, tables_dir).select("model", "threshold")
    details = load_current_payments(spark, tables_dir).select(TXN_ID, "Laundering_type", AMOUNT)
    caught = F.col("score") >= F.col("threshold")
    return (laundering.join(thresholds, "model", "left").join(details, TXN_ID)
            .groupBy("model", "split", "Laundering_type")
            .agg(F.count("*").alias("n_positive"), F.count_if(caught).alias("n_caught"),
                 F.coalesce(exact_sum(F.when(~F.coalesce(caught, F.lit(False)), F.col(AMOUNT))), F.lit(0.0)).alias("missed_amount"))
            .select("model", "split", "Laundering_type", "n_positive", "n_caught",
                    (F.col("n_caught") / F.col("n_positive")).alias("recall"), "missed_amount"))


def scatter_gather(payments: DataFrame) -> DataFrame:
    """Per month, the pairs of accounts between which two or more others carry money.

    A carrier is paid by the source and pays the destination on the same or a
    later day. Parallel payments are added up first, and accounts that pay or
    are paid by one account only can't be a source or destination, so they
    leave before carriers are matched. The work grows with what a carrier's
    payers times its payees come to.
    """
    moved = payments.where(F.col(SENDER) != F.col(RECEIVER))
    links = (moved.groupBy(F.trunc(DATE, "month").alias("month"), F.col(SENDER).alias("payer"), F.col(RECEIVER).alias("payee"))
             .agg(F.min(DATE).alias("first_day"), F.max(DATE).alias("last_day"), exact_sum(AMOUNT).alias("amount")))
    several = lambda side: links.groupBy("month", side).agg(F.count("*").alias("n")).where("n > 1").select("month", side)
    scattered = links.join(several("payer"), ["month", "payer"], "left_semi").select(
        "month", F.col("payer").alias("source"), F.col("payee").alias("carrier"), "first_day", F.col("amount").alias("paid_in"))
    gathered = links.join(several("payee"), ["month", "payee"], "left_semi").select(
        "month", F.col("payer").alias("carrier"), F.col("payee").alias("destination"), "last_day", F.col("amount").alias("paid_out"))
    carried = scattered.join(gathered, ["month", "carrier"]).where("first_day <= last_day and source <> destination")
    return (carried.groupBy("month", "source", "destination")
            .agg(F.count("*").alias("n_carriers"), exact_sum("paid_in").alias("amount_in"), exact_sum("paid_out").alias("amount_out"))
            .where("n_carriers > 1"))


def scatter_gather_schemes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money that one account scatters over several others within a month and that these gather again at one destination."""
    return scatter_gather(load_current_payments(spark, tables_dir))


SCATTER_GATHER_SCHEMES_SQL = with_current("""
moved AS (SELECT date_trunc('month', Date)::DATE AS month, * FROM current_payments WHERE Sender_account <> Receiver_account),
carriers AS (
  SELECT DISTINCT a.month, a.Sender_account AS source, a.Receiver_account AS carrier, b.Receiver_account AS destination
  FROM moved a JOIN moved b ON a.month = b.month AND a.Receiver_account = b.Sender_account AND a.Date <= b.Date
  WHERE a.Sender_account <> b.Receiver_account)""") + """
SELECT month, source, destination, count(*) AS n_carriers,
       CAST(sum((SELECT sum(CAST(Amount AS DECIMAL(38, 10))) FROM moved m
                 WHERE m.month = c.month AND m.Sender_account = source AND m.Receiver_account = carrier)) AS DOUBLE) AS amount_in,
       CAST(sum((SELECT sum(CAST(Amount AS DECIMAL(38, 10))) FROM moved m
                 WHERE m.month = c.month AND m.Sender_account = carrier AND m.Receiver_account = destination)) AS DOUBLE) AS amount_out
FROM carriers c GROUP BY ALL HAVING count(*) > 1
"""
