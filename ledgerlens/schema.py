"""Declared schemas of the three stored tables and shared column names.

Payments are always read with ``PAYMENT_SCHEMA``: types never depend on
inference, and the same schema serves CSV landing files, Parquet and streams.
"""

from pyspark.sql import types as T

TXN_ID = "txn_id"
TIME = "Time"
DATE = "Date"
SENDER = "Sender_account"
RECEIVER = "Receiver_account"
AMOUNT = "Amount"
PAY_CCY = "Payment_currency"
RECV_CCY = "Received_currency"
SENDER_LOC = "Sender_bank_location"
RECEIVER_LOC = "Receiver_bank_location"
PAYMENT_TYPE = "Payment_type"
LABEL = "Is_laundering"
TYPOLOGY = "Laundering_type"
INGESTED_AT = "ingested_at"

PAYMENT_SCHEMA = T.StructType([
    T.StructField(TXN_ID, T.LongType()),
    T.StructField(TIME, T.StringType()),
    T.StructField(DATE, T.DateType()),
    T.StructField(SENDER, T.LongType()),
    T.StructField(RECEIVER, T.LongType()),
    T.StructField(AMOUNT, T.DoubleType()),
    T.StructField(PAY_CCY, T.StringType()),
    T.StructField(RECV_CCY, T.StringType()),
    T.StructField(SENDER_LOC, T.StringType()),
    T.StructField(RECEIVER_LOC, T.StringType()),
    T.StructField(PAYMENT_TYPE, T.StringType()),
    T.StructField(LABEL, T.IntegerType()),
    T.StructField(TYPOLOGY, T.StringType()),
    T.StructField(INGESTED_AT, T.TimestampType()),
])

PAYMENT_COLUMNS = [f.name for f in PAYMENT_SCHEMA.fields]

# A payment without these cannot be placed in time or in the account graph.
REQUIRED_FIELDS = [DATE, SENDER, RECEIVER, AMOUNT]

SCORE_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

HISTORY_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("max_epochs", T.IntegerType()),
    T.StructField("train_loss", T.ArrayType(T.DoubleType())),
    T.StructField("val_loss", T.ArrayType(T.DoubleType())),
    T.StructField("val_f2", T.ArrayType(T.DoubleType())),
    T.StructField("params", T.StructType([
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("batch_size", T.IntegerType()),
        T.StructField("window_days", T.IntegerType()),
        T.StructField("seed", T.IntegerType()),
    ])),
])

# Bank locations treated as high risk, matched on the raw text exactly.
HIGH_RISK_LOCATIONS = ["Mexico", "Turkey", "Morocco", "UAE"]

# The payment type that marks a cross-border payment, matched exactly.
CROSS_BORDER_TYPE = "Cross-border"
