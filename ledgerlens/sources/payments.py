"""Reading the payment feed and deriving the current-payments table.

The raw feed repeats records (identical re-deliveries) and corrects them (a
later ``ingested_at`` with different values). The *current* row of a payment
is its latest-ingested version. A payment whose current row lacks a date,
either account or the amount is quarantined: it is kept out of the current
table, and an older valid version does not stand in for it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.schema import (
    HISTORY_SCHEMA, INGESTED_AT, PAYMENT_COLUMNS, PAYMENT_SCHEMA, REQUIRED_FIELDS,
    SCORE_SCHEMA, TXN_ID,
)

TABLE_SCHEMAS = {
    "payments": PAYMENT_SCHEMA,
    "model_scores": SCORE_SCHEMA,
    "training_history": HISTORY_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table of ``tables_dir`` with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


# Timestamps in payment CSV files: ISO 8601 with microseconds and the UTC offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_payments(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read raw payment files with the declared schema (no inference).

    ``fmt`` is ``parquet`` or ``csv``; CSV files must have a header line.
    """
    reader = spark.read.schema(PAYMENT_SCHEMA)
    if fmt == "csv":
        return (reader.option("header", True).option("mode", "PERMISSIVE")
                .option("timestampFormat", CSV_TIMESTAMP_FORMAT).csv(path))
    return reader.format(fmt).load(path)


def raw_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payments")


def latest_versions(raw: DataFrame, key=TXN_ID, order: str = INGESTED_AT) -> DataFrame:
    """One row per ``key`` (a column or list of columns): the one with the latest ``order``.

    Rows tied on (key, order) are identical copies, so any of them will do.
    The window shuffles once on the key; keys are payment ids, so no key
    holds more than its handful of versions.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return (raw.withColumn("_version_rank", F.row_number().over(w))
            .where(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def missing_fields(df: DataFrame) -> F.Column:
    """Comma-separated names of the required fields that are null, or null if none."""
    parts = [F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FIELDS]
    joined = F.concat_ws(",", *parts)
    return F.when(joined != "", joined)


def is_complete() -> F.Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in REQUIRED_FIELDS])


def current_payments(raw: DataFrame) -> DataFrame:
    """The current-payments table: latest version per txn_id, quarantined ones removed."""
    return latest_versions(raw.select(*PAYMENT_COLUMNS)).where(is_complete())


def quarantined_payments(raw: DataFrame) -> DataFrame:
    """Payments whose latest version lacks a required field, with the missing field names."""
    latest = latest_versions(raw.select(*PAYMENT_COLUMNS))
    return (latest.where(~is_complete())
            .select(TXN_ID, missing_fields(latest).alias("missing_fields"), INGESTED_AT))


def load_current_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current payments of the ``payments`` table in ``tables_dir``."""
    return current_payments(raw_payments(spark, tables_dir))
