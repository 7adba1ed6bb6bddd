"""Loading deliveries whole or not at all.

A delivery is everything ingested on one UTC date. One payment with a time
that isn't exactly ``HH:mm:ss`` refuses its whole delivery, so that the loaded
table never holds half a day.

The loaded table is versioned like the payment store: each delivery is a
part, and a version counts once its manifest is written. A load that is lost
between the check and the manifest leaves the former version in force, and
running it again gives the same table. Rows that change after the check
can't slip in: the write parses strictly itself and fails on a bad time.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.columns import VALID_TIME_PATTERN
from ledgerlens.schema import DATE, INGESTED_AT, PAYMENT_COLUMNS, PAYMENT_SCHEMA, TIME, TXN_ID
from ledgerlens.sources import store

log = logging.getLogger(__name__)

EVENT_TIME = "event_time"
LOADED_SCHEMA = T.StructType([*PAYMENT_SCHEMA.fields, T.StructField(EVENT_TIME, T.TimestampNTZType())])
SECONDS_PER_DAY = 86_400


def delivery_date() -> F.Column:
    """The UTC date of ingestion, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(INGESTED_AT) / SECONDS_PER_DAY).cast("int"))


def has_bad_time() -> F.Column:
    """Whether a payment has a date and a time text that isn't exactly ``HH:mm:ss``; a missing one isn't bad."""
    return F.col(DATE).isNotNull() & F.col(TIME).isNotNull() & ~F.col(TIME).rlike(VALID_TIME_PATTERN)


def strict_event_time() -> F.Column:
    """Date and Time as one timestamp, null if either is missing; a bad time fails the job."""
    text = F.concat(F.col(DATE).cast("string"), F.lit(" "), F.col(TIME))
    refused = F.raise_error(F.concat(F.lit("no strict timestamp in payment "), F.col(TXN_ID).cast("string")))
    return F.when(has_bad_time(), refused.cast("timestamp_ntz")).otherwise(F.to_timestamp_ntz(text))


def check_deliveries(raw: DataFrame) -> DataFrame:
    """One row per delivery: its rows, its bad rows, the smallest bad txn_id, and whether it can be loaded."""
    bad = has_bad_time()
    return (raw.groupBy(delivery_date().alias("delivery_date"))
            .agg(F.count("*").alias("n_rows"), F.count_if(bad).alias("n_bad"),
                 F.min(F.when(bad, F.col(TXN_ID))).alias("first_bad_txn_id"))
            .withColumn("loaded", F.col("n_bad") == 0))


def load_deliveries(raw: DataFrame, root: str) -> DataFrame:
    """Load the deliveries in ``raw`` into the table at ``root``; return the check's row for each.

    A delivery that comes again replaces its earlier rows, or withdraws them
    if it is refused now. Other deliveries stay as they are. Every refused one
    is logged as an error.
    """
    spark = raw.sparkSession
    # one row per calendar date
    checked = check_deliveries(raw).collect()
    for r in checked:
        if not r.loaded:
            log.error("delivery %s refused: %d of %d payments without a strict timestamp, first txn_id %d",
                      r.delivery_date, r.n_bad, r.n_rows, r.first_bad_txn_id)
    versions = store.store_versions(spark, root)
    base = store.read_manifest(spark, root, versions[-1]) if versions else {}
    good = [r.delivery_date for r in checked if r.loaded]
    rows = raw.where(delivery_date().isin(good)) if good else raw.limit(0)
    store.write_parts(spark, rows.select(*PAYMENT_COLUMNS, strict_event_time().alias(EVENT_TIME)), root,
                      versions[-1] + 1 if versions else 1, base,
                      {store.part_name(r.delivery_date) for r in checked}, delivery_date())
    return spark.createDataFrame(checked, "delivery_date date, n_rows long, n_bad long, first_bad_txn_id long, loaded boolean")


def read_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the loaded deliveries, with their timestamps."""
    versions = store.store_versions(spark, root)
    manifest = store.read_manifest(spark, root, versions[-1]) if versions else {}
    return store.read_parts(spark, root, manifest, LOADED_SCHEMA)
