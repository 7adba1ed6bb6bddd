"""Structured Streaming over landing payment files.

Payment files are read as a file stream with the declared schema and no
watermark (a payment arriving weeks late still counts). Each micro-batch is
merged into the versioned current-payments store by ``foreachBatch``; the
micro-batch id pins the version it writes (``batch_id + 1``), so a batch
replayed after a failure or restart rewrites the same version from the same
predecessor. Derived tables kept up to date by the same micro-batch are
versioned the same way:

* daily class counts, updated by deltas: the replaced current rows of the
  batch's payments count -1, their new current rows +1;
* fan-in alerts, recomputed only for receivers whose payments changed;
* score alerts, appended per batch from a saved model.

The stream's progress lives in its checkpoint folder; running it again with
the same folders resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.rolling import distinct_counts_in_ranges
from ledgerlens.schema import DATE, LABEL, PAYMENT_COLUMNS, PAYMENT_SCHEMA, RECEIVER, SENDER, TXN_ID
from ledgerlens.sources import store
from ledgerlens.sources.payments import is_complete

BatchHook = Callable[[SparkSession, DataFrame, DataFrame, DataFrame, int], None]

COUNT_SCHEMA = T.StructType([T.StructField(DATE, T.DateType()), T.StructField(LABEL, T.IntegerType()),
                             T.StructField("n_rows", T.LongType())])
ALERT_SCHEMA = T.StructType([T.StructField(RECEIVER, T.LongType()), T.StructField("alert_date", T.DateType()),
                             T.StructField("n_senders", T.LongType())])


def read_payment_stream(spark: SparkSession, landing_dir: str, fmt: str = "parquet",
                        files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PAYMENT_SCHEMA).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing_dir)


def _versioned(spark: SparkSession, root: str, version: int, schema: T.StructType) -> DataFrame:
    """The newest committed version of a derived table below ``version`` (empty if none)."""
    below = [v for v in store.committed_versions(spark, root) if v < version]
    if not below:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(store.version_path(root, below[-1]))


def run_payment_stream(spark: SparkSession, landing_dir: str, store_root: str, checkpoint_dir: str,
                       hooks: list[BatchHook] | None = None, fmt: str = "parquet",
                       files_per_batch: int | None = 1) -> None:
    """Process every file now in ``landing_dir`` (resuming from ``checkpoint_dir``) and stop.

    For each micro-batch: the previous latest rows of the batch's payments
    are read from the store, the batch is merged into a new store version,
    and each hook receives (spark, previous rows, new rows, batch, batch_id).
    """
    hooks = hooks or []

    def merge(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        batch = batch.select(*PAYMENT_COLUMNS).persist()
        try:
            base = store.read_latest_rows(spark, store_root, below=version)
            touched = batch.select(TXN_ID).distinct()
            before = base.join(touched, TXN_ID, "left_semi")
            store.upsert_batch(spark, store_root, batch, version=version)
            after = store.read_version_rows(spark, store_root, version).join(touched, TXN_ID, "left_semi")
            for hook in hooks:
                hook(spark, before, after, batch, batch_id)
        finally:
            batch.unpersist()

    query = (read_payment_stream(spark, landing_dir, fmt, files_per_batch).writeStream
             .foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def daily_count_hook(counts_root: str) -> BatchHook:
    """Keep (Date, Is_laundering, n_rows) of current payments up to date by deltas."""

    def hook(spark, before, after, batch, batch_id):
        version = batch_id + 1
        old = _versioned(spark, counts_root, version, COUNT_SCHEMA)
        minus = before.where(is_complete()).select(DATE, LABEL, F.lit(-1).cast("long").alias("n_rows"))
        plus = after.where(is_complete()).select(DATE, LABEL, F.lit(1).cast("long").alias("n_rows"))
        merged = (old.unionByName(minus).unionByName(plus).groupBy(DATE, LABEL)
                  .agg(F.sum("n_rows").cast("long").alias("n_rows")).where(F.col("n_rows") != 0))
        store.write_version(merged, counts_root, version)

    return hook


def fan_in_alerts(current: DataFrame, k: int = 25, days: int = 30) -> DataFrame:
    """Per receiver, the first payment date whose trailing ``days``-day distinct senders reach ``k``."""
    counts = distinct_counts_in_ranges(current, RECEIVER, SENDER, DATE, {"n_senders": (-days, 0)})
    hits = counts.where(F.col("n_senders") >= k)
    first = hits.groupBy(RECEIVER).agg(F.min(F.struct(F.col(DATE).alias("alert_date"), "n_senders")).alias("_f"))
    return first.select(RECEIVER, "_f.alert_date", F.col("_f.n_senders").cast("long").alias("n_senders"))


def fan_in_alert_hook(store_root: str, alerts_root: str, k: int = 25, days: int = 30) -> BatchHook:
    """Recompute alerts of the receivers whose payments the batch changed; keep the others."""

    def hook(spark, before, after, batch, batch_id):
        version = batch_id + 1
        old = _versioned(spark, alerts_root, version, ALERT_SCHEMA)
        receivers = before.select(RECEIVER).unionByName(after.select(RECEIVER)).where(
            F.col(RECEIVER).isNotNull()).distinct()
        current = store.read_current(spark, store_root).join(receivers, RECEIVER, "left_semi")
        fresh = fan_in_alerts(current, k, days)
        kept = old.join(receivers, RECEIVER, "left_anti")
        store.write_version(kept.unionByName(fresh.select(*ALERT_SCHEMA.fieldNames())), alerts_root, version)

    return hook


def read_latest(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    versions = store.committed_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(store.version_path(root, versions[-1]))


def score_alert_hook(store_root: str, alerts_dir: str, score_fn: Callable[[DataFrame], DataFrame],
                     threshold: float = 0.5,
                     context_fn: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> BatchHook:
    """Score the batch's current payments with features over everything read so far; append alerts.

    ``score_fn`` maps current payments to (txn_id, score). ``context_fn``
    narrows the current payments to those the batch rows' features depend on
    (given all current rows and the batch rows); without it the features are
    recomputed over the whole store. Alerts of batch b are written to
    ``alerts_dir/batch=b`` with overwrite, so a replayed batch replaces its
    own alerts instead of repeating them.
    """

    def hook(spark, before, after, batch, batch_id):
        rows = after.where(is_complete())
        current = store.read_current(spark, store_root)
        if context_fn is not None:
            current = context_fn(current, rows)
        scored = score_fn(current).join(rows.select(TXN_ID), TXN_ID, "left_semi")
        alerts = scored.where(F.col("score") >= threshold).withColumn("batch_id", F.lit(batch_id).cast("long"))
        alerts.write.mode("overwrite").parquet(f"{alerts_dir}/batch={batch_id}")

    return hook
