"""Versioned Parquet stores: whole-table versions, and the payment store that rewrites only touched dates.

Plain Parquet cannot be rewritten in place while it is being read, so every
change writes a new version folder ``version=N`` below the table root and
readers take the highest committed version. A version folder is written with
overwrite semantics, so retrying the write of a batch reproduces the same
version instead of adding another, which makes replays idempotent.

Small derived tables (daily counts, alerts) are rewritten whole per version
(``write_version``). The payment store is partitioned by payment date and a
version holds only the dates it rewrote: merging a batch rewrites the dates
of the batch's rows and the dates where older versions of the batch's
payments lie, nothing else. A small manifest per version names, for every
date, the version folder holding it; a version counts as committed once its
manifest is complete. A batch of today's payments with a few late
corrections therefore rewrites a few dates, not the whole history.

The store keeps the latest row of *every* txn_id, including those whose
latest version is incomplete. Current payments are the complete ones and the
quarantine is the rest, so an older valid row arriving late can never revive a
payment whose newer version was rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schema import DATE, INGESTED_AT, PAYMENT_COLUMNS, PAYMENT_SCHEMA, TXN_ID
from ledgerlens.sources.payments import is_complete, latest_versions, missing_fields

VERSION_PREFIX = "version="
# Partition column of the payment store: the payment date.
PART = "_date"
# Folder name Spark gives the partition of a null value.
NULL_PART = "__HIVE_DEFAULT_PARTITION__"
MANIFEST = "_manifest"


def filesystem(spark: SparkSession, root: str):
    """The Hadoop filesystem holding ``root`` and the path object, for listing versions."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def committed_versions(spark: SparkSession, root: str, marker: str = "_SUCCESS") -> list[int]:
    """Version numbers whose write finished (the ``marker`` file below the version exists)."""
    fs, path = filesystem(spark, root)
    if not fs.exists(path):
        return []
    jvm = spark.sparkContext._jvm
    versions = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), marker)):
                versions.append(int(name[len(VERSION_PREFIX):]))
    return sorted(versions)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{version:08d}"


def part_name(day) -> str:
    """The partition folder of a payment date (a ``datetime.date`` or None)."""
    return f"{PART}={NULL_PART if day is None else day.isoformat()}"


def read_manifest(spark: SparkSession, root: str, version: int) -> dict[str, int]:
    """Partition folder -> version holding it. One entry per payment date, so it stays small."""
    rows = spark.read.schema("part string, version int").json(f"{version_path(root, version)}/{MANIFEST}")
    return {r.part: r.version for r in rows.collect()}


def read_parts(spark: SparkSession, root: str, manifest: dict[str, int], schema=PAYMENT_SCHEMA) -> DataFrame:
    """The rows of the parts that a manifest names."""
    paths = [f"{version_path(root, v)}/{p}" for p, v in sorted(manifest.items())]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def store_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed versions of the payment store: those whose manifest write finished."""
    return committed_versions(spark, root, f"{MANIFEST}/_SUCCESS")


def read_latest_rows(spark: SparkSession, root: str, below: int | None = None) -> DataFrame:
    """Latest row of every txn_id in the newest committed version (below ``below`` if given)."""
    versions = [v for v in store_versions(spark, root) if below is None or v < below]
    if not versions:
        return spark.createDataFrame([], PAYMENT_SCHEMA)
    return read_parts(spark, root, read_manifest(spark, root, versions[-1]))


def read_version_rows(spark: SparkSession, root: str, version: int) -> DataFrame:
    """Every row of one committed version of the payment store."""
    return read_parts(spark, root, read_manifest(spark, root, version))


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The current-payments table held by the store."""
    return read_latest_rows(spark, root).where(is_complete())


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    rows = read_latest_rows(spark, root)
    return rows.where(~is_complete()).select(TXN_ID, missing_fields(rows).alias("missing_fields"), INGESTED_AT)


def write_version(df: DataFrame, root: str, version: int, files_per_version: int | None = None) -> str:
    """Write one complete version of a derived table; overwriting makes retries safe."""
    out = version_path(root, version)
    if files_per_version:
        df = df.repartition(files_per_version, TXN_ID)
    df.write.mode("overwrite").parquet(out)
    return out


def write_parts(spark: SparkSession, rows: DataFrame, root: str, version: int,
                base: dict[str, int], touched: set[str], part: F.Column | None = None) -> None:
    """Write ``rows`` as the touched dates of ``version``, then its manifest.

    ``part`` is the date that a row is filed under, by default its payment date.

    Rows are rebalanced on the date before the write: adaptive execution
    splits a busy date into tasks of the advisory partition size and merges
    quiet dates, so each task writes files of few dates and no task holds a
    hot date whole. Dates in ``touched`` that end up without rows drop out
    of the manifest.
    """
    out = version_path(root, version)
    (rows.withColumn(PART, F.col(DATE) if part is None else part).hint("rebalance", PART)
     .write.mode("overwrite").partitionBy(PART).parquet(out))
    fs, path = filesystem(spark, out)
    written = {s.getPath().getName() for s in fs.listStatus(path)
               if s.isDirectory() and s.getPath().getName().startswith(f"{PART}=")}
    manifest = {p: v for p, v in base.items() if p not in touched}
    manifest.update({p: version for p in written})
    (spark.createDataFrame(sorted(manifest.items()), "part string, version int").coalesce(1)
     .write.mode("overwrite").json(f"{out}/{MANIFEST}"))


def merge_batch(stored_latest: DataFrame, batch: DataFrame) -> DataFrame:
    """Latest version per txn_id over the stored rows and a new batch of raw rows."""
    both = stored_latest.select(*PAYMENT_COLUMNS).unionByName(batch.select(*PAYMENT_COLUMNS))
    return latest_versions(both)


def upsert_batch(spark: SparkSession, root: str, batch: DataFrame,
                 version: int | None = None) -> int:
    """Merge ``batch`` into the store at ``root`` and commit it as a new version.

    Only the touched dates are read and rewritten: the dates of the batch's
    rows and the dates holding the stored versions of its payments (found by
    a semi-join on txn_id that reads two columns of the store). Both date
    lists are collected, at most one entry per calendar date.

    ``version`` pins the number of the version to write (a stream passes its
    batch id so that a replayed micro-batch rewrites the same version);
    by default it is one past the newest committed version. Returns the
    version written.
    """
    versions = store_versions(spark, root)
    if version is None:
        version = (versions[-1] + 1) if versions else 1
    below = [v for v in versions if v < version]
    base = read_manifest(spark, root, below[-1]) if below else {}
    batch = batch.select(*PAYMENT_COLUMNS)
    stored = read_parts(spark, root, base)
    moved = stored.join(batch.select(TXN_ID).distinct(), TXN_ID, "left_semi").select(DATE)
    days = moved.unionByName(batch.select(DATE)).distinct().collect()
    touched = {part_name(r[0]) for r in days}
    stored_touched = read_parts(spark, root, {p: v for p, v in base.items() if p in touched})
    write_parts(spark, merge_batch(stored_touched, batch), root, version, base, touched)
    return version


def ingest(spark: SparkSession, raw: DataFrame, root: str) -> int:
    """Build the store from scratch out of a full raw feed (version 1)."""
    write_parts(spark, latest_versions(raw.select(*PAYMENT_COLUMNS)), root, 1, {}, set())
    return 1


def missing_counts(rows: DataFrame) -> DataFrame:
    """Quarantined payments per missing field (a payment may lack several)."""
    return (rows.where(~is_complete())
            .select(F.explode(F.split(missing_fields(rows), ",")).alias("missing_field"))
            .groupBy("missing_field").count())
