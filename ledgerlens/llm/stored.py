"""Cutting lineage: steps written to the shared folder, so a lost executor never repeats them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.session import checkpoint_root, work_path


#: Makes Spark drop a query's shuffle files once the query has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the session's shared folder and read it back.

    What was written no longer needs the shuffle files behind it, so they go at
    once instead of filling the disks until the driver collects its garbage.
    """
    path = work_path(df.sparkSession, f"llm/{name}")
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(SHUFFLE_CLEANUP) if before is None else conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint in the session's shared folder, for small steps of a loop."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
