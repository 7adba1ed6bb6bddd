"""Jobs over stored training histories (one row per run with per-epoch arrays)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.payments import read_table

SERIES = ["train_loss", "val_loss", "val_f2"]


def flatten_history(history: DataFrame) -> DataFrame:
    """One row per run and epoch (1-based) up to the longest series; missing values null."""
    longest = F.greatest(*[F.coalesce(F.size(c), F.lit(0)) for c in SERIES])
    epochs = history.select("run_id", "model", *SERIES,
                            F.explode(F.sequence(F.lit(1), F.greatest(longest, F.lit(1)))).alias("epoch"),
                            longest.alias("_n"))
    return epochs.where(F.col("epoch") <= F.col("_n")).select(
        "run_id", F.col("epoch").cast("int"), "model", *[F.get(c, F.col("epoch") - 1).alias(c) for c in SERIES])


def training_history_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored training histories as one row per run and epoch."""
    return flatten_history(read_table(spark, tables_dir, "training_history"))


TRAINING_HISTORY_LONG_SQL = """
WITH e AS (
  SELECT run_id, model, train_loss, val_loss, val_f2,
         unnest(range(1, greatest(coalesce(len(train_loss), 0), coalesce(len(val_loss), 0), coalesce(len(val_f2), 0)) + 1)) AS epoch
  FROM training_history)
SELECT run_id, CAST(epoch AS INT) AS epoch, model, train_loss[epoch] AS train_loss, val_loss[epoch] AS val_loss,
       val_f2[epoch] AS val_f2
FROM e
"""


def summarize_runs(history: DataFrame) -> DataFrame:
    """Per run: epochs, best validation F2 and its epoch, lowest validation loss and its epoch, last F2."""
    has_f2 = F.coalesce(F.size("val_f2"), F.lit(0)) > 0
    best_f2 = F.array_max("val_f2")
    min_loss = F.array_min("val_loss")
    return history.select(
        "run_id", "model", F.size("train_loss").cast("int").alias("n_epochs"),
        F.when(has_f2, F.array_position("val_f2", best_f2)).cast("int").alias("best_f2_epoch"),
        F.when(has_f2, best_f2).alias("best_f2"),
        F.when(F.size("val_loss") > 0, F.array_position("val_loss", min_loss)).cast("int").alias("min_val_loss_epoch"),
        min_loss.alias("min_val_loss"),
        F.when(has_f2, F.get("val_f2", F.size("val_f2") - 1)).alias("last_val_f2"))


def best_epoch_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's best validation F2 epoch and lowest validation loss epoch."""
    return summarize_runs(read_table(spark, tables_dir, "training_history"))


BEST_EPOCH_PER_RUN_SQL = """
SELECT run_id, model, CAST(len(train_loss) AS INT) AS n_epochs,
  CASE WHEN len(val_f2) > 0 THEN CAST(list_position(val_f2, list_max(val_f2)) AS INT) END AS best_f2_epoch,
  CASE WHEN len(val_f2) > 0 THEN list_max(val_f2) END AS best_f2,
  CASE WHEN len(val_loss) > 0 THEN CAST(list_position(val_loss, list_min(val_loss)) AS INT) END AS min_val_loss_epoch,
  list_min(val_loss) AS min_val_loss,
  CASE WHEN len(val_f2) > 0 THEN val_f2[len(val_f2)] END AS last_val_f2
FROM training_history
"""
