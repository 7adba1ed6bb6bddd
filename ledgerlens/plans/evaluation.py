"""Evaluation jobs over the stored model scores.

All of them start from ``scored_payments``: per (model, txn_id) the latest
stored score joined to the payment's label and chronological split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import metrics as M
from ledgerlens.operators.splits import add_date_split, snapshot_split
from ledgerlens.plans.graph import SPLIT_BY_SNAPSHOT_SQL, Snapshots
from ledgerlens.plans.reference_sql import SPLIT_CTE, with_current
from ledgerlens.schema import LABEL, TXN_ID
from ledgerlens.session import work_path
from ledgerlens.sources.payments import latest_versions, load_current_payments, read_table

KEYS = ["model", "split"]
BASELINE_MODEL = "gbt_baseline"


def current_scores(model_scores: DataFrame) -> DataFrame:
    """Latest stored score per (txn_id, model); rows whose latest score is null are dropped."""
    latest = latest_versions(model_scores, [TXN_ID, "model"], "scored_at")
    return latest.where(F.col("score").isNotNull()).select("model", TXN_ID, "score")


def scored_from(payments: DataFrame, model_scores: DataFrame) -> DataFrame:
    labelled = add_date_split(payments.select(TXN_ID, "Date", LABEL))
    return current_scores(model_scores).join(labelled, TXN_ID).select(
        "model", TXN_ID, F.col(LABEL).alias("label"), "score", "split")


def scored_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's latest score per payment with the payment's label and split."""
    return scored_from(load_current_payments(spark, tables_dir), read_table(spark, tables_dir, "model_scores"))


SCORED_CTE = SPLIT_CTE + """,
scores AS (SELECT * EXCLUDE (score_rank) FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id, model ORDER BY scored_at DESC) AS score_rank FROM model_scores)
  WHERE score_rank = 1 AND score IS NOT NULL),
scored AS (SELECT s.model, s.txn_id, c.Is_laundering AS label, s.score, sp.split
           FROM scores s JOIN current_payments c USING (txn_id) JOIN splits sp USING (txn_id))"""

SCORED_PAYMENTS_SQL = with_current(SCORED_CTE) + "SELECT * FROM scored"


def confusion_counts(spark: SparkSession, tables_dir: str, threshold: float = 0.5,
                     inclusive: bool = True) -> DataFrame:
    """tp, fp, fn and tn of each model per split at a fixed threshold."""
    return M.confusion_counts(scored_payments(spark, tables_dir), KEYS, threshold, inclusive)


_CONF = """conf AS (SELECT model, split,
  count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS tp, count(*) FILTER (WHERE label = 0 AND score >= 0.5) AS fp,
  count(*) FILTER (WHERE label = 1 AND score < 0.5) AS fn, count(*) FILTER (WHERE label = 0 AND score < 0.5) AS tn
  FROM scored GROUP BY model, split)"""

CONFUSION_COUNTS_SQL = with_current(SCORED_CTE, _CONF) + "SELECT * FROM conf"


def threshold_metrics(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Precision, recall, F1 and F2 of each model per split at a fixed threshold."""
    return M.threshold_metrics(confusion_counts(spark, tables_dir, threshold), KEYS)


_PR = """pr AS (SELECT model, split,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM conf)"""

THRESHOLD_METRICS_SQL = with_current(SCORED_CTE, _CONF, _PR) + """
SELECT model, split, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
  CASE WHEN 4 * precision + recall = 0 THEN 0.0 ELSE 5 * precision * recall / (4 * precision + recall) END AS f2
FROM pr
"""


def class_report(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages, per model and split."""
    return M.class_report(confusion_counts(spark, tables_dir, threshold), KEYS)


CLASS_REPORT_SQL = with_current(SCORED_CTE, _CONF, """
cls AS (
  SELECT model, split, '1' AS row_label,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r,
    tp + fn AS support, tp + fp + fn + tn AS total FROM conf
  UNION ALL
  SELECT model, split, '0',
    CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END, CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END,
    tn + fp, tp + fp + fn + tn FROM conf),
f AS (SELECT *, CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1 FROM cls)""") + """
SELECT model, split, row_label, p AS precision, r AS recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT model, split, 'accuracy', (tp + tn) / (tp + fp + fn + tn), (tp + tn) / (tp + fp + fn + tn),
       (tp + tn) / (tp + fp + fn + tn), CAST(tp + fp + fn + tn AS BIGINT) FROM conf
UNION ALL
SELECT model, split, 'macro avg', avg(p), avg(r), avg(f1), CAST(max(total) AS BIGINT) FROM f GROUP BY model, split
UNION ALL
SELECT model, split, 'weighted avg', sum(p * support) / max(total), sum(r * support) / max(total),
       sum(f1 * support) / max(total), CAST(max(total) AS BIGINT) FROM f GROUP BY model, split
"""


def best_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's F2-maximising threshold on validation scores, from 0.05 to 0.90 in steps of 0.05."""
    val = scored_payments(spark, tables_dir).where(F.col("split") == "validation")
    return M.best_threshold(val, ["model"], M.default_grid(0.05, 0.90, 0.05))


_GRID_VALUES = ", ".join(f"(CAST({t} AS DOUBLE))" for t in M.default_grid(0.05, 0.90, 0.05))

_BEST = """grid(t) AS (VALUES """ + _GRID_VALUES + """),
models AS (SELECT DISTINCT model FROM scored WHERE split = 'validation'),
counts AS (
  SELECT m.model, g.t,
    count(s.txn_id) FILTER (WHERE s.label = 1 AND s.score >= g.t) AS tp,
    count(s.txn_id) FILTER (WHERE s.label = 0 AND s.score >= g.t) AS fp,
    count(s.txn_id) FILTER (WHERE s.label = 1) AS pos
  FROM models m CROSS JOIN grid g LEFT JOIN scored s ON s.model = m.model AND s.split = 'validation'
  GROUP BY m.model, g.t),
fb AS (
  SELECT model, t, CASE WHEN 4 * pr + rc = 0 THEN 0.0 ELSE 5 * pr * rc / (4 * pr + rc) END AS f2 FROM (
    SELECT model, t, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS pr,
           CASE WHEN pos = 0 THEN 0.0 ELSE tp / pos END AS rc FROM counts)),
best AS (
  SELECT model, CASE WHEN f2 > 0 THEN t ELSE 0.5 END AS threshold, CASE WHEN f2 > 0 THEN f2 ELSE 0.0 END AS f2
  FROM (SELECT *, row_number() OVER (PARTITION BY model ORDER BY f2 DESC, t) AS k FROM fb) WHERE k = 1)"""

BEST_THRESHOLD_SQL = with_current(SCORED_CTE, _BEST) + "SELECT model, threshold, f2 FROM best"


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision-recall points of each model on the test split, one per distinct score."""
    test = scored_payments(spark, tables_dir).where(F.col("split") == "test").drop("split")
    return M.pr_curve(test, ["model"])


_POINTS = """pts AS (
  SELECT model, split, score, pos, neg,
    sum(pos) OVER (PARTITION BY model, split ORDER BY score DESC) AS tp,
    sum(neg) OVER (PARTITION BY model, split ORDER BY score DESC) AS fp,
    sum(neg) OVER (PARTITION BY model, split ORDER BY score) - neg AS neg_below,
    sum(pos) OVER (PARTITION BY model, split) AS P, sum(neg) OVER (PARTITION BY model, split) AS N
  FROM (SELECT model, split, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
        FROM scored GROUP BY model, split, score))"""

PR_CURVE_SQL = with_current(SCORED_CTE, _POINTS) + """
SELECT model, score AS threshold, tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall
FROM pts WHERE split = 'test'
UNION ALL
SELECT DISTINCT model, NULL, 1.0, 0.0 FROM scored WHERE split = 'test'
"""


def _ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.ranking_metrics(scored_payments(spark, tables_dir), KEYS)


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average precision of each model per split."""
    return _ranking(spark, tables_dir).select(*KEYS, "average_precision")


AVERAGE_PRECISION_SQL = with_current(SCORED_CTE, _POINTS) + """
SELECT model, split, CASE WHEN max(P) > 0 THEN sum(pos / P * tp / (tp + fp)) END AS average_precision
FROM pts GROUP BY model, split
"""


def pr_auc_trapezoid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trapezoid area under each model's precision-recall curve per split."""
    return _ranking(spark, tables_dir).select(*KEYS, "pr_auc")


PR_AUC_TRAPEZOID_SQL = with_current(SCORED_CTE, _POINTS, """
curve AS (
  SELECT model, split, P AS n_pos, 0.0 AS rec, 1.0 AS prec FROM (SELECT DISTINCT model, split, P FROM pts)
  UNION ALL
  SELECT model, split, P, CASE WHEN P > 0 THEN tp / P END, tp / (tp + fp) FROM pts),
ordered AS (
  SELECT *, lag(rec) OVER w AS rec0, lag(prec) OVER w AS prec0 FROM curve
  WINDOW w AS (PARTITION BY model, split ORDER BY rec, prec DESC))""") + """
SELECT model, split,
  CASE WHEN max(n_pos) > 0 THEN sum(CASE WHEN rec0 IS NULL THEN 0 ELSE (rec - rec0) * (prec + prec0) / 2 END) END AS pr_auc
FROM ordered GROUP BY model, split
"""


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under each model's ROC curve per split."""
    return _ranking(spark, tables_dir).select(*KEYS, "roc_auc")


ROC_AUC_SQL = with_current(SCORED_CTE, _POINTS) + """
SELECT model, split, CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(pos * (neg_below + 0.5 * neg)) / (max(P) * max(N)) END AS roc_auc
FROM pts GROUP BY model, split
"""


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points of each model on the test split, one per distinct score, collinear points kept."""
    test = scored_payments(spark, tables_dir).where(F.col("split") == "test").drop("split")
    return M.roc_curve(test, ["model"])


ROC_CURVE_SQL = with_current(SCORED_CTE, _POINTS) + """
SELECT model, score AS threshold, CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr
FROM pts WHERE split = 'test'
UNION ALL
SELECT DISTINCT model, NULL, 0.0, 0.0 FROM scored WHERE split = 'test'
"""


def log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean binary cross-entropy of each model's scores per split."""
    return M.log_loss(scored_payments(spark, tables_dir), KEYS)


LOG_LOSS_SQL = with_current(SCORED_CTE) + """
SELECT model, split, avg(CASE WHEN label = 1 THEN -ln(least(greatest(score, 1e-15), 1 - 1e-15))
                              ELSE -ln(1 - least(greatest(score, 1e-15), 1 - 1e-15)) END) AS log_loss
FROM scored GROUP BY model, split
"""


def focal_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-weighted focal loss (gamma 2, alpha 0.75 / 0.25) of each model's scores per split."""
    return M.focal_loss(scored_payments(spark, tables_dir), KEYS)


FOCAL_LOSS_SQL = with_current(SCORED_CTE) + """
SELECT model, split, avg(a * pow(1 - pt, 2) * -ln(pt)) AS focal_loss FROM (
  SELECT model, split, CASE WHEN label = 1 THEN 0.75 ELSE 0.25 END AS a,
         least(greatest(CASE WHEN label = 1 THEN score ELSE 1 - score END, 1e-15), 1 - 1e-15) AS pt
  FROM scored) GROUP BY model, split
"""


def snapshot_focal_loss(spark: SparkSession, tables_dir: str, alpha: float = 0.25) -> DataFrame:
    """Focal loss as a graph model meets it in training: one weight for both classes, every snapshot counting alike.

    Averaged within each seven-day snapshot first, then over the snapshots of a split with a scored payment.
    """
    snaps = Snapshots(spark, tables_dir)
    windows = snaps.assigned.select(TXN_ID, "window_start", snapshot_split("window_index", len(snaps.starts)).alias("split"))
    scored = scored_payments(spark, tables_dir).drop("split").join(windows, TXN_ID)
    per_snapshot = M.focal_loss(scored, [*KEYS, "window_start"], alpha_pos=alpha, alpha_neg=alpha)
    return per_snapshot.groupBy(*KEYS).agg(F.count("*").alias("n_snapshots"), F.avg("focal_loss").alias("focal_loss"))


SNAPSHOT_FOCAL_LOSS_SQL = SPLIT_BY_SNAPSHOT_SQL.replace("\nSELECT window_start", ",\nparts AS (SELECT window_start", 1).rstrip() \
    + ")," + SCORED_CTE + """,
losses AS (
  SELECT s.model, p.split, a.window_start, avg(0.25 * pow(1 - pt, 2) * -ln(pt)) AS loss
  FROM (SELECT *, least(greatest(CASE WHEN label = 1 THEN score ELSE 1 - score END, 1e-15), 1 - 1e-15) AS pt FROM scored) s
  JOIN assigned a USING (txn_id) JOIN parts p USING (window_start) GROUP BY ALL)
SELECT model, split, count(*) AS n_snapshots, avg(loss) AS focal_loss FROM losses GROUP BY model, split
"""


def evaluation_report(scored: DataFrame) -> DataFrame:
    """Validation-frozen F2 threshold per model; threshold and ranking metrics on validation and test."""
    best = M.best_threshold(scored.where(F.col("split") == "validation"), ["model"])
    held_out = scored.where(F.col("split").isin("validation", "test"))
    at_t = M.metrics_at_thresholds(held_out, KEYS, best, ["model"])
    ranking = M.ranking_metrics(held_out, KEYS).select(*KEYS, "roc_auc", F.col("average_precision").alias("pr_auc"))
    return at_t.join(ranking, KEYS).select(*KEYS, "threshold", "precision", "recall", "f1", "f2", "roc_auc", "pr_auc")


def evaluate_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of each model on validation and test at its validation-chosen F2 threshold, stored as JSON records."""
    return read_evaluation(spark, write_evaluation(spark, tables_dir, work_path(spark, "evaluation")))


def write_evaluation(spark: SparkSession, tables_dir: str, out_path: str) -> str:
    """Store the evaluation records as JSON lines (one small file)."""
    evaluation_report(scored_payments(spark, tables_dir)).coalesce(1).write.mode("overwrite").json(out_path)
    return out_path


EVALUATE_SPLITS_SQL = with_current(SCORED_CTE, _BEST, _POINTS, """
atk AS (
  SELECT s.model, s.split, b.threshold,
    count(*) FILTER (WHERE label = 1 AND score >= b.threshold) AS tp, count(*) FILTER (WHERE label = 0 AND score >= b.threshold) AS fp,
    count(*) FILTER (WHERE label = 1 AND score < b.threshold) AS fn
  FROM scored s JOIN best b USING (model) WHERE s.split IN ('validation', 'test') GROUP BY s.model, s.split, b.threshold),
prk AS (SELECT model, split, threshold, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
               CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM atk),
rank_m AS (SELECT model, split,
    CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(pos * (neg_below + 0.5 * neg)) / (max(P) * max(N)) END AS roc_auc,
    CASE WHEN max(P) > 0 THEN sum(pos / P * tp / (tp + fp)) END AS pr_auc
  FROM pts GROUP BY model, split)""") + """
SELECT p.model, p.split, p.threshold, p.precision, p.recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
  CASE WHEN 4 * precision + recall = 0 THEN 0.0 ELSE 5 * precision * recall / (4 * precision + recall) END AS f2,
  r.roc_auc, r.pr_auc
FROM prk p JOIN rank_m r USING (model, split)
"""


def compare_models(spark: SparkSession, tables_dir: str, baseline: str = BASELINE_MODEL) -> DataFrame:
    """Each model's test PR area and recall, and its relative gain over the baseline model."""
    test = evaluate_splits(spark, tables_dir).where(F.col("split") == "test").select("model", "pr_auc", "recall")
    base = test.where(F.col("model") == baseline).select(
        F.col("pr_auc").alias("_base_pr"), F.col("recall").alias("_base_recall"))
    row = base.first()
    base_pr, base_recall = (row[0], row[1]) if row else (None, None)

    def gain(col, b):
        if b is None or b == 0:
            return F.when(F.col("model") == baseline, F.lit(0.0)).otherwise(F.lit(None).cast("double"))
        return F.when(F.col("model") == baseline, F.lit(0.0)).otherwise((F.col(col) - F.lit(b)) / F.lit(b))

    return test.select("model", "pr_auc", "recall", gain("pr_auc", base_pr).alias("gain_pr_auc"),
                       gain("recall", base_recall).alias("gain_recall"))


COMPARE_MODELS_SQL = EVALUATE_SPLITS_SQL.replace("\nSELECT p.model, p.split,", ",\nev AS (SELECT p.model, p.split,", 1).rstrip() + """)
SELECT e.model, e.pr_auc, e.recall,
  CASE WHEN e.model = 'gbt_baseline' THEN 0.0 WHEN b.pr_auc IS NULL OR b.pr_auc = 0 THEN NULL ELSE (e.pr_auc - b.pr_auc) / b.pr_auc END AS gain_pr_auc,
  CASE WHEN e.model = 'gbt_baseline' THEN 0.0 WHEN b.recall IS NULL OR b.recall = 0 THEN NULL ELSE (e.recall - b.recall) / b.recall END AS gain_recall
FROM ev e LEFT JOIN (SELECT * FROM ev WHERE model = 'gbt_baseline' AND split = 'test') b ON true
WHERE e.split = 'test'
"""


def read_evaluation(spark: SparkSession, path: str) -> DataFrame:
    """Read metric records written by ``write_evaluation``."""
    schema = ("model string, split string, threshold double, precision double, recall double, f1 double, "
              "f2 double, roc_auc double, pr_auc double")
    return spark.read.schema(schema).json(path)


def write_scores(scores: DataFrame, path: str) -> str:
    """Store scores (model, split, txn_id, label, score) as Parquet partitioned by model and split."""
    scores.write.mode("overwrite").partitionBy("model", "split").parquet(path)
    return path


def read_scores(spark: SparkSession, path: str, model: str | None = None, split: str | None = None) -> DataFrame:
    """Read stored scores; a model or split filter prunes the partitions read."""
    df = spark.read.parquet(path)
    if model is not None:
        df = df.where(F.col("model") == model)
    if split is not None:
        df = df.where(F.col("split") == split)
    return df.select("model", TXN_ID, "label", "score", "split")
