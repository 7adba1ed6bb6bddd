"""Classification metrics over (label, score) rows, per group of key columns.

Inputs carry ``label`` (0/1), ``score`` and any grouping keys, typically
``model`` and ``split``. Threshold metrics are conditional counts in one
aggregation. Curve and ranking metrics first count positives and negatives
per distinct score (partial aggregation), then take running totals over the
scores with ``ordering.running_totals``, which spreads a group's scores over
value-range buckets instead of ordering them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import running_totals

LABEL = "label"
SCORE = "score"


def _ratio(num, den) -> F.Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def predicted(threshold, inclusive: bool = True) -> F.Column:
    s = F.col(SCORE)
    return (s >= threshold) if inclusive else (s > threshold)


def confusion_counts(df: DataFrame, keys: list[str], threshold: float = 0.5, inclusive: bool = True) -> DataFrame:
    """tp, fp, fn, tn per group, predicting positive at ``score >= threshold`` (``>`` if not inclusive)."""
    pos, pred = F.col(LABEL) == 1, predicted(threshold, inclusive)
    return df.groupBy(*keys).agg(
        F.count_if(pos & pred).alias("tp"), F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"), F.count_if(~pos & ~pred).alias("tn"))


def f_beta(precision: F.Column, recall: F.Column, beta: float) -> F.Column:
    b2 = beta * beta
    den = b2 * precision + recall
    return F.when(den == 0, F.lit(0.0)).otherwise((1 + b2) * precision * recall / den)


def threshold_metrics(conf: DataFrame, keys: list[str]) -> DataFrame:
    """Precision, recall, F1 and F2 from confusion counts; 0 on zero divisors."""
    p = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    with_pr = conf.select(*keys, p.alias("precision"), r.alias("recall"))
    return with_pr.select(*keys, "precision", "recall",
                          f_beta(F.col("precision"), F.col("recall"), 1.0).alias("f1"),
                          f_beta(F.col("precision"), F.col("recall"), 2.0).alias("f2"))


def class_report(conf: DataFrame, keys: list[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted averages."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))

    def cls(t, f_pos, f_neg):
        p, r = _ratio(t, t + f_pos), _ratio(t, t + f_neg)
        return p, r, f_beta(p, r, 1.0), (t + f_neg)

    p1, r1, f1, s1 = cls(tp, fp, fn)
    p0, r0, f0, s0 = cls(tn, fn, fp)
    total = tp + fp + fn + tn
    acc = _ratio(tp + tn, total)
    w = lambda a, b: F.when(total == 0, F.lit(0.0)).otherwise((a * s0 + b * s1) / total)
    rows = [
        ("0", p0, r0, f0, s0), ("1", p1, r1, f1, s1), ("accuracy", acc, acc, acc, total),
        ("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        ("weighted avg", w(p0, p1), w(r0, r1), w(f0, f1), total),
    ]
    return conf.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(n).alias("row_label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                 s.cast("long").alias("support")) for n, p, r, f, s in rows])))


def score_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Positives and negatives per distinct score, with the group's totals and running counts.

    Adds ``tp`` and ``fp``: rows scoring at or above this score, and
    ``neg_below``: negatives scoring strictly below it.
    """
    counts = df.groupBy(*keys, SCORE).agg(
        F.count_if(F.col(LABEL) == 1).alias("pos"), F.count_if(F.col(LABEL) != 1).alias("neg"))
    cum = running_totals(counts, keys, SCORE, ["pos", "neg"])
    if keys:
        joined = cum.join(counts.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")), keys)
    else:
        total_pos, total_neg = counts.agg(F.sum("pos"), F.sum("neg")).first()
        joined = cum.withColumns({"P": F.lit(total_pos or 0), "N": F.lit(total_neg or 0)})
    return joined.select(*keys, SCORE, "pos", "neg", "P", "N",
                         (F.col("P") - F.col("cum_pos") + F.col("pos")).alias("tp"),
                         (F.col("N") - F.col("cum_neg") + F.col("neg")).alias("fp"),
                         (F.col("cum_neg") - F.col("neg")).alias("neg_below"))


def pr_curve(df: DataFrame, keys: list[str]) -> DataFrame:
    """Precision and recall at every distinct score, plus the end point (recall 0, precision 1)."""
    sc = score_counts(df, keys)
    points = sc.select(*keys, F.col(SCORE).alias("threshold"),
                       (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                       F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("recall"))
    ends = df.select(*keys).distinct().select(*keys, F.lit(None).cast("double").alias("threshold"),
                                              F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return points.unionByName(ends)


def roc_curve(df: DataFrame, keys: list[str]) -> DataFrame:
    """False and true positive rates at every distinct score, plus the start point (0, 0)."""
    sc = score_counts(df, keys)
    points = sc.select(*keys, F.col(SCORE).alias("threshold"),
                       F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"),
                       F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"))
    starts = df.select(*keys).distinct().select(*keys, F.lit(None).cast("double").alias("threshold"),
                                                F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return points.unionByName(starts)


def ranking_metrics(df: DataFrame, keys: list[str]) -> DataFrame:
    """Average precision, trapezoid PR area and ROC area per group.

    Average precision sums recall steps times precision over distinct scores
    from the top. The trapezoid area joins consecutive curve points, the
    previous point being this one minus its own rows (the end point for the
    top score). ROC area is the chance that a positive outscores a negative,
    ties counting one half. Null where the needed class is absent.
    """
    sc = score_counts(df, keys)
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    prev_tp, prev_fp = F.col("tp") - F.col("pos"), F.col("fp") - F.col("neg")
    prev_prec = F.when(prev_tp + prev_fp == 0, F.lit(1.0)).otherwise(prev_tp / (prev_tp + prev_fp))
    step = F.when(F.col("P") > 0, F.col("pos") / F.col("P"))
    return sc.groupBy(*keys).agg(
        F.when(F.first("P") > 0, F.sum(step * prec)).alias("average_precision"),
        F.when(F.first("P") > 0, F.sum(step * (prec + prev_prec) / 2)).alias("pr_auc"),
        F.when((F.first("P") > 0) & (F.first("N") > 0),
               F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))) / (F.first("P") * F.first("N"))
               ).alias("roc_auc"))


def _clip(p: F.Column, eps: float) -> F.Column:
    return F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))


def log_loss(df: DataFrame, keys: list[str], eps: float = 1e-15) -> DataFrame:
    """Mean binary cross-entropy with probabilities clipped to [eps, 1 - eps]."""
    p = _clip(F.col(SCORE), eps)
    loss = F.when(F.col(LABEL) == 1, -F.log(p)).otherwise(-F.log(1 - p))
    return df.groupBy(*keys).agg(F.avg(loss).alias("log_loss"))


def focal_loss(df: DataFrame, keys: list[str], gamma: float = 2.0, alpha_pos: float = 0.75,
               alpha_neg: float = 0.25, eps: float = 1e-15) -> DataFrame:
    """Mean of ``alpha * (1 - p_t)^gamma * -ln(p_t)``, p_t the clipped probability of the true class."""
    pos = F.col(LABEL) == 1
    pt = _clip(F.when(pos, F.col(SCORE)).otherwise(1 - F.col(SCORE)), eps)
    alpha = F.when(pos, F.lit(alpha_pos)).otherwise(F.lit(alpha_neg))
    return df.groupBy(*keys).agg(F.avg(alpha * F.pow(1 - pt, gamma) * -F.log(pt)).alias("focal_loss"))


def default_grid(start: float = 0.05, stop: float = 0.90, step: float = 0.05) -> list[float]:
    """Thresholds start, start + step, ..., stop as exact decimals (no accumulated float error)."""
    n = int(round((stop - start) / step))
    return [round(start + i * step, 10) for i in range(n + 1)]


def best_threshold(df: DataFrame, keys: list[str], grid: list[float] | None = None,
                   beta: float = 2.0, fallback: float = 0.5, score_name: str = "f2") -> DataFrame:
    """The grid threshold with the highest F-beta (smallest on ties); ``fallback`` if all are 0.

    Scores are first counted per distinct value, so the grid expansion runs
    over score counts, not payments.
    """
    grid = grid or default_grid()
    counts = df.groupBy(*keys, SCORE).agg(
        F.count_if(F.col(LABEL) == 1).alias("pos"), F.count_if(F.col(LABEL) != 1).alias("neg"))
    totals = counts.groupBy(*keys).agg(F.sum("pos").alias("P"))
    per_t = (counts.select(*keys, SCORE, "pos", "neg", F.explode(F.array(*[F.lit(t) for t in grid])).alias("t"))
             .where(F.col(SCORE) >= F.col("t"))
             .groupBy(*keys, "t").agg(F.sum("pos").alias("tp"), F.sum("neg").alias("fp")))
    scored = per_t.join(totals, keys)
    p = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _ratio(F.col("tp"), F.col("P"))
    fb = scored.select(*keys, "t", f_beta(p, r, beta).alias("fb"))
    w = Window.partitionBy(*keys).orderBy(F.col("fb").desc(), F.col("t").asc())
    best = fb.withColumn("_k", F.row_number().over(w)).where(F.col("_k") == 1)
    groups = df.select(*keys).distinct()
    out = groups.join(best, keys, "left")
    ok = F.coalesce(F.col("fb"), F.lit(0.0)) > 0
    return out.select(*keys, F.when(ok, F.col("t")).otherwise(F.lit(fallback)).alias("threshold"),
                      F.when(ok, F.col("fb")).otherwise(F.lit(0.0)).alias(score_name))


def metrics_at_thresholds(df: DataFrame, keys: list[str], thresholds: DataFrame, on: list[str]) -> DataFrame:
    """Threshold metrics where each group's threshold comes from ``thresholds`` (joined on ``on``)."""
    joined = df.join(thresholds.select(*on, "threshold"), on)
    pos, pred = F.col(LABEL) == 1, F.col(SCORE) >= F.col("threshold")
    conf = joined.groupBy(*keys, "threshold").agg(
        F.count_if(pos & pred).alias("tp"), F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"), F.count_if(~pos & ~pred).alias("tn"))
    return threshold_metrics(conf, [*keys, "threshold"])
