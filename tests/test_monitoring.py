"""Calibration, the joint score and input drift on small made-up tables, against plain Python versions."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.calibration import apply_steps, fit_steps


def _best_rising(points):
    """The probability at each distinct score by the max-min formula over all score ranges."""
    scores = sorted({s for s, _ in points})
    by = [[y for s, y in points if s == score] for score in scores]
    mean = lambda a, b: np.mean([y for part in by[a:b + 1] for y in part])
    return {score: max(min(mean(a, b) for b in range(i, len(by))) for a in range(i + 1)) for i, score in enumerate(scores)}


def test_calibration_equals_brute_force(spark, several_partitions):
    draw = random.Random(5)
    rows = [("a", s, int(draw.random() < s)) for s in (round(draw.random(), 2) for _ in range(300))]
    rows += [("b", 0.1, 0), ("b", 0.2, 1), ("b", 0.3, 0), ("b", 0.4, 1), ("c", 0.5, 1), ("d", 0.1, 1), ("d", 0.9, 0)]
    steps = fit_steps(spark.createDataFrame(rows, "model string, score double, label int"), "model").checkpoint()
    asked = [(m, i, s) for i, (m, s) in enumerate((m, s) for m in "abcde" for s in [0.0, 0.1, 0.2, 0.35, 0.35, 0.4, 0.77, 1.0])]
    found = apply_steps(spark.createDataFrame(asked, "model string, txn_id long, score double"), steps, "model").collect()
    assert len(found) == 32  # model e has nothing to learn from
    for r in found:
        best = _best_rising([(s, y) for m, s, y in rows if m == r.model])
        below = [s for s in best if s <= r.score]
        assert r.probability == pytest.approx(best[max(below) if below else min(best)]), r
    assert fit_steps(steps.limit(0).withColumn("label", F.lit(0)), "model").count() == 0
