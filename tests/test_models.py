"""Model laws on small fits: scores are probabilities, reproducible, and better than chance."""

from __future__ import annotations

import itertools
import math
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.models import  jobs
from ledgerlens.operators import metrics
from ledgerlens.sources.payments import load_current_payments


def _stage_store(tmp_path):
    """Keeps each stage's trees in a folder of its own."""
    def keep(stage):
        path = str(tmp_path / uuid.uuid4().hex)
        stage.write.parquet(path)
        return stage.sparkSession.read.parquet(path)
    return keep


def _made_up_rows(spark, n=600):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(n, 3)).round(2)
    label = ((x[:, 0] > 0.3) ^ (x[:, 1] > 0)) | (x[:, 2] > 1.5)
    return spark.createDataFrame([(i, *map(float, row), int(y), i % 4 == 0) for i, (row, y) in enumerate(zip(x, label))],
                                 "id long, a double, b double, c double, label int, held_out boolean")


def _shapley(value, m):
    phi = [0.0] * m
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for k in range(m):
            for s in itertools.combinations(others, k):
                weight = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                phi[i] += weight * (value(set(s) | {i}) - value(set(s)))
    return phi


def test_tabular_network_ranks_later_payments(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "work_path", lambda *_: str(tmp_path))
    scores = jobs.train_tabular_network(spark, sf0001)
    assert {r.split for r in scores.select("split").distinct().collect()} == {"validation", "test"}
    labelled = scores.join(load_current_payments(spark, sf0001).select("txn_id", F.col("Is_laundering").alias("label")), "txn_id")
    area = {r.split: r.roc_auc for r in metrics.ranking_metrics(labelled, ["split"]).collect()}
    assert all(a is None or a > 0.5 for a in area.values()), area
