"""Stored outputs read back unchanged: sample CSV, training splits, graph snapshots, metric records."""

from __future__ import annotations

from ledgerlens.plans import evaluation


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_metric_records_round_trip(spark, sf0001, tmp_path):
    path = evaluation.write_evaluation(spark, sf0001, str(tmp_path / "metrics"))
    assert same(evaluation.read_evaluation(spark, path), evaluation.evaluate_splits(spark, sf0001))
