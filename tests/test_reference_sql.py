"""Every job that has reference SQL returns the same rows as DuckDB on the stored tables.

A job's reference SQL is the module constant named after it in capitals with
an ``_SQL`` suffix.
"""

from __future__ import annotations

import pytest
from ledgerlens.plans import features, profiling


def test_feature_table_agrees_with_feature_jobs(spark, sf0001):
    from pyspark.sql import functions as F
    table = features.build_feature_table(spark, sf0001)
    parts = [features.rolling_fan_features, features.monthly_flow_features, features.daily_pair_count,
             features.sender_amount_dispersion, features.account_activity_counts, features.monthly_cycle_counts,
             features.calendar_risk_flags]
    for job in parts:
        part = job(spark, sf0001)
        types = dict(part.dtypes)
        cols = [F.round(c, 6).alias(c) if types[c] == "double" else F.col(c) for c in part.columns]
        a, b = table.select(*cols), part.select(*cols)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, job.__name__


def test_model_input_correlations(spark, sf0001):
    import numpy as np
    from ledgerlens.operators.splits import add_date_split
    table = add_date_split(features.build_feature_table(spark, sf0001)).where("split = 'train'")
    columns = [*profiling.MODEL_INPUTS, "Is_laundering"]
    with np.errstate(all="ignore"):
        expected = table.select(*columns).toPandas().dropna().astype(float).corr()
    found = profiling.model_input_correlations(spark, sf0001).collect()
    assert [(r.feature_a, r.feature_b) for r in found] == [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    for r in found:
        e = expected.loc[r.feature_a, r.feature_b]
        assert (r.r is None and np.isnan(e)) or r.r == pytest.approx(e, abs=1e-9), r
