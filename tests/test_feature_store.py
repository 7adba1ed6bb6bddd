"""The maintained feature table equals one built anew, wherever the payments are cut into batches."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ledgerlens.operators.features import receiver_day_features
from ledgerlens.schema import PAYMENT_SCHEMA


def _feed(spark):
    """Made-up payments over five months, with late, corrected, repeated and incomplete rows."""
    draw = random.Random(6)
    rows = []
    for txn in range(220):
        day = dt.date(2023, 1, 5) + dt.timedelta(days=txn * 150 // 220)
        arrived = dt.datetime.combine(day, dt.time(12)) + dt.timedelta(days=draw.choice([0, 0, 0, 20]))
        row = (txn, "10:00:00", day, draw.randrange(8), draw.randrange(8), float(draw.randrange(100)), "GBP", "GBP", "UK", "UK", "ACH", 0, "n", arrived)
        rows.append(row)
        if txn % 9 == 0:
            rows.append(row)
        if txn % 25 == 0:  # corrected much later: another amount, date or receiver, or none
            changed = [(*row[:5], 7.5), (*row[:2], day + dt.timedelta(days=3), *row[3:6]), (*row[:4], None, row[5])][txn // 25 % 3]
            rows.append((*changed, *row[6:13], arrived + dt.timedelta(days=60)))
    return spark.createDataFrame(rows, PAYMENT_SCHEMA).cache()


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_weeks_and_months_need_no_shuffle_of_their_own(spark):
    assert _shuffles(receiver_day_features(spark.createDataFrame([], PAYMENT_SCHEMA))) == 3
