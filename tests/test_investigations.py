"""Cases and trails on random made-up payments, against plain Python versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from ledgerlens.operators.trails import FirstInRange
from ledgerlens.plans import investigations
from test_operators import D0, payments


def _trails(rows) -> dict[int, list[int]]:
    usable = {r[0]: r for r in rows if r[4] > 0 and r[1] != r[2]}

    def when(r):
        hour, minute, second = (int(x) for x in r[5].split(":")) if r[5] else (0, 0, 0)
        return dt.datetime.combine(D0 + dt.timedelta(days=r[3]), dt.time(hour, minute, second))

    following = {}
    for p in usable.values():
        onward = [(when(q), q[0]) for q in usable.values() if q[1] == p[2] and 0.9 * p[4] <= q[4] <= p[4]
                  and dt.timedelta(0) < when(q) - when(p) <= dt.timedelta(hours=120)]
        if onward:
            following[p[0]] = min(onward)[1]
    out = {}
    for start in following.keys() - set(following.values()):
        trail = [start]
        while trail[-1] in following:
            trail.append(following[trail[-1]])
        if len(trail) >= 3:
            out[start] = trail
    return out


def test_trails_equal_brute_force(spark, several_partitions):
    draw = random.Random(3)
    clock = lambda: draw.choice([None, "00:00:00", f"{draw.randrange(24):02}:{draw.randrange(60):02}:00"])
    # account 1 is busy; the last 50 payments are one chain
    rows = [(i, draw.choice([1, 1, 2, 3, 4, 5]), draw.choice([1, 1, 2, 3, 4, 5]), draw.randrange(30),
             draw.choice([100.0, 95.0, 90.0, 85.5, 81.0, 0.0, -5.0, draw.uniform(50, 120)]), clock()) for i in range(600)]
    rows += [(1000 + i, 100 + i, 101 + i if i < 49 else 100, i, 1000.0 * 0.95**i, "12:00:00") for i in range(50)]
    found = {r.start_txn_id: r for r in investigations.layering(payments(spark, rows)).collect()}
    expected = _trails(rows)
    assert {start: r.txn_ids for start, r in found.items()} == expected
    long = found[1000]
    assert long.n_payments == 50 and long.returns and long.accounts == [*range(100, 150), 100]
    assert (long.start_amount, long.end_amount) == (1000.0, 1000.0 * 0.95**49)
    assert investigations.layering(payments(spark, rows[:1])).count() == 0


def test_first_value_in_range():
    draw = np.random.default_rng(1)
    for n in (0, 1, 5, 200):
        values = draw.integers(0, 50, n).astype(float)
        start, low = draw.integers(0, n + 1, 300), draw.integers(-5, 55, 300).astype(float)
        high = low + draw.integers(0, 4, 300)
        found = FirstInRange(values).find(start, low, high)
        expected = [next((i for i in range(s, n) if a <= values[i] <= b), n) for s, a, b in zip(start, low, high)]
        assert found.tolist() == expected


def _cases(alerts) -> dict[tuple, tuple]:
    case = {(m, account): account for m, _, _, a, b, _ in alerts for account in (a, b)}
    for _ in alerts:
        for m, _, _, a, b, _ in alerts:
            case[m, a] = case[m, b] = min(case[m, a], case[m, b])
    accounts, members = defaultdict(int), defaultdict(list)
    for (m, _), number in case.items():
        accounts[m, number] += 1
    for alert in alerts:
        members[alert[0], case[alert[0], alert[3]]].append(alert)
    return {(m, a[1]): (number, accounts[m, number], len(own), pytest.approx(sum(x[5] for x in own)))
            for (m, number), own in members.items() for a in own}


@pytest.mark.parametrize("swapped", [False, True])
def test_cases_equal_brute_force(spark, several_partitions, swapped):
    draw = random.Random(4)
    alerts = [(draw.choice("xy"), i, 0.9, draw.randrange(60), draw.randrange(60), float(i)) for i in range(50)]
    alerts += [("x", 100 + i, 0.9, 200 + i, 201 + i, 1.0) for i in range(30)] + [("y", 200 + i, 0.9, 300, 301 + i, 1.0) for i in range(30)]
    alerts += [("x", 300, 0.5, 999, 999, 2.0)]
    columns = ["Receiver_account", "Sender_account"] if swapped else ["Sender_account", "Receiver_account"]
    table = spark.createDataFrame(alerts, f"model string, txn_id long, score double, {columns[0]} long, {columns[1]} long, Amount double")
    found = {(r.model, r.txn_id): (r.case_id, r.case_accounts, r.case_alerts, r.case_amount)
             for r in investigations.group_alerts(table).collect()}
    assert found == _cases(alerts)
    assert found["x", 300] == (999, 1, 1, 2.0)


def test_recall_by_typology_adds_up_to_the_models_recall(spark, sf0001):
    from ledgerlens.plans.evaluation import evaluate_splits

    rows = investigations.recall_by_typology(spark, sf0001).collect()
    for whole in evaluate_splits(spark, sf0001).collect():
        own = [r for r in rows if (r.model, r.split) == (whole.model, whole.split)]
        positive = sum(r.n_positive for r in own)
        assert (sum(r.n_caught for r in own) / positive if positive else 0) == pytest.approx(whole.recall)
        assert all((r.missed_amount == 0) == (r.n_caught == r.n_positive) for r in own)
