"""Hand-worked cases for the operators, on small tables built here."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.columns import md5_bucket, normalize_location
from ledgerlens.operators import cycles, features, metrics, ordering, splits
from ledgerlens.plans import profiling
from ledgerlens.schema import PAYMENT_SCHEMA

D0 = dt.date(2023, 3, 7)


def payments(spark, rows):
    """Rows of (txn_id, sender, receiver, day offset, amount[, time]) as a payments table."""
    full = []
    for r in rows:
        txn, s, rcv, day, amount = r[:5]
        time = r[5] if len(r) > 5 else "12:00:00"
        date = D0 + dt.timedelta(days=day) if isinstance(day, int) else day
        full.append((txn, time, date, s, rcv, float(amount), "GBP", "GBP", "UK", "UK", "ACH", 0, "normal",
                     dt.datetime(2023, 3, 7)))
    return spark.createDataFrame(full, PAYMENT_SCHEMA)


def by_id(df, col):
    return [r[col] for r in df.orderBy("txn_id").collect()]


def test_forward_and_trailing_fan_in(spark):
    df = payments(spark, [(1, 10, 99, 0, 1), (2, 11, 99, 30, 1), (3, 12, 99, 31, 1)])
    fwd = features.add_rolling_fan_features(df)
    assert by_id(fwd, "fanin_30d") == [2, 2, 1]
    assert by_id(fwd, "daily_recieve") == [1, 2, 1]
    assert by_id(fwd, "daily_receive") == [1, 1, 1]
    trail = features.add_trailing_fan_features(df)
    assert by_id(trail, "fanin_30d_trailing") == [1, 2, 2]


def test_fan_in_counts_a_sender_once_across_days(spark):
    df = payments(spark, [(1, 10, 99, 0, 1), (2, 10, 99, 5, 1), (3, 11, 99, 40, 1), (4, 10, 99, 40, 1)])
    assert by_id(features.add_rolling_fan_features(df), "fanin_30d") == [1, 1, 2, 2]


def test_pair_counts_monthly_flows_and_dispersion(spark):
    df = payments(spark, [(1, 1, 2, 0, 10), (2, 1, 2, 0, 10), (3, 2, 1, 0, 10)])
    assert by_id(features.add_daily_pair_count(df), "back_and_forth_transfers") == [2, 2, 1]
    df = payments(spark, [(1, 1, 2, 0, 10), (2, 1, 3, 1, 30), (3, 4, 2, 2, 50)])
    flows = features.add_monthly_flows(df).orderBy("txn_id").first()
    assert (flows.monthly_receive, flows.monthly_send, flows.sent_to_received_ratio_monthly) == (60.0, 40.0, 1.5)
    disp = by_id(features.add_amount_dispersion(df), "amount_dispersion_std")
    assert disp[0] == pytest.approx(14.142136, abs=1e-6) and disp[2] == 0.0


def test_weekly_activity_uses_monday_weeks(spark):
    df = payments(spark, [(1, 1, 2, dt.date(2022, 12, 31), 1), (2, 1, 3, dt.date(2023, 1, 1), 1),
                          (3, 1, 4, dt.date(2023, 1, 2), 1)])
    assert by_id(features.add_activity_counts(df), "weekly_sender_transaction") == [2, 2, 1]


def test_few_rows_are_left_to_sort_for_the_smallest(spark):
    df = spark.range(50_000).select(F.when(F.col("id") > 2, F.col("id") * 7 % 50_000).alias("k"), F.col("id").alias("v")).repartition(8)
    keys = [None] * 3 + sorted(i * 7 % 50_000 for i in range(3, 50_000))
    assert [r.k for r in ordering.smallest(df, 500, "k").collect()] == keys[:500]
    assert 500 <= ordering.up_to_rank(df, 500, "k").count() < 520
    twice = df.limit(20).unionByName(df.limit(20))
    assert ordering.smallest(twice, 100, "k").count() == 40 and ordering.smallest(df.limit(0), 5, "k").isEmpty()


def test_asof_match_forward_and_backward(spark):
    left = spark.createDataFrame([(1, 1), (1, 5), (1, 9)], "k int, d int")
    right = spark.createDataFrame([(1, 5, 5), (1, 7, 7)], "k int, d int, v int").select(
        "k", "d", F.struct("v").alias("p"))
    fwd = {r.d: r.p.v if r.p else None for r in ordering.asof_match(left, right, ["k"], "d", "p", "forward").collect()}
    back = {r.d: r.p.v if r.p else None for r in ordering.asof_match(left, right, ["k"], "d", "p", "backward").collect()}
    assert fwd == {1: 5, 5: 5, 9: None}
    assert back == {1: None, 5: 5, 9: 7}


def test_next_outflow_includes_same_day_and_self_payment(spark):
    df = payments(spark, [(1, 1, 2, 0, 5), (2, 2, 3, 0, 7), (3, 2, 3, 0, 8), (4, 3, 3, 2, 9), (5, 3, 9, 1, 1)])
    rows = {r.txn_id: r for r in features.add_next_outflow(df).collect()}
    assert (rows[1].next_txn_id, rows[1].days_to_next) == (2, 0)
    assert rows[2].next_txn_id == 5 and rows[4].next_txn_id == 4
    assert rows[5].next_txn_id is None


def test_cycle_counts(spark):
    a, b, c, d, e = 1, 2, 3, 4, 5
    df = payments(spark, [(1, a, b, 0, 1), (2, a, b, 1, 1), (3, b, a, 2, 1), (4, b, c, 3, 1), (5, c, a, 4, 1),
                          (6, d, d, 5, 1), (7, e, a, 6, 1)])
    per_sender = {r.Sender_account: r.circular_transaction_count for r in cycles.add_cycle_counts(df).collect()}
    assert per_sender == {a: 2, b: 2, c: 1, d: 1, e: 0}


def test_cycles_do_not_cross_months(spark):
    df = payments(spark, [(1, 1, 2, dt.date(2023, 1, 31), 1), (2, 2, 1, dt.date(2023, 2, 1), 1)])
    assert by_id(cycles.add_cycle_counts(df), "circular_transaction_count") == [0, 0]


def test_long_ring_and_max_length(spark):
    ring = [(i + 1, 100 + i, 100 + (i + 1) % 12, 0, 1) for i in range(12)]
    df = payments(spark, ring)
    assert set(by_id(cycles.add_cycle_counts(df), "circular_transaction_count")) == {1}
    assert set(by_id(cycles.add_cycle_counts(df, max_length=6), "circular_transaction_count")) == {0}


def test_cycles_match_brute_force(spark):
    import itertools
    import random
    rnd = random.Random(7)
    edges = {(rnd.randrange(7), rnd.randrange(7)) for _ in range(18)}
    df = payments(spark, [(i + 1, s, r, 0, 1) for i, (s, r) in enumerate(sorted(edges))])
    got = {r.account: r.n_cycles for r in cycles.cycles_per_account(df).collect()}
    expected = {}
    nodes = sorted({x for e in edges for x in e})
    for k in range(1, len(nodes) + 1):
        for combo in itertools.permutations(nodes, k):
            if combo[0] != min(combo):
                continue
            if all((combo[i], combo[(i + 1) % k]) in edges for i in range(k)):
                for n in combo:
                    expected[n] = expected.get(n, 0) + 1
    assert got == expected


def _shuffled_grid(df) -> bool:
    """Whether rows made by a generator are shuffled afterwards."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return "Join" in plan.split("Generate")[0]


def test_time_parsing_and_calendar_flags(spark):
    df = payments(spark, [(1, 1, 2, dt.date(2023, 3, 10), 1, "05:00:00"), (2, 1, 2, dt.date(2023, 3, 11), 1, " 06:00:00"),
                          (3, 1, 2, dt.date(2023, 3, 12), 1, "21:59:59"), (4, 1, 2, dt.date(2023, 3, 12), 1, "25:61:00"),
                          (5, 1, 2, dt.date(2023, 3, 12), 1, None), (6, 1, 2, dt.date(2023, 3, 12), 1, "22:00:00\t")])
    cal = features.add_calendar_parts(df)
    assert by_id(cal, "is_weekend") == [0, 1, 1, 1, 1, 1]
    assert by_id(features.add_calendar_parts(df, weekend_days=(5, 6)), "is_weekend") == [1, 1, 0, 0, 0, 0]
    assert by_id(cal, "is_night") == [1, 0, 0, 0, 0, 1]
    assert by_id(cal, "hour") == [5, 6, 21, None, None, 22]
    parsed = {r.txn_id: r for r in features.parse_payment_timestamp(df).collect()}
    assert parsed[4].event_time is None and parsed[2].event_time == dt.datetime(2023, 3, 11, 6)
    bad_only = payments(spark, [(1, 1, 2, dt.date(2023, 3, 10), 1, "n/a"), (2, 1, 2, dt.date(2023, 3, 11), 1, "")])
    assert [r.event_time for r in features.parse_payment_timestamp(bad_only).orderBy("txn_id").collect()] == [
        dt.datetime(2023, 3, 10), dt.datetime(2023, 3, 11)]


def test_normalize_location(spark):
    df = spark.createDataFrame([("GB",), ("u.k.",), ("UAE",), (" great  britain ",), (None,)], "loc string")
    got = [r.n for r in df.select(normalize_location("loc").alias("n")).collect()]
    assert got == ["United Kingdom", "United Kingdom.", "Uae", "United Kingdom", None]


def test_md5_bucket_matches_hashlib(spark):
    values = [1000007267, 9990000001, 0, 123456789012345, None]
    df = spark.createDataFrame([(v,) for v in values], "a long")
    got = [r.b for r in df.select(md5_bucket("a", 262144).alias("b")).collect()]
    expected = [int(hashlib.md5(str(v).encode()).hexdigest(), 16) % 262144 if v is not None else 0 for v in values]
    assert got == expected


def test_date_split_and_snapshot_split():
    assert splits.snapshot_split_sizes(46) == (32, 7, 7)
    assert splits.snapshot_split_sizes(90)[0] == 62


def test_date_split_counts(spark):
    df = spark.createDataFrame([(i, D0 + dt.timedelta(days=i)) for i in range(100)], "txn_id long, Date date")
    counts = {r.split: r["count"] for r in splits.add_date_split(df).groupBy("split").count().collect()}
    assert counts == {"train": 29, "validation": 35, "test": 36}


SCORES = [(1, 0.9), (0, 0.9), (1, 0.5), (0, 0.1)]


def test_threshold_and_ranking_metrics(spark):
    df = spark.createDataFrame([("m", lab, s) for lab, s in SCORES], "model string, label int, score double")
    conf = metrics.confusion_counts(df, ["model"]).first()
    assert (conf.tp, conf.fp, conf.fn, conf.tn) == (2, 1, 0, 1)
    strict = metrics.confusion_counts(df, ["model"], inclusive=False).first()
    assert (strict.tp, strict.fp, strict.fn, strict.tn) == (1, 1, 1, 1)
    tm = metrics.threshold_metrics(metrics.confusion_counts(df, ["model"]), ["model"]).first()
    assert tm.f2 == pytest.approx(0.909091, abs=1e-6)
    rk = metrics.ranking_metrics(df, ["model"]).first()
    assert rk.average_precision == pytest.approx(0.583333, abs=1e-6)
    assert rk.pr_auc == pytest.approx(0.666667, abs=1e-6)
    assert rk.roc_auc == pytest.approx(0.625)


def test_metrics_with_one_class(spark):
    df = spark.createDataFrame([("m", 0, 0.2), ("m", 0, 0.7)], "model string, label int, score double")
    rk = metrics.ranking_metrics(df, ["model"]).first()
    assert rk.average_precision is None and rk.roc_auc is None
    best = metrics.best_threshold(df, ["model"]).first()
    assert (best.threshold, best.f2) == (0.5, 0.0)


def test_published_test_metrics_from_counts(spark):
    conf = spark.createDataFrame([("m", 1337, 309, 304, 0)], "model string, tp long, fp long, fn long, tn long")
    m = metrics.threshold_metrics(conf, ["model"]).first()
    assert (round(m.precision, 4), round(m.recall, 4), round(m.f1, 4), round(m.f2, 4)) == (0.8123, 0.8147, 0.8135, 0.8143)


def test_running_totals_across_ranges(spark, several_partitions):
    df = spark.createDataFrame([(g, v, 1) for g in ("a", None) for v in range(500)], "g string, v long, one int")
    out = ordering.running_totals(df, ["g"], "v", ["one"]).collect()
    assert len(out) == 1000 and all(r.cum_one == r.v + 1 for r in out)
    whole = ordering.running_totals(df.where("g = 'a'"), [], "v", ["one"]).collect()
    assert len(whole) == 500 and all(r.cum_one == r.v + 1 for r in whole)
    assert ordering.running_totals(df.limit(0), ["g"], "v", ["one"]).count() == 0


def test_sample_rows_exact_and_reproducible(spark):
    df = spark.range(1000).withColumnRenamed("id", "txn_id")
    first = [r.txn_id for r in splits.sample_rows(df, 100, 42).collect()]
    assert len(set(first)) == 100
    assert first == [r.txn_id for r in splits.sample_rows(df, 100, 42).collect()]
    assert splits.sample_rows(df, 5000, 1).count() == 1000


def test_weighted_resample_share(spark):
    rows = [(i, 1 if i < 50 else 0) for i in range(5000)]
    df = spark.createDataFrame(rows, "txn_id long, Is_laundering int")
    draws = splits.weighted_resample(df, seed=3)
    assert draws.count() == 5000
    assert draws.join(df, ["txn_id", "Is_laundering"], "left_anti").count() == 0
    c0, c1, p = 4950, 50, 0.7
    expected = c1 ** (1 - p) / (c0 ** (1 - p) + c1 ** (1 - p))
    share = draws.where("Is_laundering = 1").count() / 5000
    sd = (expected * (1 - expected) / 5000) ** 0.5
    assert abs(share - expected) < 4 * sd
    again = splits.weighted_resample(df, seed=3).orderBy("draw").collect()
    assert again == draws.orderBy("draw").collect()


def test_exact_medians_hot_and_small_groups(spark, several_partitions):
    import random
    rnd = random.Random(5)
    rows = [("hot", float(rnd.randint(-50, 500))) for _ in range(3001)] + [("hot2", float(x)) for x in range(1000)]
    rows += [("small", 1.0), ("small", 4.0), ("single", 7.0), ("nulls", None), ("nulls", 2.0), (None, 3.0), (None, 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.m for r in ordering.exact_medians(df, ["g"], "v", "m").collect()}
    expected = {r.g: r.m for r in df.where("v is not null").groupBy("g").agg(F.median("v").alias("m")).collect()}
    assert got == expected


def test_prune_collinear_judges_every_engineered_input(spark, sf0001):
    found = {r.feature: r for r in profiling.prune_collinear(spark, sf0001).collect()}
    assert len(found) == 24
    assert {"cross_border", "fan_in_out_ratio", "amount_dispersion_std", "daily_sender_transaction"} < set(found)
    assert found["month"].kept and not found["day_of_year"].kept and found["day_of_year"].dropped_for == "month"


def test_strided_windows_with_unit_stride_equal_forward_counts(spark):
    import random
    rnd = random.Random(3)
    rows = [(i + 1, rnd.randint(1, 6), rnd.choice([50, 51, 52]), rnd.randint(0, 80), 1) for i in range(150)]
    df = payments(spark, rows)
    strided = features.add_strided_fan_in(df, period=30, stride=1, name="fin")
    forward = features.add_rolling_fan_features(df)
    assert by_id(strided, "fin") == by_id(forward, "fanin_30d")
    weekly = features.add_strided_fan_in(df, period=30, stride=7, name="fin")
    matched = weekly.where(F.col("matched_window_start").isNotNull())
    assert matched.where(F.col("matched_window_start") < F.col("Date")).count() == 0


def test_window_feature_specs(spark):
    df = payments(spark, [(1, 10, 99, 0, 1), (2, 11, 99, 30, 1), (3, 12, 99, 31, 1)])
    out = features.window_features(df, [
        {"kind": "rolling", "name": "fin", "account": "Receiver_account", "counterparty": "Sender_account"},
        {"kind": "rolling", "name": "fin_back", "direction": "trailing"},
        {"kind": "pair"}, {"kind": "monthly"}])
    assert by_id(out, "fin") == [2, 2, 1] and by_id(out, "fin_back") == [1, 2, 2]
    assert by_id(out, "back_and_forth_transfers") == [1, 1, 1]
    with pytest.raises(ValueError):
        features.window_features(df, [{"kind": "hourly"}])


def test_scores_and_metrics_round_trip(spark, tmp_path):
    from ledgerlens.plans import evaluation
    scores = spark.createDataFrame([("m", 1, 1, 0.9, "test"), ("m", 2, 0, 0.1, "validation"),
                                    ("n", 3, 1, None, "test")],
                                   "model string, txn_id long, label int, score double, split string")
    path = evaluation.write_scores(scores, str(tmp_path / "scores"))
    back = evaluation.read_scores(spark, path)
    assert sorted(back.collect()) == sorted(scores.select(*back.columns).collect())
    assert [r.txn_id for r in evaluation.read_scores(spark, path, model="m", split="test").collect()] == [1]


def test_time_with_a_trailing_newline_is_not_valid(spark):
    from ledgerlens.functions.columns import valid_time_text

    rows = spark.createDataFrame([("12:00:00",), (" 12:00:00 ",), ("12:00:00\n",)], "Time string")
    assert [r[0] for r in rows.select(valid_time_text("Time")).collect()] == ["12:00:00", "12:00:00", None]


def test_trailing_windows_with_a_stride_are_refused(spark):
    from ledgerlens.operators.features import window_features

    spec = {"kind": "rolling", "name": "fan", "stride": 7, "direction": "trailing"}
    with pytest.raises(ValueError, match="only look forward"):
        window_features(spark.createDataFrame([], "txn_id long"), [spec])
