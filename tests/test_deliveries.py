"""Deliveries are loaded whole or refused whole, also when a load is lost half-way or rows change under it."""

from __future__ import annotations

import datetime as dt
import logging

import pytest

from ledgerlens.schema import PAYMENT_SCHEMA
from ledgerlens.sources import deliveries, store

DAY = dt.date(2023, 1, 2)


def payment(txn, time, ingest_day, date=DAY):
    # made-up payments; some times are malformed on purpose
    return (txn, time, date, 1, 2, 10.0, "US dollar", "US dollar", "USA", "USA", "Cash", 0, "Normal_Cash",
            dt.datetime(2023, 2, ingest_day, 23, 59, 59, tzinfo=dt.timezone.utc))


def table(spark, rows):
    return spark.createDataFrame(rows, PAYMENT_SCHEMA)


def loaded(spark, root):
    return sorted((r.txn_id, r.event_time) for r in deliveries.read_deliveries(spark, root).collect())


@pytest.mark.parametrize("time", ["", " ", "10:00:00 ", " 10:00:00", "10:00:00\n", "1:00:00", "24:00:00", "10:60:00", "10:00", "x"])
def test_only_exact_times_are_good(spark, time):
    rows = [payment(7, time, 1), payment(5, "23:59:59", 1), payment(3, time, 1), payment(1, time, 2, date=None), payment(2, None, 2)]
    found = {r.delivery_date.day: tuple(r)[1:] for r in deliveries.check_deliveries(table(spark, rows)).collect()}
    assert found == {1: (3, 2, 3, False), 2: (2, 0, None, True)}


def test_refused_deliveries_leave_nothing(spark, tmp_path, caplog):
    root = str(tmp_path / "loaded")
    noon = dt.datetime.combine(DAY, dt.time(12))
    first = [payment(1, "12:00:00", 1), payment(1, "12:00:00", 1), payment(2, None, 1), payment(3, "12:00:00", 2), payment(4, "noon", 2)]
    with caplog.at_level(logging.ERROR):
        deliveries.load_deliveries(table(spark, first), root)
    assert "2023-02-02" in caplog.text and "txn_id 4" in caplog.text and "2023-02-01" not in caplog.text
    assert sorted(loaded(spark, root), key=str) == [(1, noon), (1, noon), (2, None)]

    # the second delivery comes again, mended; the first comes again with a bad time and is withdrawn
    again = [payment(3, "12:00:00", 2), payment(4, "12:00:00", 2), payment(1, "12:00:0", 1)]
    deliveries.load_deliveries(table(spark, again), root)
    assert loaded(spark, root) == [(3, noon), (4, noon)]
    assert deliveries.load_deliveries(table(spark, []), root).count() == 0
    assert loaded(spark, root) == [(3, noon), (4, noon)]


def test_a_lost_load_changes_nothing(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "loaded")
    noon = dt.datetime.combine(DAY, dt.time(12))
    deliveries.load_deliveries(table(spark, [payment(1, "12:00:00", 1)]), root)
    later = table(spark, [payment(2, "12:00:00", 2)])
    reach = store.filesystem

    def lose_new_version(spark, path):
        if path == store.version_path(root, 2):
            raise OSError("made-up loss after the rows are written, before the manifest")
        return reach(spark, path)

    with monkeypatch.context() as lost:
        lost.setattr(store, "filesystem", lose_new_version)
        with pytest.raises(OSError):
            deliveries.load_deliveries(later, root)
    assert loaded(spark, root) == [(1, noon)]
    deliveries.load_deliveries(later, root)
    assert loaded(spark, root) == [(1, noon), (2, noon)]


def test_rows_that_turn_bad_after_the_check_stop_the_load(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "loaded")
    passed = deliveries.check_deliveries(table(spark, [payment(1, "12:00:00", 1)]))
    monkeypatch.setattr(deliveries, "check_deliveries", lambda raw: passed)
    with pytest.raises(Exception, match="no strict timestamp in payment 1"):
        deliveries.load_deliveries(table(spark, [payment(1, "12:00", 1)]), root)
    assert loaded(spark, root) == []
