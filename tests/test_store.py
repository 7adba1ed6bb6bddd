"""The date-partitioned payment store: merges rewrite only touched dates and replays change nothing."""

from __future__ import annotations

import datetime as dt

from ledgerlens.schema import PAYMENT_SCHEMA
from ledgerlens.sources import store
from ledgerlens.sources.payments import current_payments

D1, D2, D3 = dt.date(2023, 1, 2), dt.date(2023, 1, 3), dt.date(2023, 1, 4)


def payment(txn, day, amount, hour, sender=1, receiver=2):
    # made-up payments; ``hour`` orders the versions of one payment by ingest time
    return (txn, "10:00:00", day, sender, receiver, amount, "US dollar", "US dollar", "USA", "USA",
            "Cash", 0, "Normal_Cash", dt.datetime(2023, 2, 1, hour))


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_rewrites_touched_dates_only(spark, tmp_path):
    root = str(tmp_path / "store")
    first = [payment(1, D1, 10.0, 1), payment(2, D1, 20.0, 1), payment(3, D2, 30.0, 1), payment(4, D3, 40.0, 1)]
    store.ingest(spark, spark.createDataFrame(first, PAYMENT_SCHEMA), root)
    assert store.read_manifest(spark, root, 1) == {store.part_name(d): 1 for d in (D1, D2, D3)}

    # payment 3 is corrected onto D1, so D2 is left empty; payment 5 has no date and is quarantined;
    # an older version of payment 4 arrives late and must not win; D3 is never rewritten.
    batch = [payment(3, D1, 31.0, 2), payment(5, None, 50.0, 2), payment(4, D3, 39.0, 0), payment(4, D3, 39.0, 0)]
    batch_df = spark.createDataFrame(batch, PAYMENT_SCHEMA)
    raw = spark.createDataFrame(first + batch, PAYMENT_SCHEMA)
    assert store.upsert_batch(spark, root, batch_df) == 2
    manifest = store.read_manifest(spark, root, 2)
    assert manifest == {store.part_name(D1): 2, store.part_name(D3): 2, store.part_name(None): 2}
    assert rows_of(store.read_current(spark, root)) == rows_of(current_payments(raw))
    assert [r.txn_id for r in store.read_quarantine(spark, root).collect()] == [5]

    # replaying version 2 from version 1, and merging the same batch again, change nothing
    assert store.upsert_batch(spark, root, batch_df, version=2) == 2
    assert store.upsert_batch(spark, root, batch_df) == 3
    assert rows_of(store.read_current(spark, root)) == rows_of(current_payments(raw))
    assert store.store_versions(spark, root) == [1, 2, 3]

    # a batch on a new date adds that date and leaves every other date at its version
    later = spark.createDataFrame([payment(6, D3 + dt.timedelta(days=1), 60.0, 3)], PAYMENT_SCHEMA)
    store.upsert_batch(spark, root, later)
    newest = store.read_manifest(spark, root, 4)
    assert newest[store.part_name(D3 + dt.timedelta(days=1))] == 4
    assert {p: v for p, v in newest.items() if v != 4} == store.read_manifest(spark, root, 3)
    assert store.read_latest_rows(spark, root, below=4).count() == 5
    assert store.read_latest_rows(spark, root).count() == 6
