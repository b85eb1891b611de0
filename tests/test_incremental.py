"""Incremental merges end equal to a full rebuild, whatever the split of runs."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from paysignal.operators import edges as E
from paysignal.operators import ingest as I
from paysignal.operators.features import transaction_features
from paysignal.operators.scorers import TextScorers
from paysignal.plans import incremental
from paysignal.plans.incremental import EdgeMonthStore, rebuild_month
from paysignal.sources.tables import Tables
from tests.helpers import raw_payments
from tests.test_pipeline import scorers as small_scorers


def _rows(df, cols):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())


def test_merge_runs_equal_full_rebuild(spark, small_dir, scratch_dir):
    t = Tables(spark, small_dir)
    sc = TextScorers.from_tables(t.sentiment_lexicon, t.class_weights)
    payments = t.payments
    store = EdgeMonthStore(spark, f"{scratch_dir}/store", sc)
    cuts = sorted(payments.select(F.percentile_approx("loaded_at", [0.3, 0.7], 1000)).first()[0])
    for until in cuts:
        store.merge(payments, until)
    # Repeating a finished run changes nothing.
    assert store.merge(payments, cuts[-1]) == 0
    store.merge(payments)
    expected = E.edge_month_features(transaction_features(I.clean_payments(payments), sc))
    cols = expected.columns
    assert _rows(store.edge_months(), cols) == _rows(expected, cols)
    clean_cols = I.CLEAN_COLUMNS
    assert _rows(store.clean(), clean_cols) == _rows(I.clean_payments(payments), clean_cols)


# Versions of two payments, made up for the test; one correction arrives
# before an older version of the same payment.
ORDERED = [
    (1, "rent", 1, 2, "2023-01-05 10:00:00", "10", "2023-01-05 11:00:00"),
    (1, "rent", 1, 2, "2023-02-05 10:00:00", "20", "2023-02-10 11:00:00"),
    (2, "gift", 3, 4, "2023-01-06 10:00:00", "5", "2023-01-06 11:00:00"),
    (2, "gift", None, 4, "2023-01-06 10:00:00", "5", "2023-01-20 11:00:00"),
]


def test_versions_apply_in_load_order_whatever_the_arrival(spark, scratch_dir):
    sc = small_scorers(spark)
    store = EdgeMonthStore(spark, f"{scratch_dir}/store", sc)
    newest = raw_payments(spark, [ORDERED[1], ORDERED[3]])
    oldest = raw_payments(spark, [ORDERED[0], ORDERED[2]])
    store.merge_batch(newest, "b1")
    store.merge_batch(oldest, "b2")
    clean = {r["txn_id"]: r for r in store.clean().collect()}
    assert sorted(clean) == [1]
    assert clean[1]["amount"] == 20.0 and clean[1]["year_month"] == 202302
    assert [r["txn_id"] for r in store.quarantine().collect()] == [2]
    edges = {(r["sender_id"], r["receiver_id"], r["year_month"]) for r in store.edge_months().collect()}
    assert edges == {(1, 2, 202302)}


def test_only_stored_months_are_journalled(spark, scratch_dir):
    store = EdgeMonthStore(spark, f"{scratch_dir}/store", small_scorers(spark))
    store.merge_batch(raw_payments(spark, [ORDERED[0], ORDERED[2]]), "first")
    store.merge_batch(raw_payments(spark, [ORDERED[1]]), "second")
    journals = {name.split("-")[0]: f"{store.root}/journal/{name}" for name in incremental.subfolders(spark, f"{store.root}/journal")}
    for table in ("clean", "edges"):
        assert not incremental.is_committed(spark, f"{journals['first']}/{table}")
        months = spark.read.parquet(f"{journals['second']}/{table}").select("year_month").distinct().collect()
        assert [r["year_month"] for r in months] == [202301]
    assert sorted((r["txn_id"], r["year_month"]) for r in store.clean().collect()) == [(1, 202302), (2, 202301)]


def test_correction_moves_payment_between_months(spark, scratch_dir):
    sc = small_scorers(spark)
    store = EdgeMonthStore(spark, f"{scratch_dir}/store", sc)
    extra = (3, "stay", 1, 2, "2023-01-09 10:00:00", "1", "2023-01-09 11:00:00")
    store.merge_batch(raw_payments(spark, [ORDERED[0], extra]), "first")
    store.merge_batch(raw_payments(spark, [ORDERED[1]]), "second")
    edges = {(r["sender_id"], r["receiver_id"], r["year_month"]): r["num_trans_sum"] for r in store.edge_months().collect()}
    assert edges == {(1, 2, 202301): 1, (1, 2, 202302): 1}


def test_month_emptied_by_a_correction_reads_empty(spark, scratch_dir):
    sc = small_scorers(spark)
    store = EdgeMonthStore(spark, f"{scratch_dir}/store", sc)
    store.merge_batch(raw_payments(spark, [ORDERED[0]]), "first")
    store.merge_batch(raw_payments(spark, [ORDERED[1]]), "second")
    edges = {(r["sender_id"], r["receiver_id"], r["year_month"]) for r in store.edge_months().collect()}
    assert edges == {(1, 2, 202302)}
    assert [(r["txn_id"], r["year_month"]) for r in store.clean().collect()] == [(1, 202302)]


def test_rebuild_month_replaces_only_that_month(spark, small_dir, scratch_dir):
    t = Tables(spark, small_dir)
    sc = TextScorers.from_tables(t.sentiment_lexicon, t.class_weights)
    path = f"{scratch_dir}/edges"
    first = rebuild_month(spark, t.payments, sc, path, 202406)
    first_rows = _rows(first, first.columns)
    before = _rows(spark.read.parquet(path).filter("year_month <> 202406"), ["sender_id", "receiver_id", "year_month", "num_trans_sum"])
    again = rebuild_month(spark, t.payments, sc, path, 202406)
    after = _rows(spark.read.parquet(path).filter("year_month <> 202406"), ["sender_id", "receiver_id", "year_month", "num_trans_sum"])
    assert before == after
    assert first_rows == _rows(again, again.columns)
    assert os.path.isdir(f"{path}/year_month=202406")


def test_rebuild_month_empties_a_month_without_payments(spark, scratch_dir):
    sc = small_scorers(spark)
    path = f"{scratch_dir}/edges"
    assert rebuild_month(spark, raw_payments(spark, [ORDERED[0]]), sc, path, 202301).count() == 1
    assert rebuild_month(spark, raw_payments(spark, ORDERED[:2]), sc, path, 202301).count() == 0


WRITES = ["write_table", "replace_table", "overwrite_partitions", "empty_partitions"]


@pytest.mark.parametrize("writes_done", [1, 5, 7, 9])
def test_merge_stopped_between_writes_is_finished_by_the_next(spark, scratch_dir, monkeypatch, writes_done):
    """The second merge moves payment 1 to February and makes payment 2 unusable."""
    store = EdgeMonthStore(spark, f"{scratch_dir}/store", small_scorers(spark))
    store.merge_batch(raw_payments(spark, [ORDERED[0], ORDERED[2]]), "first")
    second = raw_payments(spark, [ORDERED[1], ORDERED[3]])
    writes = iter(range(writes_done))

    def stopping(write):
        def call(*args):
            if next(writes, None) is None:
                raise InterruptedError
            write(*args)

        return call

    with monkeypatch.context() as patched:
        for name in WRITES:
            patched.setattr(incremental, name, stopping(getattr(incremental, name)))
        with pytest.raises(InterruptedError):
            store.merge_batch(second, "second")
    result = store.merge_batch(second, "second")
    assert sorted(r["txn_id"] for r in result.changed.collect()) == [1, 2]
    assert [(r["txn_id"], r["year_month"]) for r in store.clean().collect()] == [(1, 202302)]
    assert [r["txn_id"] for r in store.quarantine().collect()] == [2]
    assert [(r["sender_id"], r["year_month"]) for r in store.edge_months().collect()] == [(1, 202302)]


def test_merge_takes_every_payment_in_any_process_time_zone(spark, scratch_dir, monkeypatch):
    try:
        monkeypatch.setenv("TZ", "Australia/Sydney")
        time.tzset()
        store = EdgeMonthStore(spark, f"{scratch_dir}/store", small_scorers(spark))
        assert store.merge(raw_payments(spark, [ORDERED[0], ORDERED[2]])) == 2
        assert store.merge(raw_payments(spark, ORDERED)) == 2
    finally:
        monkeypatch.undo()
        time.tzset()
