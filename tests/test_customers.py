"""Deleting customers, models fitted to reviews and second accounts, on rows made up here."""

from __future__ import annotations

import glob
import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from paysignal.operators.adapt import adapt_model
from paysignal.operators.cases import replacement_senders
from paysignal.operators.ingest import inactive_customers
from paysignal.operators.model import LogisticModel
from paysignal.plans import incremental
from paysignal.plans.incremental import EdgeMonthStore
from tests.helpers import raw_payments, rows_of
from tests.test_pipeline import scorers
from tests.test_review_jobs import clean_payments

FEED = [
    (1, "rent", 1, 2, "2023-01-05 10:00:00", "10", "2023-01-05 11:00:00"),
    (2, "rent", 2, 1, "2023-01-06 10:00:00", "10", "2023-01-06 11:00:00"),
    (3, "self", 1, 1, "2023-02-05 10:00:00", "10", "2023-02-05 11:00:00"),
    (4, "both", 1, 5, "2023-03-05 10:00:00", "10", "2023-03-05 11:00:00"),
    (5, "lost", 5, None, "2023-03-05 10:00:00", "10", "2023-03-05 11:00:00"),
    (6, "gift", 3, 4, "2023-01-05 10:00:00", "5", "2023-01-05 11:00:00"),
    (7, "gift", 3, 4, "2023-03-07 10:00:00", "5", "2023-03-07 11:00:00"),
    (8, "lost", None, 4, "2023-03-07 10:00:00", "5", "2023-03-07 11:00:00"),
]
LATER = [
    (2, "rent", 2, 1, "2023-01-06 10:00:00", "11", "2023-04-06 11:00:00"),
    (7, "gift", 3, 1, "2023-03-07 10:00:00", "5", "2023-04-07 11:00:00"),
    (9, "new", 5, 4, "2023-04-07 10:00:00", "5", "2023-04-07 11:00:00"),
    (10, "new", 4, 3, "2023-04-07 10:00:00", "5", "2023-04-07 11:00:00"),
]


def stored_parties(root):
    """Every customer that some file under ``root`` names as a sender or receiver."""
    found = set()
    for file in glob.glob(f"{root}/**/*.parquet", recursive=True):
        table = pq.ParquetFile(file).read()
        for column in {"sender_id", "receiver_id"} & set(table.column_names):
            found |= set(table[column].to_pylist())
    return found - {None}


def listed(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "customer_id long")


def test_forgotten_customers_leave_no_rows_and_stay_out(spark, scratch_dir):
    store = EdgeMonthStore(spark, f"{scratch_dir}/store", scorers(spark))
    store.merge_batch(raw_payments(spark, FEED[:4]), "first")
    store.merge_batch(raw_payments(spark, FEED[4:]), "second")
    others = [r for r in rows_of(store.edge_months()) if not {r[0], r[1]} & {1, 5}]
    counts = store.forget(listed(spark, 1, 5, 5, 99, None))
    assert rows_of(counts) == [(1, 4, 0, 4), (5, 1, 1, 1), (99, 0, 0, 0)]
    assert stored_parties(store.root) == {3, 4}
    assert rows_of(store.edge_months()) == others
    assert spark.read.parquet(store.bounds_path).count() > 0

    # Payment 7 now goes to a deleted customer: its old version goes, the new one isn't stored.
    store.merge_batch(raw_payments(spark, LATER), "third")
    assert sorted(r["txn_id"] for r in store.clean().collect()) == [6, 10]
    assert stored_parties(store.root) <= {3, 4}
    assert rows_of(store.forget(listed(spark, 4))) == [(4, 2, 1, 2)]
    assert stored_parties(store.root) == set()


@pytest.mark.parametrize("writes", [0, 1, 3, 6, 9])
def test_stopped_deletion_is_finished_later(spark, scratch_dir, monkeypatch, writes):
    store = EdgeMonthStore(spark, f"{scratch_dir}/store", scorers(spark))
    store.merge_batch(raw_payments(spark, FEED), "first")
    write, left = incremental.write_table, [writes]

    def failing(*args):
        if not left[0]:
            raise RuntimeError("stopped")
        left[0] -= 1
        write(*args)

    plan = store._delete

    def stopped(journal):
        monkeypatch.setattr(incremental, "write_table", failing)
        plan(journal)

    monkeypatch.setattr(store, "_delete", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        store.forget(listed(spark, 1, 5))
    monkeypatch.undo()
    again = EdgeMonthStore(spark, store.root, store.scorers)
    assert rows_of(again.forget(listed(spark, 5, 1))) == [(1, 4, 0, 4), (5, 1, 1, 1)]
    assert sorted(r["txn_id"] for r in again.clean().collect()) == [6, 7]
    assert not stored_parties(store.root) & {1, 5}


def test_inactive_customers(spark):
    clean = clean_payments(spark, [("a", 1, 2, "2024-01-31 10:00:00"), ("b", 3, 2, "2024-02-01 10:00:00"), ("c", 4, 4, "2023-12-01 10:00:00")])
    assert rows_of(inactive_customers(clean, 202402)) == [(1,), (4,)]


def test_adapted_weights_are_the_best_ones(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(300, 2)) * [1, 30]
    y = (x[:, 0] + draw.normal(size=300) > 0.5).astype(int)
    rows = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(x, y, strict=True)], "f double, g double, label int")
    supplied = LogisticModel("m", 4.0, {"f": -3.0, "g": 2.0})
    adapted = adapt_model(supplied, rows.repartition(5), hold=2.0)
    w = np.array([adapted.intercept, adapted.weights["f"], adapted.weights["g"]])
    # At the minimum of a convex function its slope is zero.
    full = np.column_stack([np.ones(300), x])
    slope = full.T @ (1 / (1 + np.exp(-full @ w)) - y) + 2.0 * (w - [4.0, -3.0, 2.0])
    assert np.abs(slope).max() < 1e-6
    assert adapt_model(supplied, rows.limit(0)) == supplied
    with pytest.raises(ValueError, match="'h'"):
        adapt_model(LogisticModel("m", 0.0, {"h": 1.0}), rows)


def test_replacement_senders(spark):
    draw = random.Random(7)
    payments = [
        (" ".join(draw.choices(["pay", "me", "back", "now", "please", "rent", "x"], k=draw.randint(0, 3))), draw.randint(1, 7), draw.randint(1, 5), f"2024-01-{draw.randint(1, 28):02d} 10:00:00")
        for _ in range(70)
    ]
    confirmed = {(1, 2), (3, 2), (4, 4), (6, 1), (8, 2)}
    labels = [(a, b, 202401, 1) for a, b in confirmed] + [(2, 3, 202401, 0), (1, 2, 202402, 1)]
    labels = spark.createDataFrame(labels, "sender_id long, receiver_id long, year_month int, label int")
    words, first = {}, {}
    for text, a, b, at in payments:
        words.setdefault((a, b), set()).update(text.split())
        first[a, b] = min(at, first.get((a, b), at))
    weight = {w: math.log(len(words) / sum(w in s for s in words.values())) for w in set().union(*words.values())}
    expected = {}
    for a, b in confirmed & set(words):
        for c, d in words:
            both = words[a, b] & words[c, d]
            if d == b and c not in (a, b) and first[c, d] > first[a, b] and both:
                either = sum(weight[w] for w in words[a, b] | words[c, d])
                expected[a, b, c] = (first[c, d], len(both), sum(weight[w] for w in both) / either if either else 0)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in replacement_senders(clean_payments(spark, payments), labels).collect()}
    assert found.keys() == expected.keys() and expected
    for key, (at, n, likeness) in expected.items():
        assert (str(found[key][0]), found[key][1]) == (at, n) and math.isclose(found[key][2], likeness, abs_tol=1e-9)
