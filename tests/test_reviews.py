"""Learned terms and the effect of reviews against brute-force versions, on rows made up here."""

from __future__ import annotations

import datetime as dt
import math
import random

from paysignal.operators import reviews
from paysignal.operators.scorers import TermWeightScorer
from paysignal.schema import ABUSE_LABELS
from tests.test_review_jobs import clean_payments


def test_abuse_terms(spark):
    payments = [
        ("Pay me, pay ME!", 1, 2, "2024-01-01 10:00:00"),
        ("pay 42", 1, 2, "2024-01-09 10:00:00"),
        ("thanks", 1, 2, "2024-02-01 10:00:00"),
        ("pay", 3, 4, "2024-01-01 10:00:00"),
        ("", 5, 6, "2024-01-01 10:00:00"),
        ("unlabelled", 7, 8, "2024-01-01 10:00:00"),
    ]
    labels = [(1, 2, 202401, 1), (1, 2, 202402, 0), (3, 4, 202401, 0), (5, 6, 202401, 1), (9, 9, 202401, 1)]
    labels = spark.createDataFrame(labels, "sender_id long, receiver_id long, year_month int, label int")
    found = {r["token"]: tuple(r)[1:] for r in reviews.learn_abuse_terms(clean_payments(spark, payments), labels).collect()}
    assert {t: v[:2] for t, v in found.items()} == {"pay": (1, 1), "me": (1, 0), "thanks": (0, 1)}
    odds = lambda n, total: math.log((n + 0.5) / (total - n + 0.5))
    assert all(math.isclose(w, odds(a, 2) - odds(b, 2), abs_tol=1e-12) for a, b, w in found.values())


def test_review_effect(spark):
    draw = random.Random(13)
    start = dt.datetime(2024, 1, 1)
    payments = [
        (draw.choice(["vile", "fine"]), draw.randint(1, 3), draw.randint(1, 4), str(start + dt.timedelta(days=draw.randint(0, 40))))
        for _ in range(400)
    ]
    closed = [(i, draw.randint(1, 4), draw.randint(1, 5), 202401, draw.randint(0, 1), "audit", start + dt.timedelta(days=draw.randint(5, 38))) for i in range(25)]
    weights = spark.createDataFrame([(None, "toxicity", -1.0), ("vile", "toxicity", 5.0)], "token string, label string, weight double")
    rows = reviews.measure_review_effect(
        clean_payments(spark, payments), spark.createDataFrame(closed, ABUSE_LABELS), TermWeightScorer.from_table(weights), days=7
    ).collect()
    confirmed = {}
    for _, a, b, _, label, _, at in closed:
        if label:
            confirmed[a, b] = min(at, confirmed.get((a, b), at))
    assert {(r["sender_id"], r["receiver_id"]): r["confirmed_at"] for r in rows} == confirmed
    week, times = dt.timedelta(days=7), [(t == "vile", a, b, dt.datetime.fromisoformat(at)) for t, a, b, at in payments]
    for r in rows:
        at, pair = r["confirmed_at"], (r["sender_id"], r["receiver_id"])
        before = [p for p in times if p[1] == pair[0] and at - week <= p[3] < at]
        after = [p for p in times if p[1] == pair[0] and at <= p[3] < at + week]
        expected = [sum(p[2] == pair[1] for p in part) for part in (before, after)]
        expected += [sum(p[0] and p[2] == pair[1] for p in part) for part in (before, after)]
        expected += [sum(p[0] and p[2] != pair[1] for p in part) for part in (before, after)]
        assert list(r)[3:9] == expected
        assert r["complete"] == (max(p[3] for p in times) >= at + week)
