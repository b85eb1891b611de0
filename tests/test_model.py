"""Logistic scoring, distributed ranking and curve metrics against brute-force versions."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from paysignal.operators import model as M


def made_up_predictions(spark, n=200, seed=7, ties=True):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        p = round(rnd.random(), 2) if ties else rnd.random()
        rows.append((rnd.randrange(50), rnd.randrange(50) + i * 100, p, rnd.randrange(2)))
    return spark.createDataFrame(rows, "sender_id long, receiver_id long, probability_abuse double, label int")


def test_global_rank_matches_sort(spark):
    df = made_up_predictions(spark)
    got = [(r["rank"], r["sender_id"], r["receiver_id"]) for r in M.rank_predictions(df).collect()]
    rows = sorted(df.collect(), key=lambda r: (-r["probability_abuse"], r["sender_id"], r["receiver_id"]))
    expected = [(i + 1, r["sender_id"], r["receiver_id"]) for i, r in enumerate(rows)]
    assert sorted(got) == expected


def test_top_k(spark):
    df = made_up_predictions(spark)
    top = M.top_k(df, 7).collect()
    ranked = sorted(M.rank_predictions(df).collect(), key=lambda r: r["rank"])[:7]
    assert [(r["rank"], r["sender_id"], r["receiver_id"]) for r in top] == [
        (r["rank"], r["sender_id"], r["receiver_id"]) for r in ranked
    ]
    assert M.top_k(df.limit(3), 10).count() == 3


def brute_metrics(rows, threshold=0.5):
    tp = sum(1 for p, y in rows if p >= threshold and y == 1)
    fp = sum(1 for p, y in rows if p >= threshold and y == 0)
    fn = sum(1 for p, y in rows if p < threshold and y == 1)
    prec = tp / (tp + fp) if tp + fp else 0.0
    rec = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
    pos = [p for p, y in rows if y == 1]
    neg = [p for p, y in rows if y == 0]
    auc = sum((1.0 if a > b else 0.5 if a == b else 0.0) for a in pos for b in neg) / (len(pos) * len(neg))
    ap = 0.0
    for s in sorted({p for p, _ in rows}, reverse=True):
        gain = sum(1 for p, y in rows if p == s and y == 1) / len(pos)
        tp_s = sum(1 for p, y in rows if p >= s and y == 1)
        all_s = sum(1 for p, y in rows if p >= s)
        ap += gain * tp_s / all_s
    return prec, rec, f1, ap, auc


@pytest.mark.parametrize("ties", [True, False])
def test_evaluate_matches_brute_force(spark, ties):
    df = made_up_predictions(spark, ties=ties)
    rows = [(r["probability_abuse"], r["label"]) for r in df.collect()]
    got = M.evaluate(df).first()
    prec, rec, f1, ap, auc = brute_metrics(rows)
    assert got["rows"] == len(rows)
    for name, exp in [("precision", prec), ("recall", rec), ("f1", f1), ("auc_pr", ap), ("roc_auc", auc)]:
        assert math.isclose(got[name], exp, abs_tol=1e-9), name


def test_threshold_max_f1(spark):
    df = made_up_predictions(spark)
    rows = [(r["probability_abuse"], r["label"]) for r in df.collect()]
    best = None
    for t in sorted({p for p, _ in rows}):
        f1 = brute_metrics(rows, t)[2]
        if best is None or f1 > best[1] or (f1 == best[1] and t > best[0]):
            best = (t, f1)
    got = M.choose_threshold_max_f1(df).first()
    assert got["threshold"] == best[0]
    assert math.isclose(got["f1"], best[1], abs_tol=1e-9)


def test_logistic_scoring(spark):
    coefs = spark.createDataFrame(
        [("m", "(intercept)", -1.0), ("m", "a", 2.0), ("m", "b", -0.5)], "model string, feature string, weight double"
    )
    model = M.LogisticModel.from_table(coefs, "m")
    df = spark.createDataFrame([(1, 2, 0.5, 1.0), (3, 4, None, 2.0)], "sender_id long, receiver_id long, a double, b double")
    got = {r["sender_id"]: r for r in model.score(df, ["sender_id", "receiver_id"]).collect()}
    z1 = -1.0 + 2.0 * 0.5 - 0.5 * 1.0
    z2 = -1.0 + 0.0 - 0.5 * 2.0
    assert math.isclose(got[1]["probability_abuse"], 1 / (1 + math.exp(-z1)))
    assert math.isclose(got[3]["probability_abuse"], 1 / (1 + math.exp(-z2)))
    assert math.isclose(got[3]["probability_non_abuse"] + got[3]["probability_abuse"], 1.0)
    with pytest.raises(ValueError, match="b"):
        model.score(df.drop("b"), ["sender_id", "receiver_id"])


def test_running_sums_cross_partitions(spark):
    df = spark.range(1000).select(F.col("id").alias("k"), (F.col("id") % 7).cast("double").alias("v"))
    got = {r["k"]: r["run_v"] for r in M.running_sums(df, [F.col("k").asc()], ["v"]).collect()}
    total = 0.0
    for k in range(1000):
        total += k % 7
        assert got[k] == total
