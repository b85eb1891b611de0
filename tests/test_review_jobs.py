"""Cases, explanations, drift, periods and retraining against brute-force versions, on rows made up here."""

from __future__ import annotations

import datetime as dt
import math
import random
import shutil

import pytest
from pyspark.sql import functions as F

from paysignal.operators import cases, drift, edges
from paysignal.operators import model as M
from paysignal.operators.panel import MissingMonthError
from paysignal.operators.scorers import TermWeightScorer
from paysignal.plans import jobs, pipeline
from paysignal.plans.backtest import labels_known_at
from paysignal.plans.periods import NOW, score_period, with_periods
from paysignal.schema import ABUSE_LABELS, EDGE_FEATURES, matrix_features
from tests.helpers import ts

CLEAN = "txn_id long, tx_description string, sender_id long, receiver_id long, tx_date timestamp_ntz, amount double, year_month int, loaded_at timestamp_ntz"


def clean_payments(spark, rows):
    """Rows of (text, sender, receiver, time)."""
    full = [(i, t, a, b, ts(at), 1.0, int(at[:4] + at[5:7]), ts(at)) for i, (t, a, b, at) in enumerate(rows)]
    return spark.createDataFrame(full, CLEAN)


def test_related_cases(spark):
    chain = [(i, i + 1) for i in range(100, 112)]
    star = [(5000, i) for i in range(3000, 3400)] + [(3000, 5000)]
    rows = [*chain, *star, (7, 7), (8, 9), (9, 8), (8, 9)]
    labels = spark.createDataFrame([(a, b, 1) for a, b in rows] + [(7, 8, 0)], "sender_id long, receiver_id long, label int")
    found = {r["customer_id"]: tuple(r)[1:] for r in cases.link_related_cases(labels).collect()}
    expected = {i: (100, 13, 12) for i in range(100, 113)} | {i: (3000, 401, 401) for i in [*range(3000, 3400), 5000]}
    assert found == expected | {7: (7, 1, 1), 8: (8, 2, 2), 9: (8, 2, 2)}
    assert cases.link_related_cases(labels.limit(0)).count() == 0


def test_case_files(spark):
    payments = [
        ("second", 1, 2, "2024-03-02 10:00:00"),
        ("first", 2, 1, "2024-01-01 00:00:00"),
        ("tie, later id", 1, 2, "2024-03-02 10:00:00"),
        ("too old", 1, 2, "2023-12-31 23:59:59"),
        ("not flagged", 1, 3, "2024-03-02 10:00:00"),
        ("", 4, 4, "2024-02-01 10:00:00"),
        ("to myself", 4, 4, "2024-03-01 10:00:00"),
    ]
    scores = spark.createDataFrame([(1, 2, 0.9), (2, 1, 0.5), (1, 3, 0.4), (4, 4, 0.7)], "sender_id long, receiver_id long, probability_abuse double")
    weights = spark.createDataFrame([(None, "toxicity", 0.0), ("first", "toxicity", 1.0)], "token string, label string, weight double")
    rows = cases.case_files(clean_payments(spark, payments), scores, TermWeightScorer.from_table(weights), 202403).collect()
    found = sorted((r["sender_id"], r["receiver_id"], r["position"], r["txn_id"], r["is_reply"]) for r in rows)
    assert found == [
        (1, 2, 1, 1, True), (1, 2, 2, 0, False), (1, 2, 3, 2, False),
        (2, 1, 1, 1, False), (2, 1, 2, 0, True), (2, 1, 3, 2, True),
        (4, 4, 1, 5, False), (4, 4, 2, 6, False),
    ]
    assert {round(r["toxicity"], 9) for r in rows if r["txn_id"] == 1} == {round(1 / (1 + math.exp(-1)), 9)}


def test_drift_matches_brute_force(spark):
    draw = random.Random(8)
    months = [202311, 202312, 202402]
    rows = [(draw.choice(months), *[draw.choice([0.0, 0.25, 0.5 + 1e-12, 0.5, draw.random()]) for _ in EDGE_FEATURES]) for _ in range(300)]
    scaled = spark.createDataFrame(rows, "year_month int, " + ", ".join(f"{f} double" for f in EDGE_FEATURES))
    found = {(r["year_month"], r["feature"]): tuple(r)[2:] for r in drift.feature_drift(scaled).collect()}
    assert len(found) == 2 * len(EDGE_FEATURES)
    for (month, feature), (n, before, mean, earlier_mean, distance) in found.items():
        at = EDGE_FEATURES.index(feature) + 1
        own = [round(r[at], 9) for r in rows if r[0] == month]
        old = [round(r[at], 9) for r in rows if r[0] < month]
        gaps = [abs(sum(v <= x for v in own) / len(own) - sum(v <= x for v in old) / len(old)) for x in set(own + old)]
        assert (n, before) == (len(own), len(old))
        assert math.isclose(distance, max(gaps), abs_tol=1e-12)
        assert math.isclose(mean, sum(own) / n, abs_tol=1e-8) and math.isclose(earlier_mean, sum(old) / before, abs_tol=1e-8)
    assert drift.feature_drift(scaled.where("year_month = 202311")).count() == 0


def test_explanations_add_up(spark):
    draw = random.Random(9)
    model = M.LogisticModel("made up", -0.5, {"a": 2.0, "b": -1.0, "c": 0.5, "d": 0.5, "e": 0.0})
    rows = [(i, i + 1, *[draw.randint(0, 3) / 2 for _ in "abcde"]) for i in range(40)]
    matrix = spark.createDataFrame(rows, "sender_id long, receiver_id long, a double, b double, c double, d double, e double")
    means = [sum(r[i] for r in rows) / len(rows) for i in range(2, 7)]
    expected = {}
    for r in rows:
        parts = [(w * (x - m), f, x) for (f, w), x, m in zip(model.weights.items(), r[2:], means)]
        z = model.intercept + sum(w * x for w, x in zip(model.weights.values(), r[2:]))
        best = sorted((p for p in parts if p[0] > 1e-9), key=lambda p: (-p[0], p[1]))[:2]
        expected |= {(r[0], k): (f, x, c, 1 / (1 + math.exp(-z))) for k, (c, f, x) in enumerate(best, 1)}
    found = {(r["sender_id"], r["rank"]): tuple(r)[3:] for r in M.explain_scores(model, matrix, 2).collect()}
    assert found.keys() == expected.keys()
    for key, (feature, *numbers) in expected.items():
        assert found[key][0] == feature and all(math.isclose(a, b, abs_tol=1e-12) for a, b in zip(found[key][1:], numbers))
    # All contributions, the negative ones too, are the log-odds less their mean.
    flipped = M.LogisticModel("flipped", 0.0, {f: -w for f, w in model.weights.items()})
    total = M.explain_scores(model, matrix, 5).groupBy("sender_id").agg(F.sum("contribution").alias("up"), F.first("probability_abuse").alias("p"))
    total = total.join(M.explain_scores(flipped, matrix, 5).groupBy("sender_id").agg(F.sum("contribution").alias("down")), "sender_id")
    offsets = {round(math.log(r["p"] / (1 - r["p"])) - r["up"] + r["down"], 6) for r in total.collect()}
    assert len(offsets) == 1


def test_caller_columns(spark):
    rows = [(1, 2, 202401, x, x) for x in (1.0, None, 5.0, 10.0)] + [(1, 2, 202402, 3.0, 4.0)]
    df = spark.createDataFrame(rows, "sender_id long, receiver_id long, year_month int, fee double, rate double").withColumn("note", F.lit("x"))
    found = edges.aggregate_columns(df, {"fee": None, "rate": ["median", "percentile", "min", "max", "sum"]})
    assert found.columns[3:] == ["fee_mean", "rate_median", "rate_percentile", "rate_min", "rate_max", "rate_sum"]
    assert {tuple(r)[2:] for r in found.collect()} == {(202401, 4.0, 3.0, 6.25, 0.0, 10.0, 16.0), (202402, 3.0, 4.0, 4.0, 4.0, 4.0, 4.0)}
    for wanted, named in (({"tax": None}, "tax"), ({"note": None}, "note"), ({"fee": ["mode"]}, "mode")):
        with pytest.raises(ValueError, match=named):
            edges.aggregate_columns(df, wanted)


def test_periods(spark, scratch_dir):
    days = ["2024-03-31", "2024-03-22", "2024-03-21", "2024-04-01", "2024-04-10", "2024-04-11", "2024-03-01"]
    clean = clean_payments(spark, [("x", 1, 2, f"{d} 23:59:59") for d in days])
    keyed = with_periods(clean, dt.date(2024, 3, 31), 10).orderBy("txn_id").collect()
    assert [NOW - (r["year_month"] // 100 * 12 + r["year_month"] % 100 - 1) for r in keyed] == [0, 0, 1, -1, -1, -2, 3]
    with pytest.raises(MissingMonthError, match=r"\[2\]"):
        score_period(clean, None, None, scratch_dir, dt.date(2024, 3, 31), 10)


def test_labels_known_at_a_date(spark):
    draw = random.Random(10)
    rows = []
    for case in range(300):
        month = draw.choice([202401, 202402, 202403])
        closed = dt.datetime(2024, draw.randint(2, 5), draw.randint(1, 28))
        rows.append((case, draw.randint(1, 9), 1, month, draw.choice([0, 1, None]), "audit", closed))
    rows.append((300, 50, 1, 202402, 1, "audit", dt.datetime(2024, 3, 1)))

    def known(reviews):
        return {tuple(r) for r in labels_known_at(spark.createDataFrame(reviews, ABUSE_LABELS), 202403).collect()}

    expected = {}
    for case, a, b, month, label, _, closed in sorted(rows, key=lambda r: (r[6], r[0])):
        if closed < dt.datetime(2024, 3, 1) and month < 202403 and label is not None:
            expected[a, b, month] = label
    assert known(rows) == {(*key, label) for key, label in expected.items()}
    later = [(*r[:4], 1 - (r[4] or 0), *r[5:]) if r[6] >= dt.datetime(2024, 3, 1) else r for r in rows]
    assert known(later) == known(rows)


def test_evaluation_by_month_equals_single_evaluations(spark):
    draw = random.Random(12)
    rows = [(draw.choice([1, 2, 3]), draw.randint(0, 1), draw.randint(0, 20) / 20) for _ in range(400)]
    scored = spark.createDataFrame(rows, "year_month int, label int, probability_abuse double")
    for r in M.evaluate_by(scored, "year_month").collect():
        single = M.evaluate(scored.where(F.col("year_month") == r["year_month"])).first()
        assert all(math.isclose(r[c], single[c], abs_tol=1e-12) for c in ("precision", "recall", "f1", "roc_auc"))


def test_scores_of_the_saved_model(spark, small_dir):
    trained = {tuple(r)[:3]: r["probability_abuse"] for r in jobs.train_abuse_classifier(spark, small_dir).collect()}
    month = max(key[2] for key in trained)
    scored = jobs.score_with_trained_model(spark, small_dir, month).collect()
    assert [r["probability_abuse"] for r in scored] == sorted((r["probability_abuse"] for r in scored), reverse=True)
    found = {(r["sender_id"], r["receiver_id"], month): r["probability_abuse"] for r in scored}
    same = [key for key in trained if key[2] == month]
    assert same and all(math.isclose(found[key], trained[key], abs_tol=1e-12) for key in same)
    with pytest.raises(ValueError, match="recip_date"):
        M.require_trained_features(_saved(spark, small_dir), [f for f in matrix_features(2) if f != "recip_date"])


def _saved(spark, small_dir):
    from pyspark.ml import PipelineModel

    return PipelineModel.load(f"{jobs._store(spark, 'train_abuse_classifier', small_dir)}/model")


def test_training_and_scoring_store_the_payments_once(spark, small_dir, scratch_dir, monkeypatch):
    tables = shutil.copytree(small_dir, f"{scratch_dir}/tables")
    stored, ingest = [], pipeline.ingest_payments
    monkeypatch.setattr(pipeline, "ingest_payments", lambda *args: stored.append(args) or ingest(*args))
    assert jobs.score_with_trained_model(spark, tables).count() > 0
    assert len(stored) == 1
