"""Ingest, edge months, scaling and the feature matrix on a small hand-checked case set."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from paysignal.operators import edges as E
from paysignal.operators import ingest as I
from paysignal.operators import panel as P
from paysignal.operators.features import transaction_features
from paysignal.operators.scorers import SentimentScorer, TermWeightScorer, TextScorers
from paysignal.plans.pipeline import RelationshipPipeline
from paysignal.schema import CARRIED_FEATURES, EDGE_FEATURES, PAIR_MONTH, SPREAD_FEATURES, TOXICITY_CLASSES, matrix_features
from tests.helpers import raw_payments

# Payments made up for the test: a reply (2 -> 1), a gap month and a year end
# for pair 1 -> 2, a comma amount, a junk amount, a lapsed pair (3 -> 4), an
# exact repeat, a correction and a row without a sender.
ROWS = [
    (1, "rent", 1, 2, "2022-11-05 10:00:00", "100", "2022-11-05 11:00:00"),
    (1, "rent", 1, 2, "2022-11-05 10:00:00", "100", "2022-11-05 11:00:00"),
    (2, "rent", 1, 2, "2023-01-03 09:00:00", "1,000.50", "2023-01-03 10:00:00"),
    (3, "call me", 1, 2, "2023-01-03 21:00:00", "0.50", "2023-01-03 22:00:00"),
    (4, "CALL ME NOW", 1, 2, "2023-01-10 08:00:00", "abc", "2023-01-10 09:00:00"),
    (5, "stop", 2, 1, "2023-01-11 12:00:00", "1", "2023-01-11 13:00:00"),
    (6, "lunch", 3, 4, "2022-12-20 13:00:00", "20", "2022-12-20 14:00:00"),
    (7, "gift", 3, 5, "2023-01-31 23:59:59", "5,000", "2023-02-01 01:00:00"),
    (7, "gift", 3, 5, "2023-01-31 23:59:59", "50", "2023-02-03 01:00:00"),
    (8, "orphan", None, 5, "2023-01-15 10:00:00", "9", "2023-01-15 11:00:00"),
]


def scorers(spark):
    lex = spark.createDataFrame([("stop", -2.0), ("gift", 1.5)], "token string, valence double")
    weights = spark.createDataFrame(
        [(None, lab, -3.0) for lab in TOXICITY_CLASSES + ["anger", "fear", "joy", "love", "neutral", "sadness", "surprise"]]
        + [("stop", "toxicity", 2.0), ("stop", "anger", 4.0), ("gift", "joy", 5.0)],
        "token string, label string, weight double",
    )
    return TextScorers(SentimentScorer.from_table(lex), TermWeightScorer.from_table(weights))


@pytest.fixture()
def raw(spark):
    return raw_payments(spark, ROWS)


def test_clean_payments(spark, raw):
    clean = {r["txn_id"]: r for r in I.clean_payments(raw).collect()}
    assert sorted(clean) == [1, 2, 3, 4, 5, 6, 7]
    assert clean[2]["amount"] == 1000.5
    assert clean[4]["amount"] is None
    assert clean[7]["amount"] == 50.0
    assert clean[7]["year_month"] == 202301
    quarantine = I.quarantine_rows(I.latest_versions(raw)).collect()
    assert [(r["txn_id"], r["reason"]) for r in quarantine] == [(8, "missing_sender")]


def test_parse_amount_rules(spark):
    from paysignal.functions.amounts import parse_amount

    cases = {
        "12.50": 12.5, "300": 300.0, "1,250.00": 1250.0, "-4.00": -4.0, "abc": None, "N/A": None,
        "ten": None, "$15.00": None, "12.5.3": None, "--": None, "": None, " 12": None, "12.": None,
        ".5": None, "5d": None, "NaN": None, "1e5": None, "12\n": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "a string")
    got = {r["a"]: r["v"] for r in df.select("a", parse_amount(F.col("a")).alias("v")).collect()}
    assert got == cases


def test_edge_months(spark, raw):
    feats = transaction_features(I.clean_payments(raw), scorers(spark))
    edges = {(r["sender_id"], r["receiver_id"], r["year_month"]): r for r in E.edge_month_features(feats).collect()}
    assert sorted(edges) == [(1, 2, 202211), (1, 2, 202301), (2, 1, 202301), (3, 4, 202212), (3, 5, 202301)]
    jan = edges[(1, 2, 202301)]
    assert jan["num_trans_sum"] == 3
    assert math.isclose(jan["amount_mean"], 1001.0 / 3)
    assert jan["length_transaction_median"] == 7.0
    assert (jan["date"], jan["max_trans_in_day"], jan["day_between_max_min"]) == (2, 2, 7)
    assert (jan["length_transaction_min"], jan["length_transaction_max"]) == (4, 11)
    assert math.isclose(jan["upper_case_mean"], 1 / 3)
    reply = edges[(2, 1, 202301)]
    assert reply["anger_sum"] == 1 and reply["neutral_sum"] == 0
    assert edges[(3, 5, 202301)]["joy_max"] == 1
    assert edges[(1, 2, 202211)]["neutral_sum"] == 1


def test_percentile_interpolates(spark):
    df = spark.createDataFrame(
        [(1, 1, 202301, v) for v in (1.0, 2.0, 4.0, 10.0)], "sender_id long, receiver_id long, year_month int, toxicity double"
    )
    for c in TOXICITY_CLASSES[1:]:
        df = df.withColumn(c, F.col("toxicity"))
    row = E.edge_month_toxicity_percentiles(df).first()
    assert row["toxicity_percentile"] == 5.5


def test_edge_month_percentiles_equal_those_of_spark(spark):
    """Texts are scored once each, and percentiles need no map of values per feature."""
    payments = [(i, "word " * (i % 7 + 1) + "x" * (i % 5), 1, 2 + i % 3, "2023-01-05 10:00:00", "1.00") for i in range(40)]
    rows = spark.createDataFrame(payments, "txn_id long, tx_description string, sender_id long, receiver_id long, at string, amount string")
    at = F.col("at").cast("timestamp_ntz")
    feats = transaction_features(I.clean_payments(rows.select("*", at.alias("tx_date"), at.alias("loaded_at")).drop("at")), scorers(spark))
    edges = E.edge_month_features(feats)
    names = [f"{c}_median" for c in SPREAD_FEATURES] + [f"{c}_percentile" for c in TOXICITY_CLASSES]
    expected = E.edge_month_text_aggregates(feats).join(E.edge_month_toxicity_percentiles(feats), PAIR_MONTH)
    assert sorted(edges.select(*PAIR_MONTH, *names).collect()) == sorted(expected.select(*PAIR_MONTH, *names).collect())
    plan = edges._jdf.queryExecution().executedPlan().toString()
    assert "percentile(" not in plan


def pipeline(spark, raw, scratch_dir):
    return RelationshipPipeline(spark, raw, scorers(spark), f"{scratch_dir}/store")


def test_edge_months_count_days_without_a_second_pass(spark, raw):
    features = transaction_features(I.clean_payments(raw), scorers(spark)).localCheckpoint()
    edges = E.edge_month_features(features)
    assert "Join" not in edges._jdf.queryExecution().optimizedPlan().toString()
    cadence = E.edge_month_cadence(features)
    assert sorted(map(tuple, edges.select(*cadence.columns).collect())) == sorted(map(tuple, cadence.collect()))


@pytest.mark.parametrize("approx", [False, True])
def test_edge_months_take_extremes_from_the_listed_values(spark, raw, approx):
    features = transaction_features(I.clean_payments(raw), scorers(spark)).localCheckpoint()
    found = E.edge_month_features(features, approx)
    names = [f"{c}_{name}" for c in SPREAD_FEATURES for name in ("min", "max")]
    apart = E.edge_month_text_aggregates(features).select(*PAIR_MONTH, *names)
    assert found.select(*PAIR_MONTH, *names).dtypes == apart.dtypes
    assert sorted(found.select(*PAIR_MONTH, *names).collect()) == sorted(apart.collect())
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not any(f"{f}({c}#" in plan for c in SPREAD_FEATURES for f in ("min", "max"))


def test_matrix_january(spark, raw, scratch_dir):
    pipe = pipeline(spark, raw, scratch_dir)
    m = {(r["sender_id"], r["receiver_id"]): r for r in pipe.matrix(202301, 2).collect()}
    assert sorted(m) == [(1, 2), (2, 1), (3, 5)]
    assert math.isclose(m[(1, 2)]["amount_mean"], 1.0)
    assert math.isclose(m[(2, 1)]["amount_mean"], 0.0)
    assert round(m[(3, 5)]["amount_mean"], 4) == 0.1473
    assert m[(1, 2)]["recip_amount_mean"] == 0.0
    assert math.isclose(m[(2, 1)]["recip_amount_mean"], 1.0)
    assert m[(3, 5)]["recip_amount_mean"] == 0.0
    assert m[(1, 2)]["month_min1_amount_mean"] == 0.0
    assert round(m[(1, 2)]["month_min2_amount_mean"], 4) == 0.2976
    assert m[(2, 1)]["month_min2_amount_mean"] == 0.0
    assert len(pipe.matrix(202301, 2).columns) == 3 + len(matrix_features(2)) == 102
    for row in m.values():
        for f in matrix_features(2):
            assert row[f] is not None and 0.0 <= row[f] <= 1.0


def test_matrix_compat_copies_own(spark, raw, scratch_dir):
    pipe = pipeline(spark, raw, scratch_dir)
    m = {(r["sender_id"], r["receiver_id"]): r for r in pipe.matrix(202301, 0, compat_reciprocal=True).collect()}
    for row in m.values():
        for c in CARRIED_FEATURES:
            assert row["recip_" + c] == row[c]
    assert len(pipe.matrix(202301, 0).columns) == 62


def test_lag_three_fails(spark, raw, scratch_dir):
    pipe = pipeline(spark, raw, scratch_dir)
    with pytest.raises(P.MissingMonthError):
        pipe.matrix(202301, 3)


def test_self_payment_is_its_own_reply(spark, scratch_dir):
    rows = [
        (1, "me", 7, 7, "2023-03-02 10:00:00", "5", "2023-03-02 11:00:00"),
        (2, "you", 7, 8, "2023-03-03 10:00:00", "9", "2023-03-03 11:00:00"),
    ]
    pipe = pipeline(spark, raw_payments(spark, rows), scratch_dir)
    m = {(r["sender_id"], r["receiver_id"]): r for r in pipe.matrix(202303, 0).collect()}
    for c in CARRIED_FEATURES:
        assert m[(7, 7)]["recip_" + c] == m[(7, 7)][c]
        assert m[(7, 8)]["recip_" + c] == 0.0


def test_all_month_matrix_equals_single_months(spark, raw, scratch_dir):
    pipe = pipeline(spark, raw, scratch_dir)
    every = pipe.all_month_matrix(0, [202211, 202212, 202301])
    for ym in (202211, 202212, 202301):
        one = sorted(tuple(r) for r in pipe.matrix(ym, 0, audit=False).collect())
        many = sorted(tuple(r) for r in every.filter(F.col("year_month") == ym).collect())
        assert one == many


def test_wanted_rows_of_the_matrix(spark, raw, scratch_dir):
    pipe = pipeline(spark, raw, scratch_dir)
    every = pipe.all_month_matrix(0)
    wanted = every.select(*PAIR_MONTH).orderBy(*PAIR_MONTH).limit(2).localCheckpoint()
    absent = spark.createDataFrame([(-1, -2, 202301)], wanted.schema)
    some = pipe.all_month_matrix(0, wanted=wanted.union(absent))
    assert sorted(map(tuple, some.collect())) == sorted(map(tuple, every.join(wanted, PAIR_MONTH, "left_semi").collect()))


def test_scaling_with_saved_bounds_equals_scaling(spark, raw, scratch_dir):
    pipe = pipeline(spark, raw, scratch_dir)
    a = sorted(tuple(r) for r in pipe.scaled().collect())
    b = sorted(tuple(r) for r in pipe.scaled_with(pipe.bounds()).collect())
    assert a == b
    bounds = pipe.bounds()
    assert bounds.count() == len(EDGE_FEATURES) - 1
    with pytest.raises(ValueError):
        pipe.scaled_with(bounds.filter(F.col("feature") != "amount_mean"))


def test_coverage_audit(spark, raw):
    current = I.latest_versions(raw)
    row = P.coverage_audit(I.clean_rows(current), I.quarantine_rows(current), 202301, 1).first()
    assert (row["in_window"], row["before_window"], row["after_window"], row["quarantined"]) == (6, 1, 0, 1)
    assert str(row["window_start"]) == "2022-12-01" and str(row["window_end"]) == "2023-01-31"


def test_previous_months_cross_year(spark):
    rows = P.previous_month_keys(spark, 202401, 3).collect()
    assert [(r["offset"], r["year_month"]) for r in rows] == [(1, 202312), (2, 202311), (3, 202310)]
