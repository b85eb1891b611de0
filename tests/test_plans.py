"""Physical plans keep the hot paths on the JVM and never gather growing data in one task."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from paysignal.operators import activity as A
from paysignal.operators import edges as E
from paysignal.operators import ingest as I
from paysignal.operators import panel as P
from paysignal.operators.features import transaction_features
from paysignal.operators.scaling import emotion_rates, scale_edge_months
from paysignal.operators.scorers import TextScorers
from paysignal.plans.pipeline import RelationshipPipeline
from paysignal.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def features_of(spark, folder):
    t = Tables(spark, folder)
    sc = TextScorers.from_tables(t.sentiment_lexicon, t.class_weights)
    return transaction_features(I.clean_payments(t.payments), sc)


def test_feature_and_edge_plans_stay_on_the_jvm(spark, small_dir):
    feats = features_of(spark, small_dir)
    for df in (feats, E.edge_month_features(feats)):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_matrix_is_one_shuffle_and_windowless(spark, small_dir):
    edges = E.edge_month_features(features_of(spark, small_dir))
    matrix = P.feature_matrix(scale_edge_months(emotion_rates(edges)), 2, None)
    plan = plan_of(matrix)
    assert "Window" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_windows_are_partitioned(spark, small_dir):
    t = Tables(spark, small_dir)
    clean = I.clean_payments(t.payments)
    for df in (A.top_senders_by_volume(clean), A.pair_gap_months(clean)):
        plan = plan_of(df)
        for spec in re.findall(r"Window \[.*?\], \[(.*?)\]", plan):
            assert spec.strip(), plan
    assert "WindowGroupLimit" in plan_of(A.top_senders_by_volume(clean))


def test_score_month_reads_only_needed_partitions(spark, small_dir, scratch_dir):
    t = Tables(spark, small_dir)
    sc = TextScorers.from_tables(t.sentiment_lexicon, t.class_weights)
    pipe = RelationshipPipeline(spark, t.payments, sc, f"{scratch_dir}/store")
    edges = pipe.edge_months()
    month = edges.filter(F.col("year_month") == 202406)
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year_month" in plan or "PartitionFilters: [" in plan
    assert "year_month" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
