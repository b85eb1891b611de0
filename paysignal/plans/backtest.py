"""Replay monthly retraining: each month's model knows only what was known when the month began."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysignal.functions.months import first_day
from paysignal.operators import labels as L
from paysignal.operators import model as M
from paysignal.plans.pipeline import LONG_LAG, RelationshipPipeline
from paysignal.schema import PAIR_MONTH, matrix_features
from paysignal.sources.sinks import stored

SCHEMA = """year_month int, training_rows bigint, training_positives bigint, test_rows bigint, test_positives bigint,
precision double, recall double, f1 double, roc_auc double"""


def labels_known_at(reviews: DataFrame, year_month: int) -> DataFrame:
    """One label per relationship-month before ``year_month``, from reviews closed before that month began."""
    known = reviews.where(F.col("reviewed_at") < first_day(F.lit(year_month)).cast("timestamp_ntz"))
    return L.resolve_labels(known.where(F.col("year_month") < year_month)).select(*PAIR_MONTH, "label")


def backtest(pipe: RelationshipPipeline, reviews: DataFrame, lag: int = LONG_LAG) -> DataFrame:
    """Counts and test results of one model per month; months lacking a label on either side have no row."""
    months = pipe.valid_score_months(lag)
    reviewed = reviews.where(F.col("label").isNotNull()).select(*PAIR_MONTH).distinct()
    rows = stored(pipe.all_month_matrix(lag, months).join(reviewed, PAIR_MONTH), "reviewed-matrix")
    current = L.resolve_labels(reviews).select(*PAIR_MONTH, "label")
    tests = stored(rows.join(current, PAIR_MONTH), "test-rows")
    sizes = {
        r["year_month"]: (r["n"], r["positives"])
        for r in tests.groupBy("year_month").agg(F.count("*").alias("n"), F.sum("label").alias("positives")).collect()
    }
    counts, predictions = [], []
    for month in months:
        training = stored(rows.join(labels_known_at(reviews, month), PAIR_MONTH), "training-rows")
        n, positives = training.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
        test_n, test_positives = sizes.get(month, (0, 0))
        if not (0 < positives < n and 0 < test_positives < test_n):
            continue
        fitted = M.train_logistic(training, matrix_features(lag))
        counts.append((month, n, positives, test_n, test_positives))
        predictions.append(M.predict_logistic(fitted, tests.where(F.col("year_month") == month), ["year_month", "label"]))
    spark = reviews.sparkSession
    if not counts:
        return spark.createDataFrame([], SCHEMA)
    results = M.evaluate_by(functools.reduce(DataFrame.union, predictions), "year_month")
    known = spark.createDataFrame(counts, ", ".join(SCHEMA.split(", ")[:4]) + ", test_positives bigint")
    return known.join(results, "year_month").select(*spark.createDataFrame([], SCHEMA).columns)
