"""Runnable jobs: each takes a session and the folder holding the project's tables.

Every job reads the tables it needs from ``tables_dir`` (one Parquet file or
directory per table: payments, abuse_labels, sentiment_lexicon, class_weights,
model_coefs, word_freq) and returns a DataFrame. Jobs that store tables write
them under the session's shared work folder (``spark.checkpoint.dir``), in a
sub-folder per job and input, with overwrite semantics so reruns are safe.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysignal.operators import activity as A
from paysignal.operators import cases as C
from paysignal.operators import edges as E
from paysignal.operators import features as X
from paysignal.operators import ingest as I
from paysignal.operators import labels as L
from paysignal.operators import model as M
from paysignal.operators import panel as P
from paysignal.operators import reviews as R
from paysignal.operators import sketches as K
from paysignal.operators.adapt import adapt_model
from paysignal.operators.drift import feature_drift
from paysignal.operators.model_scorers import PretrainedScorer
from paysignal.operators.rule_sentiment import RuleSentimentScorer
from paysignal.operators.scaling import emotion_rates as rate_emotions
from paysignal.operators.scorers import SentimentScorer, TermWeightScorer, TextScorers
from paysignal.plans.backtest import backtest
from paysignal.plans.periods import score_period
from paysignal.plans.pipeline import LONG_LAG, SHORT_LAG, RelationshipPipeline, backfill_scores
from paysignal.schema import INTERCEPT, PAIR, PAIR_MONTH, RATE_FEATURES, matrix_features
from paysignal.session import source_tag, work_path
from paysignal.sources.sinks import is_committed, stored, write_messages_csv, write_predictions_csv, write_table
from paysignal.sources.tables import Tables

log = logging.getLogger(__name__)

# Training months run up to this month; later labelled months are held out.
TRAIN_UNTIL = 202403


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _scorers(t: Tables) -> TextScorers:
    return TextScorers.from_tables(t.sentiment_lexicon, t.class_weights)


def _clean(t: Tables) -> DataFrame:
    return I.clean_payments(t.payments)


def _features(t: Tables) -> DataFrame:
    return X.transaction_features(_clean(t), _scorers(t))


def _store(spark: SparkSession, job: str, tables_dir: str) -> str:
    return work_path(spark, job, source_tag(tables_dir))


def _pipeline(spark: SparkSession, tables_dir: str, job: str) -> RelationshipPipeline:
    t = _tables(spark, tables_dir)
    return RelationshipPipeline(spark, t.payments, _scorers(t), _store(spark, job, tables_dir))


# ---------------------------------------------------------------- ingest


def ingest_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, typed, deduplicated payments, stored by month next to a quarantine table."""
    pipe = _pipeline(spark, tables_dir, "ingest_payments")
    return pipe.clean()


def parse_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct amount text of the feed with its parsed value and whether it is a plain decimal number."""
    return I.parse_amounts(_tables(spark, tables_dir).payments)


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable current payment rows per load month and reason, to monitor the feed's quality."""
    return I.quarantine_report(_tables(spark, tables_dir).payments)


def payment_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments delivered in more than one version, with their first and current amount."""
    return I.payment_corrections(_tables(spark, tables_dir).payments)


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated deliveries per load month."""
    return I.duplicate_deliveries(_tables(spark, tables_dir).payments)


# ---------------------------------------------------------------- text


def surface_text_features(spark: SparkSession, tables_dir: str, compat: bool = False) -> DataFrame:
    """The ten surface-text features of every payment's latest version."""
    current = I.latest_versions(_tables(spark, tables_dir).payments)
    out = X.with_surface_features(current.select("txn_id", "tx_description"), compat=compat)
    return out.select("txn_id", *X.SURFACE_FEATURES)


def surface_text_features_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surface-text features in the legacy layout (two flags always 1)."""
    return surface_text_features(spark, tables_dir, compat=True)


def strip_escapes_and_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct description normalised for scoring: escapes decoded, digit runs deleted."""
    return X.processed_descriptions(_tables(spark, tables_dir).payments)


def lexicon_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct description's negative share and compound score from the sentiment lexicon."""
    t = _tables(spark, tables_dir)
    return X.lexicon_sentiment(t.payments, SentimentScorer.from_table(t.sentiment_lexicon))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct description's seven toxicity probabilities from the term-weight table."""
    t = _tables(spark, tables_dir)
    return X.toxicity_scores(t.payments, TermWeightScorer.from_table(t.class_weights))


def emotion_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct description's emotion label and one-hot flags from the term-weight table."""
    t = _tables(spark, tables_dir)
    return X.emotion_labels(t.payments, TermWeightScorer.from_table(t.class_weights))


def distinct_description_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct description scored once by all text scorers, with its row count."""
    t = _tables(spark, tables_dir)
    return X.distinct_description_scores(t.payments, _scorers(t))


def transaction_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text, sentiment, toxicity and emotion features of every clean payment."""
    return _features(_tables(spark, tables_dir))


# ---------------------------------------------------------------- edge months


def edge_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean payments per sender, receiver and calendar day."""
    return E.edge_day_counts(_clean(_tables(spark, tables_dir)))


def edge_month_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active days, busiest day and first-to-last day span per relationship-month."""
    return E.edge_month_cadence(_clean(_tables(spark, tables_dir)))


def edge_month_text_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment count, mean amount and surface-text summaries per relationship-month."""
    clean = _clean(_tables(spark, tables_dir))
    return E.edge_month_text_aggregates(X.with_surface_features(clean))


def edge_month_emotion_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emotion counts, any-joy flag and sentiment summaries per relationship-month."""
    return E.edge_month_emotion_aggregates(_features(_tables(spark, tables_dir)))


def edge_month_toxicity_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 75th percentile of each toxicity probability per relationship-month."""
    t = _tables(spark, tables_dir)
    scored = TermWeightScorer.from_table(t.class_weights).expand(_clean(t), "tx_description")
    return E.edge_month_toxicity_percentiles(scored)


def edge_month_toxicity_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based 75th percentile of each toxicity probability, with bounded memory for busy pairs."""
    t = _tables(spark, tables_dir)
    scored = TermWeightScorer.from_table(t.class_weights).expand(_clean(t), "tx_description")
    return E.edge_month_toxicity_percentiles(scored, approx=True)


def edge_month_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unscaled edge-month table, written partitioned by month and read back."""
    return _pipeline(spark, tables_dir, "edge_month_features").edge_months()


def emotion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emotion counts and the any-joy flag of each relationship-month as shares of its payments."""
    t = _tables(spark, tables_dir)
    rated = rate_emotions(E.edge_month_features(_features(t)))
    return rated.select(*PAIR_MONTH, *RATE_FEATURES)


def scaling_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-feature minimum and maximum over all relationship-months, saved for later runs."""
    pipe = _pipeline(spark, tables_dir, "scaling_bounds")
    path = f"{pipe.store}/bounds"
    write_table(pipe.bounds().coalesce(1), path)
    return spark.read.parquet(path)


def scale_edge_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge-month features min-max scaled over all relationship-months."""
    return _pipeline(spark, tables_dir, "scale_edge_months").scaled()


def scale_with_saved_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scale with bounds saved by an earlier run (saved here first from the same input)."""
    pipe = _pipeline(spark, tables_dir, "scale_with_saved_bounds")
    path = f"{pipe.store}/bounds"
    write_table(pipe.bounds().coalesce(1), path)
    return pipe.scaled_with(spark.read.parquet(path))


# ---------------------------------------------------------------- score month and panel


def resolve_score_month(spark: SparkSession, tables_dir: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """The score month resolved from optional year and month against the clean payments."""
    clean = _clean(_tables(spark, tables_dir))
    ym = P.score_month_value(clean, year, month)
    return spark.createDataFrame([(ym // 100, ym % 100, ym)], "score_year int, score_month int, year_month int")


def month_presence_check(spark: SparkSession, tables_dir: str, score_ym: int | None = None, lag: int = LONG_LAG) -> DataFrame:
    """Clean payments in the score month and each lag month; a scoring run needs all present."""
    clean = _clean(_tables(spark, tables_dir))
    ym = score_ym or P.score_month_value(clean)
    return P.month_presence(clean, ym, lag)


def previous_month_keys(spark: SparkSession, tables_dir: str, year: int | None = None, month: int | None = None, n: int = 2) -> DataFrame:
    """The n calendar months before the score month, newest first."""
    if year is not None and month is not None:
        ym = year * 100 + month
    else:
        ym = P.score_month_value(_clean(_tables(spark, tables_dir)), year, month)
    return P.previous_month_keys(spark, ym, n)


def coverage_audit(spark: SparkSession, tables_dir: str, score_ym: int | None = None, lag: int = LONG_LAG) -> DataFrame:
    """Clean payments inside, before and after the window a scoring run uses, and the quarantined count."""
    raw = _tables(spark, tables_dir).payments
    current = I.latest_versions(raw)
    clean = I.clean_rows(current)
    ym = score_ym or P.score_month_value(clean)
    return P.coverage_audit(clean, I.quarantine_rows(current), ym, lag)


def _matrix_job(spark, tables_dir, job, lag, score_ym=None, compat=False):
    pipe = _pipeline(spark, tables_dir, job)
    ym = score_ym or pipe.score_month()
    return pipe, ym, pipe.matrix(ym, lag, compat_reciprocal=compat)


def reciprocal_features(spark: SparkSession, tables_dir: str, score_ym: int | None = None) -> DataFrame:
    """Scaled features of the reply direction for each pair of the score month."""
    _, _, m = _matrix_job(spark, tables_dir, "reciprocal_features", 0, score_ym)
    return P.reciprocal_columns(m)


def reciprocal_features_compat(spark: SparkSession, tables_dir: str, score_ym: int | None = None) -> DataFrame:
    """Reply columns in the legacy layout: copies of the pair's own features."""
    _, _, m = _matrix_job(spark, tables_dir, "reciprocal_features_compat", 0, score_ym, compat=True)
    return P.reciprocal_columns(m)


def lag_features(spark: SparkSession, tables_dir: str, score_ym: int | None = None, lag: int = LONG_LAG) -> DataFrame:
    """Each pair's scaled features from the calendar months before the score month."""
    _, _, m = _matrix_job(spark, tables_dir, "lag_features", lag, score_ym)
    return P.lag_columns(m, lag)


def _matrix_long(spark, tables_dir, job, lag, score_ym=None) -> DataFrame:
    _, _, m = _matrix_job(spark, tables_dir, job, lag, score_ym)
    return P.to_long(m, PAIR_MONTH, matrix_features(lag))


def build_features_short(spark: SparkSession, tables_dir: str, score_ym: int | None = None) -> DataFrame:
    """The one-month feature matrix of the score month, one row per pair and feature."""
    return _matrix_long(spark, tables_dir, "build_features_short", SHORT_LAG, score_ym)


def build_features_long(spark: SparkSession, tables_dir: str, score_ym: int | None = None) -> DataFrame:
    """The three-month feature matrix of the score month, one row per pair and feature."""
    return _matrix_long(spark, tables_dir, "build_features_long", LONG_LAG, score_ym)


# ---------------------------------------------------------------- models


def _score_job(spark, tables_dir, job, model_name, lag, score_ym=None) -> DataFrame:
    t = _tables(spark, tables_dir)
    pipe = RelationshipPipeline(spark, t.payments, _scorers(t), _store(spark, job, tables_dir))
    ym = score_ym or pipe.score_month()
    model = M.LogisticModel.from_table(t.model_coefs, model_name)
    scores = pipe.scores(model, ym, lag, materialise=True)
    out = f"{pipe.store}/predictions_{ym}"
    write_predictions_csv(scores, out)
    return scores


def score_relationships_short(spark: SparkSession, tables_dir: str, score_ym: int | None = None) -> DataFrame:
    """Ranked short-model probabilities for the score month, also written as CSV."""
    return _score_job(spark, tables_dir, "score_relationships_short", "short", SHORT_LAG, score_ym)


def score_relationships_long(spark: SparkSession, tables_dir: str, score_ym: int | None = None) -> DataFrame:
    """Ranked long-model probabilities for the score month, also written as CSV."""
    return _score_job(spark, tables_dir, "score_relationships_long", "long", LONG_LAG, score_ym)


def check_model_features(spark: SparkSession, tables_dir: str, model_name: str = "long", lag: int = LONG_LAG) -> DataFrame:
    """Which of a model's features the matrix of the given lag provides (read from its schema)."""
    t = _tables(spark, tables_dir)
    features = E.edge_month_features(_features(t))
    from paysignal.operators.scaling import scale_edge_months as scale

    matrix = P.feature_matrix(scale(rate_emotions(features)), lag, [190001])
    model = M.LogisticModel.from_table(t.model_coefs, model_name)
    rows = M.check_model_features(model, matrix.columns)
    return spark.createDataFrame(rows, "model string, feature string, present boolean")


def score_with_coefficients(spark: SparkSession, tables_dir: str, model_name: str = "long", lag: int = LONG_LAG) -> DataFrame:
    """Abuse probabilities of the score month's long matrix from a coefficient table."""
    t = _tables(spark, tables_dir)
    _, _, m = _matrix_job(spark, tables_dir, "score_with_coefficients", lag)
    return M.LogisticModel.from_table(t.model_coefs, model_name).score(m, PAIR)


def rank_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-model predictions with distinct ranks, most likely abusive first."""
    return M.rank_predictions(score_relationships_long(spark, tables_dir))


def top_k_abusive_pairs(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k relationships most likely to be abusive in the score month, for review."""
    return M.top_k(score_relationships_long(spark, tables_dir), k)


def compare_short_long_scores(spark: SparkSession, tables_dir: str, score_ym: int | None = None) -> DataFrame:
    """Short and long model probabilities side by side for the score month."""
    t = _tables(spark, tables_dir)
    pipe = RelationshipPipeline(spark, t.payments, _scorers(t), _store(spark, "compare_short_long_scores", tables_dir))
    ym = score_ym or pipe.score_month()
    short = pipe.scores(M.LogisticModel.from_table(t.model_coefs, "short"), ym, SHORT_LAG)
    long_ = pipe.scores(M.LogisticModel.from_table(t.model_coefs, "long"), ym, LONG_LAG)
    joined = short.select(*PAIR, F.col("probability_abuse").alias("probability_abuse_short")).join(
        long_.select(*PAIR, F.col("probability_abuse").alias("probability_abuse_long")), PAIR
    )
    return joined.withColumn("difference", F.col("probability_abuse_long") - F.col("probability_abuse_short"))


def backfill_monthly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-model scores of every month that has its two earlier months, written by month."""
    t = _tables(spark, tables_dir)
    pipe = RelationshipPipeline(spark, t.payments, _scorers(t), _store(spark, "backfill_monthly_scores", tables_dir))
    model = M.LogisticModel.from_table(t.model_coefs, "long")
    return backfill_scores(pipe, model, f"{pipe.store}/scores")


def score_custom_period(spark: SparkSession, tables_dir: str, last_day: dt.date | None = None, days: int = 30) -> DataFrame:
    """Ranked long-model probabilities for the ``days`` days up to ``last_day``, also written as CSV."""
    t = _tables(spark, tables_dir)
    pipe = _pipeline(spark, tables_dir, "score_custom_period")
    model = M.LogisticModel.from_table(t.model_coefs, "long")
    ranked = score_period(pipe.clean(), _scorers(t), model, pipe.store, last_day, days)
    write_predictions_csv(ranked, f"{pipe.store}/predictions")
    return ranked


def explain_relationship_scores(spark: SparkSession, tables_dir: str, score_ym: int | None = None, k: int = 5) -> DataFrame:
    """The features that raise each relationship's long-model score most above that month's mean."""
    _, _, matrix = _matrix_job(spark, tables_dir, "explain_relationship_scores", LONG_LAG, score_ym)
    model = M.LogisticModel.from_table(_tables(spark, tables_dir).model_coefs, "long")
    model.require_features(matrix.columns)
    return M.explain_scores(model, stored(matrix, "matrix"), k)


def build_case_files(spark: SparkSession, tables_dir: str, score_ym: int | None = None, threshold: float = 0.5) -> DataFrame:
    """The messages of every flagged relationship in time order, also written as CSV for the reviewers."""
    t = _tables(spark, tables_dir)
    pipe = _pipeline(spark, tables_dir, "build_case_files")
    ym = score_ym or pipe.score_month()
    scores = pipe.scores(M.LogisticModel.from_table(t.model_coefs, "long"), ym, LONG_LAG)
    cases = stored(C.case_files(pipe.clean(), scores, TermWeightScorer.from_table(t.class_weights), ym, threshold), "case-files")
    write_messages_csv(cases, f"{pipe.store}/case_files_{ym}")
    return cases


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's distribution of every relationship feature lies from that of all earlier months."""
    return feature_drift(stored(_pipeline(spark, tables_dir, "feature_drift_report").scaled(), "scaled"))


# ---------------------------------------------------------------- labels and training


def link_related_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of customers whose relationships labelled abusive hang together."""
    return C.link_related_cases(L.resolve_labels(_tables(spark, tables_dir).abuse_labels))


def find_replacement_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who may be a confirmed abuser's second account: they pay the victim later, in the same words."""
    t = _tables(spark, tables_dir)
    return C.replacement_senders(stored(_clean(t), "clean"), L.resolve_labels(t.abuse_labels))


def resolve_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current label per reviewed relationship-month."""
    return L.resolve_labels(_tables(spark, tables_dir).abuse_labels)


def learn_abuse_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log odds of each word in abusive against other reviewed relationship-months, stored for text scoring."""
    t = _tables(spark, tables_dir)
    path = f"{_store(spark, 'learn_abuse_terms', tables_dir)}/term_weights"
    write_table(R.learn_abuse_terms(stored(_clean(t), "clean"), L.resolve_labels(t.abuse_labels)), path)
    return spark.read.parquet(path)


def measure_review_effect(spark: SparkSession, tables_dir: str, days: int = 60) -> DataFrame:
    """Messages of each confirmed pair, and toxic ones of its sender to others, before and after the confirmation."""
    t = _tables(spark, tables_dir)
    return R.measure_review_effect(stored(_clean(t), "clean"), t.abuse_labels, TermWeightScorer.from_table(t.class_weights), days)


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relationship-months whose reviews disagree, for re-review."""
    return L.label_conflicts(_tables(spark, tables_dir).abuse_labels)


def _training_wide(pipe: RelationshipPipeline, tables_dir: str) -> DataFrame:
    labels = L.resolve_labels(_tables(pipe.spark, tables_dir).abuse_labels).select(*PAIR_MONTH, "label")
    matrix = pipe.all_month_matrix(LONG_LAG, wanted=labels)
    return matrix.join(labels, PAIR_MONTH, "inner")


def build_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current labels joined to the long matrix of their month, one row per feature."""
    wide = _training_wide(_pipeline(spark, tables_dir, "build_training_set"), tables_dir)
    long_ = wide.unpivot(PAIR_MONTH + ["label"], matrix_features(LONG_LAG), "feature", "value")
    return long_.select(*PAIR_MONTH, "feature", "value", "label")


def train_abuse_classifier(spark: SparkSession, tables_dir: str, train_until: int = TRAIN_UNTIL) -> DataFrame:
    """Fit a logistic model on months up to ``train_until`` and score the later labelled months.

    The fitted model and its test metrics are saved under the job's folder.
    """
    return _train_classifier(_pipeline(spark, tables_dir, "train_abuse_classifier"), tables_dir, train_until)


def _train_classifier(pipe: RelationshipPipeline, tables_dir: str, train_until: int = TRAIN_UNTIL) -> DataFrame:
    spark = pipe.spark
    store = _store(spark, "train_abuse_classifier", tables_dir)
    wide = _training_wide(pipe, tables_dir)
    wide_path = f"{store}/training_rows"
    write_table(wide, wide_path)
    rows = spark.read.parquet(wide_path)
    feats = matrix_features(LONG_LAG)
    train = rows.filter(F.col("year_month") <= train_until)
    test = rows.filter(F.col("year_month") > train_until)
    model = M.train_logistic(train, feats)
    model.write().overwrite().save(f"{store}/model")
    pred = M.predict_logistic(model, test, PAIR_MONTH + ["label"])
    pred = pred.select(*PAIR_MONTH, "label", "probability_abuse")
    write_table(M.evaluate(pred), f"{store}/test_metrics")
    metrics = spark.read.parquet(f"{store}/test_metrics").first()
    log.info("held-out metrics: %s", metrics.asDict() if metrics else None)
    return pred


def adapt_supplied_model(spark: SparkSession, tables_dir: str, hold: float = 1.0, train_until: int = TRAIN_UNTIL) -> DataFrame:
    """The supplied long model's weights, and those that the reviews up to ``train_until`` justify.

    The adapted model is saved as a coefficient table under the job's folder,
    next to test metrics of both models on the later labelled months.
    """
    store = _store(spark, "adapt_supplied_model", tables_dir)
    supplied = M.LogisticModel.from_table(_tables(spark, tables_dir).model_coefs, "long")
    cases = _training_wide(_pipeline(spark, tables_dir, "adapt_supplied_model"), tables_dir).where("label IS NOT NULL")
    supplied.require_features(cases.columns)
    cases = stored(cases, "cases")
    adapted = adapt_model(supplied, cases.where(F.col("year_month") <= train_until), hold)
    pairs = [(INTERCEPT, supplied.intercept, adapted.intercept)]
    pairs += [(f, supplied.weights[f], adapted.weights[f]) for f in supplied.features]
    weights = spark.createDataFrame(pairs, "feature string, supplied_weight double, adapted_weight double")
    write_table(weights.select(F.lit("long").alias("model"), "feature", F.col("adapted_weight").alias("weight")), f"{store}/model")
    later = cases.where(F.col("year_month") > train_until)
    tests = [M.evaluate(m.score(later, [*PAIR_MONTH, "label"])).withColumn("weights", F.lit(n)) for n, m in (("supplied", supplied), ("adapted", adapted))]
    write_table(tests[0].union(tests[1]), f"{store}/test_metrics")
    for row in spark.read.parquet(f"{store}/test_metrics").collect():
        log.info("%s weights: ROC AUC %s on later months", row["weights"], row["roc_auc"])
    return weights


def score_with_trained_model(spark: SparkSession, tables_dir: str, score_ym: int | None = None) -> DataFrame:
    """Ranked probabilities of the score month from the classifier that training saved, also written as CSV.

    Trains it first if there is none, from the same stored payments and edge months.
    """
    from pyspark.ml import PipelineModel

    saved = f"{_store(spark, 'train_abuse_classifier', tables_dir)}/model"
    pipe = _pipeline(spark, tables_dir, "score_with_trained_model")
    if not is_committed(spark, f"{saved}/metadata"):
        _train_classifier(pipe, tables_dir)
    model = PipelineModel.load(saved)
    ym = score_ym or pipe.score_month()
    matrix = pipe.matrix(ym, LONG_LAG)
    M.require_trained_features(model, matrix.columns)
    scored = M.predict_logistic(model, matrix, PAIR).withColumn("probability_non_abuse", 1 - F.col("probability_abuse"))
    ranked = stored(scored.select(*PAIR, "probability_non_abuse", "probability_abuse"), "trained-scores").orderBy(*M.ranked_order())
    write_predictions_csv(ranked, f"{pipe.store}/predictions_{ym}")
    return ranked


def backtest_monthly_retraining(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test results of one classifier per month, each trained on the reviews known when its month began."""
    pipe = _pipeline(spark, tables_dir, "backtest_monthly_retraining")
    return backtest(pipe, _tables(spark, tables_dir).abuse_labels)


def _scored_labels(spark, tables_dir) -> DataFrame:
    t = _tables(spark, tables_dir)
    scores = backfill_monthly_scores(spark, tables_dir)
    labels = L.resolve_labels(t.abuse_labels).select(*PAIR_MONTH, "label")
    return scores.join(labels, PAIR_MONTH, "inner")


def evaluate_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1, AUC-PR and ROC AUC of the long model's backfilled scores."""
    return M.evaluate(_scored_labels(spark, tables_dir))


def choose_threshold_max_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability threshold with the highest F1 against current labels."""
    return M.choose_threshold_max_f1(_scored_labels(spark, tables_dir))


# ---------------------------------------------------------------- incremental


def merge_late_payments(spark: SparkSession, tables_dir: str, months_per_run: int = 3) -> DataFrame:
    """Merge the feed into stored tables run by run, each run taking the next loads.

    Runs end at load-month boundaries, ``months_per_run`` load months apart,
    as a scheduled job would; the stored edge months then equal a full rebuild.
    """
    from paysignal.plans.incremental import EdgeMonthStore

    t = _tables(spark, tables_dir)
    store = EdgeMonthStore(spark, _store(spark, "merge_late_payments", tables_dir), _scorers(t))
    payments = t.payments
    load_month = (F.year("loaded_at") * 100 + F.month("loaded_at")).cast("int")
    ends = sorted(
        r["u"]
        for r in payments.groupBy(load_month.alias("m")).agg(F.max("loaded_at").alias("u")).collect()
    )
    cuts = ends[months_per_run - 1 :: months_per_run]
    if not cuts or cuts[-1] != ends[-1]:
        cuts.append(ends[-1])
    for until in cuts:
        store.merge(payments, until)
    return store.edge_months()


def forget_customers(spark: SparkSession, tables_dir: str, customers: DataFrame | None = None, months: int = 6) -> DataFrame:
    """Delete customers from stored payments and edge months, and say how many rows named each.

    Works on a copy of its own, so the tables of other jobs stay. Without a list
    (column ``customer_id``) it deletes those inactive in the latest ``months`` months.
    """
    from paysignal.functions.months import py_add_months
    from paysignal.plans.incremental import EdgeMonthStore

    t = _tables(spark, tables_dir)
    store = EdgeMonthStore(spark, f"{_store(spark, 'forget_customers', tables_dir)}/{uuid.uuid4().hex}", _scorers(t))
    store.merge_batch(t.payments, "all")
    if customers is None:
        latest = store.clean().agg(F.max("year_month")).first()[0]
        customers = I.inactive_customers(store.clean(), py_add_months(latest, 1 - months) if latest else 0)
    return store.forget(customers)


def rebuild_month_partition(spark: SparkSession, tables_dir: str, year_month: int | None = None) -> DataFrame:
    """Recompute one month of the stored edge-month table from all current payments."""
    from paysignal.plans.incremental import rebuild_month

    t = _tables(spark, tables_dir)
    ym = year_month or P.score_month_value(_clean(t))
    edges_path = f"{_store(spark, 'rebuild_month_partition', tables_dir)}/edge_months"
    return rebuild_month(spark, t.payments, _scorers(t), edges_path, ym)


# ---------------------------------------------------------------- monitoring sketches


def approx_distinct_pairs_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct relationships and senders per month from HLL sketches."""
    return K.approx_distinct_pairs_per_month(_clean(_tables(spark, tables_dir)))


def heavy_hitter_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions carried by at least one percent of clean payments."""
    return K.heavy_hitter_descriptions(_clean(_tables(spark, tables_dir)))


def approx_amount_quantiles_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate amount quartiles and 99th percentile per month."""
    return K.approx_amount_quantiles_by_month(_clean(_tables(spark, tables_dir)))


# ---------------------------------------------------------------- activity reports


def relationship_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each relationship over all data: months, payments, money and reply months."""
    return A.relationship_history(_clean(_tables(spark, tables_dir)))


def monthly_text_signal_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean toxicity, hostile-emotion shares and mean sentiment per month."""
    return A.monthly_text_signal_trend(_features(_tables(spark, tables_dir)))


def repeated_message_pairs(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Relationships sending the same text at least n times in a month."""
    return A.repeated_message_pairs(_clean(_tables(spark, tables_dir)), n)


def description_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exact description: payments, pairs, first and last use."""
    return A.description_frequency(_clean(_tables(spark, tables_dir)))


def description_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word tokens of clean descriptions with occurrence and payment counts."""
    return A.description_token_counts(_clean(_tables(spark, tables_dir)))


def busy_low_value_pairs_with_reply(spark: SparkSession, tables_dir: str, score_ym: int | None = None) -> DataFrame:
    """In the score month: busiest, lowest-value relationships first, with whether the receiver replies."""
    clean = _clean(_tables(spark, tables_dir))
    ym = score_ym or P.score_month_value(clean)
    month = clean.filter(F.col("year_month") == F.lit(ym))
    text = E.edge_month_text_aggregates(X.with_surface_features(month))
    cadence = E.edge_month_cadence(month)
    replies = A.with_reply(month.select(*PAIR_MONTH).distinct())
    return A.busy_low_value_pairs(text, cadence, replies)


def monthly_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: payments, relationships, parties, money and data problems."""
    return A.monthly_activity_summary(_clean(_tables(spark, tables_dir)))


def new_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each relationship's first month, first payment time and payments that month."""
    return A.new_relationships(_clean(_tables(spark, tables_dir)))


def lapsed_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relationship-months followed by a calendar month without payments."""
    return A.lapsed_relationships(_clean(_tables(spark, tables_dir)))


def reply_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of active relationships per month whose receiver pays back that month."""
    return A.reply_rate_by_month(_clean(_tables(spark, tables_dir)))


def self_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments customers make to themselves, per customer and month."""
    return A.self_payments(_clean(_tables(spark, tables_dir)))


def top_senders_by_volume(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The top k senders per month by payments."""
    return A.top_senders_by_volume(_clean(_tables(spark, tables_dir)), k)


def toxicity_escalation(spark: SparkSession, tables_dir: str, score_ym: int | None = None) -> DataFrame:
    """Pairs whose toxicity percentile rises over the three months up to the score month."""
    t = _tables(spark, tables_dir)
    clean = _clean(t)
    ym = score_ym or P.score_month_value(clean)
    scored = TermWeightScorer.from_table(t.class_weights).expand(clean, "tx_description")
    return A.toxicity_escalation(E.edge_month_toxicity_percentiles(scored), ym)


def pair_gap_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months without payments between each relationship's first and last active month."""
    return A.pair_gap_months(_clean(_tables(spark, tables_dir)))


def burst_days(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Relationship-days with at least n payments."""
    return A.burst_days(_clean(_tables(spark, tables_dir)), n)


def mutual_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unordered customer pairs paying each other in the same month."""
    return A.mutual_relationships(_clean(_tables(spark, tables_dir)))


def hot_sender_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-by-month profile of the sender with the most payments overall."""
    return A.hot_sender_profile(_clean(_tables(spark, tables_dir)))


# ---------------------------------------------------------------- word splitting and rule-based sentiment


def segment_run_together_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct description with run-together words split against the word-frequency table."""
    from paysignal.operators.segmentation import segment_descriptions

    t = _tables(spark, tables_dir)
    return segment_descriptions(X.distinct_descriptions(t.payments), t.word_freq)


def rule_based_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct description scored by the lexicon under the phrase rules of ``sentiment_rules``."""
    t = _tables(spark, tables_dir)
    return RuleSentimentScorer.from_tables(t.sentiment_lexicon, t.sentiment_rules).score(t.payments, "tx_description")


def model_text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct description's toxicity probabilities and emotion from the pretrained classifiers."""
    t = _tables(spark, tables_dir)
    return PretrainedScorer(t.text_models, t.word_freq).score(t.payments, "tx_description")


# ---------------------------------------------------------------- abuse patterns


def low_value_messages(spark: SparkSession, tables_dir: str, max_amount: float = 1.0, min_messages: int = 3) -> DataFrame:
    """Relationship-months sending many near-zero payments that carry a message."""
    return A.low_value_messages(_clean(_tables(spark, tables_dir)), max_amount, min_messages)


def one_sided_hostility(spark: SparkSession, tables_dir: str, score_ym: int | None = None, min_gap: float = 0.2) -> DataFrame:
    """Pairs in the score month far more toxic than their receiver's replies to them."""
    t = _tables(spark, tables_dir)
    clean = _clean(t)
    ym = score_ym or P.score_month_value(clean)
    month = clean.filter(F.col("year_month") == F.lit(ym))
    scored = TermWeightScorer.from_table(t.class_weights).expand(month, "tx_description")
    return A.one_sided_hostility(E.edge_month_toxicity_percentiles(scored), ym, min_gap)
