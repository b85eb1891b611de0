"""Score payments that a caller brings, from raw descriptions to ranked relationships."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from paysignal.operators.model import LogisticModel
from paysignal.operators.model_scorers import PretrainedScorer
from paysignal.operators.rule_sentiment import RuleSentimentScorer
from paysignal.operators.scorers import TextScorer, TextScorers
from paysignal.plans.pipeline import LONG_LAG, RelationshipPipeline
from paysignal.session import work_path
from paysignal.sources.sinks import write_predictions_csv
from paysignal.sources.tables import Tables, read_payments_csv


def pretrained_scorers(tables: Tables) -> TextScorers:
    """Phrase rules for the sentiment, pretrained classifiers for toxicity and emotion."""
    sentiment = RuleSentimentScorer.from_tables(tables.sentiment_lexicon, tables.sentiment_rules)
    return TextScorers(sentiment, PretrainedScorer(tables.text_models, tables.word_freq))


def score_payments(
    spark: SparkSession,
    payments: DataFrame,
    scorers: TextScorer,
    model: LogisticModel,
    output: str | None = None,
    score_year: int | None = None,
    score_month: int | None = None,
    lag: int = LONG_LAG,
    versioned: bool = True,
) -> DataFrame:
    """Ranked abuse probabilities of every relationship active in the score month, also written as CSV.

    Each run keeps its tables in a folder of its own, so runs don't disturb each
    other. ``output`` names the folder of the CSV, by default one among these.
    ``versioned`` payments may come in several versions and copies of one id.
    """
    store = work_path(spark, "runs", uuid.uuid4().hex)
    pipe = RelationshipPipeline(spark, payments, scorers, store, versioned=versioned)
    scores = pipe.scores(model, pipe.score_month(score_year, score_month), lag, materialise=True)
    write_predictions_csv(scores, output or f"{store}/predictions")
    return scores


def score_payment_file(
    spark: SparkSession,
    path: str,
    tables: Tables,
    output: str | None = None,
    score_year: int | None = None,
    score_month: int | None = None,
    lag: int = LONG_LAG,
    model: str = "long",
    timestamp_format: str | None = None,
) -> DataFrame:
    """Scores a CSV file of payments with the pretrained text models; every row is a payment of its own."""
    payments = read_payments_csv(spark, path, timestamp_format)
    coefficients = LogisticModel.from_table(tables.model_coefs, model)
    return score_payments(
        spark, payments, pretrained_scorers(tables), coefficients, output, score_year, score_month, lag, versioned=False
    )
