"""Per-payment and per-description text features.

Surface features are native expressions. Payments get these, sentiment, toxicity
and emotion from a table of the distinct texts (one shuffle of the texts with
map-side combining).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysignal.functions.text import strip_escapes_and_digits, surface_features
from paysignal.operators.scorers import SentimentScorer, TermWeightScorer, TextScorer
from paysignal.schema import EMOTIONS, SURFACE_FEATURES, TOXICITY_CLASSES

TRANSACTION_FEATURE_COLUMNS = (
    ["txn_id", "sender_id", "receiver_id", "tx_date", "year_month", "amount"]
    + SURFACE_FEATURES
    + ["neg", "compound"]
    + TOXICITY_CLASSES
    + EMOTIONS
    + ["num_trans"]
)


def with_surface_features(df: DataFrame, text_col: str = "tx_description", compat: bool = False) -> DataFrame:
    return df.withColumns(surface_features(F.col(text_col), compat=compat))


def transaction_features(clean: DataFrame, scorers: TextScorer, compat: bool = False) -> DataFrame:
    """Surface, sentiment, toxicity and emotion features for every clean payment.

    Every feature is a pure function of the description, so all are computed
    once for each distinct text and joined back; a caller that reads none of
    them pays for no join. Clean payments have no null descriptions.
    """
    base = clean.select("txn_id", "sender_id", "receiver_id", "tx_date", "year_month", "amount", "tx_description")
    texts = with_surface_features(scorers.score(base, "tx_description"), compat=compat)
    out = base.join(texts, "tx_description", "left")
    return out.withColumn("num_trans", F.lit(1)).select(*TRANSACTION_FEATURE_COLUMNS)


def distinct_descriptions(raw: DataFrame, count_col: str | None = None) -> DataFrame:
    """Distinct non-null descriptions of the feed, optionally with how many rows carry each."""
    texts = raw.select("tx_description").filter(F.col("tx_description").isNotNull())
    if count_col:
        return texts.groupBy("tx_description").agg(F.count(F.lit(1)).alias(count_col))
    return texts.distinct()


def processed_descriptions(raw: DataFrame) -> DataFrame:
    """Each distinct description with escapes decoded and digit runs deleted."""
    return distinct_descriptions(raw).select(
        "tx_description", strip_escapes_and_digits(F.col("tx_description")).alias("processed_description")
    )


def lexicon_sentiment(raw: DataFrame, scorer: SentimentScorer) -> DataFrame:
    return scorer.score(raw, "tx_description")


def toxicity_scores(raw: DataFrame, scorer: TermWeightScorer) -> DataFrame:
    return scorer.score(raw, "tx_description").select("tx_description", *scorer.toxicity)


def emotion_labels(raw: DataFrame, scorer: TermWeightScorer) -> DataFrame:
    return scorer.score(raw, "tx_description").select("tx_description", "emotion", *scorer.emotions)


def distinct_description_scores(raw: DataFrame, scorers: TextScorer) -> DataFrame:
    """Every distinct description scored once by all scorers, with its row count in the feed."""
    texts = with_surface_features(distinct_descriptions(raw, count_col="payments"))
    return scorers.expand(texts, "tx_description").select(
        "tx_description",
        "payments",
        *SURFACE_FEATURES,
        "neg",
        "compound",
        *TOXICITY_CLASSES,
        "emotion",
        *EMOTIONS,
    )
