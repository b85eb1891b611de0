"""Table schemas and the fixed column lists every stage agrees on.

The feature names are part of the data contract with trained models: a
relationship classifier is a table of weights keyed by these names, so they
are spelled out here once, in the order the feature matrix uses.
"""

from __future__ import annotations

from pyspark.sql import types as T

SENDER = "sender_id"
RECEIVER = "receiver_id"
YEAR_MONTH = "year_month"
PAIR = [SENDER, RECEIVER]
PAIR_MONTH = [SENDER, RECEIVER, YEAR_MONTH]

# The raw payment feed as delivered: amounts are text, rows may repeat and
# later loads may revise a payment.
RAW_PAYMENTS = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("tx_description", T.StringType()),
        T.StructField("sender_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("tx_date", T.TimestampNTZType()),
        T.StructField("amount", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

ABUSE_LABELS = T.StructType(
    [
        T.StructField("case_id", T.LongType()),
        T.StructField("sender_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("year_month", T.IntegerType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("label_source", T.StringType()),
        T.StructField("reviewed_at", T.TimestampNTZType()),
    ]
)

WORD_FREQ = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("count", T.LongType())]
)

SENTIMENT_LEXICON = T.StructType(
    [T.StructField("token", T.StringType()), T.StructField("valence", T.DoubleType())]
)

SENTIMENT_RULES = T.StructType(
    [
        T.StructField("phrase", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("reach", T.IntegerType()),
    ]
)

TEXT_MODELS = T.StructType([T.StructField("path", T.StringType()), T.StructField("content", T.BinaryType())])

CLASS_WEIGHTS = T.StructType(
    [
        T.StructField("token", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

MODEL_COEFS = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

# Toxicity classes scored per description, in output order.
TOXICITY_CLASSES = [
    "toxicity",
    "severe_toxicity",
    "obscene",
    "identity_attack",
    "insult",
    "threat",
    "sexual_explicit",
]

# Emotion labels in tie-break order: on equal scores the earlier one wins.
EMOTIONS = ["anger", "fear", "joy", "love", "neutral", "sadness", "surprise"]

# Emotions that are summed per relationship-month; joy is kept as a maximum.
SUMMED_EMOTIONS = ["anger", "fear", "love", "neutral", "sadness", "surprise"]

SURFACE_FEATURES = [
    "length_transaction",
    "mixedcase",
    "lowercase",
    "upper_case",
    "number_words",
    "punctuation_found",
    "all_punctuation_or_number",
    "number_contains",
    "longest_word",
    "words_prop_length",
]

MEAN_FLAGS = [
    "mixedcase",
    "lowercase",
    "upper_case",
    "punctuation_found",
    "all_punctuation_or_number",
    "number_contains",
]

SPREAD_FEATURES = ["length_transaction", "longest_word", "number_words", "words_prop_length"]

# The 39 edge-month features, in feature-matrix order.
EDGE_FEATURES = (
    ["amount_mean", "compound_mean"]
    + [f"{c}_mean" for c in MEAN_FLAGS]
    + ["joy_max", "neg_max"]
    + [f"{c}_{a}" for c in SPREAD_FEATURES for a in ("min", "max", "median")]
    + [f"{e}_sum" for e in SUMMED_EMOTIONS]
    + [f"{c}_percentile" for c in TOXICITY_CLASSES]
    + ["num_trans_sum", "max_trans_in_day", "date", "day_between_max_min"]
)

# Edge-month features that are divided by the payment count before scaling.
RATE_FEATURES = [f"{e}_sum" for e in SUMMED_EMOTIONS] + ["joy_max"]

# Features min-max scaled over all relationship-months (joy_max stays a share).
SCALED_FEATURES = [f for f in EDGE_FEATURES if f != "joy_max"]

# The 20 features carried into reply-direction and earlier-month columns.
CARRIED_FEATURES = [
    "num_trans_sum",
    "anger_sum",
    "fear_sum",
    "joy_max",
    "love_sum",
    "neutral_sum",
    "sadness_sum",
    "surprise_sum",
    "toxicity_percentile",
    "severe_toxicity_percentile",
    "obscene_percentile",
    "identity_attack_percentile",
    "insult_percentile",
    "threat_percentile",
    "sexual_explicit_percentile",
    "amount_mean",
    "length_transaction_median",
    "longest_word_median",
    "date",
    "day_between_max_min",
]

RECIPROCAL_PREFIX = "recip_"


def lag_prefix(offset: int) -> str:
    """Column prefix of a feature taken `offset` calendar months before the score month."""
    return f"month_min{offset}_"


def matrix_features(lag: int) -> list[str]:
    """Feature columns of the relationship matrix for a given lag, in order."""
    cols = list(EDGE_FEATURES) + [RECIPROCAL_PREFIX + c for c in CARRIED_FEATURES]
    for i in range(1, lag + 1):
        cols += [lag_prefix(i) + c for c in CARRIED_FEATURES]
    return cols


INTERCEPT = "(intercept)"
