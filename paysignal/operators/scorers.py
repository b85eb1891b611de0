"""Lexicon and term-weight text scorers as joins with their tables.

The scorers are data: a sentiment lexicon (token, valence) and a term-weight
table (token, label, weight) with one bias row per label. Each distinct text is
split into tokens once, the tokens are joined with the table, and the matches
are added up per text. Spark broadcasts a small table and shuffles a large one,
so a text costs the same whether the table has seventy rows or millions.

A scorer's ``score`` returns one row per distinct text; ``expand`` joins these
back to the rows that carry the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysignal.functions.text import clean_tokens, raw_tokens, strip_escapes_and_digits, strip_punct
from paysignal.schema import EMOTIONS, TOXICITY_CLASSES

# Constant in the compound-score normalisation S / sqrt(S^2 + alpha).
COMPOUND_ALPHA = 15.0


def distinct_texts(df: DataFrame, text_col: str) -> DataFrame:
    return df.select(text_col).where(F.col(text_col).isNotNull()).distinct()


def table_digest(table: DataFrame) -> str:
    """A short value that changes with the rows of a table, whatever their order."""
    row = table.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first()
    return f"{row[0]}:{row[1]}"


class TextScorer:
    """Anything that gives each distinct text of a column its own feature columns."""

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        raise NotImplementedError

    def digest(self) -> str:
        """Changes when the scores may change."""
        raise NotImplementedError

    def expand(self, df: DataFrame, text_col: str) -> DataFrame:
        """``df`` with the features of its texts; a null text has null features."""
        return df.join(self.score(df, text_col), text_col, "left")


def sentiment_from_sums(total: Column, pos: Column, neg: Column, neu: Column) -> dict[str, Column]:
    """The negative share and the compound score; both 0 without words."""
    weight = pos + neg + neu
    return {
        "neg": F.when(weight == 0, F.lit(0.0)).otherwise(F.try_divide(neg, weight)),
        "compound": total / F.sqrt(total * total + F.lit(COMPOUND_ALPHA)),
    }


@dataclass
class SentimentScorer(TextScorer):
    """Lexicon sentiment: share of negative weight and a normalised compound score.

    A token's valence is looked up as is (so emoticons match), then with its
    edge punctuation removed, else it is 0.
    """

    lexicon: DataFrame

    @classmethod
    def from_table(cls, lexicon: DataFrame) -> "SentimentScorer":
        known = lexicon.where(F.col("token").isNotNull() & F.col("valence").isNotNull())
        return cls(known.groupBy("token").agg(F.max(F.col("valence").cast("double")).alias("valence")))

    def digest(self) -> str:
        return table_digest(self.lexicon)

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        tokens = distinct_texts(df, text_col).select(text_col, F.explode_outer(raw_tokens(F.col(text_col))).alias("_token"))
        tokens = tokens.withColumn("_bare", strip_punct(F.col("_token")))
        for key, value in (("_token", "_as_is"), ("_bare", "_inner")):
            tokens = tokens.join(self.lexicon.select(F.col("token").alias(key), F.col("valence").alias(value)), key, "left")
        v = F.when(F.col("_token").isNotNull(), F.coalesce("_as_is", "_inner", F.lit(0.0)))
        sums = tokens.groupBy(text_col).agg(
            F.coalesce(F.sum(v), F.lit(0.0)).alias("_total"),
            F.sum(F.when(v > 0, v + 1.0).otherwise(0.0)).alias("_pos"),
            F.sum(F.when(v < 0, 1.0 - v).otherwise(0.0)).alias("_neg"),
            F.count_if(v == 0).cast("double").alias("_neu"),
        )
        scores = sentiment_from_sums(*[F.col(c) for c in ("_total", "_pos", "_neg", "_neu")])
        return sums.select(text_col, *[c.alias(name) for name, c in scores.items()])


def emotion_flags(emotions: list[str]) -> dict[str, Column]:
    return {e: (F.col("emotion") == F.lit(e)).cast("int") for e in emotions}


@dataclass
class TermWeightScorer(TextScorer):
    """Toxicity probabilities and an emotion label from one term-weight table.

    Per label L, ``z = bias(L) + sum of weight(token, L)`` over the tokens of the
    normalised text (every occurrence counts). Toxicity classes become
    independent sigmoids; the emotion is the highest-scoring label, ties to the
    earlier label, and ``neutral`` when no token carries any emotion weight.

    ``weights`` has one row per token with a column per label; the row without a
    token holds the biases.
    """

    weights: DataFrame
    toxicity: list[str]
    emotions: list[str]

    @classmethod
    def from_table(
        cls,
        class_weights: DataFrame,
        toxicity: list[str] | None = None,
        emotions: list[str] | None = None,
    ) -> "TermWeightScorer":
        toxicity, emotions = list(toxicity or TOXICITY_CLASSES), list(emotions or EMOTIONS)
        rows = class_weights.select("token", "label", "weight").where(F.col("label").isin(toxicity + emotions)).distinct()
        sums = [F.sum(F.when(F.col("label") == lab, F.col("weight"))).alias(f"_{lab}") for lab in toxicity + emotions]
        return cls(rows.groupBy("token").agg(*sums), toxicity, emotions)

    def digest(self) -> str:
        return f"{table_digest(self.weights)} {self.toxicity} {self.emotions}"

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        tokens = clean_tokens(strip_escapes_and_digits(F.col(text_col)))
        # Each text has one entry without a token, which meets the biases.
        entries = F.concat(F.array(F.lit(None).cast("string")), tokens)
        rows = distinct_texts(df, text_col).select(text_col, F.explode(entries).alias("_token"))
        met = rows.join(self.weights, F.col("_token").eqNullSafe(F.col("token")), "left")

        def z(label: str) -> Column:
            own, bias = F.col(f"_{label}"), F.col("_token").isNull()
            zero = F.lit(0.0)
            return (F.coalesce(F.max(F.when(bias, own)), zero) + F.coalesce(F.sum(F.when(~bias, own)), zero)).alias(f"_{label}")

        marked = F.col("_token").isNotNull() & F.coalesce(*[F.col(f"_{e}") for e in self.emotions]).isNotNull()
        sums = met.groupBy(text_col).agg(*[z(lab) for lab in self.toxicity + self.emotions], F.max(marked).alias("_marked"))
        scores = F.array(*[F.col(f"_{e}") for e in self.emotions])
        best = F.element_at(F.array(*map(F.lit, self.emotions)), F.array_position(scores, F.array_max(scores)).cast("int"))
        out = sums.select(
            text_col,
            *[(F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col(f"_{lab}")))).alias(lab) for lab in self.toxicity],
            F.when(F.col("_marked"), best).otherwise(F.lit("neutral")).alias("emotion"),
        )
        return out.withColumns(emotion_flags(self.emotions))


@dataclass
class TextScorers(TextScorer):
    """The scorers behind the relationship features: sentiment, then toxicity and emotion."""

    sentiment: TextScorer
    terms: TextScorer

    @classmethod
    def from_tables(cls, sentiment_lexicon: DataFrame, class_weights: DataFrame) -> "TextScorers":
        return cls(SentimentScorer.from_table(sentiment_lexicon), TermWeightScorer.from_table(class_weights))

    def digest(self) -> str:
        return f"{self.sentiment.digest()} {self.terms.digest()}"

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        return self.sentiment.score(df, text_col).join(self.terms.score(df, text_col), text_col)
