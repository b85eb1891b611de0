"""Rule-based sentiment: lexicon valences adjusted by the phrases around each word.

The rules are a table of phrases of one or more words (the published scorer is
Hutto and Gilbert, 2014):

* a **booster** adds strength to the words within its reach (a negative value
  weakens them), a little less with each word further on;
* a **negation** multiplies the valence of the words within its reach; phrases
  that only look like one (``never so``) are listed with a factor of 1 or more;
* an **idiom** has a valence of its own, whatever its words mean;
* a **contrast** multiplies the valence of all that follows.

At each place the longest phrase counts, and its other words start none and have
no valence. Besides, words in capitals within other text are emphasised, and so
are texts with exclamation marks or several question marks.

Phrases and words are joined with their tables, and the words of each distinct
text are then read once from left to right, all in native expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysignal.functions.text import is_uppercase, strip_punct, words
from paysignal.operators.scorers import SentimentScorer, TextScorer, distinct_texts, sentiment_from_sums, table_digest

# Constants of the published scorer: emphasis of capitals, of each exclamation mark (up to four) and
# of each question mark (from two to three, or more), and what a booster loses with each further word.
CAPITALS = 0.733
EXCLAMATION, MAX_EXCLAMATIONS = 0.292, 4
QUESTION, MAX_QUESTIONS, MANY_QUESTIONS = 0.18, 3, 0.96
FADING = 0.05

STATE = """struct<until: int, factor: double, effects: array<struct<rule: string, value: double, end: int, reach: int>>,
total: double, pos: double, neg: double, neu: double>"""


def _count(text: Column, mark: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))


def _next_state(state: Column, word: Column) -> Column:
    """The sums and active effects after one more word."""
    inside = word.at < state.until
    rule = F.when(~inside, word.rule)
    is_effect = F.coalesce(rule.isin("booster", "negation"), F.lit(False))
    # A negation that is also a word of the lexicon counts as such unless the next word has a valence.
    own = (
        F.when(inside | (rule == "booster") | (rule == "contrast"), F.lit(0.0))
        .when(rule == "idiom", word.value)
        .when((rule == "negation") & ((word.size > 1) | (word.next_valence != 0)), F.lit(0.0))
        .otherwise(word.valence)
    )
    end = word.at + word.size - 1

    def boost(total: Column, effect: Column) -> Column:
        return total + F.when(effect.rule == "booster", effect.value * (1 - FADING * (word.at - effect.end - 1))).otherwise(0.0)

    def negate(factor: Column, effect: Column) -> Column:
        return factor * F.when(effect.rule == "negation", effect.value).otherwise(1.0)

    active = F.filter(state.effects, lambda e: e.end + e.reach >= word.at)
    strength = F.aggregate(active, F.lit(0.0), boost) + F.when(word.capitals, F.lit(CAPITALS)).otherwise(0.0)
    adjusted = (own + F.signum(own) * strength) * F.aggregate(active, F.lit(1.0), negate) * state.factor
    valence = F.when(own == 0, F.lit(0.0)).otherwise(adjusted)
    effect = F.struct(rule.alias("rule"), word.value.alias("value"), end.alias("end"), word.reach.alias("reach"))

    def add(v: Column) -> Column:
        return F.struct(
            F.when(rule.isNotNull(), end + 1).otherwise(state.until).alias("until"),
            (state.factor * F.when(rule == "contrast", word.value).otherwise(1.0)).alias("factor"),
            F.when(is_effect, F.array_append(active, effect)).otherwise(active).alias("effects"),
            (state.total + v).alias("total"),
            (state.pos + F.when(v > 0, v + 1).otherwise(0.0)).alias("pos"),
            (state.neg + F.when(v < 0, 1 - v).otherwise(0.0)).alias("neg"),
            (state.neu + F.when(v == 0, 1.0).otherwise(0.0)).alias("neu"),
        ).cast(STATE)

    # The valence goes through an array of one, so that it is worked out once and not in each sum.
    return F.element_at(F.transform(F.array(valence), add), 1)


@dataclass
class RuleSentimentScorer(TextScorer):
    """``neg`` and ``compound`` of each text under the phrase rules."""

    lexicon: DataFrame
    rules: DataFrame
    longest: int

    @classmethod
    def from_tables(cls, lexicon: DataFrame, rules: DataFrame) -> "RuleSentimentScorer":
        """``rules`` has the columns phrase, rule, value and reach; ``longest`` is the most words in a phrase."""
        known = rules.where(F.col("phrase").isNotNull()).select("phrase", "rule", F.col("value").cast("double"), "reach")
        longest = known.agg(F.max(F.size(F.split("phrase", " ")))).first()[0]
        return cls(SentimentScorer.from_table(lexicon).lexicon, known, longest or 1)

    def digest(self) -> str:
        return f"{table_digest(self.lexicon)} {table_digest(self.rules)}"

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        rows = distinct_texts(df, text_col).select(text_col, F.posexplode_outer(words(F.col(text_col))).alias("_at", "_word"))
        rows = rows.withColumns({"_low": F.lower("_word"), "_bare": strip_punct(F.lower("_word"))})
        in_text = Window.partitionBy(text_col).orderBy("_at")
        phrase, phrases = F.col("_bare"), {"_phrase1": F.col("_bare")}
        for size in range(2, self.longest + 1):
            phrase = F.concat(phrase, F.lit(" "), F.lead("_bare", size - 1).over(in_text))
            phrases[f"_phrase{size}"] = phrase
        rows = rows.withColumns(phrases)
        for size in range(1, self.longest + 1):
            found = F.struct("rule", "value", "reach", F.lit(size).alias("size")).alias(f"_rule{size}")
            rows = rows.join(self.rules.select(F.col("phrase").alias(f"_phrase{size}"), found), f"_phrase{size}", "left")
        for key in ("_low", "_bare"):
            rows = rows.join(self.lexicon.select(F.col("token").alias(key), F.col("valence").alias(f"{key}_valence")), key, "left")
        valence = F.coalesce("_low_valence", "_bare_valence", F.lit(0.0))
        rows = rows.withColumns(
            {"_rule": F.coalesce(*[f"_rule{size}" for size in range(self.longest, 0, -1)]), "_valence": valence}
        ).withColumn("_next", F.coalesce(F.lead("_valence").over(in_text), F.lit(0.0)))
        mixed = F.col(text_col).rlike(r"\p{IsLowercase}")
        word = F.struct(
            F.col("_at").alias("at"),
            F.col("_rule.rule").alias("rule"),
            F.col("_rule.value").alias("value"),
            F.col("_rule.reach").alias("reach"),
            F.coalesce("_rule.size", F.lit(1)).alias("size"),
            F.col("_valence").alias("valence"),
            F.col("_next").alias("next_valence"),
            (is_uppercase(F.col("_word")) & mixed).alias("capitals"),
        )
        texts = rows.groupBy(text_col).agg(F.array_sort(F.collect_list(F.when(F.col("_at").isNotNull(), word))).alias("_words"))
        zero = F.lit(0.0)
        start = F.struct(F.lit(0), F.lit(1.0), F.array(), zero, zero, zero, zero).cast(STATE)
        texts = texts.withColumn("_sums", F.aggregate("_words", start, _next_state))

        marks, questions = F.least(_count(F.col(text_col), "!"), F.lit(MAX_EXCLAMATIONS)), _count(F.col(text_col), "?")
        asked = F.when(questions > MAX_QUESTIONS, F.lit(MANY_QUESTIONS)).when(questions > 1, questions * QUESTION).otherwise(0.0)
        emphasis = marks * EXCLAMATION + asked
        total, pos, neg = F.col("_sums.total"), F.col("_sums.pos"), F.col("_sums.neg")
        scores = sentiment_from_sums(
            total + F.signum(total) * emphasis,
            pos + F.when(pos > neg, emphasis).otherwise(0.0),
            neg + F.when(neg > pos, emphasis).otherwise(0.0),
            F.col("_sums.neu"),
        )
        return texts.select(text_col, *[c.alias(name) for name, c in scores.items()])
