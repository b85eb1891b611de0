"""What reviews teach: words that mark abuse, and what a confirmed case changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysignal.functions.text import clean_tokens, strip_escapes_and_digits
from paysignal.operators.model import running_sums
from paysignal.operators.scorers import TermWeightScorer
from paysignal.schema import PAIR, PAIR_MONTH


def learn_abuse_terms(clean: DataFrame, labels: DataFrame) -> DataFrame:
    """How much more usual each word is in relationship-months labelled abusive than in others, as log odds.

    ``labels`` holds one label per relationship-month; those without payments
    don't count. A word counts once for each month of a relationship.
    """
    labels = labels.select(*PAIR_MONTH, "label")
    active = labels.join(clean.select(*PAIR_MONTH).distinct(), PAIR_MONTH)
    is_abusive, is_other = F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    words = F.explode(clean_tokens(strip_escapes_and_digits(F.col("tx_description")))).alias("token")
    used = clean.join(labels, PAIR_MONTH).select(*PAIR_MONTH, "label", words).distinct()
    counts = used.groupBy("token").agg(is_abusive.alias("abusive_cases"), is_other.alias("other_cases"))

    def log_odds(n: str, total: str) -> Column:
        return F.log((F.col(n) + 0.5) / (F.col(total) - F.col(n) + 0.5))

    totals = F.broadcast(active.agg(is_abusive.alias("_a"), is_other.alias("_b")))  # one row
    weight = log_odds("abusive_cases", "_a") - log_odds("other_cases", "_b")
    return counts.crossJoin(totals).select("token", "abusive_cases", "other_cases", weight.alias("weight"))


def measure_review_effect(
    clean: DataFrame, reviews: DataFrame, toxicity: TermWeightScorer, days: int = 60, limit: float = 0.5
) -> DataFrame:
    """Payments and toxic messages of each confirmed pair in the ``days`` days before and after its confirmation.

    Toxic messages of the same sender to others are counted from one running
    count over all senders, so neither a busy sender nor one with many confirmed
    pairs gathers in a task.
    """
    confirmed = reviews.where(F.col("label") == 1).groupBy(*PAIR).agg(F.min("reviewed_at").alias("confirmed_at"))
    span = F.make_dt_interval(F.lit(days))
    scored = toxicity.expand(clean, "tx_description").select(*PAIR, "tx_date", (F.col("toxicity") >= limit).alias("toxic"))

    at, start = F.col("confirmed_at"), F.col("confirmed_at") - span
    is_before = (F.col("tx_date") >= start) & (F.col("tx_date") < at)
    is_after = (F.col("tx_date") >= at) & (F.col("tx_date") < at + span)
    own = confirmed.join(scored, PAIR, "left").groupBy(*PAIR, "confirmed_at").agg(
        F.count_if(is_before).alias("payments_before"),
        F.count_if(is_after).alias("payments_after"),
        F.count_if(is_before & F.col("toxic")).alias("toxic_before"),
        F.count_if(is_after & F.col("toxic")).alias("toxic_after"),
    )

    edges = F.array(*[F.struct(t.alias("at"), F.lit(i).alias("edge")) for i, t in enumerate((start, at, at + span))])
    marks = confirmed.select(*PAIR, F.inline(edges)).withColumn("n", F.lit(0.0))
    sent = scored.where("toxic").select(*PAIR, F.col("tx_date").alias("at"), F.lit(9).alias("edge"), F.lit(1.0).alias("n"))
    # At the same time, the marks come before the messages.
    events = running_sums(marks.union(sent), [F.col(c) for c in ("sender_id", "at", "edge", "receiver_id")], ["n"])
    count = [F.max(F.when(F.col("edge") == i, F.col("run_n"))).cast("bigint") for i in range(3)]
    every = events.where("edge < 9").groupBy(*PAIR).agg((count[1] - count[0]).alias("_before"), (count[2] - count[1]).alias("_after"))

    latest = F.broadcast(clean.agg(F.max("tx_date").alias("_latest")))  # one row
    return own.join(every, PAIR).crossJoin(latest).select(
        *PAIR,
        "confirmed_at",
        "payments_before",
        "payments_after",
        "toxic_before",
        "toxic_after",
        (F.col("_before") - F.col("toxic_before")).alias("elsewhere_before"),
        (F.col("_after") - F.col("toxic_after")).alias("elsewhere_after"),
        F.coalesce(F.col("_latest") >= at + span, F.lit(False)).alias("complete"),
    )
