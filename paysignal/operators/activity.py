"""Relationship activity reports over clean payments.

Most reports start from the pair-month table (one row per sender, receiver
and month with payments), a partial-aggregated reduction of the payments that
is far smaller than the feed. Reply checks swap the keys of that table and
join it back; gap and lapse checks work on month indexes, so year ends need no
special case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysignal.functions.months import add_months_ym, index_to_year_month, month_index
from paysignal.functions.text import is_blank, text_or_empty, trim_space
from paysignal.schema import PAIR, PAIR_MONTH


def pair_months(clean: DataFrame) -> DataFrame:
    """Payments and money per (sender, receiver, month)."""
    return clean.groupBy(*PAIR_MONTH).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").alias("amount_sum"),
    )


def with_reply(pm: DataFrame, flag: str = "has_reply") -> DataFrame:
    """Flag pair-months whose reverse pair is active in the same month (a self-payment is its own reply)."""
    rev = pm.select(
        F.col("receiver_id").alias("sender_id"),
        F.col("sender_id").alias("receiver_id"),
        "year_month",
        F.lit(True).alias(flag),
    )
    return pm.join(rev, PAIR_MONTH, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def relationship_history(clean: DataFrame) -> DataFrame:
    """Per pair over all data: first and last month, active months, payments, money, reply months."""
    pm = with_reply(pair_months(clean), "_reply")
    return pm.groupBy(*PAIR).agg(
        F.min("year_month").alias("first_month"),
        F.max("year_month").alias("last_month"),
        F.count(F.lit(1)).alias("active_months"),
        F.sum("payments").alias("payments"),
        F.sum("amount_sum").alias("amount_sum"),
        F.count_if(F.col("_reply")).alias("reply_months"),
    )


def new_relationships(clean: DataFrame) -> DataFrame:
    """Each pair's first month with payments, first payment time and payments in that month."""
    per_month = clean.groupBy(*PAIR_MONTH).agg(
        F.count(F.lit(1)).alias("n"), F.min("tx_date").alias("first_tx")
    )
    first = F.min(F.struct("year_month", "first_tx", "n"))
    return per_month.groupBy(*PAIR).agg(first.alias("_f")).select(
        *PAIR,
        F.col("_f.year_month").alias("first_month"),
        F.col("_f.first_tx").alias("first_tx_date"),
        F.col("_f.n").alias("payments_first_month"),
    )


def lapsed_relationships(clean: DataFrame) -> DataFrame:
    """Pair-months with payments followed by a calendar month without any."""
    pm = pair_months(clean).select(*PAIR_MONTH, "payments")
    nxt = add_months_ym(F.col("year_month"), 1)
    candidates = pm.withColumn("next_month", nxt)
    active = pm.select(*PAIR, F.col("year_month").alias("next_month"))
    return candidates.join(active, PAIR + ["next_month"], "left_anti").select(
        *PAIR_MONTH, "next_month", "payments"
    )


def reply_rate_by_month(clean: DataFrame) -> DataFrame:
    """Share of active pairs per month whose receiver pays the sender back that month."""
    pm = with_reply(clean.select(*PAIR_MONTH).distinct())
    return pm.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("has_reply")).alias("pairs_with_reply")
    ).withColumn("reply_rate", F.col("pairs_with_reply") / F.col("pairs"))


def self_payments(clean: DataFrame) -> DataFrame:
    """Payments customers make to themselves, per customer and month."""
    return (
        clean.filter(F.col("sender_id") == F.col("receiver_id"))
        .groupBy(F.col("sender_id").alias("customer_id"), "year_month")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount").alias("amount_sum"),
            F.count_distinct("tx_description").alias("descriptions"),
        )
    )


def top_senders_by_volume(clean: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` senders per month by payments (ties by sender id).

    The rank filter lets Spark keep only each task's best ``k`` per month
    before the shuffle, so a month's full sender list never meets in one task.
    """
    per_sender = clean.groupBy("year_month", "sender_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("receiver_id").alias("receivers"),
        F.sum("amount").alias("amount_sum"),
    )
    w = Window.partitionBy("year_month").orderBy(F.col("payments").desc(), F.col("sender_id").asc())
    return (
        per_sender.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("year_month", F.col("rank").cast("int").alias("rank"), "sender_id", "payments", "receivers", "amount_sum")
    )


def pair_gap_months(clean: DataFrame) -> DataFrame:
    """Calendar months without payments strictly between a pair's first and last active month.

    Each active month looks back to the pair's previous active month; the
    months in between are the gaps. A pair's rows are its active months,
    bounded by the data's time span.
    """
    pm = clean.select(*PAIR, month_index(F.col("year_month")).alias("m")).distinct()
    w = Window.partitionBy(*PAIR).orderBy("m")
    prev = pm.withColumn("prev", F.lag("m").over(w)).filter(F.col("m") - F.col("prev") > 1)
    gaps = prev.select(*PAIR, F.explode(F.sequence(F.col("prev") + 1, F.col("m") - 1)).alias("g"))
    return gaps.select(*PAIR, index_to_year_month(F.col("g")).alias("gap_month"))


def burst_days(clean: DataFrame, n: int = 5) -> DataFrame:
    """Relationship-days with at least ``n`` payments."""
    return (
        clean.groupBy(*PAIR, F.to_date("tx_date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount").alias("amount_sum"),
            F.count_distinct("tx_description").alias("descriptions"),
        )
        .filter(F.col("payments") >= n)
    )


def mutual_relationships(clean: DataFrame) -> DataFrame:
    """Unordered customer pairs paying each other in the same month, with both directions' counts.

    One aggregation on the unordered pair; no self-join.
    """
    a = F.least("sender_id", "receiver_id")
    b = F.greatest("sender_id", "receiver_id")
    forward = F.col("sender_id") < F.col("receiver_id")
    return (
        clean.filter(F.col("sender_id") != F.col("receiver_id"))
        .groupBy(a.alias("customer_a"), b.alias("customer_b"), "year_month")
        .agg(F.count_if(forward).alias("a_to_b"), F.count_if(~forward).alias("b_to_a"))
        .filter((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0))
    )


def hot_sender_profile(clean: DataFrame) -> DataFrame:
    """Month-by-month profile of the sender with the most payments overall (ties to the smallest id)."""
    per_sender = clean.groupBy("sender_id").agg(F.count(F.lit(1)).alias("_n"))
    hot = per_sender.orderBy(F.col("_n").desc(), F.col("sender_id").asc()).limit(1).select("sender_id")
    monthly = clean.groupBy("year_month").agg(F.count(F.lit(1)).alias("_month_total"))
    mine = clean.join(F.broadcast(hot), "sender_id", "left_semi")
    prof = mine.groupBy("sender_id", "year_month").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("receiver_id").alias("receivers"),
        F.sum("amount").alias("amount_sum"),
    )
    return prof.join(F.broadcast(monthly), "year_month").select(
        "sender_id",
        "year_month",
        "payments",
        "receivers",
        "amount_sum",
        (F.col("payments") / F.col("_month_total")).alias("share"),
    )


def monthly_activity_summary(clean: DataFrame) -> DataFrame:
    """Per month: payments, pairs, parties, money and data problems."""
    pair_key = F.struct("sender_id", "receiver_id")
    return clean.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct(pair_key).alias("pairs"),
        F.count_distinct("sender_id").alias("senders"),
        F.count_distinct("receiver_id").alias("receivers"),
        F.sum("amount").alias("total_amount"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
        F.count_if(is_blank(F.col("tx_description"))).alias("empty_texts"),
        F.count_if(F.col("sender_id") == F.col("receiver_id")).alias("self_payments"),
    )


def repeated_message_pairs(clean: DataFrame, n: int = 5) -> DataFrame:
    """Relationships sending the same trimmed, lower-cased non-empty text at least ``n`` times in a month."""
    text = F.lower(trim_space(text_or_empty(F.col("tx_description"))))
    return (
        clean.select(*PAIR_MONTH, text.alias("text"))
        .filter(F.col("text") != "")
        .groupBy(*PAIR_MONTH, "text")
        .agg(F.count(F.lit(1)).alias("payments"))
        .filter(F.col("payments") >= n)
    )


def description_frequency(clean: DataFrame) -> DataFrame:
    """Each exact description: payments, distinct pairs, first and last payment time."""
    return clean.groupBy("tx_description").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct(F.struct("sender_id", "receiver_id")).alias("pairs"),
        F.min("tx_date").alias("first_seen"),
        F.max("tx_date").alias("last_seen"),
    )


def description_token_counts(clean: DataFrame) -> DataFrame:
    """Word tokens of clean descriptions: every occurrence, and payments containing each.

    Texts repeat heavily, so payments are first reduced to distinct texts with
    their counts; each text's tokens are then weighted by that count.
    """
    from paysignal.functions.text import clean_tokens

    texts = clean.groupBy("tx_description").agg(F.count(F.lit(1)).alias("_n"))
    toks = texts.select("_n", clean_tokens(F.col("tx_description")).alias("_t"))
    per_token = toks.select(
        "_n",
        F.explode(
            F.transform(
                F.array_distinct(F.col("_t")),
                lambda u: F.struct(
                    u.alias("token"), F.size(F.filter(F.col("_t"), lambda x: x == u)).alias("mult")
                ),
            )
        ).alias("_u"),
    )
    return per_token.groupBy(F.col("_u.token").alias("token")).agg(
        F.sum(F.col("_u.mult") * F.col("_n")).alias("occurrences"),
        F.sum("_n").alias("payments"),
    )


def monthly_text_signal_trend(features: DataFrame) -> DataFrame:
    """Per month: payments, mean toxicity, anger and fear shares, mean compound sentiment."""
    return features.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("payments"),
        F.avg("toxicity").alias("toxicity_mean"),
        F.avg(F.col("anger").cast("double")).alias("anger_share"),
        F.avg(F.col("fear").cast("double")).alias("fear_share"),
        F.avg("compound").alias("compound_mean"),
    )


def busy_low_value_pairs(edges_text: DataFrame, cadence: DataFrame, pm_reply: DataFrame) -> DataFrame:
    """Join per-pair summaries of one month and order busiest, cheapest first."""
    out = edges_text.join(cadence, PAIR_MONTH).join(pm_reply, PAIR_MONTH)
    return out.select(
        *PAIR,
        "num_trans_sum",
        "amount_mean",
        "length_transaction_median",
        "number_words_median",
        "date",
        "max_trans_in_day",
        "day_between_max_min",
        "has_reply",
    ).orderBy(F.col("num_trans_sum").desc(), F.col("amount_mean").asc(), *[F.col(c).asc() for c in PAIR])


def toxicity_escalation(percentiles: DataFrame, score_ym: int) -> DataFrame:
    """Pairs whose toxicity percentile rises strictly over the three months up to ``score_ym``."""
    from paysignal.functions.months import py_add_months

    m2, m1 = py_add_months(score_ym, -2), py_add_months(score_ym, -1)
    rows = percentiles.filter(F.col("year_month").isin([m2, m1, score_ym]))

    def at(m: int) -> Column:
        return F.max(F.when(F.col("year_month") == m, F.col("toxicity_percentile")))

    wide = rows.groupBy(*PAIR).agg(at(m2).alias("t2"), at(m1).alias("t1"), at(score_ym).alias("t0"))
    return wide.filter((F.col("t2") < F.col("t1")) & (F.col("t1") < F.col("t0"))).withColumn(
        "rise", F.col("t0") - F.col("t2")
    )


def late_arrivals(clean: DataFrame) -> DataFrame:
    """Payments loaded after their month ended, per payment month and whole days late.

    A month ends at midnight starting the next month; days late are whole days
    from then to ``loaded_at``, rounded down.
    """
    month_end = F.add_months(F.trunc(F.col("tx_date"), "month"), 1).cast("timestamp_ntz")
    late = clean.filter(F.col("loaded_at") > month_end)
    return late.groupBy(
        "year_month", F.timestamp_diff("DAY", month_end, F.col("loaded_at")).cast("int").alias("days_late")
    ).agg(F.count(F.lit(1)).alias("payments"))


def low_value_messages(clean: DataFrame, max_amount: float = 1.0, min_messages: int = 3) -> DataFrame:
    """Relationship-months that use near-zero payments as a messaging channel.

    A low-value message is a clean payment with a known amount of at most
    ``max_amount`` and a description that is not blank. Keeps pair-months with
    at least ``min_messages`` of them, with their share of the pair's payments
    and how many distinct texts they carried.
    """
    is_msg = (F.col("amount").isNotNull() & (F.col("amount") <= F.lit(max_amount)) & ~is_blank(F.col("tx_description")))
    agg = clean.groupBy(*PAIR_MONTH).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(is_msg).alias("low_value_messages"),
        F.count_distinct(F.when(is_msg, F.col("tx_description"))).alias("distinct_texts"),
    )
    return agg.filter(F.col("low_value_messages") >= min_messages).select(
        *PAIR_MONTH,
        "payments",
        "low_value_messages",
        (F.col("low_value_messages") / F.col("payments")).alias("low_value_share"),
        "distinct_texts",
    )


def one_sided_hostility(percentiles: DataFrame, score_ym: int, min_gap: float = 0.2) -> DataFrame:
    """Pairs in ``score_ym`` whose toxicity percentile exceeds their receiver's replies by ``min_gap``.

    Only pairs whose receiver also paid the sender that month are compared;
    self-payments are left out.
    """
    month = percentiles.filter(F.col("year_month") == F.lit(score_ym)).select(
        *PAIR, "toxicity_percentile"
    )
    replies = month.select(
        F.col("receiver_id").alias("sender_id"),
        F.col("sender_id").alias("receiver_id"),
        F.col("toxicity_percentile").alias("reply_toxicity_percentile"),
    )
    both = month.filter(F.col("sender_id") != F.col("receiver_id")).join(replies, PAIR)
    gap = F.col("toxicity_percentile") - F.col("reply_toxicity_percentile")
    return both.filter(gap >= F.lit(min_gap)).select(
        *PAIR,
        F.lit(score_ym).cast("int").alias("year_month"),
        "toxicity_percentile",
        "reply_toxicity_percentile",
        gap.alias("gap"),
    )
