"""Review cases: related relationships, and the messages behind a score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysignal.functions.months import py_add_months
from paysignal.functions.text import clean_tokens, strip_escapes_and_digits
from paysignal.operators.components import components
from paysignal.operators.model import global_rank
from paysignal.operators.scorers import TermWeightScorer
from paysignal.schema import PAIR


def link_related_cases(labels: DataFrame) -> DataFrame:
    """Groups the customers of all relationships labelled abusive that hang together, one row per customer.

    ``labels`` holds one current label per relationship-month. A group is named
    by its least customer id. A customer who only occurs with themself is a
    group of one.
    """
    pairs = labels.where(F.col("label") == 1).select(*PAIR).distinct()
    groups = components(pairs.select(F.col("sender_id").alias("a"), F.col("receiver_id").alias("b")))
    group = F.coalesce("component", "customer_id").alias("group_id")
    sent = pairs.withColumnRenamed("sender_id", "customer_id").groupBy("customer_id").agg(F.count("*").alias("sent"))
    received = pairs.select(F.col("receiver_id").alias("customer_id"), F.lit(0).cast("bigint").alias("sent")).distinct()
    # Every relationship is counted where it is sent; both of its parties are in the same group.
    customers = sent.union(received).groupBy("customer_id").agg(F.sum("sent").alias("sent"))
    customers = customers.join(groups, customers.customer_id == groups.node, "left").select("customer_id", group, "sent")
    sizes = customers.groupBy("group_id").agg(F.count("*").alias("customers"), F.sum("sent").alias("relationships"))
    return customers.join(sizes, "group_id").select("customer_id", "group_id", "customers", "relationships")


def case_files(
    clean: DataFrame, scores: DataFrame, toxicity: TermWeightScorer, score_ym: int, threshold: float = 0.5, earlier_months: int = 2
) -> DataFrame:
    """The messages of each relationship scored ``threshold`` or more, both directions in time order.

    Covers the score month and ``earlier_months`` before it. Positions come from
    one global order, so a thread may be longer than a task can hold.
    """
    cases = scores.where(F.col("probability_abuse") >= threshold).select(*PAIR, "probability_abuse")
    sent = cases.select(*PAIR, *[F.col(c).alias(f"_{c}") for c in PAIR], F.lit(False).alias("is_reply"), "probability_abuse")
    replies = sent.where("sender_id != receiver_id").withColumns(
        {"_sender_id": F.col("receiver_id"), "_receiver_id": F.col("sender_id"), "is_reply": F.lit(True)}
    )
    months = [py_add_months(score_ym, -i) for i in range(earlier_months + 1)]
    payments = clean.where(F.col("year_month").isin(months)).withColumnsRenamed({c: f"_{c}" for c in PAIR})
    messages = payments.join(sent.union(replies), [f"_{c}" for c in PAIR])
    messages = toxicity.expand(messages, "tx_description")
    wanted = ["txn_id", "is_reply", "tx_date", "amount", "tx_description", "toxicity", "probability_abuse"]
    ordered = global_rank(messages.select(*PAIR, *wanted), [F.col(c) for c in [*PAIR, "tx_date", "txn_id"]], "_place")
    first = ordered.groupBy(*PAIR).agg(F.min("_place").alias("_first"))
    placed = ordered.join(first, PAIR).withColumn("position", F.col("_place") - F.col("_first") + 1)
    return placed.select(*PAIR, "position", *wanted)


def replacement_senders(clean: DataFrame, labels: DataFrame) -> DataFrame:
    """Customers who begin to pay a confirmed victim after the abuser did, and share words with that abuser.

    ``labels`` holds one current label per relationship-month. Words weigh the
    more the fewer relationships use them; ``likeness`` is the weight of the
    words that both senders use with this receiver against that of the words
    that either uses (0 to 1).
    """
    first_paid = clean.groupBy(*PAIR).agg(F.min("tx_date").alias("first_paid_at"))
    words = F.explode(clean_tokens(strip_escapes_and_digits(F.col("tx_description")))).alias("word")
    used = clean.select(*PAIR, words).distinct()
    relationships = F.broadcast(first_paid.agg(F.count("*").alias("_all")))  # one row
    weights = used.groupBy("word").agg(F.count("*").alias("_using")).crossJoin(relationships)
    weights = weights.select("word", F.log(F.col("_all") / F.col("_using")).alias("weight"))

    confirmed = labels.where(F.col("label") == 1).select(*PAIR).distinct()
    victims = confirmed.select("receiver_id").distinct()
    used = used.join(victims, "receiver_id", "left_semi").join(weights, "word")
    totals = used.groupBy(*PAIR).agg(F.sum("weight").alias("total"))
    senders = first_paid.join(totals, PAIR)
    used = used.join(first_paid, PAIR)

    abusers = used.join(confirmed, PAIR, "left_semi")
    others = used.select("receiver_id", "word", F.col("sender_id").alias("candidate_id"), F.col("first_paid_at").alias("_later"))
    others = others.where("candidate_id != receiver_id")
    shared = abusers.join(others, ["receiver_id", "word"]).where("_later > first_paid_at")
    shared = shared.groupBy(*PAIR, "candidate_id", F.col("_later").alias("first_paid_at")).agg(
        F.count("*").alias("shared_words"), F.sum("weight").alias("_shared")
    )
    own = senders.select(*PAIR, F.col("total").alias("_own"))
    theirs = senders.select("receiver_id", F.col("sender_id").alias("candidate_id"), F.col("total").alias("_theirs"))
    either = F.col("_own") + F.col("_theirs") - F.col("_shared")
    likeness = F.when(either > 0, F.least(F.col("_shared") / either, F.lit(1.0))).otherwise(0.0)
    both = shared.join(own, PAIR).join(theirs, ["receiver_id", "candidate_id"])
    return both.select(*PAIR, "candidate_id", "first_paid_at", "shared_words", likeness.alias("likeness"))
