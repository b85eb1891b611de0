"""Ingest: from the raw payment feed to clean, typed, one-row-per-payment data.

The feed repeats rows, re-delivers corrected payments with a later
``loaded_at``, and carries nulls and junk amounts. The current version of a
payment is its latest load; a current version without a sender, receiver or
date cannot be placed on a relationship-month and goes to the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysignal.functions.amounts import parse_amount
from paysignal.functions.months import year_month
from paysignal.functions.text import text_or_empty

CLEAN_COLUMNS = [
    "txn_id",
    "tx_description",
    "sender_id",
    "receiver_id",
    "tx_date",
    "amount",
    "year_month",
    "loaded_at",
]

QUARANTINE_REASONS = [("missing_sender", "sender_id"), ("missing_receiver", "receiver_id"), ("missing_date", "tx_date")]


def latest_versions(raw: DataFrame) -> DataFrame:
    """One row per ``txn_id``: the row with the latest ``loaded_at``.

    Rows sharing ``txn_id`` and ``loaded_at`` are identical copies, so which of
    them survives does not matter. Few payments come more than once, so versions
    are compared only after the shuffle, which saves a sort of the whole feed; the
    key is a payment id, so no partition is hot.
    """
    cols = [c for c in raw.columns if c != "txn_id"]
    latest = F.max_by(F.struct(*cols), F.col("loaded_at"))
    found = raw.repartition("txn_id").groupBy("txn_id").agg(latest.alias("_v"))
    return found.select("txn_id", *[F.col(f"_v.{c}").alias(c) for c in cols])


def unplaceable_ids(raw: DataFrame) -> DataFrame:
    """Payments that have any version without a sender, receiver or date."""
    return raw.filter(~is_placeable()).select("txn_id").distinct()


def versions_of(raw: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``raw`` whose ``txn_id`` is among ``ids``."""
    return raw.join(ids.withColumnRenamed("txn_id", "_id"), F.col("txn_id").eqNullSafe(F.col("_id")), "left_semi")


def is_placeable() -> F.Column:
    return F.col("sender_id").isNotNull() & F.col("receiver_id").isNotNull() & F.col("tx_date").isNotNull()


def clean_rows(current: DataFrame) -> DataFrame:
    """Typed clean payments from current versions; unplaceable rows are left out."""
    return current.filter(is_placeable()).select(
        "txn_id",
        text_or_empty(F.col("tx_description")).alias("tx_description"),
        "sender_id",
        "receiver_id",
        "tx_date",
        parse_amount(F.col("amount")).alias("amount"),
        year_month(F.col("tx_date")).alias("year_month"),
        "loaded_at",
    )


def quarantine_rows(current: DataFrame) -> DataFrame:
    """Current versions that cannot be used, with their reasons (comma-separated)."""
    reasons = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(name)) for name, c in QUARANTINE_REASONS])
    return current.filter(~is_placeable()).withColumn("reason", reasons)


def clean_payments(raw: DataFrame) -> DataFrame:
    """Clean payments straight from the raw feed (one shuffle on ``txn_id``)."""
    return clean_rows(latest_versions(raw))


def without_customers(rows: DataFrame, customers: DataFrame) -> DataFrame:
    """``rows`` whose sender and receiver are not among ``customers`` (column ``customer_id``)."""
    columns = rows.columns
    for party in ("sender_id", "receiver_id"):
        rows = rows.join(customers.select(F.col("customer_id").alias(party)), party, "left_anti")
    return rows.select(*columns)


def rows_per_customer(rows: DataFrame, customers: DataFrame, *keys: str) -> DataFrame:
    """How many ``rows`` name each of ``customers`` (per value of ``keys``); a payment to oneself counts once."""
    parties = F.explode(F.array_distinct(F.array("sender_id", "receiver_id"))).alias("customer_id")
    counts = rows.select(*keys, parties).groupBy(*keys, "customer_id").agg(F.count("*").alias("rows"))
    return counts.join(customers.select("customer_id"), "customer_id", "left_semi")


def inactive_customers(clean: DataFrame, since: int) -> DataFrame:
    """Customers of ``clean`` without a payment, sent or received, in month ``since`` (yyyymm) or later."""
    parties = F.explode(F.array("sender_id", "receiver_id")).alias("customer_id")
    last = clean.select("year_month", parties).groupBy("customer_id").agg(F.max("year_month").alias("last"))
    return last.where(F.col("last") < since).select("customer_id")


def parse_amounts(raw: DataFrame) -> DataFrame:
    """Each distinct non-null amount text with its parsed value and validity."""
    distinct = raw.select("amount").filter(F.col("amount").isNotNull()).distinct()
    value = parse_amount(F.col("amount"))
    return distinct.select("amount", value.alias("value"), value.isNotNull().alias("valid"))


def quarantine_report(raw: DataFrame) -> DataFrame:
    """Unusable current payment rows per load month and reason; a row counts under each reason."""
    current = latest_versions(raw)
    amount_bad = F.col("amount").isNotNull() & parse_amount(F.col("amount")).isNull()
    reasons = F.array_compact(
        F.array(
            F.when(F.col("sender_id").isNull(), F.lit("missing_sender")),
            F.when(F.col("receiver_id").isNull(), F.lit("missing_receiver")),
            F.when(F.col("tx_date").isNull(), F.lit("missing_date")),
            F.when(amount_bad, F.lit("invalid_amount")),
            F.when(F.col("amount").isNull(), F.lit("missing_amount")),
            F.when(F.col("tx_description").isNull(), F.lit("missing_text")),
        )
    )
    return (
        current.select(year_month(F.col("loaded_at")).alias("load_month"), F.explode(reasons).alias("reason"))
        .groupBy("load_month", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def payment_corrections(raw: DataFrame) -> DataFrame:
    """Payments delivered in more than one distinct version, with first and current amounts."""
    versions = raw.distinct()
    first = F.min_by(F.col("amount"), F.col("loaded_at"))
    last = F.max_by(F.col("amount"), F.col("loaded_at"))
    agg = versions.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        first.alias("first_amount"),
        last.alias("current_amount"),
    )
    return agg.filter("versions > 1").withColumn(
        "amount_changed", ~F.col("first_amount").eqNullSafe(F.col("current_amount"))
    )


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Exact repeated deliveries per load month: all rows, distinct rows and the difference.

    Identical rows share their load time, so counting copies per distinct row
    and then summing per load month is exact and needs no distinct count.
    """
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy(year_month(F.col("loaded_at")).alias("load_month"))
        .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("repeats", F.col("rows") - F.col("distinct_rows"))
        .filter("repeats > 0")
    )
