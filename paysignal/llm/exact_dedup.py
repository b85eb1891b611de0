"""Exact duplicates by progressive refinement.

Texts are compared without their white space. Rows are grouped by length and
by a hash of their first characters; only the rows that still share a group
have their whole content hashed. Groups are counted with partial aggregation
and joined back in a way that lets Spark split a hot key, so a text that fills
a third of the table never gathers in one task.

``docs`` must be a stored table, or columns and filters of one: rows are told
apart by their position in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysignal.llm.common import ids_and_texts, numbered, stored, without_white

PREFIX_CHARS = 64


def mark_copies(docs: DataFrame, digest_all: bool = False) -> DataFrame:
    """For each row, which row of its group of equal texts stays.

    Returns ``row`` (position in the table), ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``digest`` (SHA-256 of the text without white
    space; null for texts told apart before their content was hashed, unless
    ``digest_all``). The longest original text stays, then the smallest id. A
    row without id stays only if no equally long one has an id. Null and empty
    texts equal each other. Of rows repeated whole, one stays.
    """
    texts = (
        numbered(ids_and_texts(docs), "row")
        .select(
            "row",
            "doc_id",
            F.length("text").alias("n_chars"),
            without_white(F.col("text")).alias("squeezed"),
        )
        .withColumn("size", F.length("squeezed"))
        .withColumn("prefix", F.xxhash64("size", F.substring("squeezed", 1, PREFIX_CHARS)))
    )
    # Groups dealt by one column and joined on two: Spark then shuffles both
    # sides for the join, and may split the partitions that come out too large.
    alike = texts.groupBy("prefix").agg(F.min("size").alias("size"), F.count("*").alias("alike")).where("alike > 1")
    to_hash = F.lit(True) if digest_all else F.col("alike").isNotNull()
    rows = stored(
        texts.join(alike, ["prefix", "size"], "left").select(
            "row",
            "doc_id",
            "n_chars",
            "size",
            F.col("alike").isNotNull().alias("shared"),
            F.when(to_hash, F.sha2("squeezed", 256)).alias("digest"),
        ),
        "text-digests",
    )
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row")).alias("best")
    groups = (
        rows.where("shared")
        .groupBy("digest")
        .agg(F.min("size").alias("size"), F.count("*").alias("group_size"), best)
        .select("digest", "size", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"))
    )
    return (
        rows.join(groups, ["digest", "size"], "left")
        .withColumn("single", F.col("group_size").isNull())
        .select(
            "row",
            "doc_id",
            F.when(F.col("single"), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
            (F.col("single") | (F.col("row") == F.col("keep_row"))).alias("kept"),
            "digest",
        )
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    position = "_position_in_table"
    dropped = mark_copies(docs).where(~F.col("kept")).select(F.col("row").alias(position))
    return numbered(docs, position).join(dropped, position, "left_anti").drop(position)
