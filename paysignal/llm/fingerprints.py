"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A fingerprint holds the ``SIZE`` smallest distinct hashes of a text's five-word
shingles. The sketch of a union is the smallest hashes of both sketches, so
fingerprints of parts merge into that of the whole, and they estimate
resemblance, containment and the number of distinct shingles. All of it runs
as built-in column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysignal.llm.common import WHITE, WHITE_CHARS, ids_and_texts

SIZE = 128
WORDS = 5
#: Hashes keep this many bits: short to print, and free of chance collisions within a sketch.
HASH_BITS = 48
#: Neighbouring ids that are brought together to find each document's successor, and the most such blocks.
BLOCK_IDS = 512
MAX_BLOCKS = 50_000


def sketch(text: Column) -> Column:
    """The sorted bottom-k hashes of a text's shingles; empty for a text without words.

    A text of fewer than five words has one shingle, all its words.
    """
    trimmed = F.btrim(F.lower(text), F.lit(WHITE_CHARS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{WHITE}+"))

    def of_words(w: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - (WORDS - 1), F.least(F.size(w), F.lit(1))))
        shingles = F.transform(
            starts,
            lambda first, i: F.shiftrightunsigned(
                F.xxhash64(first, *[F.get(w, i + F.lit(k)) for k in range(1, WORDS)]), 64 - HASH_BITS
            ),
        )
        return F.slice(F.sort_array(F.array_distinct(shingles)), 1, SIZE)

    # transform() over a one-element array names the word list, which is then split once.
    return F.transform(F.array(words), of_words)[0]


def merged(a: Column, b: Column) -> Column:
    """The sketch of the union of two texts' shingles."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, SIZE)


def resemblance(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the shingle sets, from 0 to 1; two empty texts are alike."""
    union = merged(a, b)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(shared / F.size(union))


def distinct_shingles(a: Column) -> Column:
    """Estimated number of distinct shingles; exact while the sketch isn't full."""
    largest = F.element_at(a, -1) / F.lit(float(2**HASH_BITS))
    return F.when(F.size(a) < SIZE, F.size(a).cast("double")).otherwise((SIZE - 1) / largest)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has too."""
    shared = resemblance(a, b) * distinct_shingles(merged(a, b))
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a)))


def printed(a: Column) -> Column:
    return F.array_join(F.transform(a, lambda h: h.cast("string")), ",")


def merge_by(sketches: DataFrame, key: str, column: str = "sketch", fan_in: int = 256) -> DataFrame:
    """One sketch per value of ``key``: that of all its texts together.

    Sketches merge in rounds of at most about ``fan_in`` at a time, so a key
    that holds a third of all rows never gathers in one group.
    """
    largest = sketches.groupBy(key).count().agg(F.max("count")).first()[0] or 1
    parts = sketches.select(key, F.col(column).alias("sketch"))
    for level in range(max(0, math.ceil(math.log(largest, fan_in)) - 1), -1, -1):
        salt = F.pmod(F.xxhash64("sketch", F.lit(level)), F.lit(fan_in**level))
        parts = (
            parts.groupBy(key, salt.alias("salt"))
            .agg(F.flatten(F.collect_set("sketch")).alias("all"))
            .select(key, F.slice(F.sort_array(F.array_distinct("all")), 1, SIZE).alias("sketch"))
        )
    return parts


def with_next_document(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``sketch`` and the next document's as ``next_text``, ``next_sketch``.

    The next document is the one with the next smaller id, and after the last
    the first. Rows with the same id follow each other by a hash of their text;
    rows without id come last. A single row is its own successor. Ids are cut
    into blocks; the highest row of each is also sent to the block before which
    it comes, so that each block finds all its successors alone.
    """
    rows = ids_and_texts(docs)
    low, high, count = rows.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    low, high = (low or 0) - 1, high or 0
    width = (high - low) // max(1, min(MAX_BLOCKS, count // BLOCK_IDS)) + 1
    at = F.coalesce("doc_id", F.lit(low).cast("bigint"))
    block = F.expr(f"(coalesce(doc_id, {low}L) - ({low}L)) div {width}L")
    tops = rows.select(at.alias("at"), block.alias("block")).groupBy("block").agg(F.max("at").alias("at"))
    in_order = Window.orderBy("block")
    before = F.coalesce(F.lead("block").over(in_order), F.first("block").over(in_order))
    # At most MAX_BLOCKS + 1 rows, whatever the size of the table: safe to broadcast.
    visits = F.broadcast(tops.select("at", before.alias("before")))
    stay = F.struct(F.col("block").alias("block"), F.lit(False).alias("visitor"))
    visit = F.struct(F.col("before").alias("block"), F.lit(True).alias("visitor"))
    placed = (
        rows.select("doc_id", "text", at.alias("at"), block.alias("block"), sketch(F.col("text")).alias("sketch"))
        .join(visits, "at", "left")
        .withColumn("place", F.explode(F.when(F.col("before").isNull(), F.array(stay)).otherwise(F.array(stay, visit))))
    )
    lined_up = Window.partitionBy("place.block").orderBy("place.visitor", F.desc("at"), F.xxhash64("text"))
    return (
        placed.withColumns({f"next_{c}": F.lead(c).over(lined_up) for c in ("text", "sketch")})
        .where("not place.visitor")
        .select("doc_id", "text", "sketch", "next_text", "next_sketch")
    )
