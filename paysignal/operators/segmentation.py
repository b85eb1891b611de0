"""Split run-together words (``callmenow`` -> ``call me now``) before text scoring.

A word-frequency table gives every known word a cost that grows with its
frequency rank (Zipf's law): ``cost = log(rank * log(V))`` for a vocabulary of V
words. A token is split where the total cost of its words is least. Characters
that no word covers stay together as one piece at a high cost, so unknown text
is kept intact rather than broken into letters.

Descriptions repeat heavily and long tokens repeat even more, so only distinct
long tokens are split. Their substrings are joined with the vocabulary, whatever
its size; the matches of one token then go to a small function that finds the
cheapest way through them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysignal.functions.text import strip_escapes_and_digits
from paysignal.operators.model import global_rank

# Tokens at most this long are kept as they are.
MIN_SPLIT_LENGTH = 6
# Everything but white space and the ASCII punctuation other than the apostrophe.
PIECE = r"(?U)[^\s!-&(-/:-@\[-`{-~]+"


def word_costs(word_freq: DataFrame) -> tuple[DataFrame, float, int]:
    """``word`` (in lower case) and ``cost``, the highest cost, and the length of the longest word."""
    known = word_freq.where(F.col("word").isNotNull() & (F.col("count") > 0))
    known = known.groupBy(F.lower("word").alias("word")).agg(F.max("count").alias("count"))
    size, longest = known.agg(F.count(F.lit(1)), F.max(F.length("word"))).first()
    spread = math.log(max(size, 2))
    ranked = global_rank(known, [F.col("count").desc(), F.col("word").asc()])
    return ranked.select("word", F.log(F.col("rank") * spread).alias("cost")), math.log(max(size, 1) * spread), longest or 1


def cheapest_split(piece: str, words: list[tuple[int, int, float]], worst: float) -> list[str]:
    """The split of ``piece`` with the least cost; ``words`` lists start, end and cost of the known words in it.

    An unknown stretch costs ``worst`` three times for its first character and once for each further one.
    """
    ending: dict[int, list[tuple[int, float]]] = {}
    for start, end, cost in words:
        ending.setdefault(end, []).append((start, cost))
    best, back = [0.0], [0]
    run_start = 0  # where an unknown stretch that ends here starts at least cost
    for end in range(1, len(piece) + 1):
        options = [(best[start] + cost, start) for start, cost in ending.get(end, [])]
        options.append((best[run_start] + worst * (2 + end - run_start), run_start))
        cost, start = min(options)
        best.append(cost)
        back.append(start)
        if cost < best[run_start] + worst * (end - run_start):
            run_start = end
    parts, end = [], len(piece)
    while end:
        parts.append(piece[back[end] : end])
        end = back[end]
    return parts[::-1]


def split_pieces(pieces: DataFrame, word_freq: DataFrame) -> DataFrame:
    """``piece`` and ``split`` (its words, separated by spaces) for distinct pieces of letters and digits."""
    costs, worst, longest = word_costs(word_freq)
    size = F.length("piece")
    starts = pieces.select("piece", F.explode(F.sequence(F.lit(0), size - 1)).alias("start"))
    spans = starts.select("piece", "start", F.explode(F.sequence("start", F.least(size, F.col("start") + longest) - 1)).alias("last"))
    spans = spans.withColumn("word", F.lower(F.substring("piece", F.col("start") + 1, F.col("last") - F.col("start") + 1)))
    # One entry per piece without a word keeps the pieces in which none is known.
    found = spans.join(costs, "word").select("piece", F.struct("start", (F.col("last") + 1).alias("end"), "cost").alias("found"))
    found = found.union(pieces.select("piece", F.lit(None).cast(found.schema["found"].dataType)))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            words = [[(w["start"], w["end"], w["cost"]) for w in own] for own in rows["words"]]
            done = [" ".join(cheapest_split(p, own, worst)) for p, own in zip(rows["piece"], words)]
            yield pd.DataFrame({"piece": rows["piece"], "split": done})

    return found.groupBy("piece").agg(F.collect_list("found").alias("words")).mapInPandas(split, "piece string, split string")


def segment_descriptions(texts: DataFrame, word_freq: DataFrame, text_col: str = "tx_description") -> DataFrame:
    """Each text with its normalised form's long tokens split into words (``segmented``).

    The text is normalised (escapes decoded, digit runs deleted), split on
    single spaces with empty tokens kept, tokens longer than five characters
    are split at their punctuation, which is dropped, and into words, and all
    are joined again with single spaces. ``texts`` must hold each text once.
    """
    normalised = texts.select(F.col(text_col).alias("_text"), strip_escapes_and_digits(F.col(text_col)).alias("_norm"))
    tokens = normalised.select("_text", F.posexplode(F.split(F.col("_norm"), " ", -1)).alias("pos", "token"))
    is_long = F.length("token") >= MIN_SPLIT_LENGTH
    pieces = tokens.where(is_long).select("token").distinct()
    pieces = pieces.select("token", F.posexplode_outer(F.regexp_extract_all("token", F.lit(PIECE), 0)).alias("at", "piece"))
    split = split_pieces(pieces.select("piece").where(F.col("piece").isNotNull()).distinct(), word_freq)
    words = pieces.join(split, "piece", "left").groupBy("token").agg(_joined("at", "split").alias("words"))
    parts = tokens.where(~is_long).union(tokens.where(is_long).join(words, "token").select("_text", "pos", "words"))
    return parts.groupBy(F.col("_text").alias(text_col)).agg(_joined("pos", "token").alias("segmented"))


def _joined(order: str, part: str) -> F.Column:
    """The parts of a group in order, separated by spaces."""
    ordered = F.array_sort(F.collect_list(F.struct(order, part)))
    return F.array_join(F.transform(ordered, lambda p: p[part]), " ")
