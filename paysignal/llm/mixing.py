"""Mixing sources to target weights by iterative proportional fitting.

Tokens are summed by cell, a combination of source, language and topic. The
mix takes a fixed share of all tokens. What it takes of each cell is scaled to
the target share of each source, of each language and of each topic in turn,
until all three fit (raking). No cell gives more than it has: one that falls
short is taken whole, and the others make up for it. What is taken of a cell,
divided by what it holds, is the probability with which its documents are
sampled. Only the small table of cells is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysignal.llm.common import stored, without_white

DIMENSIONS = ("source", "lang", "topic")
#: Default targets are each value's share to this power, rescaled: below 1, rare values gain.
TEMPERATURE = 0.9
#: Share of all tokens that the mix takes. Less leaves more room to raise rare values; at 1 everything stays.
BUDGET = 0.75
#: Raking ends when every share is this close to its target, or after so many rounds of three sweeps.
TOLERANCE = 1e-4
MAX_ROUNDS = 10
SWEEPS = 3


def with_length_class(docs: DataFrame) -> DataFrame:
    """Adds ``topic`` for tables that name none: whether a text is a note, an article or longer."""
    size = F.length(F.coalesce("text", F.lit("")))
    return docs.withColumn("topic", F.when(size < 1_000, "note").when(size < 10_000, "article").otherwise("long read"))


def token_count(text: Column) -> Column:
    """Words, as white space between them; a null or empty text counts as one."""
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(without_white(text)) + 1).cast("double")


def tempered_targets(cells: DataFrame, dimension: str, temperature: float = TEMPERATURE) -> DataFrame:
    """Target ``share`` of each value: its own share of tokens, evened out."""
    sums = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(temperature)).alias("share"))
    total = sums.agg(F.sum("share").alias("total"))
    return sums.join(total, how="cross").select(dimension, (F.col("share") / F.col("total")).alias("share"))


def attainable(cells: DataFrame, dimension: str, budget: float) -> DataFrame:
    """``_value`` and ``goal`` of a dimension: tokens to take of each value, ``budget`` in all.

    Goals are in proportion to the target shares. A value with fewer tokens
    gives all it has, and the others share what it lacks.
    """
    sums = cells.groupBy(F.col(dimension).alias("_value")).agg(F.sum("room").alias("room"), F.first(f"_{dimension}").alias("share"))
    values = stored(sums, "mix-values")
    level = 0.0
    while True:
        whole = F.col("room") <= F.col("share") * level
        taken = F.sum(F.when(whole, F.col("room")).otherwise(0.0))
        taken, share = values.agg(taken, F.sum(F.when(whole, 0.0).otherwise(F.col("share")))).first()
        if not share or (budget - taken) / share <= level * (1 + 1e-9):
            return values.select("_value", F.least("room", F.col("share") * level).alias("goal"))
        level = (budget - taken) / share


def rake(cells: DataFrame, targets: dict[str, DataFrame], budget: float) -> DataFrame:
    """``cells`` with ``weight``: the tokens to take of each, ``budget`` in all, that meet the targets of every dimension.

    ``targets`` has a table of value and ``share`` for each dimension. A value
    without target gets no weight. Nulls are a value of their own.
    """
    for d in DIMENSIONS:
        target = targets[d].select(F.col(d).alias("_value"), F.col("share").alias(f"_{d}"))
        cells = cells.join(target, F.col(d).eqNullSafe(F.col("_value")), "left").drop("_value").fillna(0.0, [f"_{d}"])
    wanted = F.least(*[F.col(f"_{d}") for d in DIMENSIONS]) > 0
    cells = stored(cells.withColumn("room", F.when(wanted, F.col("tokens")).otherwise(0.0)), "mix-cells")
    goals = cells.withColumn("weight", F.col("room"))
    for d in DIMENSIONS:
        goal = attainable(cells, d, budget).withColumnRenamed("goal", f"_goal_{d}")
        goals = goals.join(goal, F.col(d).eqNullSafe(F.col("_value"))).drop("_value", f"_{d}")
    weight, room = F.col("weight"), F.col("room")
    for _ in range(MAX_ROUNDS):
        for _ in range(SWEEPS):
            for d in DIMENSIONS:
                same, goal = Window.partitionBy(d), F.col(f"_goal_{d}")
                total = F.sum("weight").over(same)
                whole = F.sum(F.when(weight >= room, weight).otherwise(0.0)).over(same)
                scaled = (
                    F.when(total == 0, F.lit(0.0))
                    .when(total >= goal, weight * goal / total)
                    # Cells that are taken whole can't grow: the others do.
                    .when(total > whole, F.least(room, weight * (goal - whole) / (total - whole)))
                    .otherwise(weight)
                )
                goals = goals.withColumn("weight", scaled)
        goals = stored(goals, "raked-cells")
        gaps = [goals.groupBy(d).agg(F.abs(F.sum("weight") - F.first(f"_goal_{d}")).alias("gap")) for d in DIMENSIONS]
        if (gaps[0].union(gaps[1]).union(gaps[2]).agg(F.max("gap")).first()[0] or 0.0) <= TOLERANCE * budget:
            break
    return goals.drop("room", *[f"_goal_{d}" for d in DIMENSIONS])


def sampling_rates(docs: DataFrame, targets: dict[str, DataFrame] | None = None, budget: float = BUDGET) -> DataFrame:
    """``source``, ``lang``, ``topic`` and the ``probability`` with which such documents are sampled.

    On average the sampled documents hold the share ``budget`` of all tokens.
    """
    tokens = F.sum(token_count(F.col("text"))).alias("tokens")
    cells = stored(docs.groupBy(*DIMENSIONS).agg(tokens), "cells")
    targets = targets or {d: tempered_targets(cells, d) for d in DIMENSIONS}
    total = cells.agg(F.sum("tokens")).first()[0] or 0.0
    return rake(cells, targets, budget * total).select(*DIMENSIONS, (F.col("weight") / F.col("tokens")).alias("probability"))


def with_sampling(docs: DataFrame, targets: dict[str, DataFrame] | None = None, seed: int = 0, budget: float = BUDGET) -> DataFrame:
    """``docs`` with ``probability`` and ``sampled``, decided by a hash of the id (of the text, without id).

    Needs columns ``doc_id``, ``text``, ``source``, ``lang`` and ``topic``.
    The same seed always samples the same documents; rows repeated whole are
    sampled together.
    """
    rates = sampling_rates(docs, targets, budget).select(*[F.col(d).alias(f"_{d}") for d in DIMENSIONS], "probability")
    same = [F.col(d).eqNullSafe(F.col(f"_{d}")) for d in DIMENSIONS]
    draw = F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("bigint"), F.xxhash64("text")))
    even = F.shiftrightunsigned(draw, 11) / F.lit(float(2**53))
    joined = docs.drop("probability", "sampled").join(rates, same[0] & same[1] & same[2])
    return joined.drop(*[f"_{d}" for d in DIMENSIONS]).withColumn("sampled", even < F.col("probability"))
