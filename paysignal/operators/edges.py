"""Relationship aggregates: per (sender, receiver, day) and per (sender, receiver, month).

Counts, sums and extremes are partial-aggregated before the shuffle. The full
month aggregate brings the payments of a relationship-month together first and
takes its extremes, exact medians and percentiles and busiest day from one list of
their values, which costs a fraction of the time of separate aggregates.
The list takes about a hundred bytes a payment of one relationship in one month;
with ``approx_percentiles`` it holds only the day and the four text lengths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysignal.schema import (
    EDGE_FEATURES,
    MEAN_FLAGS,
    PAIR_MONTH,
    SPREAD_FEATURES,
    SUMMED_EMOTIONS,
    TOXICITY_CLASSES,
)

PERCENTILE = 0.75
# Rank accuracy of the approximate percentile: error at most n / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000


def edge_day_counts(clean: DataFrame) -> DataFrame:
    """Clean payments per sender, receiver and calendar day."""
    day = F.to_date(F.col("tx_date"))
    return (
        clean.groupBy("sender_id", "receiver_id", day.alias("day"), "year_month")
        .agg(F.count(F.lit(1)).alias("payments"))
        .select("sender_id", "receiver_id", "day", "year_month", "payments")
    )


def edge_month_cadence(clean: DataFrame) -> DataFrame:
    """Active days, busiest day's payments and first-to-last day span per relationship-month."""
    daily = edge_day_counts(clean)
    return daily.groupBy(*PAIR_MONTH).agg(
        F.count(F.lit(1)).alias("date"),
        F.max("payments").alias("max_trans_in_day"),
        F.datediff(F.max("day"), F.min("day")).alias("day_between_max_min"),
    )


def _amount_mean() -> Column:
    return F.avg(F.coalesce(F.col("amount"), F.lit(0.0))).alias("amount_mean")


def _mean_aggs() -> list[Column]:
    return [F.avg(c).alias(f"{c}_mean") for c in MEAN_FLAGS]


def _spread_aggs() -> list[Column]:
    """Minimum, maximum and median of each text length, in this order."""
    out = []
    for c in SPREAD_FEATURES:
        median = F.percentile(F.col(c).cast("double"), F.lit(0.5)).alias(f"{c}_median")
        out += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max"), median]
    return out


def _emotion_aggs() -> list[Column]:
    return [F.sum(e).alias(f"{e}_sum") for e in SUMMED_EMOTIONS] + [
        F.max("joy").cast("int").alias("joy_max"),
        F.max("neg").alias("neg_max"),
        F.avg("compound").alias("compound_mean"),
    ]


def _percentile_aggs(approx: bool = False) -> list[Column]:
    if approx:
        return [
            F.percentile_approx(c, PERCENTILE, APPROX_ACCURACY).alias(f"{c}_percentile")
            for c in TOXICITY_CLASSES
        ]
    return [F.percentile(c, F.lit(PERCENTILE)).alias(f"{c}_percentile") for c in TOXICITY_CLASSES]


def edge_month_text_aggregates(features: DataFrame) -> DataFrame:
    """Payment count, mean amount (null as 0) and surface-text summaries per relationship-month."""
    return features.groupBy(*PAIR_MONTH).agg(
        F.count(F.lit(1)).alias("num_trans_sum"), _amount_mean(), *_mean_aggs(), *_spread_aggs()
    )


def edge_month_emotion_aggregates(features: DataFrame) -> DataFrame:
    """Emotion counts, any-joy flag and sentiment summaries per relationship-month."""
    aggs = _emotion_aggs()
    return features.groupBy(*PAIR_MONTH).agg(*aggs)


def edge_month_toxicity_percentiles(features: DataFrame, approx: bool = False) -> DataFrame:
    """75th percentile of each toxicity probability per relationship-month.

    Exact (linear interpolation between order statistics) by default; with
    ``approx=True`` a quantile sketch with bounded rank error and bounded memory
    per group, for relationships too busy to hold their value counts.
    """
    return features.groupBy(*PAIR_MONTH).agg(*_percentile_aggs(approx))


def interpolated_percentile(values: Column, p: float) -> Column:
    """The percentile of an array without nulls, linear between neighbouring values like Spark's ``percentile``."""
    ordered, last = F.sort_array(values), F.size(values) - 1
    position = last * F.lit(p)
    below = F.floor(position).cast("int")
    return (below + 1 - position) * F.get(ordered, below) + (position - below) * F.get(ordered, F.least(below + 1, last))


def extremes(values: Column) -> tuple[Column, Column]:
    """The least and the greatest value of an array that is not empty and has no nulls."""
    ordered = F.sort_array(values)
    return F.get(ordered, F.lit(0)), F.get(ordered, F.size(values) - 1)


def most_repeats(ordered: Column) -> Column:
    """How often the most frequent value of a sorted array without nulls occurs."""

    def step(seen: Column, value: Column) -> Column:
        run = F.when(seen["value"] == value, seen["run"] + 1).otherwise(F.lit(1))
        return F.struct(value.alias("value"), run.alias("run"), F.greatest(seen["most"], run).alias("most"))

    start = F.struct(F.get(ordered, F.lit(0)).alias("value"), F.lit(0).alias("run"), F.lit(0).alias("most"))
    return F.aggregate(ordered, start, step, lambda seen: seen["most"])


def edge_month_features(features: DataFrame, approx_percentiles: bool = False) -> DataFrame:
    """The unscaled 39-feature row of every relationship-month with payments."""
    wanted = {f"{c}_median": (c, 0.5) for c in SPREAD_FEATURES}
    if not approx_percentiles:
        wanted |= {f"{c}_percentile": (c, PERCENTILE) for c in TOXICITY_CLASSES}
    listed = F.struct(F.to_date("tx_date").alias("day"), *[F.col(c).cast("double").alias(c) for c, _ in wanted.values()])
    main = features.repartition(*PAIR_MONTH).groupBy(*PAIR_MONTH).agg(
        _amount_mean(),
        *_mean_aggs(),
        *_emotion_aggs(),
        *(_percentile_aggs(approx=True) if approx_percentiles else []),
        F.collect_list(listed).alias("_values"),
    )
    columns = {name: interpolated_percentile(F.col(f"_values.{c}"), p) for name, (c, p) in wanted.items()}
    for c in SPREAD_FEATURES:
        least, greatest = extremes(F.col(f"_values.{c}"))
        kind = features.schema[c].dataType
        columns |= {f"{c}_min": least.cast(kind), f"{c}_max": greatest.cast(kind)}
    days = F.col("_values.day")
    first, last = extremes(days)
    counts = {"num_trans_sum": F.size(days), "date": F.size(F.array_distinct(days)), "max_trans_in_day": most_repeats(F.sort_array(days))}
    columns |= {name: count.cast("bigint") for name, count in counts.items()}
    main = main.withColumns(columns | {"day_between_max_min": F.datediff(last, first)})
    return main.select(*PAIR_MONTH, *EDGE_FEATURES)


AGGREGATES = {
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "median": lambda c: F.percentile(c, F.lit(0.5)),
    "sum": F.sum,
    "percentile": lambda c: F.percentile(c, F.lit(PERCENTILE)),
}


def aggregate_columns(payments: DataFrame, wanted: dict[str, list[str] | None]) -> DataFrame:
    """Per relationship-month, the aggregates that ``wanted`` lists for numeric columns of the payments.

    A column without a list gets the mean; nulls count as 0. Result columns are
    named ``<column>_<aggregate>`` and are doubles. Fails, naming them, for
    unknown aggregates and for columns that are missing or not numeric.
    """
    types = {f.name: f.dataType for f in payments.schema.fields}
    if unknown := [c for c in wanted if c not in types]:
        raise ValueError(f"payments have no columns {unknown}")
    if texts := [c for c in wanted if not isinstance(types[c], T.NumericType)]:
        raise ValueError(f"columns are not numeric: {texts}")
    if unknown := sorted({a for names in wanted.values() for a in names or [] if a not in AGGREGATES}):
        raise ValueError(f"unknown aggregates {unknown}; there are {list(AGGREGATES)}")
    columns = [
        AGGREGATES[name](F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(f"{c}_{name}")
        for c, names in wanted.items()
        for name in names or ["mean"]
    ]
    return payments.groupBy(*PAIR_MONTH).agg(*columns)
