"""How much each relationship feature has drifted from the months before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysignal.operators.model import running_sums
from paysignal.schema import EDGE_FEATURES

# Values closer than this many decimals count as equal.
DECIMALS = 9


def _distances(scaled: DataFrame, months: list[int], sizes: dict[int, int]) -> DataFrame:
    """Largest difference between the distribution functions of each month and of all months before it.

    All features are counted in one order of feature and value, so that running
    counts are spread over the cluster. Each feature has one value per row, which
    gives the counts that the features before it have added.
    """
    names = sorted(EDGE_FEATURES)
    long = scaled.unpivot(["year_month"], EDGE_FEATURES, "feature", "value").withColumn("value", F.round("value", DECIMALS))
    counts = [F.count_if(F.col("year_month") == m).cast("double").alias(f"n{m}") for m in months]
    summed = running_sums(
        long.groupBy("feature", "value").agg(*counts), [F.col("feature"), F.col("value")], [f"n{m}" for m in months]
    )
    before = F.array_position(F.array(*map(F.lit, names)), F.col("feature")) - 1
    up_to = {m: F.col(f"run_n{m}") - before * sizes[m] for m in months}
    largest = []
    for i, month in enumerate(months[1:], 1):
        earlier = sum((up_to[m] for m in months[1:i]), up_to[months[0]]) / sum(sizes[m] for m in months[:i])
        largest.append(F.max(F.abs(up_to[month] / sizes[month] - earlier)).alias(str(month)))
    wide = summed.groupBy("feature").agg(*largest)
    return wide.unpivot(["feature"], [str(m) for m in months[1:]], "year_month", "distance").withColumn(
        "year_month", F.col("year_month").cast("int")
    )


def feature_drift(scaled: DataFrame) -> DataFrame:
    """Per month after the first and per feature: the two numbers of relationships, the two means and the distance.

    ``distance`` is that of Kolmogorov and Smirnov: 0 for equal distributions, 1
    for values that don't overlap. ``scaled`` is read three times and should be
    stored.
    """
    sums = scaled.groupBy("year_month").agg(F.count("*").alias("_n"), *[F.sum(f).alias(f) for f in EDGE_FEATURES])
    sizes = {r["year_month"]: r["_n"] for r in scaled.groupBy("year_month").agg(F.count("*").alias("_n")).collect()}
    months = sorted(sizes)
    # One row per month from here on.
    earlier = Window.orderBy("year_month").rowsBetween(Window.unboundedPreceding, -1)
    means = [
        F.struct(F.lit(f).alias("feature"), (F.col(f) / F.col("_n")).alias("mean"), (F.sum(f).over(earlier) / F.sum("_n").over(earlier)).alias("earlier_mean"))
        for f in EDGE_FEATURES
    ]
    rows = sums.select("year_month", F.col("_n").alias("relationships"), F.sum("_n").over(earlier).alias("earlier_relationships"), F.array(*means).alias("_f"))
    rows = rows.where(F.col("earlier_relationships").isNotNull()).select("*", F.inline("_f")).drop("_f")
    if len(months) < 2:
        return rows.withColumn("distance", F.lit(None).cast("double"))
    return rows.join(_distances(scaled, months, sizes), ["year_month", "feature"]).select(
        "year_month", "feature", "relationships", "earlier_relationships", "mean", "earlier_mean", "distance"
    )
