"""Rescaling of edge-month features.

Emotion counts become shares of the month's payments, then every feature but
the joy share is min-max scaled over all relationship-months. The bounds are a
single global aggregate (one row), joined back as a broadcast of that one row,
so the scaling itself is a narrow projection with no shuffle of the edge rows.
Saved bounds let later runs scale new months exactly like earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysignal.schema import EDGE_FEATURES, PAIR_MONTH, RATE_FEATURES, SCALED_FEATURES


def emotion_rates(edges: DataFrame) -> DataFrame:
    """Divide emotion counts and the any-joy flag by the month's payment count, keeping names."""
    n = F.col("num_trans_sum").cast("double")
    return edges.withColumns({c: F.col(c).cast("double") / n for c in RATE_FEATURES})


def bounds_row(rated: DataFrame) -> DataFrame:
    """One row with ``min__<f>`` and ``max__<f>`` for every scaled feature."""
    aggs = []
    for f in SCALED_FEATURES:
        aggs += [F.min(F.col(f).cast("double")).alias(f"min__{f}"), F.max(F.col(f).cast("double")).alias(f"max__{f}")]
    return rated.agg(*aggs)


def scaling_bounds(rated: DataFrame) -> DataFrame:
    """The bounds as a table: one row per scaled feature with its minimum and maximum."""
    row = bounds_row(rated)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(f).alias("feature"), F.col(f"min__{f}").alias("min_value"), F.col(f"max__{f}").alias("max_value"))
                for f in SCALED_FEATURES
            ]
        )
    )
    return row.select(stacked.alias("b")).select("b.feature", "b.min_value", "b.max_value")


def _scaled(x, lo, hi):
    span = hi - lo
    return F.when(span == 0, F.lit(0.0)).otherwise((x.cast("double") - lo) / span)


def scale_edge_months(rated: DataFrame) -> DataFrame:
    """Min-max scale every feature except ``joy_max`` over all rows; a constant feature becomes 0."""
    bounds = F.broadcast(bounds_row(rated))
    joined = rated.crossJoin(bounds)
    cols = [F.col(c) for c in PAIR_MONTH]
    for f in EDGE_FEATURES:
        if f in SCALED_FEATURES:
            cols.append(_scaled(F.col(f), F.col(f"min__{f}"), F.col(f"max__{f}")).alias(f))
        else:
            cols.append(F.col(f).cast("double").alias(f))
    return joined.select(*cols)


def scale_with_saved_bounds(rated: DataFrame, bounds: DataFrame) -> DataFrame:
    """Scale with a previously saved bounds table; values are not clipped.

    Fails, naming them, when features have no bounds row.
    """
    wanted = bounds.where(F.col("feature").isin(SCALED_FEATURES)).groupBy("feature")
    rows = wanted.agg(F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value")).collect()
    found = {
        r["feature"]: (r["min_value"], r["max_value"])
        for r in rows
        if r["min_value"] is not None and r["max_value"] is not None
    }
    missing = [f for f in SCALED_FEATURES if f not in found]
    if missing:
        raise ValueError(f"no scaling bounds for features: {', '.join(missing)}")
    cols = [F.col(c) for c in PAIR_MONTH]
    for f in EDGE_FEATURES:
        if f in SCALED_FEATURES:
            lo, hi = found[f]
            cols.append(_scaled(F.col(f), F.lit(float(lo)), F.lit(float(hi))).alias(f))
        else:
            cols.append(F.col(f).cast("double").alias(f))
    return rated.select(*cols)
