"""Small-memory estimates for monitoring: distinct counts, heavy hitters, quantiles.

Each estimate is a mergeable sketch, so tasks build partial sketches and only
the sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size: 2^14 registers give about 0.8% relative standard error;
# below a few hundred distinct values the sketch keeps an exact coupon list.
HLL_LG_K = 14
# Rank accuracy of quantile sketches: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_pairs_per_month(clean: DataFrame) -> DataFrame:
    """Estimated distinct relationships and senders per month from HLL sketches."""
    pair_key = F.xxhash64("sender_id", "receiver_id")
    return clean.groupBy("year_month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(pair_key, HLL_LG_K)).alias("pairs_estimate"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("sender_id"), HLL_LG_K)).alias("senders_estimate"),
    )


def heavy_hitter_descriptions(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Descriptions carried by at least ``share`` of clean payments, with their counts.

    The per-text counts are combined map-side before the shuffle, so a hot text
    costs one partial count per task, and the total is a one-row aggregate
    joined back as a broadcast.
    """
    counts = clean.groupBy("tx_description").agg(F.count(F.lit(1)).alias("payments_estimate"))
    total = clean.agg(F.count(F.lit(1)).alias("_n"))
    return (
        counts.crossJoin(F.broadcast(total))
        .filter(F.col("payments_estimate") >= F.col("_n") * F.lit(share))
        .select("tx_description", "payments_estimate")
    )


def approx_amount_quantiles_by_month(clean: DataFrame, probs=(0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    """Approximate amount quantiles per month (values taken from the data)."""
    q = F.percentile_approx(F.col("amount"), list(probs), QUANTILE_ACCURACY)
    names = [f"p{int(round(p * 100))}" for p in probs]
    agg = clean.filter(F.col("amount").isNotNull()).groupBy("year_month").agg(q.alias("_q"))
    return agg.select("year_month", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
