"""Review labels: one current label per relationship-month, and disagreements.

Reviews repeat under new case ids and may disagree; undetermined reviews carry
a null label. Both operators are one aggregation on (sender, receiver, month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysignal.schema import PAIR_MONTH


def resolve_labels(labels: DataFrame) -> DataFrame:
    """The latest non-null label per relationship-month (ties to the larger case id)."""
    known = labels.filter(F.col("label").isNotNull())
    latest = F.max_by(F.col("label"), F.struct(F.col("reviewed_at"), F.col("case_id")))
    return known.groupBy(*PAIR_MONTH).agg(
        latest.cast("int").alias("label"),
        F.count(F.lit(1)).alias("reviews"),
        (F.min("label") != F.max("label")).alias("conflicting"),
    )


def label_conflicts(labels: DataFrame) -> DataFrame:
    """Relationship-months with both a positive and a negative review."""
    known = labels.filter(F.col("label").isNotNull())
    agg = known.groupBy(*PAIR_MONTH).agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
        F.array_sort(F.collect_set("label_source")).alias("sources"),
        F.max("reviewed_at").alias("last_reviewed_at"),
    )
    return agg.filter((F.col("positives") > 0) & (F.col("negatives") > 0))
