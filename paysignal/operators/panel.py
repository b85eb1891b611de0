"""The relationship panel: score months, lag months, reply direction and the matrix.

The feature matrix of a score month M holds, per pair active in M, its 39
scaled features in M, 20 carried features of the reply direction (receiver to
sender) in M, and the same 20 carried features from each of the ``lag``
calendar months before M.

It is built in a single shuffle. Every scaled edge-month row is emitted once
per matrix it feeds: as the pair's own row for months ``ym + 0..lag`` and as
the reply-direction row, keys swapped, for ``ym``. One group-by on
(sender, receiver, score month) then picks each piece. A self-payment is its
own reply because swapping its keys changes nothing. Each group holds at most
``lag + 2`` rows, so no group is hot however busy a customer is, and the
same plan builds one month's matrix or every month's at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysignal.functions.months import add_months_ym, first_day, last_day, py_add_months
from paysignal.schema import (
    CARRIED_FEATURES,
    EDGE_FEATURES,
    RECIPROCAL_PREFIX,
    lag_prefix,
    matrix_features,
)


class MissingMonthError(ValueError):
    """A score month or one of its lag months has no clean payments."""


def resolve_score_month(clean: DataFrame, year: int | None = None, month: int | None = None) -> DataFrame:
    """The latest month with clean payments matching the given year and/or month (one row)."""
    rows = clean
    if year is not None:
        rows = rows.filter((F.col("year_month") / 100).cast("int") == F.lit(int(year)))
    if month is not None:
        rows = rows.filter(F.col("year_month") % 100 == F.lit(int(month)))
    best = rows.agg(F.max("year_month").alias("year_month"))
    return best.select(
        (F.col("year_month") / 100).cast("int").alias("score_year"),
        (F.col("year_month") % 100).cast("int").alias("score_month"),
        F.col("year_month"),
    )


def score_month_value(clean: DataFrame, year: int | None = None, month: int | None = None) -> int:
    """Resolve the score month to a ``yyyymm`` int on the driver (one aggregated row)."""
    row = resolve_score_month(clean, year, month).first()
    if row is None or row["year_month"] is None:
        raise MissingMonthError(f"no clean payments match year={year} month={month}")
    return int(row["year_month"])


def previous_month_keys(spark, score_ym: int, n: int = 2) -> DataFrame:
    """The ``n`` calendar months before ``score_ym`` as ``yyyymm``, newest first."""
    if n < 0:
        raise ValueError("n must be >= 0")
    offsets = spark.range(1, n + 1).select(F.col("id").cast("int").alias("offset"))
    return offsets.select("offset", add_months_ym(F.lit(score_ym), -F.col("offset")).alias("year_month"))


def month_presence(clean: DataFrame, score_ym: int, lag: int = 2) -> DataFrame:
    """Clean payments in the score month and each of its ``lag`` earlier months."""
    months = [py_add_months(score_ym, -i) for i in range(lag + 1)]
    counts = (
        clean.filter(F.col("year_month").isin(months))
        .groupBy("year_month")
        .agg(F.count(F.lit(1)).alias("payments"))
    )
    spark = clean.sparkSession
    wanted = spark.createDataFrame([(i, m) for i, m in enumerate(months)], "offset int, year_month int")
    return (
        wanted.join(F.broadcast(counts), "year_month", "left")
        .select("offset", "year_month", F.coalesce(F.col("payments"), F.lit(0)).cast("bigint").alias("payments"))
        .withColumn("present", F.col("payments") > 0)
    )


def require_months_present(clean: DataFrame, score_ym: int, lag: int) -> None:
    """Fail, naming them, when the score month or a lag month has no clean payments."""
    rows = month_presence(clean, score_ym, lag).collect()
    missing = sorted(r["year_month"] for r in rows if not r["present"])
    if missing:
        raise MissingMonthError(f"months without clean payments for score month {score_ym}, lag {lag}: {missing}")


def coverage_audit(clean: DataFrame, quarantine: DataFrame, score_ym: int, lag: int = 2) -> DataFrame:
    """How many clean payments fall inside, before and after the whole months a run uses.

    ``quarantine`` holds the current versions that ingest set aside. One pass
    over each input; nothing is filtered out of the data.
    """
    start = py_add_months(score_ym, -lag)
    spark = clean.sparkSession
    counts = clean.agg(
        F.count_if(F.col("year_month").between(start, score_ym)).alias("in_window"),
        F.count_if(F.col("year_month") < start).alias("before_window"),
        F.count_if(F.col("year_month") > score_ym).alias("after_window"),
    )
    quarantined = quarantine.agg(F.count(F.lit(1)).alias("quarantined"))
    head = spark.range(1).select(
        F.lit(score_ym).cast("int").alias("score_year_month"),
        F.lit(lag).cast("int").alias("lag"),
        first_day(F.lit(start)).alias("window_start"),
        last_day(F.lit(score_ym)).alias("window_end"),
    )
    return head.crossJoin(counts).crossJoin(quarantined)


def _pick(cond: Column, value: str) -> Column:
    return F.max(F.when(cond, F.col(value)))


def feature_matrix(
    scaled: DataFrame,
    lag: int,
    score_months: list[int] | None = None,
    compat_reciprocal: bool = False,
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Wide feature matrix keyed by (sender_id, receiver_id, year_month = score month).

    ``score_months=None`` builds every month's matrix at once; otherwise the
    edge rows are first restricted to the months those matrices read. Absent
    reply or lag rows give 0. With ``compat_reciprocal`` the reply columns copy
    the pair's own carried features (the legacy feature layout some existing
    models were trained on). ``wanted`` limits the matrix to the
    relationship-months it lists, and spares the others the shuffle.
    """
    src = scaled
    if score_months is not None:
        needed = sorted({py_add_months(m, -i) for m in score_months for i in range(lag + 1)})
        src = src.filter(F.col("year_month").isin(needed))
    offsets = F.array(*[F.lit(i) for i in range(lag + 1)])
    own = src.select(
        "sender_id",
        "receiver_id",
        F.explode(offsets).alias("offset"),
        "year_month",
        *EDGE_FEATURES,
    ).select(
        "sender_id",
        "receiver_id",
        add_months_ym(F.col("year_month"), F.col("offset")).alias("score_month"),
        "offset",
        # Earlier months give a matrix only their carried features.
        *[F.col(c) if c in CARRIED_FEATURES else F.when(F.col("offset") == 0, F.col(c)).alias(c) for c in EDGE_FEATURES],
    )
    if score_months is not None:
        own = own.filter(F.col("score_month").isin(score_months))
    parts = own.withColumn("reply", F.lit(False))
    if not compat_reciprocal:
        rev = src.select(
            F.col("receiver_id").alias("sender_id"),
            F.col("sender_id").alias("receiver_id"),
            F.col("year_month").alias("score_month"),
            F.lit(0).alias("offset"),
            *CARRIED_FEATURES,
        )
        if score_months is not None:
            rev = rev.filter(F.col("score_month").isin(score_months))
        parts = parts.unionByName(rev.withColumn("reply", F.lit(True)), allowMissingColumns=True)
    is_own0 = (F.col("offset") == 0) & ~F.col("reply")
    aggs = [F.max(F.when(is_own0, F.lit(1))).alias("_active")]
    aggs += [_pick(is_own0, f).alias(f) for f in EDGE_FEATURES]
    if compat_reciprocal:
        aggs += [_pick(is_own0, c).alias(RECIPROCAL_PREFIX + c) for c in CARRIED_FEATURES]
    else:
        aggs += [_pick(F.col("reply"), c).alias(RECIPROCAL_PREFIX + c) for c in CARRIED_FEATURES]
    for i in range(1, lag + 1):
        cond = (F.col("offset") == i) & ~F.col("reply")
        aggs += [_pick(cond, c).alias(lag_prefix(i) + c) for c in CARRIED_FEATURES]
    # The pieces of a group come from different months, so they are put together only after the shuffle.
    keys = ["sender_id", "receiver_id", "score_month"]
    if wanted is not None:
        parts = parts.join(wanted.select("sender_id", "receiver_id", F.col("year_month").alias("score_month")), keys, "left_semi")
    grouped = parts.repartition(*keys).groupBy(*keys).agg(*aggs)
    feats = matrix_features(lag)
    return grouped.filter(F.col("_active").isNotNull()).select(
        "sender_id",
        "receiver_id",
        F.col("score_month").alias("year_month"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in feats],
    )


def to_long(wide: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    """One row per key and feature: the long view of a wide matrix."""
    return wide.unpivot(keys, features, "feature", "value")


def reciprocal_columns(matrix: DataFrame) -> DataFrame:
    return matrix.select("sender_id", "receiver_id", *[RECIPROCAL_PREFIX + c for c in CARRIED_FEATURES])


def lag_columns(matrix: DataFrame, lag: int) -> DataFrame:
    cols = [lag_prefix(i) + c for i in range(1, lag + 1) for c in CARRIED_FEATURES]
    return matrix.select("sender_id", "receiver_id", *cols)
