"""Relationship classifiers: scoring, ranking, evaluation and training.

A model is a table of logistic coefficients keyed by feature name, so scoring
is one native projection over the wide matrix (no join, no shuffle). Ranking
and the curve metrics need a global order; they use a range-partitioned sort
plus per-partition offsets instead of a single-partition window, so the work
stays spread over the cluster however many relationships there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysignal.schema import INTERCEPT, PAIR

# Contributions to a score up to this size are rounding errors.
LEAST_CONTRIBUTION = 1e-9


@dataclass
class LogisticModel:
    """Logistic coefficients: ``p = 1 / (1 + exp(-(intercept + sum w_f x_f)))``."""

    name: str
    intercept: float
    weights: dict[str, float]

    @classmethod
    def from_table(cls, model_coefs: DataFrame, name: str) -> "LogisticModel":
        # One row per column of the feature matrix.
        rows = model_coefs.filter(F.col("model") == F.lit(name)).select("feature", "weight").distinct().collect()
        if not rows:
            raise ValueError(f"no coefficients for model {name!r}")
        weights = {r["feature"]: float(r["weight"]) for r in rows}
        intercept = weights.pop(INTERCEPT, 0.0)
        return cls(name, intercept, weights)

    @property
    def features(self) -> list[str]:
        return sorted(self.weights)

    def missing_features(self, columns: list[str]) -> list[str]:
        present = set(columns)
        return [f for f in self.features if f not in present]

    def require_features(self, columns: list[str]) -> None:
        missing = self.missing_features(columns)
        if missing:
            raise ValueError(f"feature matrix lacks {len(missing)} features of model {self.name!r}: {missing}")

    def probability(self) -> Column:
        z = F.lit(self.intercept)
        for f in self.features:
            z = z + F.lit(self.weights[f]) * F.coalesce(F.col(f).cast("double"), F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))

    def score(self, matrix: DataFrame, keys: list[str]) -> DataFrame:
        """Abuse probabilities per matrix row; nulls count as 0; fails if a feature is missing."""
        self.require_features(matrix.columns)
        p = self.probability()
        return matrix.select(*keys, p.alias("probability_abuse")).select(
            *keys, (F.lit(1.0) - F.col("probability_abuse")).alias("probability_non_abuse"), "probability_abuse"
        )


def check_model_features(model: LogisticModel, columns: list[str]) -> list[tuple[str, str, bool]]:
    present = set(columns)
    return [(model.name, f, f in present) for f in model.features]


def ranked_order() -> list[Column]:
    return [F.col("probability_abuse").desc(), F.col("sender_id").asc(), F.col("receiver_id").asc()]


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Distinct consecutive ranks from 1 in ``order``, computed without a single-partition window.

    The rows are range-partitioned and sorted on ``order``; within a partition
    the position comes from ``monotonically_increasing_id`` (its low 33 bits
    count rows of the partition), and each partition's offset is the number
    of rows in the partitions before it. The sorted frame is checkpointed so
    both passes read the same partitioning, also after an executor loss.
    """
    spark = df.sparkSession
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    )
    from paysignal.session import work_root

    work_root(spark)
    ordered = ordered.checkpoint(eager=True)
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, (F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
        .drop("_pid", "_pos", "_offset")
    )


def rank_predictions(predictions: DataFrame) -> DataFrame:
    """Rank 1 for the most likely abusive pair; ties by sender then receiver."""
    ranked = global_rank(predictions, ranked_order())
    return ranked.select("rank", "sender_id", "receiver_id", "probability_abuse")


def top_k(predictions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-ranked pairs. A distributed top-k: each task keeps its best ``k``."""
    best = predictions.orderBy(*ranked_order()).limit(k)
    w = Window.orderBy(*ranked_order())
    return best.select(
        F.row_number().over(w).cast("bigint").alias("rank"), "sender_id", "receiver_id", "probability_abuse"
    )


def _running_sums_fn(value_cols: list[str], run_cols: list[str]):
    def fn(batches):
        pid = TaskContext.get().partitionId()
        carry = None
        for pdf in batches:
            if pdf.empty:
                continue
            sums = pdf[value_cols].cumsum()
            if carry is not None:
                sums = sums + carry
            carry = sums.iloc[-1].to_numpy()
            out = pdf.copy()
            for src, dst in zip(value_cols, run_cols):
                out[dst] = sums[src].to_numpy()
            out["_pid"] = pid
            yield out

    return fn


def running_sums(df: DataFrame, order: list[Column], value_cols: list[str]) -> DataFrame:
    """Inclusive running sums of ``value_cols`` in the global ``order`` (``run_<col>`` columns).

    Range-partition and sort, accumulate within each partition (vectorised,
    Arrow batches), then add each partition's offset from the totals of the
    partitions before it. Only the per-partition totals, one row per
    partition, ever meet in one place.
    """
    spark = df.sparkSession
    from paysignal.session import work_root

    work_root(spark)
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    run_cols = [f"run_{c}" for c in value_cols]
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    out_schema = T.StructType(
        list(ordered.schema.fields)
        + [T.StructField(c, T.DoubleType()) for c in run_cols]
        + [T.StructField("_pid", T.IntegerType())]
    )
    local = ordered.mapInPandas(_running_sums_fn(value_cols, run_cols), out_schema).checkpoint(eager=True)
    totals = local.groupBy("_pid").agg(*[F.sum(c).cast("double").alias(f"_tot_{c}") for c in value_cols])
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *[F.coalesce(F.sum(f"_tot_{c}").over(w), F.lit(0.0)).alias(f"_off_{c}") for c in value_cols]
    )
    joined = local.join(F.broadcast(offsets), "_pid")
    return joined.withColumns(
        {r: F.col(r) + F.col(f"_off_{c}") for c, r in zip(value_cols, run_cols)}
    ).drop("_pid", *[f"_off_{c}" for c in value_cols])


def _score_table(scored: DataFrame) -> DataFrame:
    """Distinct scores with their positive and negative counts, and running counts from the top."""
    g = scored.groupBy(F.col("probability_abuse").alias("score")).agg(
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("double").alias("pos"),
        F.sum(F.when(F.col("label") == 0, 1).otherwise(0)).cast("double").alias("neg"),
    )
    return running_sums(g, [F.col("score").desc()], ["pos", "neg"])


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b == 0, F.lit(0.0)).otherwise(a / b)


def evaluate(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Precision, recall and F1 at ``threshold``; AUC-PR (average precision) and ROC AUC.

    ROC AUC counts ties half; average precision sums, over distinct scores from
    high to low, the recall gained times the precision at that score.
    """
    counts = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((F.col("probability_abuse") >= threshold) & (F.col("label") == 1)).cast("double").alias("tp"),
        F.count_if((F.col("probability_abuse") >= threshold) & (F.col("label") == 0)).cast("double").alias("fp"),
        F.count_if((F.col("probability_abuse") < threshold) & (F.col("label") == 1)).cast("double").alias("fn"),
        F.count_if(F.col("label") == 1).cast("double").alias("P"),
        F.count_if(F.col("label") == 0).cast("double").alias("N"),
    )
    table = _score_table(scored)
    curve = table.agg(
        F.sum(F.col("pos") * _safe_div(F.col("run_pos"), F.col("run_pos") + F.col("run_neg"))).alias("_ap"),
        F.sum(F.col("pos") * (F.lit(0.0) - F.col("run_neg") + F.col("neg") * 0.5)).alias("_auc_part"),
    )
    out = counts.crossJoin(curve)
    precision = _safe_div(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _safe_div(F.col("tp"), F.col("tp") + F.col("fn"))
    return out.select(
        F.col("rows"),
        precision.alias("precision"),
        recall.alias("recall"),
        _safe_div(2 * precision * recall, precision + recall).alias("f1"),
        _safe_div(F.col("_ap"), F.col("P")).alias("auc_pr"),
        # Each positive outranks the negatives below its score: N - run_neg(score).
        _safe_div(F.col("_auc_part") + F.col("P") * F.col("N"), F.col("P") * F.col("N")).alias("roc_auc"),
    )


def evaluate_by(scored: DataFrame, key: str, threshold: float = 0.5) -> DataFrame:
    """Precision, recall, F1 and ROC AUC for each value of ``key``, all from one pass over the ordered scores."""
    is_positive, is_negative = F.col("label") == 1, F.col("label") == 0
    found = F.col("probability_abuse") >= threshold
    totals = scored.groupBy(key).agg(
        *[F.count_if(c).cast("double").alias(n) for n, c in (("P", is_positive), ("N", is_negative), ("tp", is_positive & found), ("fp", is_negative & found))]
    )
    # One row per value of the key; counts run on from one value to the next.
    before = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_before", F.coalesce(F.sum("N").over(before), F.lit(0.0)))
    scores = scored.groupBy(key, F.col("probability_abuse").alias("score")).agg(
        F.count_if(is_positive).cast("double").alias("pos"), F.count_if(is_negative).cast("double").alias("neg")
    )
    ordered = running_sums(scores, [F.col(key).asc(), F.col("score").desc()], ["neg"]).join(F.broadcast(totals), key)
    below = F.col("N") - (F.col("run_neg") - F.col("_before")) + F.col("neg") / 2
    wins = ordered.groupBy(key).agg(F.sum(F.col("pos") * below).alias("_wins"))
    precision = _safe_div(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _safe_div(F.col("tp"), F.col("P"))
    return totals.join(wins, key).select(
        key,
        precision.alias("precision"),
        recall.alias("recall"),
        _safe_div(2 * precision * recall, precision + recall).alias("f1"),
        _safe_div(F.col("_wins"), F.col("P") * F.col("N")).alias("roc_auc"),
    )


def explain_scores(model: LogisticModel, matrix: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` features that raise each relationship's log-odds most above the mean of the matrix.

    A contribution is a feature's weight times how far its value lies above the
    mean; all of them add up to the log-odds less their mean. Only positive ones
    are given, so a relationship may have fewer than ``k`` rows, or none.
    """
    scored = matrix.select(*PAIR, model.probability().alias("probability_abuse"), *model.features)
    means = matrix.agg(*[F.avg(f).alias(f"_mean_{f}") for f in model.features])

    def reason(f: str) -> Column:
        part = F.lit(model.weights[f]) * (F.col(f) - F.col(f"_mean_{f}"))
        return F.struct((-part).alias("less"), F.lit(f).alias("feature"), F.col(f).alias("value"))

    reasons = F.filter(F.array(*map(reason, model.features)), lambda r: r.less < -LEAST_CONTRIBUTION)
    best = scored.crossJoin(F.broadcast(means)).select(*PAIR, "probability_abuse", F.posexplode(F.slice(F.array_sort(reasons), 1, k)))
    return best.select(
        *PAIR,
        (F.col("pos") + 1).alias("rank"),
        "col.feature",
        "col.value",
        (-F.col("col.less")).alias("contribution"),
        "probability_abuse",
    )


def choose_threshold_max_f1(scored: DataFrame) -> DataFrame:
    """The distinct score that, used as threshold (>=), gives the highest F1; ties to the higher one."""
    table = _score_table(scored)
    positives = scored.agg(F.count_if(F.col("label") == 1).cast("double").alias("P"))
    t = table.crossJoin(F.broadcast(positives))
    precision = _safe_div(F.col("run_pos"), F.col("run_pos") + F.col("run_neg"))
    recall = _safe_div(F.col("run_pos"), F.col("P"))
    f1 = _safe_div(2 * F.col("run_pos"), 2 * F.col("run_pos") + F.col("run_neg") + (F.col("P") - F.col("run_pos")))
    cand = t.select(
        F.col("score").alias("threshold"), precision.alias("precision"), recall.alias("recall"), f1.alias("f1")
    )
    return cand.orderBy(F.col("f1").desc(), F.col("threshold").desc()).limit(1)


def train_logistic(
    train: DataFrame,
    features: list[str],
    label: str = "label",
    reg_param: float = 0.01,
    elastic_net: float = 0.0,
    max_iter: int = 200,
):
    """Fit an MLlib logistic regression on the wide training rows (distributed L-BFGS)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    assembler = VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="keep")
    lr = LogisticRegression(
        featuresCol="_features",
        labelCol=label,
        regParam=reg_param,
        elasticNetParam=elastic_net,
        maxIter=max_iter,
        standardization=True,
    )
    return Pipeline(stages=[assembler, lr]).fit(train.withColumn(label, F.col(label).cast("double")))


def require_trained_features(model, columns: list[str]) -> None:
    """Fail, naming them, when ``columns`` lack features that the fitted model reads."""
    missing = sorted(set(model.stages[0].getInputCols()) - set(columns))
    if missing:
        raise ValueError(f"feature matrix lacks {len(missing)} features of the trained model: {missing}")


def predict_logistic(model, rows: DataFrame, keys: list[str]) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    pred = model.transform(rows)
    return pred.select(*keys, vector_to_array(F.col("probability")).getItem(1).alias("probability_abuse"))


def coefficients_table(model, features: list[str], name: str, spark) -> DataFrame:
    """A fitted MLlib logistic model as a (model, feature, weight) coefficient table."""
    lr = model.stages[-1]
    coefs = lr.coefficients.toArray().tolist()
    rows = [(name, INTERCEPT, float(lr.intercept))] + [(name, f, float(w)) for f, w in zip(features, coefs)]
    return spark.createDataFrame(pd.DataFrame(rows, columns=["model", "feature", "weight"]))
