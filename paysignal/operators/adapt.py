"""Fitting a supplied relationship model to a caller's own reviews."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysignal.operators.model import LogisticModel

#: How far the fitted weights may lie from the best ones.
PRECISION = 1e-7


def _loss_sums(cases: DataFrame, features: list[str], weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Total log loss of all cases at ``weights`` (the constant first), its slope and its curvature.

    Each task adds up its own cases; what is collected has one row per pair of features.
    """
    n = len(weights)
    upper = np.triu_indices(n)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + n + len(upper[0]))
        for batch in batches:
            columns = [np.nan_to_num(batch[f].to_numpy(zero_copy_only=False)) for f in features]
            x = np.column_stack([np.ones(batch.num_rows), *columns])
            y = batch["label"].to_numpy(zero_copy_only=False)
            z = x @ weights
            p = np.exp(-np.logaddexp(0, -z))
            sums[0] += (np.logaddexp(0, z) - y * z).sum()
            sums[1 : n + 1] += x.T @ (p - y)
            sums[n + 1 :] += ((x.T * (p * (1 - p))) @ x)[upper]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["place", "value"])

    rows = cases.select(F.col("label").cast("double"), *[F.col(f).cast("double") for f in features])
    parts = rows.mapInArrow(add_up, "place long, value double")
    sums = np.zeros(1 + n + len(upper[0]))
    for place, value in parts.groupBy("place").agg(F.sum("value")).collect():
        sums[place] = value
    curve = np.zeros((n, n))
    curve[upper] = sums[n + 1 :]
    return sums[0], sums[1 : n + 1], curve + np.triu(curve, 1).T


def adapt_model(model: LogisticModel, cases: DataFrame, hold: float = 1.0) -> LogisticModel:
    """Moves a model's weights as far as labelled cases justify.

    Minimises the log loss of all ``cases`` (column ``label``, 0 or 1; one column
    per feature, nulls count as 0) plus ``hold / 2`` times the squared distance
    from the supplied weights, the constant included. Newton's method finds the
    one minimum; without cases the weights stay. ``cases`` are read once a step,
    so they should be stored.
    """
    if hold <= 0:
        raise ValueError("hold must be positive")
    model.require_features(cases.columns)
    supplied = np.array([model.intercept, *[model.weights[f] for f in model.features]])

    def total(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, slope, curve = _loss_sums(cases, model.features, weights)
        moved = weights - supplied
        return loss + hold / 2 * moved @ moved, slope + hold * moved, curve + hold * np.eye(len(weights))

    weights = supplied
    loss, slope, curve = total(weights)
    # The distance from the minimum is at most the slope divided by ``hold``.
    while np.linalg.norm(slope) > PRECISION * hold:
        step = np.linalg.solve(curve, slope)
        if np.abs(step).max() < PRECISION / 1000:  # rounding hides any further progress
            break
        while True:
            tried = total(weights - step)
            if tried[0] <= loss + 1e-12 * abs(loss):
                break
            step = step / 2
        weights, (loss, slope, curve) = weights - step, tried
    return LogisticModel(model.name, float(weights[0]), dict(zip(model.features, map(float, weights[1:]), strict=True)))
