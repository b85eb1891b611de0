"""Score relationships over freely chosen periods of days instead of calendar months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysignal.functions.months import index_to_year_month, py_from_index
from paysignal.operators import panel as P
from paysignal.operators.features import transaction_features
from paysignal.operators.model import LogisticModel, ranked_order
from paysignal.operators.scaling import emotion_rates, scale_edge_months
from paysignal.operators.scorers import TextScorer
from paysignal.plans.pipeline import LONG_LAG, read_edge_months, write_edge_months
from paysignal.schema import PAIR

# Month that stands for period 0. Earlier periods are the months before it, so that
# everything that works on months works on periods.
NOW = 60_000


def with_periods(clean: DataFrame, last_day: dt.date, days: int) -> DataFrame:
    """``clean`` with each payment's period in place of its calendar month; period 0 ends with ``last_day``."""
    period = F.floor(F.datediff(F.lit(last_day), F.to_date("tx_date")) / days)
    return clean.withColumn("year_month", index_to_year_month(F.lit(NOW) - period))


def score_period(
    clean: DataFrame, scorers: TextScorer, model: LogisticModel, store: str, last_day: dt.date | None = None, days: int = 30, lag: int = LONG_LAG
) -> DataFrame:
    """Ranked abuse probabilities of every relationship with payments in the ``days`` days up to ``last_day``.

    The ``lag`` periods before are its history. ``last_day`` is by default that
    of the latest payment. Fails, naming them, if one of these periods has no
    payments.
    """
    if days < 1:
        raise ValueError("a period has at least one day")
    last_day = last_day or clean.agg(F.max(F.to_date("tx_date"))).first()[0]
    if last_day is None:
        raise P.MissingMonthError("no clean payments")
    keyed = with_periods(clean, last_day, days)
    needed = {py_from_index(NOW - i): i for i in range(lag + 1)}
    found = {r[0] for r in keyed.where(F.col("year_month").isin(list(needed))).select("year_month").distinct().collect()}
    if missing := [i for key, i in needed.items() if key not in found]:
        raise P.MissingMonthError(f"periods of {days} days up to {last_day} without clean payments: {missing}")
    write_edge_months(transaction_features(keyed, scorers), f"{store}/edge_periods")
    edges = read_edge_months(clean.sparkSession, f"{store}/edge_periods")
    matrix = P.feature_matrix(scale_edge_months(emotion_rates(edges)), lag, [py_from_index(NOW)])
    start = last_day - dt.timedelta(days=days - 1)
    return model.score(matrix, PAIR).orderBy(*ranked_order()).select(
        *PAIR, F.lit(start).alias("period_start"), F.lit(last_day).alias("period_end"), "probability_non_abuse", "probability_abuse"
    )
