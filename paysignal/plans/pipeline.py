"""The end-to-end relationship pipeline as stored, restartable stages.

raw feed -> ingest (clean table by month + quarantine)
         -> transaction features -> edge-month table (stored by month)
         -> emotion shares -> min-max scaling over all months
         -> feature matrix of a score month -> logistic scores -> ranked output

Each stored stage is a Parquet table under one folder. Writing the clean and
edge-month tables cuts the lineage: later stages read them back (with
partition pruning on ``year_month``) instead of recomputing the feed, and an
executor lost late in a job never sends the work back to the raw scan.
Every write is an overwrite of a deterministic path, so rerunning a stage
after a failure leaves the same table.
"""

from __future__ import annotations

import hashlib
import json
import logging
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysignal.operators import edges as E
from paysignal.operators import ingest as I
from paysignal.operators import panel as P
from paysignal.operators.features import transaction_features
from paysignal.operators.model import LogisticModel, ranked_order
from paysignal.operators.scaling import emotion_rates, scale_edge_months, scale_with_saved_bounds, scaling_bounds
from paysignal.operators.scorers import TextScorer
from paysignal.schema import PAIR, matrix_features
from paysignal.sources.sinks import overwrite_partitions, stored, write_predictions_csv, write_table

log = logging.getLogger(__name__)

LONG_LAG = 2
SHORT_LAG = 0
SCORES_SCHEMA = (
    "sender_id bigint, receiver_id bigint, year_month int, probability_non_abuse double, probability_abuse double"
)


def ingest_payments(raw: DataFrame, out_dir: str, versioned: bool = True) -> tuple[str, str]:
    """Write clean payments (partitioned by ``year_month``) and the quarantine; return their paths.

    The feed is shuffled once, on ``txn_id``, for the clean payments. The
    quarantine resolves only payments that have an unplaceable version; their ids
    are stored first, so that Spark knows how few they are and broadcasts them.
    Unless ``versioned``, every row is a payment.
    """
    clean_path, quarantine_path = f"{out_dir}/clean", f"{out_dir}/quarantine"
    write_table(I.clean_rows(I.latest_versions(raw) if versioned else raw), clean_path, ["year_month"])
    if versioned:
        raw = I.latest_versions(I.versions_of(raw, stored(I.unplaceable_ids(raw), "unplaceable")))
    write_table(I.quarantine_rows(raw), quarantine_path)
    return clean_path, quarantine_path


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*I.CLEAN_COLUMNS)


def write_edge_months(features: DataFrame, path: str, approx_percentiles: bool = False) -> None:
    write_table(E.edge_month_features(features, approx_percentiles), path, ["year_month"])


def read_edge_months(spark: SparkSession, path: str) -> DataFrame:
    from paysignal.schema import EDGE_FEATURES, PAIR_MONTH

    return spark.read.parquet(path).select(*PAIR_MONTH, *EDGE_FEATURES)


@dataclass
class RelationshipPipeline:
    """Stored stages of one payment feed under ``store``.

    ``raw`` is the payment feed, ``scorers`` give its texts their features.
    Unless ``versioned``, every row of the feed is a payment of its own.
    """

    spark: SparkSession
    raw: DataFrame
    scorers: TextScorer
    store: str
    approx_percentiles: bool = False
    versioned: bool = True
    _clean: DataFrame | None = field(default=None, init=False, repr=False)
    _edges: DataFrame | None = field(default=None, init=False, repr=False)

    @property
    def clean_path(self) -> str:
        return f"{self.store}/clean"

    @property
    def edges_path(self) -> str:
        return f"{self.store}/edge_months"

    def clean(self) -> DataFrame:
        if self._clean is None:
            ingest_payments(self.raw, self.store, self.versioned)
            self._clean = read_clean(self.spark, self.clean_path)
        return self._clean

    def current(self) -> DataFrame:
        return I.latest_versions(self.raw)

    def features(self, compat: bool = False) -> DataFrame:
        return transaction_features(self.clean(), self.scorers, compat=compat)

    def edge_months(self) -> DataFrame:
        if self._edges is None:
            write_edge_months(self.features(), self.edges_path, self.approx_percentiles)
            self._edges = read_edge_months(self.spark, self.edges_path)
        return self._edges

    def rated(self) -> DataFrame:
        return emotion_rates(self.edge_months())

    def scaled(self) -> DataFrame:
        return scale_edge_months(self.rated())

    def bounds(self) -> DataFrame:
        return scaling_bounds(self.rated())

    def scaled_with(self, bounds: DataFrame) -> DataFrame:
        return scale_with_saved_bounds(self.rated(), bounds)

    def score_month(self, year: int | None = None, month: int | None = None) -> int:
        return P.score_month_value(self.clean(), year, month)

    @property
    def quarantine_path(self) -> str:
        return f"{self.store}/quarantine"

    def quarantine(self) -> DataFrame:
        self.clean()
        return self.spark.read.parquet(self.quarantine_path)

    def audit(self, score_ym: int, lag: int) -> DataFrame:
        """Coverage of the run's window, from the stored clean and quarantine tables."""
        return P.coverage_audit(self.clean(), self.quarantine(), score_ym, lag)

    def matrix(self, score_ym: int, lag: int, compat_reciprocal: bool = False, audit: bool = True) -> DataFrame:
        """The wide matrix of one score month; fails when a needed month has no payments."""
        P.require_months_present(self.clean(), score_ym, lag)
        if audit:
            row = self.audit(score_ym, lag).first()
            log.info("coverage audit: %s", row.asDict() if row else None)
        return P.feature_matrix(self.scaled(), lag, [score_ym], compat_reciprocal=compat_reciprocal)

    def matrix_long(self, score_ym: int, lag: int) -> DataFrame:
        wide = self.matrix(score_ym, lag)
        return P.to_long(wide, ["sender_id", "receiver_id", "year_month"], matrix_features(lag))

    def scores(self, model: LogisticModel, score_ym: int, lag: int, materialise: bool = False) -> DataFrame:
        """Abuse probabilities of every pair active in the score month, ordered most likely first.

        With ``materialise`` the ordered scores are checkpointed, so writing
        them and reading them again costs one computation; the checkpoint keeps
        the range partitions in order.
        """
        matrix = self.matrix(score_ym, lag)
        scored = model.score(matrix, PAIR).orderBy(*ranked_order())
        if materialise:
            from paysignal.session import work_root

            work_root(self.spark)
            scored = scored.checkpoint(eager=True)
        return scored

    def valid_score_months(self, lag: int) -> list[int]:
        """Months whose matrix can be built: the month and its ``lag`` predecessors have payments."""
        from paysignal.functions.months import py_add_months

        months = {
            r["year_month"] for r in self.clean().select("year_month").distinct().collect()
        }
        return sorted(m for m in months if all(py_add_months(m, -i) in months for i in range(lag + 1)))

    def all_month_matrix(self, lag: int, months: list[int] | None = None, wanted: DataFrame | None = None) -> DataFrame:
        """Matrices of many score months at once (each equal to a single-month run), or only their ``wanted`` rows."""
        if months is None:
            months = self.valid_score_months(lag)
        return P.feature_matrix(self.scaled(), lag, months, wanted=wanted)


def write_ranked_predictions(scores: DataFrame, path: str) -> None:
    write_predictions_csv(scores, path)


def backfill_scores(
    pipe: RelationshipPipeline, model: LogisticModel, out_path: str, lag: int = LONG_LAG
) -> DataFrame:
    """Score every valid month as if it were the score month; write by month.

    The scores lie under a key of the payments, scorers and model, so a stopped
    run goes on with the months it has not written, and changed inputs are
    scored anew.
    """
    from paysignal.sources.sinks import list_partition_values

    spark = pipe.spark
    rows = pipe.clean().agg(F.count(F.lit(1)), F.sum(F.xxhash64(*I.CLEAN_COLUMNS).cast("decimal(38,0)"))).first()
    settings = json.dumps([pipe.scorers.digest(), asdict(model), lag, pipe.approx_percentiles], sort_keys=True)
    out_path = f"{out_path}/{hashlib.sha256(f'{tuple(rows)} {settings}'.encode()).hexdigest()[:16]}"
    months = pipe.valid_score_months(lag)
    done = {int(v) for v in list_partition_values(spark, out_path, "year_month") if v.isdigit()}
    todo = [m for m in months if m not in done]
    if todo:
        matrix = pipe.all_month_matrix(lag, todo)
        scored = model.score(matrix, PAIR + ["year_month"])
        overwrite_partitions(scored, out_path, ["year_month"])
    if not months:
        return spark.createDataFrame([], SCORES_SCHEMA)
    result = spark.read.parquet(out_path)
    return result.filter(F.col("year_month").isin(months)).select(
        "sender_id", "receiver_id", "year_month", "probability_non_abuse", "probability_abuse"
    )


def transform(
    spark: SparkSession,
    payments: DataFrame,
    scorers: TextScorer,
    store: str,
    score_year: int | None = None,
    score_month: int | None = None,
    lag: int = LONG_LAG,
) -> DataFrame:
    """Payments to the wide feature matrix of the resolved score month.

    Lag 2 gives the three-month ("long") matrix and lag 0 the one-month
    ("short") one; a missing year or month is resolved from the latest
    matching month with payments.
    """
    pipe = RelationshipPipeline(spark, payments, scorers, store)
    ym = pipe.score_month(score_year, score_month)
    return pipe.matrix(ym, lag)


def score(matrix: DataFrame, model: LogisticModel) -> DataFrame:
    """Ranked abuse probabilities of a wide matrix, most likely first."""
    return model.score(matrix, PAIR).orderBy(*ranked_order())
