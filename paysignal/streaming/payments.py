"""Structured Streaming over the payment feed.

The feed is a folder that receives Parquet files in load order. A file stream
source reads it (oldest files first) and every micro-batch is merged into the
stored tables with ``foreachBatch``:

* clean payments and quarantine are upserted by ``txn_id`` (a later version
  replaces an earlier one whenever it arrives; an older one changes nothing);
* edge months are recomputed for the relationship-months a batch touches,
  however late the payment is (nothing is dropped for lateness, so no
  watermark bounds the state);
* toxicity alerts and monthly scores are maintained for what changed.

The stream's checkpoint records which files were processed and each batch is
keyed by its epoch id and contents in the merge journal, so a stopped stream resumes where
it stopped and a re-run batch gives the same tables. ``availableNow`` runs
process what has arrived and stop; a long-running deployment uses a
processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysignal.functions.months import py_add_months
from paysignal.operators import panel as P
from paysignal.operators.model import LogisticModel
from paysignal.operators.scaling import bounds_row, emotion_rates, scale_edge_months
from paysignal.operators.scorers import TermWeightScorer, TextScorers
from paysignal.plans.incremental import EdgeMonthStore
from paysignal.schema import PAIR, RAW_PAYMENTS
from paysignal.sources.sinks import current_copy, overwrite_partitions, replace_table, table_exists


def payment_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The feed folder (or glob) as a stream of raw payment rows, oldest files first."""
    return (
        spark.readStream.schema(RAW_PAYMENTS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(source)
    )


def _run(stream: DataFrame, on_batch, checkpoint: str, once: bool = True) -> None:
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ingest_stream(
    spark: SparkSession,
    source: str,
    store_root: str,
    checkpoint: str,
    scorers: TextScorers | None = None,
    edges: bool = False,
    max_files_per_trigger: int = 1,
) -> EdgeMonthStore:
    """Stream the feed into a store of clean payments and quarantine (and edge months when ``edges``)."""
    store = EdgeMonthStore(spark, store_root, scorers)

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        store.merge_batch(batch, f"epoch-{epoch_id}", edges=edges)

    _run(payment_stream(spark, source, max_files_per_trigger), on_batch, checkpoint)
    return store


def toxic_alert_stream(
    spark: SparkSession,
    source: str,
    store_root: str,
    checkpoint: str,
    scorer: TermWeightScorer,
    threshold: float = 0.5,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Maintain one alert per clean payment whose current description scores at least ``threshold``.

    Alerts are keyed by ``txn_id``: a corrected payment replaces its alert (or
    clears it) instead of alerting twice.
    """
    store = EdgeMonthStore(spark, store_root)
    alerts_path = f"{store_root}/alerts"

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        result = store.merge_batch(batch, f"epoch-{epoch_id}", edges=False)
        if result.rows == 0:
            return
        ids = result.changed.select("txn_id")
        current = store.clean().filter(F.col("year_month").isin(result.months)).join(ids, "txn_id", "left_semi")
        scored = scorer.expand(current, "tx_description")
        fresh = scored.filter(F.col("toxicity") >= threshold).select(
            "txn_id", "sender_id", "receiver_id", "tx_date", "tx_description", "toxicity"
        )
        alerts = current_copy(spark, alerts_path)
        if alerts:
            fresh = spark.read.parquet(alerts).join(ids, "txn_id", "left_anti").unionByName(fresh)
        replace_table(fresh, alerts_path)

    _run(payment_stream(spark, source, max_files_per_trigger), on_batch, checkpoint)
    alerts = current_copy(spark, alerts_path)
    if not alerts:
        return spark.createDataFrame(
            [], "txn_id bigint, sender_id bigint, receiver_id bigint, tx_date timestamp_ntz, tx_description string, toxicity double"
        )
    return spark.read.parquet(alerts)


def monthly_score_stream(
    spark: SparkSession,
    source: str,
    store_root: str,
    checkpoint: str,
    scorers: TextScorers,
    model: LogisticModel,
    lag: int = 2,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Score every complete month with ``model`` as the stream advances, revising what changes.

    After each batch the scaling bounds are recomputed from the stored edge
    months (one small aggregate). If they moved, every scorable month is
    rescored; otherwise only the months whose matrix reads a touched month.
    """
    store = EdgeMonthStore(spark, store_root, scorers)
    scores_path = f"{store_root}/scores"
    bounds_path = f"{store_root}/bounds"

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        result = store.merge_batch(batch, f"epoch-{epoch_id}", edges=True)
        if result.rows == 0:
            return
        rated = emotion_rates(store.edge_months())
        bounds = bounds_row(rated).checkpoint(eager=True)
        new_bounds = bounds.first().asDict()
        stored_bounds = current_copy(spark, bounds_path)
        old_bounds = spark.read.parquet(stored_bounds).first().asDict() if stored_bounds else None
        months_present = {r["year_month"] for r in store.clean().select("year_month").distinct().collect()}
        valid = sorted(m for m in months_present if all(py_add_months(m, -i) in months_present for i in range(lag + 1)))
        if old_bounds == new_bounds and table_exists(spark, scores_path):
            touched = {py_add_months(m, i) for m in result.months for i in range(lag + 1)}
            todo = [m for m in valid if m in touched]
        else:
            todo = valid
        if todo:
            matrix = P.feature_matrix(scale_edge_months(rated), lag, todo)
            scored = model.score(matrix, PAIR + ["year_month"])
            overwrite_partitions(scored.checkpoint(eager=True), scores_path, ["year_month"])
        replace_table(bounds, bounds_path)

    _run(payment_stream(spark, source, max_files_per_trigger), on_batch, checkpoint)
    if not table_exists(spark, scores_path):
        from paysignal.plans.pipeline import SCORES_SCHEMA

        return spark.createDataFrame([], SCORES_SCHEMA)
    months_present = {r["year_month"] for r in store.clean().select("year_month").distinct().collect()}
    valid = sorted(m for m in months_present if all(py_add_months(m, -i) in months_present for i in range(lag + 1)))
    return (
        spark.read.parquet(scores_path)
        .filter(F.col("year_month").isin(valid))
        .select("sender_id", "receiver_id", "year_month", "probability_non_abuse", "probability_abuse")
    )
