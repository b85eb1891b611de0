"""Incremental maintenance of the stored clean-payment and edge-month tables.

Late payments and corrections keep arriving after their month has closed.
Instead of rebuilding everything, a merge takes a batch of newly loaded feed
rows, upserts them into the clean table by ``txn_id`` and recomputes only the
relationship-months they touch (both where a payment now lands and where its
superseded version used to be). The same merge serves the repeated batch job
(payments loaded since the last run) and the streaming jobs (one micro-batch
at a time).

Ordering: a version only replaces a stored one with an earlier ``loaded_at``,
so a batch carrying an older version than the store has changes nothing for
that payment. Current versions that cannot be placed live in a quarantine
table, so a newer unusable version still removes the older clean one.

Restart safety: before a batch changes any stored table, its new versions and
the relationship-months they affect are written to a journal, and so are the
new contents of each table before they replace the old ones. Months that the
store did not have yet replace nothing and are written straight from the new
versions. A merge that was
stopped anywhere is finished from its journal by the next merge, and a batch
that is delivered again after it was merged changes nothing. The batch job
records a run in an append-only log only after all steps succeed; the next run
starts after the last recorded load time.

Customers can be deleted from a store for good (:meth:`EdgeMonthStore.forget`).
A deletion has a journal too, so the next merge or deletion finishes a stopped
one, and merges leave out what they load for deleted customers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysignal.operators import edges as E
from paysignal.operators import ingest as I
from paysignal.operators.features import transaction_features
from paysignal.operators.scaling import emotion_rates, scaling_bounds
from paysignal.operators.scorers import TextScorers
from paysignal.plans.pipeline import read_clean, read_edge_months, write_edge_months
from paysignal.schema import EDGE_FEATURES, PAIR_MONTH, RAW_PAYMENTS
from paysignal.session import work_root
from paysignal.sources.sinks import (
    COPIES,
    current_copy,
    empty_partitions,
    is_committed,
    list_partition_values,
    overwrite_partitions,
    replace_table,
    subfolders,
    table_exists,
    write_table,
)


def _months_without_rows(rows: DataFrame, months: list[int]) -> list[int]:
    """Months of ``months`` that ``rows`` no longer holds (one small aggregate)."""
    present = {r["year_month"] for r in rows.select("year_month").distinct().collect()}
    return [m for m in months if m not in present]


RUN_LOG_SCHEMA = "run_from timestamp_ntz, run_until timestamp_ntz, payments bigint"


@dataclass
class MergeResult:
    """What a merged batch changed: the new payment versions, how many, and the months touched."""

    changed: DataFrame
    rows: int
    months: list[int]


@dataclass
class EdgeMonthStore:
    """Stored clean payments, quarantine and edge months, kept current by merges."""

    spark: SparkSession
    root: str
    scorers: TextScorers | None = None

    @property
    def clean_path(self) -> str:
        return f"{self.root}/clean"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def edges_path(self) -> str:
        return f"{self.root}/edge_months"

    @property
    def runs_path(self) -> str:
        return f"{self.root}/runs"

    @property
    def pending_path(self) -> str:
        return f"{self.root}/pending"

    @property
    def forgotten_path(self) -> str:
        return f"{self.root}/forgotten"

    @property
    def bounds_path(self) -> str:
        return f"{self.root}/bounds"

    def journal_path(self, key: str) -> str:
        safe = "".join(ch if ch.isalnum() or ch in "-_" else "-" for ch in key)
        return f"{self.root}/journal/{safe}"

    def clean(self) -> DataFrame:
        return read_clean(self.spark, self.clean_path)

    def quarantine(self) -> DataFrame:
        cols = [f.name for f in RAW_PAYMENTS.fields] + ["reason"]
        return self.spark.read.parquet(current_copy(self.spark, self.quarantine_path)).select(*cols)

    def edge_months(self) -> DataFrame:
        return read_edge_months(self.spark, self.edges_path)

    def forgotten(self) -> DataFrame | None:
        """Customers deleted so far, or None."""
        path = current_copy(self.spark, self.forgotten_path)
        return self.spark.read.parquet(path) if path else None

    # ------------------------------------------------------------ merging

    def merge_batch(self, batch_raw: DataFrame, key: str, edges: bool = True) -> MergeResult:
        """Merge one batch of feed rows; ``key`` and the batch's contents name its journal.

        Returns what changed, also when the batch was merged before. With
        ``edges=False`` only the clean and quarantine tables are maintained.
        """
        work_root(self.spark)
        self._finish_pending(edges)
        batch = batch_raw.select(*[f.name for f in RAW_PAYMENTS.fields])
        contents = batch.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("txn_id", "loaded_at").cast("decimal(38,0)"))
        ).first()
        journal = self.journal_path(f"{key}-{contents[0]}-{contents[1]}")
        if not is_committed(self.spark, f"{journal}/done"):
            self._plan(I.latest_versions(batch), journal)
            replace_table(self.spark.createDataFrame([(journal,)], "journal string"), self.pending_path)
            self._apply(journal, edges)
        changed = self.spark.read.parquet(f"{journal}/changed")
        return MergeResult(changed, changed.count(), self._journal_months(journal))

    def _finish_pending(self, edges: bool) -> None:
        """Finish the merge that was stopped last, if there is one."""
        pending = current_copy(self.spark, self.pending_path)
        if pending:
            journal = self.spark.read.parquet(pending).first()["journal"]
            if not is_committed(self.spark, f"{journal}/done"):
                self._apply(journal, edges)

    def _journal_months(self, journal: str) -> list[int]:
        affected = self.spark.read.parquet(f"{journal}/affected")
        return sorted(r["year_month"] for r in affected.select("year_month").distinct().collect())

    def _plan(self, batch: DataFrame, journal: str) -> None:
        """Journal the versions that are newer than the stored ones, and the relationship-months they affect."""
        have_clean = table_exists(self.spark, self.clean_path)
        stored = self.clean().select("txn_id", "loaded_at") if have_clean else None
        if current_copy(self.spark, self.quarantine_path):
            unusable = self.quarantine().select("txn_id", "loaded_at")
            stored = unusable if stored is None else stored.unionByName(unusable)
        newer = batch
        if stored is not None:
            stored = stored.join(batch.select("txn_id"), "txn_id", "left_semi")
            stored = stored.groupBy("txn_id").agg(F.max("loaded_at").alias("_stored_at"))
            newer = (
                batch.join(stored, "txn_id", "left")
                .filter(F.col("_stored_at").isNull() | (F.col("loaded_at") > F.col("_stored_at")))
                .drop("_stored_at")
            )
        forgotten = self.forgotten()
        write_table(newer if forgotten is None else I.without_customers(newer, forgotten), f"{journal}/changed")
        changed = self.spark.read.parquet(f"{journal}/changed")
        if forgotten is not None:
            # These versions aren't stored, but still replace the stored ones.
            write_table(newer.select("txn_id").join(changed, "txn_id", "left_anti"), f"{journal}/left_out")
        affected = I.clean_rows(changed).select(*PAIR_MONTH)
        if have_clean:
            replaced = self.clean().join(self._changed_ids(journal), "txn_id", "left_semi")
            write_table(replaced.select("txn_id", *PAIR_MONTH), f"{journal}/replaced")
            affected = affected.unionByName(self.spark.read.parquet(f"{journal}/replaced").select(*PAIR_MONTH))
        write_table(affected.distinct(), f"{journal}/affected")
        known = [(int(v),) for v in list_partition_values(self.spark, self.clean_path, "year_month") if v.isdigit()]
        write_table(self.spark.createDataFrame(known, "year_month int").coalesce(1), f"{journal}/known_months")

    def _changed_ids(self, journal: str) -> DataFrame:
        """Payments of which a merge brings a newer version."""
        ids = self.spark.read.parquet(f"{journal}/changed").select("txn_id")
        if is_committed(self.spark, f"{journal}/left_out"):
            ids = ids.union(self.spark.read.parquet(f"{journal}/left_out"))
        return ids

    def _apply(self, journal: str, edges: bool) -> None:
        """Bring the stored tables up to date with a journal; may be repeated after a stop."""
        if is_committed(self.spark, f"{journal}/customers"):
            self._delete(journal)
            return
        newer = self.spark.read.parquet(f"{journal}/changed")
        months = self._journal_months(journal)
        stored = {r["year_month"] for r in self.spark.read.parquet(f"{journal}/known_months").collect()}
        new, known = [m for m in months if m not in stored], [m for m in months if m in stored]

        def arrived(months: list[int]) -> DataFrame:
            return I.clean_rows(newer).select(*I.CLEAN_COLUMNS).filter(F.col("year_month").isin(months))

        def clean_payments() -> DataFrame:
            replaced = self.spark.read.parquet(f"{journal}/replaced").select("txn_id")
            kept = self.clean().filter(F.col("year_month").isin(known)).join(replaced, "txn_id", "left_anti")
            return kept.unionByName(arrived(known))

        if new:
            overwrite_partitions(arrived(new), self.clean_path, ["year_month"])
        if known:
            self._replace_months(clean_payments, f"{journal}/clean", self.clean_path, known)

        unusable = I.quarantine_rows(newer)
        if current_copy(self.spark, self.quarantine_path):
            unusable = self.quarantine().join(self._changed_ids(journal), "txn_id", "left_anti").unionByName(unusable)
        replace_table(unusable, self.quarantine_path)

        if edges:
            if new:
                overwrite_partitions(self._edges_of(self.clean().filter(F.col("year_month").isin(new))), self.edges_path, ["year_month"])
            if known:
                affected = self.spark.read.parquet(f"{journal}/affected").filter(F.col("year_month").isin(known))
                self._replace_months(lambda: self._edges_after(affected, known), f"{journal}/edges", self.edges_path, known)
        write_table(self.spark.range(1), f"{journal}/done")

    def _replace_months(self, contents: Callable[[], DataFrame], journal: str, path: str, months: list[int]) -> None:
        """Replace months of a table by ``contents``, which are journalled before the table changes."""
        if not is_committed(self.spark, journal):
            write_table(contents(), journal)
        rows = self.spark.read.parquet(journal)
        overwrite_partitions(rows, path, ["year_month"])
        empty_partitions(rows, path, "year_month", _months_without_rows(rows, months))

    def _edges_of(self, clean: DataFrame) -> DataFrame:
        if self.scorers is None:
            raise ValueError("text scorers are needed to maintain edge months")
        return E.edge_month_features(transaction_features(clean, self.scorers)).select(*PAIR_MONTH, *EDGE_FEATURES)

    def _edges_after(self, affected: DataFrame, months: list[int]) -> DataFrame:
        """All edge months of ``months``, those in ``affected`` computed anew."""
        fresh = self._edges_of(self.clean().filter(F.col("year_month").isin(months)).join(affected, PAIR_MONTH, "left_semi"))
        if not table_exists(self.spark, self.edges_path):
            return fresh
        others = self.edge_months().filter(F.col("year_month").isin(months)).join(affected, PAIR_MONTH, "left_anti")
        return others.unionByName(fresh)

    # ------------------------------------------------------------ deleting customers

    def _month_tables(self) -> dict[str, tuple[str, Callable[[], DataFrame]]]:
        tables = {"clean": (self.clean_path, self.clean), "edges": (self.edges_path, self.edge_months)}
        return {name: t for name, t in tables.items() if table_exists(self.spark, t[0])}

    def forget(self, customers: DataFrame) -> DataFrame:
        """Delete every stored row that names one of ``customers`` (column ``customer_id``), and ignore them from now on.

        Returns how many clean payments, quarantined rows and edge months named
        each of them; a row with two listed customers counts for both. Null ids
        and repeats in the list don't count. A request made again gives the
        counts of its first run. Results that other jobs wrote elsewhere stay.
        """
        work_root(self.spark)
        self._finish_pending(table_exists(self.spark, self.edges_path))
        wanted = customers.select("customer_id").where("customer_id IS NOT NULL").distinct()
        contents = wanted.agg(F.count("*"), F.sum(F.xxhash64("customer_id").cast("decimal(38,0)"))).first()
        journal = self.journal_path(f"forget-{contents[0]}-{contents[1]}")
        if not is_committed(self.spark, f"{journal}/done"):
            write_table(wanted, f"{journal}/customers")
            listed = self.spark.read.parquet(f"{journal}/customers")
            tables = {name: read() for name, (_, read) in self._month_tables().items()}
            for name, rows in tables.items():
                months = I.rows_per_customer(rows, listed, "year_month").select("year_month").distinct()
                write_table(months, f"{journal}/{name}_months")
            if current_copy(self.spark, self.quarantine_path):
                tables["quarantine"] = self.quarantine()
            counts = listed
            for name, column in (("clean", "payments"), ("quarantine", "quarantined"), ("edges", "edge_months")):
                if name in tables:
                    found = I.rows_per_customer(tables[name], listed).withColumnRenamed("rows", column)
                    counts = counts.join(found, "customer_id", "left")
                else:
                    counts = counts.withColumn(column, F.lit(0).cast("bigint"))
            write_table(counts.fillna(0), f"{journal}/counts")
            replace_table(self.spark.createDataFrame([(journal,)], "journal string"), self.pending_path)
            self._delete(journal)
        return self.spark.read.parquet(f"{journal}/counts")

    def _delete(self, journal: str) -> None:
        """Carry out a journalled deletion; may be repeated after a stop."""
        listed, known = self.spark.read.parquet(f"{journal}/customers"), self.forgotten()
        replace_table(listed if known is None else listed.union(known).distinct(), self.forgotten_path)
        for name, (path, read) in self._month_tables().items():
            months = [r["year_month"] for r in self.spark.read.parquet(f"{journal}/{name}_months").collect()]
            if months:
                rows = I.without_customers(read().where(F.col("year_month").isin(months)), listed)
                self._replace_months(lambda rows=rows: rows, f"{journal}/{name}", path, months)
        if current_copy(self.spark, self.quarantine_path):
            for _ in COPIES:  # the older copy holds deleted rows as well
                replace_table(I.without_customers(self.quarantine(), listed), self.quarantine_path)
        if table_exists(self.spark, self.edges_path):
            write_table(scaling_bounds(emotion_rates(self.edge_months())).coalesce(1), self.bounds_path)
        others = [j for j in subfolders(self.spark, f"{self.root}/journal") if j != journal.rsplit("/", 1)[-1]]
        for other in others:
            self._clean_journal(f"{self.root}/journal/{other}", listed, f"{journal}/of-{other}")
        write_table(self.spark.range(1), f"{journal}/done")
        for name in ["clean", "edges", *[f"of-{other}/{part}" for other in others for part in ("changed", "affected")]]:
            self._empty(f"{journal}/{name}")

    def _empty(self, path: str) -> None:
        """Overwrite the contents of a finished journal that nothing reads any more."""
        if is_committed(self.spark, path):
            write_table(self.spark.range(0), path)

    def _clean_journal(self, journal: str, listed: DataFrame, copy: str) -> None:
        """Take customers out of what a finished merge or deletion left behind."""
        for part in ("changed", "affected"):
            if is_committed(self.spark, f"{copy}/{part}") or is_committed(self.spark, f"{journal}/{part}"):
                if not is_committed(self.spark, f"{copy}/{part}"):
                    write_table(I.without_customers(self.spark.read.parquet(f"{journal}/{part}"), listed), f"{copy}/{part}")
                write_table(self.spark.read.parquet(f"{copy}/{part}"), f"{journal}/{part}")
        for part in ("clean", "edges", "replaced"):
            self._empty(f"{journal}/{part}")
        for left in subfolders(self.spark, journal):
            if left.startswith("of-"):
                for part in ("changed", "affected"):
                    self._empty(f"{journal}/{left}/{part}")

    # ------------------------------------------------------------ repeated batch runs

    def last_merged(self):
        if not table_exists(self.spark, self.runs_path):
            return None
        row = self.spark.read.parquet(self.runs_path).agg(F.max("run_until").alias("u")).first()
        return row["u"] if row else None

    def merge(self, payments: DataFrame, until=None) -> int:
        """Merge payments loaded after the last run and up to ``until`` (default: all loaded).

        Returns the number of feed rows merged.
        """
        start = self.last_merged()
        if until is None:
            until = payments.agg(F.max("loaded_at")).first()[0]
        if until is None or (start is not None and until <= start):
            return 0
        # As text, since a Python datetime would be read in the process's time zone.
        window = F.col("loaded_at") <= F.lit(str(until)).cast("timestamp_ntz")
        if start is not None:
            window = window & (F.col("loaded_at") > F.lit(str(start)).cast("timestamp_ntz"))
        key = f"run-{start or 'start'}-{until}"
        result = self.merge_batch(payments.filter(window), key)
        rec = self.spark.createDataFrame([(start, until, result.rows)], RUN_LOG_SCHEMA)
        rec.coalesce(1).write.mode("append").parquet(self.runs_path)
        return result.rows


def rebuild_month(
    spark: SparkSession, raw: DataFrame, scorers: TextScorers, edges_path: str, year_month: int
) -> DataFrame:
    """Recompute one month of a stored edge-month table from all current payments.

    Versions are resolved over the whole feed first (a correction may move a
    payment out of the month), then only that month's rows are aggregated and
    only its partition is replaced.
    """
    clean = I.clean_payments(raw).filter(F.col("year_month") == F.lit(year_month))
    rows = E.edge_month_features(transaction_features(clean, scorers)).select(*PAIR_MONTH, *EDGE_FEATURES)
    if table_exists(spark, edges_path):
        overwrite_partitions(rows, edges_path, ["year_month"])
        if clean.isEmpty():
            empty_partitions(rows, edges_path, "year_month", [year_month])
    else:
        write_edge_months(transaction_features(I.clean_payments(raw), scorers), edges_path)
    return read_edge_months(spark, edges_path).filter(F.col("year_month") == F.lit(year_month))
