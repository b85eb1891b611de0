"""Writers: ranked predictions as CSV and month-partitioned Parquet tables.

Partitioned tables are written with dynamic partition overwrite, so a job that
rewrites some months leaves every other month's files untouched, and a rerun
of the same job replaces exactly what the failed attempt would have written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from paysignal.session import work_path

# Stored tables are written and read once or twice, so their size costs more than their compression.
COMPRESSION = "zstd"


def write_predictions_csv(df: DataFrame, path: str) -> None:
    """Write ranked predictions as CSV with a header, keeping the frame's order.

    The frame is sorted with a range partitioning, so part files are written in
    rank order and each part is itself ordered.
    """
    df.write.mode("overwrite").option("header", True).csv(path)


def write_messages_csv(df: DataFrame, path: str) -> None:
    """Write rows with free text as CSV with a header; every field is quoted and texts stay as they are."""
    options = {"quoteAll": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.csv(path, mode="overwrite", header=True, quote='"', escape='"', **options)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Cuts lineage, so that a lost executor costs no recomputation, and gives
    the optimizer the true size of the result.
    """
    path = work_path(df.sparkSession, "stages", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a whole Parquet table."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", COMPRESSION)
        .partitionBy(*partition_by)
        .parquet(path)
    )


def empty_partitions(df: DataFrame, path: str, column: str, values: list) -> None:
    """Overwrite the given partitions of a table with no rows.

    Dynamic partition overwrite only replaces partitions that receive rows, so
    a partition whose rows all moved away is emptied here explicitly: its
    folder is overwritten with an empty frame of the table's other columns.
    """
    if not values:
        return
    empty = df.drop(column).limit(0)
    for value in values:
        empty.coalesce(1).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a whole-table write to ``path`` has finished."""
    return _committed_at(spark, path) is not None


def _committed_at(spark: SparkSession, path: str) -> int | None:
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(marker).getModificationTime() if fs.exists(marker) else None


COPIES = ("copy_a", "copy_b")


def current_copy(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest finished copy of a table kept by :func:`replace_table`."""
    finished = [(at, f"{path}/{copy}") for copy in COPIES if (at := _committed_at(spark, f"{path}/{copy}")) is not None]
    return max(finished)[1] if finished else None


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a whole table without a moment in which it is missing.

    The table has two folders. The older one is overwritten and becomes the
    current one when its write commits, so ``df`` may read the current copy.
    """
    current = current_copy(df.sparkSession, path)
    write_table(df, next(f"{path}/{copy}" for copy in COPIES if f"{path}/{copy}" != current))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds committed table data.

    A committed write leaves data files or partition folders; staging folders
    of an unfinished write start with ``_`` or ``.`` and do not count.
    Dynamic partition overwrites leave no root success marker, so the marker
    alone is not a test.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not name.startswith("_") and not name.startswith("."):
            return True
    return False


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it doesn't exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()] if fs.exists(hpath) else []


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of ``column`` that have a partition folder under ``path``."""
    prefix = column + "="
    return [name[len(prefix):] for name in subfolders(spark, path) if name.startswith(prefix)]
