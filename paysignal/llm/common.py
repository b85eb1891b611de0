"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysignal.sources.sinks import stored

#: The characters that separate words, as a regular-expression class.
WHITE = r"[\x20\x09-\x0D]"
WHITE_CHARS = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet")


def benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")


def ids_and_texts(docs: DataFrame) -> DataFrame:
    """Just ``doc_id`` and the whole ``text``, a null text as an empty one."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def without_white(text: Column) -> Column:
    for char in WHITE_CHARS:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


#: Translates A-Z to lower case and leaves all other bytes.
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def words(text: str) -> list[bytes]:
    """A text's words, with A-Z in lower case."""
    return text.encode().translate(LOWER).split()


def slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch that hold at most ``limit`` bytes of a text column, or one row; none for an empty batch."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    start = total = 0
    for i, size in enumerate(sizes.tolist()):
        if i > start and total + size > limit:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if batch.num_rows:
        yield batch.slice(start)


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with the number of each row as ``name``, the same in every scan of the same files.

    A row is named by its file and its place there. Numbers that Spark deals out
    while it reads depend on how it splits the files, which changes with the
    executors at hand. ``docs`` must be a stored table, or columns and filters of one.
    """
    file = F.col("_metadata.file_path")
    files = docs.select(file.alias("_file")).distinct()
    # One row per file, of which the driver keeps a list in any case.
    files = F.broadcast(files.select("_file", F.row_number().over(Window.orderBy("_file")).alias("_nth")))
    placed = docs.withColumns({"_file": file, name: F.col("_metadata.row_index")}).join(files, "_file")
    return placed.withColumn(name, F.shiftleft(F.col("_nth").cast("bigint"), 33) + F.col(name)).drop("_file", "_nth")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column, limit: int) -> tuple[list[bytes], list[int]]:
    """Up to ``limit`` texts whose ``label`` is known, chosen by a hash of their id, for fitting on the driver."""
    known = labels.where(learn_from & F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias("target"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    rows = ids_and_texts(docs).join(F.broadcast(chosen), "doc_id").orderBy("doc_id").collect()
    return [r.text.encode() for r in rows], [int(r.target) for r in rows]


def id_remainder(divisor: int) -> Column:
    """CRC-32 of the id as text, modulo ``divisor``: a stable split of documents into folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor
