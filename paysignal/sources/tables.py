"""Readers for the payment feed and the scorer and model tables.

Every reader passes an explicit schema, so a scan never samples files to infer
types and column pruning reaches the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysignal import schema as S


def read_parquet(spark: SparkSession, path: str, struct) -> DataFrame:
    return spark.read.schema(struct).parquet(path)


def read_payments(spark: SparkSession, path: str) -> DataFrame:
    """The raw payment feed (Parquet), typed as delivered."""
    return read_parquet(spark, path, S.RAW_PAYMENTS)


def read_payments_csv(spark: SparkSession, path: str, timestamp_format: str | None = None) -> DataFrame:
    """Payments from CSV files with a header and quoted fields, one payment per row.

    Customer ids are text and compared exactly. Texts may hold anything, line
    breaks and quotes included, so one file is read by one task; spread a large
    feed over several files. Amounts stay text (they may carry thousands commas)
    and are parsed later. Rows have no payment id or load time.
    """
    # Named rather than detected, because line ends within texts are then left as they are.
    header = spark.read.text(path, lineSep="\n").first()
    line_end = "\r\n" if header and header[0].endswith("\r") else "\n"
    raw = spark.read.csv(path, header=True, quote='"', escape='"', multiLine=True, lineSep=line_end)
    if timestamp_format:
        tx_date = F.to_timestamp_ntz(F.col("tx_date"), F.lit(timestamp_format))
    else:
        tx_date = F.col("tx_date").try_cast("timestamp_ntz")
    return raw.select(
        F.lit(None).cast("bigint").alias("txn_id"),
        "tx_description",
        "sender_id",
        "receiver_id",
        tx_date.alias("tx_date"),
        "amount",
        F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
    )


@dataclass
class Tables:
    """The project's tables in one folder, one Parquet file or directory per table."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    @property
    def payments(self) -> DataFrame:
        return read_payments(self.spark, self.path("payments"))

    @property
    def abuse_labels(self) -> DataFrame:
        return read_parquet(self.spark, self.path("abuse_labels"), S.ABUSE_LABELS)

    @property
    def word_freq(self) -> DataFrame:
        return read_parquet(self.spark, self.path("word_freq"), S.WORD_FREQ)

    @property
    def sentiment_lexicon(self) -> DataFrame:
        return read_parquet(self.spark, self.path("sentiment_lexicon"), S.SENTIMENT_LEXICON)

    @property
    def sentiment_rules(self) -> DataFrame:
        return read_parquet(self.spark, self.path("sentiment_rules"), S.SENTIMENT_RULES)

    @property
    def text_models(self) -> DataFrame:
        return read_parquet(self.spark, self.path("text_models"), S.TEXT_MODELS)

    @property
    def class_weights(self) -> DataFrame:
        return read_parquet(self.spark, self.path("class_weights"), S.CLASS_WEIGHTS)

    @property
    def model_coefs(self) -> DataFrame:
        return read_parquet(self.spark, self.path("model_coefs"), S.MODEL_COEFS)
