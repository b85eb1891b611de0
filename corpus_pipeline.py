"""From raw documents to packed training windows, in five stored stages.

Each stage takes the documents that the one before it kept. All but the last
return the same columns; the last returns where each piece of each document
lies in the training windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysignal.llm import exact_dedup, jaccard_join, mixing, packing, toxicity
from paysignal.llm.common import documents, labels, stored
from paysignal.llm.queries import TOXIC, toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that are judged toxic."""
    return toxicity.without_toxic(docs, toxicity_model(docs, labels(spark, sf_dir)), TOXIC)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of each group of texts that are equal but for white space."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one of each group of documents that share three quarters of their wording."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Samples documents so that sources, languages and kinds of text reach their target shares."""
    # The rows as they came, in case a column has a name that mixing gives to its own.
    whole = docs.withColumn("_whole", F.struct(*docs.columns))
    return mixing.with_sampling(mixing.with_length_class(whole)).where("sampled").select("_whole.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenises the documents and packs them into training windows."""
    return packing.pack(docs, packing.vocabulary_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder, storing each one's result."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
