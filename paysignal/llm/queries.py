"""The corpus operators applied to a folder's ``documents`` table, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysignal.llm import (
    exact_dedup,
    fingerprints,
    importance,
    jaccard_join,
    language_model,
    mixing,
    packing,
    page_text,
    periodic_runs,
    privacy,
    quality,
    suffix_dedup,
    toxicity,
)
from paysignal.llm.common import benchmark, documents, id_remainder, labelled_sample, labels, pages

#: Probability from which a text counts as toxic.
TOXIC = 0.7


def toxicity_model(docs: DataFrame, marked: DataFrame) -> toxicity.ToxicityModel:
    """Fitted on two thirds of the labels; the rest is left to judge it by."""
    texts, targets = labelled_sample(docs, marked, "toxic", id_remainder(3) != 1, toxicity.TRAINING_TEXTS)
    return toxicity.fit([t.decode() for t in texts], targets)


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays; white space is ignored."""
    marked = exact_dedup.mark_copies(documents(spark, tables_dir), digest_all=True)
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and how alike they are.

    The edited text has its second half replaced by the beginning of the next
    document, which shows how far the fingerprint follows a change.
    """
    rows = fingerprints.with_next_document(documents(spark, tables_dir))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = rows.withColumn("edited", edited)
    return rows.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "sketch",
        "next_sketch",
        fingerprints.sketch(F.col("edited")).alias("edited_sketch"),
    ).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.printed(F.col("sketch")).alias("fingerprint"),
        fingerprints.printed(F.col("edited_sketch")).alias("edited_fingerprint"),
        fingerprints.resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        fingerprints.resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document shows personal data or words that disclose it."""
    found = privacy.personal_data(documents(spark, tables_dir))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    def printed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id",
        *[count(kind) for kind in privacy.KINDS[:-1]],
        F.sha2(printed(F.filter("spans", lambda s: s.kind != "term")), 256).alias("base_sha256"),
        printed(F.col("spans")).alias("spans"),
        count("term"),
    )


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document enters the training mix, and whether it does."""
    mixed = mixing.with_sampling(mixing.with_length_class(documents(spark, tables_dir)))
    return mixed.select("doc_id", "source", "lang", "topic", "probability", "sampled")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training windows."""
    return packing.pack(documents(spark, tables_dir), packing.vocabulary_file())


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good text, by a network fitted on four fifths of the labels."""
    docs, remainder = documents(spark, tables_dir), id_remainder(5)
    texts, targets = labelled_sample(docs, labels(spark, tables_dir), "quality", remainder != 0, quality.TRAINING_TEXTS)
    scored = quality.score(docs, quality.fit(texts, targets))
    return scored.select("doc_id", (remainder == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model fitted on two thirds of the labels."""
    docs = documents(spark, tables_dir)
    scored = toxicity.score(docs, toxicity_model(docs, labels(spark, tables_dir)))
    toxic = F.col("score") >= TOXIC
    return scored.select("doc_id", (id_remainder(3) == 1).alias("held_out"), "score", toxic.cast("int").alias("predicted"))


def score_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each text is under a model of nine tenths of the documents."""
    scored = language_model.score(documents(spark, tables_dir), id_remainder(10) != 0)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), *scored.columns[2:])


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents share three quarters of their wording, directly or through others."""
    return jaccard_join.near_duplicates(documents(spark, tables_dir)).select("doc_id", "n_shingles", "component_id")


def remove_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats 100 bytes or more from elsewhere, and what is left."""
    cleaned = suffix_dedup.remove_repeats(documents(spark, tables_dir))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, without what surrounds it."""
    found = page_text.extract(pages(spark, tables_dir), page_text.fit())
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """How often each document repeats itself in a row, its strongest run, and digests of all runs and of what is left."""
    found = periodic_runs.periodic_runs(docs)
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "strongest.*",
        F.floor(F.col("strongest.length") * 1000 / F.col("strongest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def draw_towards_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which tenth of the documents is drawn to resemble the benchmark texts, and every document's weight."""
    drawn = importance.resample(documents(spark, tables_dir), benchmark(spark, tables_dir))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
