"""Turns a folder's documents into packed training sequences.

Each stage takes what the one before has kept.  All but the last return the columns of
``documents``; the last returns where every piece of a document lies in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldatlas.llm import decontamination, near_duplicates, packing, quality, secrets
from fieldatlas.llm.learning import labelled_sample
from fieldatlas.llm.tables import read_table, staged
from fieldatlas.llm.tokens import tokenizer_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose quality score is below 0.7; keeps all if none has a label to learn from."""
    texts, labels = labelled_sample(docs, read_table(spark, sf_dir, "labels"), "quality", max_rows=4000)
    if not texts:
        return docs
    model = quality.PassageAttention().fit(texts, labels)
    scored = quality.score_quality(docs, model, score="quality score")
    return scored.where(F.col("quality score") >= 0.7).drop("quality score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first of documents that share at least 80 % of their five-word shingles."""
    groups = near_duplicates.near_duplicates(docs, percent=80, words=5)
    return docs.join(groups.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark passage, also with other numbers or names."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts; no document goes."""
    model = secrets.character_log_ratios(secrets.training_samples(docs))
    found = secrets.find_secrets(docs.select("*", F.col("text").alias("whole text")), model, text="whole text")
    return found.withColumn("text", secrets.redacted(F.col("whole text"), F.col("secret_spans"))).withColumn(
        "n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' token ids into sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaked_documents),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
