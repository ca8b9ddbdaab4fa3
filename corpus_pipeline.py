"""A corpus pipeline from raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)``, works on all documents its
predecessor kept, and returns the next stage's documents; the last returns the
place of every piece in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxflow.llm import jobs, mixing, secret_scan, simhash, toxicity
from rxflow.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    judged = toxicity.predict(docs, "text", jobs.toxicity_model(spark, data_dir))
    return judged.where(F.col("predicted") == 0).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one(docs, simhash.near_duplicates(docs, "doc_id", "text"), "doc_id", "text")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    found = secret_scan.scan(docs, "text", new_work_dir(spark, "ledger"))
    masked = found.withColumn("text", secret_scan.mask(F.col("text"), F.col("spans")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A mix of the sources by weight, good documents first; a document may appear once per epoch."""
    mixed = mixing.take(docs, jobs.mix_by_quality(spark, docs, data_dir), "doc_id", "text")
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2,048 tokens."""
    return jobs.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data directory.  Each stage's result is
    written to the shared working folder and read again by the next one."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"stage-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
