"""Corpus jobs over a data directory.  Each takes ``(spark, data_dir)``.

The directory holds ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id, embedding, label)
and ``pages`` (page_id, url, html) as Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxflow.llm import (
    alignment, language, line_quality, mixing, packing, quality, repeats, secret_scan, simhash, toxicity, url_filter, vectors,
)
from rxflow.session import new_work_dir

TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = [
    url_filter.UrlRule("block", "net", "/"),
    url_filter.UrlRule("allow", "example.net", "/en/"),
    url_filter.UrlRule("block", "example.com", "/de/"),
    url_filter.UrlRule("allow", "org", "/fr/"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from learning, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def with_labels(documents: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Documents that have one value of ``label``, with that value."""
    values = labels.groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_most"))
    return documents.select("doc_id", "text").join(values.where(F.col("label") == F.col("_most")).drop("_most"), "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = table(spark, data_dir, "documents")
    model = language.train(documents.where(~held_out(4, 2)), "text", "lang", "doc_id")
    rows = documents.select("doc_id", held_out(4, 2).alias("held_out"), "text")
    return language.predict(rows, "text", model).drop("text")


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of 0.98 or more."""
    embeddings = table(spark, data_dir, "embeddings")
    return vectors.near_duplicates(embeddings, "vec_id", "embedding", "label", 0.98).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens.

    The tokenizer's definition is read from the folder named by the environment
    variable TOKENIZER_DIR.
    """
    return pack_documents(table(spark, data_dir, "documents"))


def pack_documents(documents: DataFrame) -> DataFrame:
    return packing.pack(documents, "doc_id", "text", tokenizer_file(TOKENIZER).decode()).withColumnRenamed("key", "doc_id")


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def quality_model(spark: SparkSession, data_dir: str) -> quality.AdditiveModel:
    documents = table(spark, data_dir, "documents").where(~held_out(5, 0))
    return quality.train(with_labels(documents, table(spark, data_dir, "labels"), "quality"), "text", "label", "doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    rows = table(spark, data_dir, "documents").select("doc_id", held_out(5, 0).alias("held_out"), "text")
    return quality.predict(rows, "text", quality_model(spark, data_dir)).drop("text")


def document_secrets(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: counts by kind, a digest and all spans.

    Give the ``ledger`` folder of an earlier run to scan only texts that are new since
    then; without it, a new ledger is started.
    """
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.scan(documents, "text", ledger or new_work_dir(spark, "ledger")).drop("text")
    base = ["assign", "access", "hex"]

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(joined(of_kinds(*base)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    documents = table(spark, data_dir, "documents").where(~held_out(4, 2))
    return toxicity.train(with_labels(documents, table(spark, data_dir, "labels"), "toxic"), "text", "label", "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    rows = table(spark, data_dir, "documents").select("doc_id", held_out(4, 2).alias("held_out"), "text")
    return toxicity.predict(rows, "text", toxicity_model(spark, data_dir)).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block or allow every page by its URL."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge(pages, "url", URL_RULES).drop("url")


def mix_by_quality(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """A mix of the sources in which documents of a higher quality score tend to come first."""
    scored = quality.predict(documents.select("doc_id", "text", "source"), "text", quality_model(spark, data_dir))
    return mixing.mix(scored, "doc_id", "text", "source", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from every document."""
    mixed = mix_by_quality(spark, table(spark, data_dir, "documents"), data_dir)
    return mixed.select(F.col("key").alias("doc_id"), "size", "source_size", "target", "taken")


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most 4 bits."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), "doc_id", "text")
    return found.select(F.col("key").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(documents: DataFrame) -> DataFrame:
    """The number of periodic runs in every document, the longest one, and digests
    of all runs and of the text without their repetitions.

    Of equally long runs the earliest counts, then the one with the shorter period;
    documents without a run have NULLs in its place.
    """
    found = repeats.find(documents.select("doc_id", "text"), "text")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("back"), (-r["period"]).alias("short"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs",
        (-F.col("longest.back")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.short")).alias("period"),
        F.expr("1000 * longest.length div -longest.short").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256",
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep by their words and lines.

    Documents of under 20 words fail, and so do those in which over 30 % of the
    words stand in repeated windows of eight; of the rest, those are kept whose
    words stand in content lines for the most part.
    """
    documents = table(spark, data_dir, "documents")
    learn = with_labels(documents, table(spark, data_dir, "labels"), "quality")
    model = line_quality.train(learn, "text", "label", "doc_id")
    judged = line_quality.judge(documents.select("doc_id", "text"), "text", model).drop("text")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc_id", *line_quality.Lines.MEASURES, failed.alias("base_failed"),
        (~failed & (F.col("content_share") >= 0.5)).alias("kept"), "content_share",
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer fit together in every document.

    Both are read from the folder named by the environment variable TOKENIZER_DIR.
    """
    documents = table(spark, data_dir, "documents")
    definition, model = tokenizer_file(TOKENIZER).decode(), tokenizer_file(PIECE_MODEL)
    return alignment.align(documents, "doc_id", "text", definition, model).withColumnRenamed("key", "doc_id")
