"""Corpus jobs over a folder of Parquet tables, each taking ``(spark, folder)``."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm import contamination, exact, lines, main_text, manifest, mixing, passages, pseudonyms, quality, \
    search, simhash, tokens, toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenise_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded with the SentencePiece vocabulary."""
    return tokens.encode_documents(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of all documents."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of all documents."""
    docs = table(spark, folder, "documents")
    return quality.judge_quality(docs, quality.fit_line_field(docs, table(spark, folder, "labels")))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal values replaced, by the key in ``spark.salesflow.pseudonymKey``.

    Without one, each call makes a key of its own and forgets it: values are linked within the result only.
    """
    key = spark.conf.get("spark.salesflow.pseudonymKey", None)
    return pseudonyms.pseudonymise(table(spark, folder, "documents"), key.encode() if key else secrets.token_bytes(32))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without passages that stand in an earlier place too."""
    return passages.remove_repeats(table(spark, folder, "documents"))


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all documents that repeat an earlier line, up to one edit."""
    return lines.line_report(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all web pages."""
    return main_text.extract_main_text(table(spark, folder, "pages"), main_text.fit_labeller())


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of all documents."""
    docs = table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_grammar(docs, table(spark, folder, "labels")))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-duplicate group of all documents."""
    return exact.exact_duplicates(table(spark, folder, "documents"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle leaf, roots and checked proof of all documents; a fifth are checked with a changed text, to see them fail."""
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return manifest.corpus_manifest(table(spark, folder, "documents"), tampered)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all documents that repeat passages of the benchmark items."""
    return contamination.find_benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
