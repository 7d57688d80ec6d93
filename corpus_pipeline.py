"""The corpus pipeline: from raw documents to tokens, one operator after the other.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that is written as Parquet and read again
as the next stage's ``docs``. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow.llm import lines, mixing, simhash, tokens, toxicity
from salesflow.llm.staging import staged


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.score_toxicity(docs, toxicity.fit_grammar(docs, labels))
    toxic = scored.filter("predicted = 1").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that stand in an earlier place too."""
    return lines.remove_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group."""
    groups = simhash.near_duplicates(docs).filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target mix of their sources takes them."""
    return mixing.mixed_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with the decoded text."""
    return tokens.encode_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; returns the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
