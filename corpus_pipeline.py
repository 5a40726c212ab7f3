"""Turns raw documents into packed training sequences, stage by stage.

Each stage is a function of (spark, docs, data_dir). ``run`` writes every stage's result to the shared
folder and hands what it reads back to the next, so a stopped or lost task never repeats more than
one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import packing, passages, quality_rules, similar_texts, toxicity
from tidemark.llm.jobs import tokenizer_file
from tidemark.sources.tables import Workspace, read_table, write_table


def _labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(F.col("doc_id").alias("id"), F.col(column).alias("label"))


def _apart(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``stage`` leaves of ``docs``, whose columns keep their values whatever columns the stage adds."""
    names = [c if c in ("doc_id", "text", "n_chars") else f"column_{i}" for i, c in enumerate(docs.columns)]
    return stage(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are likelier ordinary than toxic."""
    labels = _labels(spark, data_dir, "toxic")
    return _apart(docs, lambda rows: toxicity.score_toxicity(rows, labels).where("predicted = 0"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the fixed and the learned quality rules."""
    labels = _labels(spark, data_dir, "quality")
    return _apart(docs, lambda rows: quality_rules.judge(rows, labels).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    groups = similar_texts.similar_texts(docs)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    return docs.join(kept.withColumnRenamed("doc_id", "kept_id"), F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi").dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has; ``n_chars`` follows the text."""
    found = passages.repeated_passages(docs)
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return _apart(docs, lambda rows: passages.without_passages(rows, found).withColumn("n_chars", length))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 2,048 tokens: one row per piece, with its place."""
    return packing.pack(packing.tokenized_pieces(docs, tokenizer_file("word_bpe_49k.json"), size=2048), size=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed sequences of the ``documents`` of a data directory."""
    work = Workspace(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), work.table(name))
    return docs
