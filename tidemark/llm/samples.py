"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import Workspace, write_table

# Labelled documents that a classifier is fitted on, at most, per class.
PER_CLASS = 10_000


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, classes: list, *, id_col: str = "doc_id", text_col: str = "text", per_class: int = PER_CLASS
) -> DataFrame:
    """``text`` and ``label`` of at most ``per_class`` documents of each class, spread evenly by a
    hash of the id. ``labels`` has the columns ``id`` and ``label``; rows without either are left out.

    The chosen ids are at most ``per_class`` times the number of classes, so they are broadcast.
    """
    usable = labels.where(F.col("id").isNotNull() & F.col("label").isNotNull())
    chosen = None
    for c in classes:
        part = usable.where(F.col("label") == F.lit(c)).orderBy(F.xxhash64("id"), "id").limit(per_class)
        chosen = part if chosen is None else chosen.unionAll(part)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = texts.join(F.broadcast(chosen.distinct()), "id").select("text", "label")
    return write_table(found, Workspace(docs.sparkSession, "sample").table("labelled"))
