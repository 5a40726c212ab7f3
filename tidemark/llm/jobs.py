"""Runs the operators on the tables of a data directory, each as a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    language,
    neighbours,
    packing,
    passages,
    personal_data,
    pieces,
    quality_rules,
    similar_texts,
    token_counts,
    toxicity,
    url_rules,
    whitening,
)
from tidemark.llm.samples import fold
from tidemark.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two of three folds; ``held_out`` marks the third."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    labels = docs.where(~held_out).select(F.col("doc_id").alias("id"), F.col("lang").alias("label"))
    found = language.identify_language(docs, labels, tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a 4,096-token context."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model"), limit=4096)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four of five folds; ``held_out`` marks the fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    marked = labels.select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    found = toxicity.score_toxicity(docs, marked)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document goes in training sequences of 2,048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.tokenized_pieces(docs, tokenizer_file("word_bpe_49k.json"), size=2048, end_id=0)
    checked = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(checked, size=2048)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document's words, and whether fixed and learned rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    judged = quality_rules.judge(docs, labels)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )


# Which sites to crawl: the longest rule that fits decides.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the site rules allow each page's url."""
    pages = read_table(spark, data_dir, "pages")
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, action string")
    return url_rules.judge_urls(pages, rules)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word pieces of every document with a tenth of all merges dropped, and whether they
    decode to its very text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = pieces.decode(pieces.encode(docs, model, dropout=0.1, seed=1), model)
    same = F.col("decoded").eqNullSafe(F.col("text"))
    return decoded.select("doc_id", F.size("ids").alias("n_pieces"), same.alias("restored"), "ids")


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every vector whose id is divisible by 100, among all vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicate documents that each document is in."""
    return similar_texts.similar_texts(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with an earlier one."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector whitened onto its table's 32 strongest components, one row for each of them."""
    return whitening.whitened_components(read_table(spark, data_dir, "embeddings"), k=32)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data stands in every document, and how much of it is written plainly.

    Spans are given as ``kind:start:end``; ``base_sha256`` is the digest of the plain ones."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    plain = F.filter("spans", lambda s: ~s["disguised"])

    def number(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [number(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
