"""Operators that look at one text at a time, on small hand-made rows and on held-out labels.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import jobs, packing, pieces, quality_rules, token_counts, url_rules
from tidemark.llm.piece_model import piece_model, read_model
from tidemark.llm.text_arrays import find_words

ODD_TEXTS = [
    None, "", " ", "   ", "a", " a  b ", "\n\t\r", "▁▁a ▁", "don't STOP, it's <|endoftext|> here!", "日本語のテキスト" * 50,
    "x" * 5000, "a\x00b\x1cc", "😀 é é ﬁ ½ Σίσυφος ΑΣ", "<s> </s> <unk>", "word " * 3000, "1234567890" * 40, "a\nb\nb\nb\n\n",
]


def random_texts(n: int) -> list[str]:
    draw = random.Random(5)
    return ["".join(draw.choices("aeinorst  \n.,'éß12", k=draw.randint(1, 400))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    texts = ODD_TEXTS + random_texts(60)
    rows = [(i if i != 5 else None, t, "kept", 1.0) for i, t in enumerate(texts)]
    rows += [rows[8], rows[8]]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, score double")


@pytest.fixture(scope="module")
def piece_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_token_counts_equal_the_library(odd_docs, piece_file):
    found = token_counts.count_tokens(odd_docs, piece_file, limit=100).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    texts = Counter((r["doc_id"], r["text"] or "") for r in odd_docs.collect())
    expected = Counter({(i, len(t.encode()), len(library.encode(t)), len(library.encode(t)) > 100): n for (i, t), n in texts.items()})
    assert Counter(tuple(r) for r in found) == expected


def test_token_counts_of_an_empty_table(odd_docs, piece_file):
    assert token_counts.count_tokens(odd_docs.limit(0), piece_file).collect() == []


def test_pieces_without_dropout_equal_the_library(odd_docs, piece_file):
    library = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    for r in pieces.encode(odd_docs, piece_file, dropout=0).collect():
        if r["text"] is None:
            assert r["ids"] is None
        elif "▁" not in r["text"]:
            assert r["ids"] == library.encode(r["text"])


def test_pieces_with_dropout_vary_and_decode_to_the_same_text(odd_docs, piece_file):
    first, again, other = (
        [r["ids"] for r in pieces.encode(odd_docs, piece_file, dropout=0.3, seed=s).orderBy("doc_id", "text").collect()] for s in (1, 1, 2)
    )
    assert first == again and first != other
    restored = pieces.decode(pieces.encode(odd_docs, piece_file, dropout=0.3, seed=1), piece_file)
    assert restored.where(~F.col("decoded").eqNullSafe(F.col("text"))).count() == 0


def test_each_occurrence_of_a_word_is_segmented_on_its_own(spark, piece_file):
    docs = spark.createDataFrame([(i, "x" + " international" * 300) for i in range(2)], "doc_id long, text string")
    first, second = (r["ids"] for r in pieces.encode(docs, piece_file, dropout=0.3, seed=1).orderBy("doc_id").collect())
    assert first != second
    model = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    words = "".join(model.id_to_piece(i) + "|" for i in first).split("▁")
    assert len(set(words[2:])) > 20


def test_remembered_results_equal_merging_each_occurrence(piece_file, monkeypatch):
    texts = pa.array([t or "" for t in ODD_TEXTS if t != "x" * 5000] + random_texts(60))
    rows = np.arange(len(texts))
    model = piece_model(read_model(piece_file))
    found = pieces.Encoder(model, 0.2, 1).encode(texts, rows)
    monkeypatch.setattr(pieces, "LONG_WORD", -1)
    alone = pieces.Encoder(model, 0.2, 1).encode(texts, rows)
    assert all(np.array_equal(a, b) for a, b in zip(found, alone))


def test_word_ids_equal_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [t or "" for t in ODD_TEXTS] + random_texts(100)
    with open(path, encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    ids, counts = encoder.encode(pa.array(texts))
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert counts.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


def counted_by_hand(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_text_statistics(odd_docs):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = quality_rules.with_counts(odd_docs)
    assert found.columns.count("n_words") == 1
    for r in found.collect():
        assert tuple(r[n] for n in names) == counted_by_hand(r["text"])


def test_rules_cover_low_quality_only():
    draw = np.random.default_rng(3)
    bad = np.arange(600) % 4 == 0
    values = {"symbols": np.where(bad, 0.5, 0.0) + draw.random(600) * 0.1, "length": draw.random(600)}
    rules = quality_rules.learn_rules(values, bad)
    assert len(rules) == 1 and {c.feature for c in rules[0]} == {"symbols"}
    assert 0.1 < rules[0][0].threshold < 0.5


def test_no_rules_without_labels(spark, odd_docs):
    labels = spark.createDataFrame([], "id long, label int")
    judged = quality_rules.judge(odd_docs, labels)
    assert judged.count() == odd_docs.count()
    assert judged.where("rule is not null or kept = base_failed").count() == 0


def test_held_out_languages(spark, sf001):
    found = jobs.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held_out = found.where("held_out and lang is not null")
    assert held_out.where("lang = lang_pred").count() >= 0.98 * held_out.count()
    assert found.where("score < 0 or score > 1").count() == 0


def test_held_out_toxicity(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic")
    found = jobs.document_toxicity(spark, sf001)
    held_out = found.join(labels, "doc_id").where("held_out and toxic is not null")
    assert held_out.where("toxic = predicted").count() >= 0.93 * held_out.count()
    assert found.where("score is null or score < 0 or score > 1").count() == 0


def fitting_rule(url: str | None, rules: list[tuple[str, str, str]]) -> tuple[str, str, str | None]:
    if not url or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = host.lower()
    fits = [(len(h + p), h + p) for h, p, _ in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits)[1] if fits else None


def test_url_rules_against_every_rule(spark):
    draw = random.Random(1)
    hosts = ["org", "example.org", "blog.example.org", "notexample.org", "a.com", "com", "EXAMPLE.org", "", "x.y.example.org."]
    paths = ["", "/", "/es/", "/es", "/en/12", "/fr/a?b=/de/", "/de/#x", "?q", "//"]
    urls = [f"http{draw.choice(['', 's'])}://{draw.choice(hosts)}{draw.choice(paths)}" for _ in range(400)]
    urls += [None, "", "no scheme", "://", "a://b://c/fr/", "http://com/fr/\nx"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame([*jobs.SITE_RULES, (None, "/", "block")], "host string, path string, action string")
    found = url_rules.judge_urls(pages, rules, otherwise="allow").collect()
    actions = {h + p: a for h, p, a in jobs.SITE_RULES}
    assert sorted(r["page_id"] for r in found) == list(range(len(urls)))
    for r in found:
        host, path, rule = fitting_rule(urls[r["page_id"]], jobs.SITE_RULES)
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, rule, actions.get(rule, "allow"))


def test_url_rules_on_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    rules = spark.createDataFrame([], "host string, path string, action string")
    assert [tuple(r) for r in url_rules.judge_urls(pages, rules).collect()] == [(1, "a.org", "/", None, "allow")]
    assert url_rules.judge_urls(pages.limit(0), rules).collect() == []


def test_words_of_sliced_arrays():
    texts = pa.array(["skip me", "a b", None, "b  a"]).slice(1)
    words = find_words(texts)
    assert words.counts.tolist() == [2, 0, 2]
    assert words.hash[0] == words.hash[3] and words.hash[1] == words.hash[2]
