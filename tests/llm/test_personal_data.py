"""Personal data in texts. All addresses and numbers here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tidemark.llm.jobs import document_personal_data
from tidemark.llm.personal_data import Disguises, disguised_spans, find_personal_data, plain_spans
from tidemark.llm.transducers import Transducer

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def spans_by_hand(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            good = {
                "email": lambda: True,
                "ip": lambda: all(int(p) <= 255 for p in m.group().split(".")),
                "card": lambda: 16 <= len(digits) <= 19 and luhn(digits),
                "phone": lambda: 8 <= len(digits) <= 15,
            }[kind]()
            if good:
                found.append((kind, *m.span()))
    return found


def test_plain_spans_equal_the_patterns():
    draw = random.Random(4)
    for alphabet in ("a1@.- +()%9", "0123456789 -", "12.", "a@."):
        for _ in range(4000):
            text = "".join(draw.choices(alphabet, k=draw.randint(0, 45)))
            assert list(plain_spans(text)) == spans_by_hand(text), text


@pytest.mark.parametrize("size", [2_000_000])
def test_long_words_are_read_once(size):
    for part in ("a", "1", "1.", "+1 ", "a@", "@a."):
        list(plain_spans(part * (size // len(part))))


@pytest.mark.parametrize(
    "kind, hidden",
    [
        ("email", "ann [at] example [dot] com"),
        ("email", "ann dot lee at example dot com"),
        ("email", "ann(at)example.com"),
        ("email", "ｊohn＠exаmple.com"),
        ("email", "an​n@exam­ple.com⁠.org"),
        ("ip", "192[.]168[.]1[.]10"),
        ("ip", "one nine two dot one six eight dot one dot one"),
        ("phone", "plus four nine one seven zero one two three four five six"),
        ("phone", "+49 17O 1234567"),
        ("card", "4111 1111 1l11 1111"),
    ],
)
def test_disguised_data_is_mapped_back(kind, hidden):
    text = f"Größe 3, {hidden} usw."
    start = text.index(hidden)
    found = list(disguised_spans(text, Disguises()))
    assert found == [(kind, start, start + len(hidden))]


def test_ordinary_sentences_have_nothing_disguised():
    text = "Look at the dot. One two of us met at noon at example.com, phone one or un point. Point at (at) it."
    assert list(disguised_spans(text, Disguises())) == []


def test_spans_of_rewritten_text():
    step = Transducer("[ab]+", lambda m: [(*m.span(), "" if m.group() == "b" else "xyz")])("1aa2b3a")
    assert step.text == "1xyz23xyz"
    assert step.source(0, 1) == (0, 1) and step.source(2, 5) == (1, 4) and step.source(5, 6) == (5, 6) and step.source(5, 7) == (5, 7)
    assert step.changed(0, 2) and not step.changed(0, 1) and not step.changed(5, 6)


def test_documents_are_reported_with_counts_and_digests(spark, data_root):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    found = document_personal_data(spark, f"{data_root}/odd").collect()
    assert {r.doc_id for r in found} == set(texts) and sum(r.n_email for r in found) > 0
    for r in found:
        plain = spans_by_hand(texts[r.doc_id])
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == kind for k, _, _ in plain) for kind in PATTERNS)
        listed = [":".join(map(str, s)) for s in plain]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(","))


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, "a@b.co a (at) b.co", 0), (1, "a@b.co a (at) b.co", 0), (None, None, 0), (2, "", 0)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans int")).collect()
    spans = [("email", 0, 6, False), ("email", 7, 18, True)]
    assert sorted(((r.doc_id, [tuple(s) for s in r.spans]) for r in found), key=repr) == [(1, spans), (1, spans), (2, []), (None, [])]
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
