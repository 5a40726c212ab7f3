"""Finds e-mail and IP addresses, card and phone numbers in texts, disguised ones included.

Plain ones are matched in the text itself. Then transducers undo the usual disguises: letters and digits of
other scripts that look like ASCII, numbers spelled digit by digit, and "at" and "dot" written out. What is
found only then is mapped back to the characters of the text.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text_arrays import slices
from tidemark.llm.transducers import Change, Rewritten, Transducer, becomes

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# What follows the part before the @, so that a long word without one is read only once.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match starts with the first digit of a number, since it always ends with the last one of another.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

# Cyrillic and Greek letters that look like the ASCII letter below them.
_LOOKALIKES = str.maketrans(
    "АВЕКМНОРСТХаеорсухіјѕԁһԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧον",
    "ABEKMHOPCTXaeopcyxijsdhqwABEZHIKMNOPTYXov",
)
# Characters without width: soft hyphen, zero-width space and joiners, word joiner, byte order mark.
_INVISIBLE = "­​‌‍⁠﻿"

# Digits spelled in English, German, Spanish and French, from zero on.
_SPELLED = (
    ("zero", "oh", "null", "cero", "zéro"),
    ("one", "eins", "uno", "un"),
    ("two", "zwei", "dos", "deux"),
    ("three", "drei", "tres", "trois"),
    ("four", "vier", "cuatro", "quatre"),
    ("five", "fünf", "cinco", "cinq"),
    ("six", "sechs", "seis"),
    ("seven", "sieben", "siete", "sept"),
    ("eight", "acht", "ocho", "huit"),
    ("nine", "neun", "nueve", "neuf"),
)
_DIGIT_OF = {word: str(digit) for digit, words in enumerate(_SPELLED) for word in words}
_AT, _DOT = "(?:at|arroba|arobase)", "(?:dot|punkt|punto|point)"


def _lookalikes() -> dict[str, str]:
    """Characters with their ASCII look-alike: those above, and all wide, circled or styled letters, digits
    and marks that Unicode itself holds to be compatible with an ASCII one."""
    found = {chr(a): chr(b) for a, b in _LOOKALIKES.items()} | dict.fromkeys(_INVISIBLE, "")
    for code in range(0x2000, sys.maxunicode + 1):
        plain = unicodedata.normalize("NFKC", chr(code)) if unicodedata.decomposition(chr(code)).startswith("<") else ""
        if len(plain) == 1 and "!" <= plain <= "~":
            found[chr(code)] = plain
    # Decimal digits of other scripts.
    for code in range(0x660, sys.maxunicode + 1):
        if unicodedata.category(chr(code)) == "Nd" and chr(code) not in found:
            found[chr(code)] = str(unicodedata.digit(chr(code)))
    return found


def _one_of(words: Iterable[str]) -> str:
    """A pattern for any of ``words`` that tells most other words apart by their first letter."""
    rest: dict[str, list[str]] = {}
    for word in sorted(words, key=len, reverse=True):
        rest.setdefault(word[0], []).append(word[1:])
    return "(?:" + "|".join(f"{first}(?:{'|'.join(ends)})" for first, ends in rest.items()) + ")"


def _spelled(match: re.Match) -> Iterator[Change]:
    """A run of at least three spelled digits turns into digits without anything between them."""
    words = list(re.finditer(r"\w+", match.group()))
    if match.start() and match.string[match.start() - 1].isalnum():
        del words[0]  # the end of a longer word
    if sum(w.group() in _DIGIT_OF for w in words) < 3:
        return
    for i, word in enumerate(words):
        start = words[i - 1].end() if i else word.start()
        yield match.start() + start, match.start() + word.start(), ""
        yield match.start() + word.start(), match.start() + word.end(), _DIGIT_OF.get(word.group(), ".")


def _disguises() -> list[Transducer]:
    """The transducers for lower-case texts, in the order in which they are applied."""
    digit, between = _one_of(_DIGIT_OF), r"(?:, |[ -])"
    dot = rf"(?: {_DOT} | ?[\[({{<] ?(?:{_DOT}|\.) ?[\])}}>] ?)"
    return [
        # Fewer number words are part of a sentence.
        Transducer(rf"{digit}(?:{between}(?:{_DOT}{between})?{digit}\b){{2,}}", _spelled),
        Transducer(r"plus (?=[0-9])", lambda m: [(*m.span(), "+")]),
        Transducer(r"[0-9][oil](?=[ -]?[0-9])", lambda m: [(m.start() + 1, m.end(), "0" if m.group()[1] == "o" else "1")]),
        Transducer(rf"[\[({{<] ?(?:{_AT}|@) ?[\])}}>]", becomes("@")),
        # "at" is an ordinary word unless a disguised dot follows in what would be the domain.
        Transducer(rf" {_AT} (?=[a-z0-9-]++{dot}[a-z0-9])", becomes("@")),
        Transducer(rf"[\[({{<] ?(?:{_DOT}|\.) ?[\])}}>]", becomes(".")),
        Transducer(rf" {_DOT} (?=[a-z0-9])", becomes(".")),
    ]


class Disguises:
    """Undoes disguises in texts."""

    def __init__(self) -> None:
        self._alike = _lookalikes()
        characters = "[" + re.escape("".join(self._alike)) + "]"
        self._characters = Transducer(characters, lambda m: [(*m.span(), self._alike[m.group()])])
        self._words = _disguises()

    def undone(self, text: str) -> list[Rewritten]:
        """The steps that changed the text, the last of which has the plain form in lower case."""
        chain = []
        if not text.isascii() and not self._alike.keys().isdisjoint(set(text)):
            chain.append(self._characters(text))
            text = chain[0].text
        lower = text.lower()
        if len(lower) != len(text):
            lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        for transducer in self._words:
            step = transducer(lower)
            if step.old:
                chain.append(step)
                lower = step.text
        return chain


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def plain_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """``(kind, start, end)`` of undisguised personal data, by kind and then from left to right. Matches of a
    kind do not overlap; what looks like one but has impossible numbers is passed over."""
    free = 0
    for match in _DOMAIN.finditer(text):
        before = text[free : match.start()]
        local = len(before) - len(before.rstrip(_LOCAL))
        free = match.end() if local else match.start() + 1
        if local:
            yield "email", match.start() - local, match.end()
    for match in _IP.finditer(text):
        parts = [p.lstrip("0") for p in match.group().split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            yield "ip", match.start(), match.end()
    for match in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", match.group())
        if 16 <= len(digits) <= 19 and _luhn(digits):
            yield "card", match.start(), match.end()
    for match in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGITS.sub("", match.group())) <= 15:
            yield "phone", match.start(), match.end()


def disguised_spans(text: str, disguises: Disguises) -> Iterator[tuple[str, int, int]]:
    """``(kind, start, end)`` of personal data that shows only after a disguise is undone."""
    chain = disguises.undone(text)
    if not chain:
        return
    for kind, start, end in plain_spans(chain[-1].text.lower()):
        undone = False
        for step in reversed(chain):
            undone |= step.changed(start, end)
            start, end = step.source(start, end)
        if undone:
            yield kind, start, end


def _within(span: tuple[str, int, int], plain: list[tuple[str, int, int]]) -> bool:
    """Whether ``span`` lies in a span of its kind; those in ``plain`` are ordered and do not overlap."""
    kind, start, end = span
    at = bisect_right(plain, (KINDS.index(kind), start), key=lambda p: (KINDS.index(p[0]), p[1])) - 1
    return at >= 0 and plain[at][0] == kind and end <= plain[at][2]


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans`` for every row of ``docs``.

    ``spans`` is an array of ``kind, start, end, disguised``, ordered by kind (email, ip, card, phone) and start;
    places count characters from 0, without the end. A disguised find that lies within a plain one of its kind
    is left out. Null and empty texts have no spans. A text is read whole, some megabytes of texts at a time.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        disguises = Disguises()
        for part in slices(batches, "text"):
            found = []
            for text in part["text"]:
                text = text.as_py() or ""
                plain = list(plain_spans(text))
                hidden = {s for s in disguised_spans(text, disguises) if not _within(s, plain)}
                spans = [(*s, False) for s in plain] + [(*s, True) for s in hidden]
                spans.sort(key=lambda s: (KINDS.index(s[0]), *s[1:]))
                found.append([dict(zip(("kind", "start", "end", "disguised"), s)) for s in spans])
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(found, _SPANS)], ["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    spans = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"
    return rows.mapInArrow(find, f"id {kind}, spans {spans}").withColumnRenamed("id", id_col)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))
