"""Personal data found by patterns and by a trained character tagger.

Strict patterns find addresses and numbers in their usual forms. A small
bidirectional LSTM with CRF transitions, trained on labelled spans, adds forms
that the patterns miss, such as phone numbers without a country code. It reads
overlapping windows around every digit and ``@``, without one of which none of
its kinds can be written; the windows' scores are joined and decoded as a whole.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wick.llm.tagger import Tagger, encode
from wick.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, kind, stop

#: Characters of a window, and how far windows lie apart.
WINDOW, STRIDE = 64, 32

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")
#: Digits in groups, and what such groups are besides phone and card numbers.
_GROUPED = re.compile(r"[(+]?[0-9](?:[ ().\u00a0/-]{0,3}[0-9])+")
_DATE = re.compile(r"(?<![0-9])(?:(?:1[0-9]|20)[0-9]{2}([./ -])[0-9]{1,2}\1[0-9]{1,2}"
                   r"|[0-9]{1,2}([./ -])[0-9]{1,2}\2(?:1[0-9]|20)[0-9]{2})(?![0-9])")
#: Phone numbers start with +, ( or 0, or have groups of 3, 3 and 4 digits. Lists of numbers don't.
_DIALLED = re.compile(r"[+(0].*|(?:1[ .-])?[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}", re.DOTALL)
_BOOK = re.compile(r"97[89][ -]?(?:[0-9][ -]?){9}[0-9]")
_THOUSANDS = re.compile(r"[1-9][0-9]{0,2}(?:([ .\u00a0])[0-9]{3})(?:\1[0-9]{3})*")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, found from their ``@`` so that time stays linear."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = at - len(before) + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1)
        found = start < at and domain
        if found:
            yield start, 0, domain.end()
        done = domain.end() if found else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """All spans in the usual forms, by start and then kind.

    Kinds are searched independently, leftmost first and without overlap;
    matches that fail their check are dropped without another try.
    """
    if not _HINT.search(text):
        return []
    spans = list(_emails(text))
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
                     for p in m[0].split("."))]
    spans += [(m.start(), 2, m.end()) for m in _CARD.finditer(text)
              if 12 <= len(_digits(m[0])) <= 19 and luhn(_digits(m[0]))]
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                  if 9 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


def labelled_lines(count: int, seed: int = 0) -> list[tuple[str, list[Span]]]:
    """Made-up lines with labelled personal data, among numbers that are none."""
    rng = np.random.default_rng(seed)

    def digits(n: int) -> str:
        return "".join(map(str, rng.integers(0, 10, n)))

    def word() -> str:
        return "".join(rng.choice(list("abdehilnorstuéü"), rng.integers(2, 9)))

    def email() -> str:
        return f"{word()}{rng.choice(['.', '_', '', digits(2)])}{word()}@{word()}.{word()}.com"

    def address() -> str:
        return ".".join(str(n) for n in rng.integers(0, 256, 4))

    def card() -> str:
        return rng.choice(["", " ", "-", "."]).join(digits(4) for _ in range(4))

    def phone() -> str:
        gap = rng.choice([" ", "-", "."])
        if rng.random() < 0.4:
            return str(rng.choice([f"0{digits(2)}{gap}{digits(8)}", f"0{digits(3)}{gap}{digits(7)}",
                                   gap.join([f"0{digits(1)}", *(digits(2) for _ in range(4))])]))
        area = rng.choice(["({}) ", "{}-", "+1 ({}) ", "0{} ", "+49 {} "]).format(digits(3))
        return f"{area}{digits(3)}{gap}{digits(4)}"

    def other() -> str:
        return rng.choice([digits(rng.integers(1, 8)), f"{digits(4)}-{digits(2)}-{digits(2)}",
                           hashlib.sha1(digits(5).encode()).hexdigest(), f"{digits(2)}:{digits(2)}",
                           f"v{digits(1)}.{digits(2)}.{digits(1)}", f"{digits(3)},{digits(3)}.{digits(2)}",
                           f"{digits(2)}.{digits(2)}.{digits(4)}", f"{digits(2)} {digits(3)} {digits(3)}",
                           f"@{word()}"])

    lines = []
    for _ in range(count):
        text, spans = "", []
        # Some texts are shorter than a window.
        length = WINDOW if rng.random() < 0.8 else 16
        while len(text) < length:
            text += "".join(f"{word()}{rng.choice([' ', ' ', ', ', '. '])}"
                            for _ in range(rng.integers(1, 4)))
            kind = int(rng.integers(0, 6))
            piece = str((email, address, card, phone, other, other)[kind]())
            if kind < len(KINDS):
                spans.append((len(text), kind, len(text) + len(piece)))
            text += piece + " "
        lines.append((text, spans))
    return lines


def train_tagger(lines: list[tuple[str, list[Span]]], rounds: int = 400) -> Tagger:
    """Fit the tagger to labelled lines: tag 0 is outside, 1 onwards are the kinds."""
    codes, tags = [], []
    for text, spans in lines:
        text = text.ljust(WINDOW)
        line = np.zeros(len(text), np.int64)
        for start, kind, stop in spans:
            line[start:stop] = kind + 1
        codes.append(encode(text)[:WINDOW])
        tags.append(line[:WINDOW])
    tagger = Tagger(len(KINDS) + 1)
    tagger.train(np.array(codes), np.array(tags), rounds)
    return tagger


def regions(text: str) -> list[tuple[int, int]]:
    """Stretches of ``text`` around digits and ``@``, with half a window to each side."""
    found: list[tuple[int, int]] = []
    for hint in re.finditer(r"[0-9@](?:[^0-9@]{0,8}+[0-9@])*+", text):
        start, stop = max(0, hint.start() - STRIDE), min(len(text), hint.end() + STRIDE)
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], stop)
        else:
            found.append((start, stop))
    return found


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """What the tagger finds in each text.

    Every region is read in overlapping windows. A character's scores are the
    mean of its windows', weighted towards their middle, and each region is then
    decoded once, so no span is cut where windows meet.
    """
    found: list[list[Span]] = [[] for _ in texts]
    places = [(i, start, stop) for i, text in enumerate(texts) for start, stop in regions(text)]
    places.sort(key=lambda p: p[2] - p[1])
    weight = 1.0 + np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])
    for at in range(0, len(places), 128):
        group = places[at:at + 128]
        longest = max(stop - start for _, start, stop in group)
        length = WINDOW + -(-max(0, longest - WINDOW) // STRIDE) * STRIDE
        codes = np.full((length, len(group)), encode(" ")[0])
        for column, (i, start, stop) in enumerate(group):
            codes[:stop - start, column] = encode(texts[i][start:stop])
        scores = np.zeros((length, len(group), tagger.tags))
        weights = np.zeros((length, 1, 1))
        for first in range(0, length - WINDOW + 1, STRIDE):
            part = slice(first, first + WINDOW)
            scores[part] += tagger.scores(codes[part]) * weight[:, None, None]
            weights[part] += weight[:, None, None]
        tags = tagger.decode(scores / weights)
        for column, (i, start, stop) in enumerate(group):
            line = np.concatenate([[0], tags[:stop - start, column], [0]])
            edges = np.flatnonzero(np.diff(line))
            found[i] += [(start + int(a), int(line[a + 1]) - 1, start + int(b))
                         for a, b in itertools.pairwise(edges) if line[a + 1]]
    return found


def plausible(text: str, span: Span) -> bool:
    """Whether a tagged span can be what its tag says.

    Numbers are judged by their digits, however they are grouped. A phone number
    is written in groups as phone numbers are, and is neither a date, a book number,
    nor a number with its thousands set apart.
    """
    start, kind, stop = span
    piece, digits = text[start:stop], _digits(text[start:stop])
    around = text[max(0, start - 1):start] + text[stop:stop + 1]
    if any(c.isalnum() for c in around):
        return False
    if kind > 1 and (re.search(r"[0-9][./-]\Z", text[max(0, start - 2):start])
                     or re.match(r"[./-][0-9]", text[stop:stop + 2])):
        return False  # part of a longer number
    if kind == 0:
        return re.fullmatch(r"[^\s@]+@[^\s@]+\.[^\W\d]{2,}", piece) is not None
    if kind == 1 or not _GROUPED.fullmatch(piece):
        return False  # the pattern finds every IP address
    if kind == 2:
        return 12 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15 and piece != digits and _DIALLED.fullmatch(piece) is not None \
        and not any(p.fullmatch(piece) for p in (_THOUSANDS, _BOOK)) and not _DATE.search(piece)


def whole_number(text: str, span: Span) -> Span:
    """``span`` widened to all groups of the number that it lies in."""
    start, kind, stop = span
    for run in _GROUPED.finditer(text, max(0, start - STRIDE), stop + STRIDE):
        if kind > 1 and run.start() <= start and stop <= run.end():
            return run.start(), kind, run.end()
    return span


def find_personal_data(tagger: Tagger, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """Per text, the pattern spans and those the tagger adds apart from them."""
    found = []
    for text, tagged in zip(texts, tagged_spans(tagger, texts), strict=True):
        base = pattern_spans(text)
        extra = []
        for start, kind, stop in tagged:
            piece = text[start:stop]
            start, stop = start + len(piece) - len(piece.lstrip(" .,;:")), start + len(piece.rstrip(" .,;:"))
            span = (start, kind, stop)
            if not plausible(text, span):
                span = whole_number(text, span)
            if plausible(text, span) and not any(
                    a < span[2] and span[0] < b for a, _, b in base + extra):
                extra.append(span)
        found.append((base, extra))
    return found


def spans_text(spans: list[Span]) -> str:
    """``kind:start:stop`` of every span, comma-joined by start and kind."""
    return ",".join(f"{KINDS[kind]}:{start}:{stop}" for start, kind, stop in sorted(spans))


REPORT = "doc_id long, {} long, base_sha256 string, spans string, n_added long".format(
    " long, ".join(f"n_{kind}" for kind in KINDS))


def scan(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Counts and spans of personal data per document.

    A null text counts as empty; repeated rows are scanned each on their own.
    Offsets are code points, the stop exclusive.
    """
    names = [c.split()[0] for c in REPORT.split(", ")]
    types = [pa.int64()] * 5 + [pa.string()] * 2 + [pa.int64()]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column("text").to_pylist()]
                rows = []
                for base, extra in find_personal_data(tagger, texts):
                    counts = [sum(kind == k for _, kind, _ in base) for k in range(len(KINDS))]
                    digest = hashlib.sha256(spans_text(base).encode()).hexdigest()
                    rows.append((*counts, digest, spans_text(base + extra), len(extra)))
                columns = [part.column("id"), *zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, types, strict=True)], names)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(find, REPORT)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document of the corpus."""
    return scan(read_table(spark, data_dir, "documents"), train_tagger(labelled_lines(1000)))
