"""Conversation repair, byte-level encoding and hard negatives against brute force.

All turns, texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from wick.llm import byte_pairs, conversation_repair, hard_negatives
from wick.llm.vector_search import quantised

ODD_TEXTS = [None, "", " ", "a", "  two  spaces ", "it's they'LL we've '", "\n\n\tx \r\n", "a" * 5000,
             "ab" * 3001, "é世界😀" * 40, "<|endoftext|> 12345678901234567890", "\x1c\x85  　x",
             "=-" * 700 + "=", "x" + " " * 600, " " * 600 + "x"]


@pytest.fixture(scope="module")
def pairs():
    return byte_pairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def plain(pairs):
    ranks = {token: rank for rank, token in pairs.tokens.items()}
    return tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks,
                             special_tokens={}).encode_ordinary


def test_joined_halves_equal_one_encoding(pairs, plain):
    rng = random.Random(3)
    for letters in ("ab", "theinganrsto", "é世界ß😀", "=-", "0123456789"):
        for size in (1, 9, 33, 150, 700):
            text = "".join(rng.choice(letters) for _ in range(size))
            runs = regex.findall(byte_pairs.PATTERN, text)
            assert [i for run in runs for i in pairs.encode(run.encode())] == plain(text)


def test_encoding_a_table_and_back(spark, pairs, plain):
    rows = [(n, text, "kept") for n, text in enumerate(ODD_TEXTS)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    back = byte_pairs.decode(byte_pairs.encode(docs, pairs), pairs).collect()
    assert len(back) == len(rows)
    for row in back:
        assert row.ids == plain(row.text or "") and bytes(row.decoded) == (row.text or "").encode()
        assert row.token_ids == "kept"
    assert byte_pairs.encode(docs.where("false"), pairs).count() == 0


def test_a_vocabulary_without_all_bytes_is_refused():
    with pytest.raises(ValueError, match="every byte"):
        byte_pairs.BytePairs({b"a": 0})


def every_repair(letters: str) -> tuple[int, str]:
    """Least cost and audit by trying every edit, with up to two insertions anywhere."""
    best = None
    for spots in itertools.chain.from_iterable(
            itertools.combinations_with_replacement(range(len(letters) + 1), n) for n in range(3)):
        slots = []
        for at, letter in enumerate([*letters, None]):
            slots += [None] * spots.count(at) + ([letter] if letter else [])
        choices = [["Iu", "Ia"] if s is None else ["D"] if s == "x" else
                   ["D", "K" + s.lower(), "Ru", "Ra"] for s in slots]
        for edits in itertools.product(*choices):
            if not re.fullmatch("(s?(ua)+)?", "".join(e[1:] for e in edits)):
                continue
            cost = sum({"I": 5, "D": 2, "K": 0, "R": 1}[e[0]] for e in edits) + 5 * sum(
                s is not None and s.isupper() and e != "D" for s, e in zip(slots, edits, strict=True))
            found = cost, "".join(e[0] for e in edits)
            best = found if best is None else min(best, found)
    return best


def test_cheapest_edits_equal_trying_all():
    rng = random.Random(5)
    for size in (0, 1, 2, 3, 4, 5):
        for _ in range(40 if size else 1):
            letters = "".join(rng.choice("suaoxSUA") for _ in range(size))
            assert conversation_repair.cheapest_edits(letters) == every_repair(letters), letters


def test_stretches_do_not_change_the_repair(monkeypatch):
    rng = random.Random(6)
    texts = ["".join(rng.choice("uauauasoxUA") for _ in range(size)) for size in (16, 31, 70)]
    found = [conversation_repair.cheapest_edits(t) for t in texts]
    conversation_repair.cheapest_edits.cache_clear()
    monkeypatch.setattr(conversation_repair, "STRETCH", 1000)
    assert [conversation_repair.cheapest_edits(t) for t in texts] == found


def test_repaired_conversations(spark):
    turns = [(1, 0, "user", "Hi there."), (1, 1, "assistant", "Hello!"),
             (2, None, "system", "Be kind."), (2, 3, "user", "What?"), (2, 3, "user", "What?"),
             (2, 7, "user", "It is so."), (2, 8, "user", " \t"), (3, 1, None, None), (None, 1, "user", "x."),
             (4, 0, "user", "Tell me."), (4, 1, "assistant", "This breaks o")]
    table = spark.createDataFrame([(*t, 1) for t in turns],
                                  "conv_id long, turn long, role string, text string, cost int")
    ids = table.where("conv_id is not null").select("conv_id").union(spark.range(5, 6))
    found = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_digests(table, ids).collect()}

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK", digest("user:Hi there.\nassistant:Hello!")),
        2: (3, 1, 1, 0, 3, 5, "KKDRD", digest("system:Be kind.\nuser:What?\nassistant:It is so.")),
        3: (0, 1, 0, 0, 0, 2, "D", digest("")),
        4: (0, 0, 0, 1, 0, 4, "DD", digest("")),
        5: (0, 0, 0, 0, 0, 0, "", digest(""))}
    assert conversation_repair.repair(table.where("false")).count() == 0


def brute_negatives(rows, anchors):
    """Expected rows of (anchor, positive, rank, negative, scores), from all scores."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors = np.array([np.floor(256 * np.array(r[2])) for r in rows]).astype(int)
    want = []
    for anchor in anchors:
        scores = vectors @ vectors[ids == anchor][0]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != anchor]
        label = labels[ids == anchor][0]
        for p in [i for i in order if labels[i] == label][:5]:
            fits = [i for i in order if labels[i] != label
                    and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            want += [(anchor, ids[p], n + 1, ids[i], scores[p], scores[i])
                     for n, i in enumerate(fits[:3])]
    return sorted(tuple(map(int, row)) for row in want)


@pytest.mark.parametrize("tile", [64, 2048])
def test_hard_negatives_equal_sorting_all_scores(spark, tile):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 5))
    rows = [(i, int(i % 4), [float(x) for x in centres[i % 6] + rng.normal(size=5) / 3])
            for i in range(700)]
    rows[200:330] = [(i, i % 3, rows[0][2]) for i in range(200, 330)]  # ties
    odd = [(1000, 1, None), (1050, None, [1.0] * 5), (1100, 1, [float("inf")] * 5), (1150, 1, [None] * 5)]
    table = spark.createDataFrame(rows + odd, "id long, label long, raw array<double>").select(
        "id", "label", quantised(F.col("raw")).alias("vector"))
    table = table.union(table.where("id < 60"))  # repeated rows count once
    found = hard_negatives.hard_negatives(table, table.where("id % 50 = 0"), tile=tile).collect()
    assert sorted(map(tuple, found)) == brute_negatives(rows, range(0, 700, 50))
    if tile == 64:
        nothing = table.where("false")
        assert hard_negatives.hard_negatives(nothing, nothing).count() == 0
