"""Training sequences filled with lexically similar documents.

Texts are tokenized once. Whole windows of a long text are sequences already;
the tails are packed. Tails are sorted by topic, within it by ever rarer tokens,
and cut into shards of bounded size, each with a BM25 inverted index. A seed's
window takes its best unused neighbours in turn, the last one cut to fit, so
windows leave no padding.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from wick.session import staged
from wick.sources.tables import read_table

#: Tokens per sequence, and the id that ends every document.
WINDOW, END_ID = 2048, 1
#: Tails per inverted index, and the usual BM25 constants.
SHARD, K1, B = 1024, 1.2, 0.75
#: A tail's topics: the least share of all tails that the token of each level is in.
#: The last levels part what is still too large for a shard in billions of tails.
LEVELS = (1e-2, 1e-3, 1e-4, 1e-6, 1e-8)
#: Unusual words, and parts of words, whose tokens a worker remembers.
REMEMBERED = 1_000_000
#: Bytes of text whose words are looked up together; a longer text goes alone.
AT_ONCE = 12_000_000

#: Anything in lines of words but printable Latin-1.
_UNUSUAL = re.compile("[^\n!-~\xa1-\xff]")
#: How the word tokenizer splits lower-case Latin-1 words, one to a line; most parts are letters,
#: so these are tried first.
_PARTS = re.compile("[a-zªµºß-öø-ÿ]+|\n|'(?:s|t|re|ve|m|ll|d)|[0-9²³¹¼½¾]"
                    r"|[^\sa-zªµºß-öø-ÿ0-9²³¹¼½¾]+")
#: Stands for the end of a line among token ids.
_LINE_END = 0xFFFFFFFF


class Remembered(dict):
    """A mapping that works out a missing value once."""

    def __init__(self, work_out: Callable[[str], bytes]):
        super().__init__()
        self.work_out = work_out

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.work_out(key)
        return value


class WordEncoder:
    """Token ids of texts under a tokenizer that never joins words.

    Each different word of a batch is looked up once, part by part, and a part is
    tokenized once while the worker remembers it. Equal to encoding the whole text with
    ``add_special_tokens=False``; texts that spell out a special token are
    encoded whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.bytes_as_text = {i: level.pre_tokenize_str(chr(i))[0][0] for i in range(33, 256)}
        self.parts = Remembered(self._part)
        self.unusual = Remembered(self._whole)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _part(self, part: str) -> bytes:
        if part == "\n":
            return array("I", [_LINE_END]).tobytes()
        found = self.model.tokenize(part if part.isascii() else part.translate(self.bytes_as_text))
        return array("I", [token.id for token in found]).tobytes()

    def _words(self, words: list[str]) -> pa.Array:
        """The list of token ids of every word."""
        if len(self.parts) + len(self.unusual) > REMEMBERED:
            self.parts.clear()
            self.unusual.clear()
        lines, unusual = "\n".join(words), {}
        if _UNUSUAL.search(lines):
            unusual = {i: self.unusual[w] for i, w in enumerate(words) if _UNUSUAL.search(w)}
            lines = "\n".join("" if i in unusual else w for i, w in enumerate(words))
        ids = np.frombuffer(b"".join(map(self.parts.__getitem__, _PARTS.findall(f"{lines}\n".lower()))),
                            np.uint32)
        ends = np.flatnonzero(ids == _LINE_END)[:len(words)]
        usual = pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))).astype(np.int32), ids[ids != _LINE_END])
        if not unusual:
            return usual
        place = np.arange(len(words))
        place[list(unusual)] = len(words) + np.arange(len(unusual))
        others = pa.array([np.frombuffer(x, np.uint32) for x in unusual.values()], usual.type)
        return pa.concat_arrays([usual, others]).take(pa.array(place))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Token ids of each text; none for a null text."""
        texts = texts.fill_null("")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy())
        start = 0
        while start < len(texts):
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + AT_ONCE, "right")))
            yield from self._encode(texts.slice(start, end - start))
            start = end

    def _encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        tokens = self._words(different).take(words.indices)
        ends = tokens.offsets.to_numpy()[split.offsets.to_numpy()]
        ids = tokens.flatten().to_numpy()
        del split, words, different, tokens
        whole = np.any([pc.match_substring(texts, t).to_numpy(zero_copy_only=False)
                        for t in self.special], axis=0) if self.special else np.zeros(len(texts), bool)
        for i in range(len(texts)):
            yield np.frombuffer(self._whole(texts[i].as_py()), np.uint32) if whole[i] \
                else ids[ends[i]:ends[i + 1]]


_encoders: dict[int, WordEncoder] = {}


def encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer definition, kept between tasks."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")
TAILS = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(c.split() for c in schema.split(", ")), strict=True)
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, types[k]) for c, k in zip(columns, kinds, strict=True)], list(names))


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of the ids as little-endian unsigned 32-bit numbers."""
    return crc32(ids.astype("<u4").tobytes())


def _tokenize(definition: str):
    """Full windows, and the tail with its ids, of every document."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, rows = encoder(definition).encode, []
        narrow = "<u2" if encoder(definition).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        for batch in batches:
            for number, found in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text")),
                                     strict=True):
                ids = np.append(found, np.uint32(END_ID))
                for start in range(0, len(ids), WINDOW):
                    piece = ids[start:start + WINDOW]
                    tail = piece.astype(narrow).tobytes() if len(piece) < WINDOW else None
                    rows.append((number, start, len(piece), checksum(piece), len(ids), tail))
                if len(rows) >= 1000:
                    yield _table(rows, TAILS)
                    rows = []
        yield _table(rows, TAILS)
    return cut


def _ids(row: dict) -> np.ndarray:
    width = len(row["ids"]) // row["length"]
    return np.frombuffer(row["ids"], f"<u{width}").astype(np.uint32)


def _terms(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, token and count of each different token of every row, in order.

    ``ids`` holds the rows' tokens one row after another.
    """
    width = int(ids.max(initial=0)) + 1
    kind = np.uint32 if width * len(lengths) < 1 << 32 else np.uint64
    keys = np.repeat(np.arange(len(lengths), dtype=kind) * kind(width), lengths) + ids.astype(kind)
    keys, often = np.unique(keys, return_counts=True)
    row, term = np.divmod(keys, kind(width))
    return row.astype(np.int64), term.astype(np.int64), often


def _tail_terms(batches: Iterator[pa.RecordBatch]):
    """The batches in small slices, each with the terms of its tails."""
    for batch in batches:
        for start in range(0, len(batch), SHARD):
            tails = batch.slice(start, SHARD)
            lengths = tails.column("length").to_numpy()
            ids = b"".join(tails.column("ids").to_pylist())
            yield tails, *_terms(np.frombuffer(ids, f"<u{len(ids) // lengths.sum()}"), lengths)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many tails each token occurs, summed over the task."""
    counts = np.zeros(0, np.int64)
    for _, _, terms, _ in _tail_terms(batches):
        found = np.bincount(terms, minlength=len(counts))
        found[:len(counts)] += counts
        counts = found
    used = np.flatnonzero(counts)
    yield _table(list(zip(used.tolist(), counts[used].tolist(), strict=True)), "token int, n long")


class Shard:
    """A BM25 inverted index over the tails of one shard."""

    def __init__(self, rows: list[dict], idf: np.ndarray, mean_length: float):
        lengths = np.array([len(row["tokens"]) for row in rows])
        owner, term, often = _terms(np.concatenate([row["tokens"] for row in rows]), lengths)
        known = idf[term] > 0
        owner, term, often = owner[known], term[known], often[known]
        norm = K1 * (1 - B + B * lengths / mean_length)
        weight = idf[term] * often * (K1 + 1) / (often + norm[owner])
        self.terms = np.split(term, np.searchsorted(owner, np.arange(1, len(rows))))
        order = np.argsort(term, kind="stable")
        self.owner, self.weight, self.size = owner[order], weight[order], len(rows)
        self.ends = np.searchsorted(term[order], np.arange(len(idf) + 1))

    def keep(self, wanted: np.ndarray) -> None:
        """Forget the tails that are not ``wanted``."""
        kept = wanted[self.owner]
        self.ends = np.append(0, np.cumsum(kept))[self.ends]
        self.owner, self.weight = self.owner[kept], self.weight[kept]

    def neighbours(self, seed: int, wanted: np.ndarray) -> np.ndarray:
        """The ``wanted`` tails of the shard, the best match of ``seed`` first."""
        starts = self.ends[self.terms[seed]]
        sizes = self.ends[self.terms[seed] + 1] - starts
        shift = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) \
            if len(sizes) else np.zeros(0, np.int64)
        postings = shift + np.arange(len(shift))
        scores = np.bincount(self.owner[postings], self.weight[postings], self.size)
        found = np.flatnonzero(wanted)
        return found[np.argsort(-scores[found], kind="stable")]


def _fill(rows: list[dict], idf: np.ndarray, mean_length: float, final: bool):
    """Windows of (row, start, ids), and the rows left for the next shard."""
    index, windows = Shard(rows, idf, mean_length), []
    used = np.zeros(len(rows), np.int64)
    sizes = np.array([len(r["tokens"]) for r in rows])
    indexed = len(rows)
    for seed in range(len(rows)):
        while used[seed] < sizes[seed]:
            before, window, room = used.copy(), [], WINDOW
            left = used < sizes
            if np.count_nonzero(left) < 0.8 * indexed:
                index.keep(left)
                indexed = np.count_nonzero(left)
            for i in [seed, *index.neighbours(seed, left)]:
                take = min(room, sizes[i] - used[i])
                if take:
                    window.append((rows[i], int(used[i]), rows[i]["tokens"][used[i]:used[i] + take]))
                    used[i] += take
                    room -= take
                if not room:
                    break
            if room and not final:
                # Nothing is left to fill this window: the next shard will.
                return windows, [dict(r, start=r["start"] + int(u), tokens=r["tokens"][u:])
                                 for r, u, n in zip(rows, before, sizes, strict=True) if u < n]
            windows.append(window)
    return windows, []


def _pack(idf: np.ndarray, mean_length: float):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, waiting, kept = TaskContext.get().partitionId() << 33, [], 0

        def emit(final: bool) -> pa.RecordBatch:
            nonlocal made, waiting, kept
            windows, waiting = _fill(waiting, idf, mean_length, final)
            out, kept = [], len(waiting)
            for window in windows:
                offset = 0
                for row, skipped, ids in window:
                    out.append((row["doc_id"], row["start"] + skipped, len(ids), checksum(ids),
                                row["doc_tokens"], 2 * made, offset))
                    offset += len(ids)
                made += 1
            return _table(out, PIECES)

        for batch in batches:
            for row in batch.to_pylist():
                waiting.append(row | {"tokens": _ids(row)})
                # Rows kept from the last shard hold less than one window.
                if len(waiting) >= kept + SHARD:
                    yield emit(final=False)
        if waiting:
            yield emit(final=True)
    return pack


def _topics(idf: np.ndarray, counts: np.ndarray, total: int):
    """Add each tail's topics: its heaviest token of each level, from common to rare.

    A token that only one tail holds is no topic. Tails that agree on the common
    ones lie together by the rarer ones, so similar tails share a shard however
    many have the same first topic.
    """
    level = np.sum([counts < np.maximum(2, share * total) for share in LEVELS], axis=0)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tails, row, term, often in _tail_terms(batches):
            # A last column takes the tokens that are no topic.
            weight, place = idf[term] * often, row * (len(LEVELS) + 1) + level[term]
            most = np.zeros(len(tails) * (len(LEVELS) + 1))
            np.maximum.at(most, place, weight)
            heaviest = np.flatnonzero((weight == most[place]) & (weight > 0))[::-1]
            topics = np.full(len(most), -1, np.int32)
            topics[place[heaviest]] = term[heaviest]
            topics = topics.reshape(len(tails), -1)[:, :-1]
            ends = np.arange(0, topics.size + 1, len(LEVELS), dtype=np.int32)
            yield tails.append_column("topics", pa.ListArray.from_arrays(ends, topics.ravel()))
    return add


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Pieces of all documents and their places in sequences of 2048 tokens.

    ``tokenizer`` is the definition file's path, read once by the caller's
    process. Returns doc_id, ``start`` and ``length`` of the piece in its
    document's ids, their CRC-32, ``doc_tokens``, ``sequence_id`` and
    ``offset``. Every id lies in exactly one piece. An empty or null text is
    its end id alone; repeated rows are separate documents. Only each task's
    last sequence may need padding.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")
    cut = staged(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                             F.col(text_col).cast("string").alias("text"))
                 .mapInArrow(_tokenize(definition), TAILS), "tokens")
    tails = cut.where("ids is not null")
    total = tails.agg(F.count(F.lit(1)), F.avg("length")).first()
    # One row per token of the vocabulary.
    counts = np.zeros(Tokenizer.from_str(definition).get_vocab_size(), np.int64)
    for row in tails.select("length", "ids").mapInArrow(_frequencies, "token int, n long") \
            .groupBy("token").agg(F.sum("n").alias("n")).collect():
        counts[row.token] = row.n
    n = total[0] or 1
    idf = np.maximum(np.log((n - counts + 0.5) / (counts + 0.5)), 0.0)
    # Written, since sorting by range reads its input twice: for the ranges, then for the rows.
    sortable = staged(tails.mapInArrow(_topics(idf, counts, n), f"{TAILS}, topics array<int>"),
                      "topics")
    packed = (sortable.repartitionByRange("topics", "doc_id", "start")
              .sortWithinPartitions("topics", "doc_id", "start")
              .mapInArrow(_pack(idf, float(total[1] or 1)), PIECES))
    whole = cut.where("ids is null").drop("ids").select(
        "*", (2 * F.monotonically_increasing_id() + 1).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(whole)


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of the corpus packed under the tokenizer in TOKENIZER_DIR."""
    return pack(read_table(spark, data_dir, "documents"),
                os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
