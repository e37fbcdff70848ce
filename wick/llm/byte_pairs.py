"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings form a monoid. A run of bytes is encoded as its two halves, each in
the same way, and two neighbours are joined by encoding only a window around
their border again. The window grows until the tokens outside it are stable: a
sequence of tokens is the encoding of its bytes exactly when every two adjacent
tokens are the encoding of theirs, so one comparison at each end of the window
proves it. A run of any length therefore costs little more than its length.

A split pattern cuts texts into runs that never merge with each other. Between
them, joining is plain concatenation, as it is for decoding.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wick.sources.tables import read_table

#: Splits contractions, words, numbers, other characters and white space.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")
#: Bytes that a leaf of the tree holds at most.
LEAF_BYTES = 6
#: Places to merge at one rank from which on a pass goes through the whole run.
SCATTERED = 8
#: Distinct runs, leaves and pairs of tokens that a task remembers before it starts afresh.
REMEMBERED = 1 << 19


class BytePairs:
    """The merge rules of a vocabulary given as ranks of byte strings.

    Token ids are the ranks. A token arises from the two tokens its bytes merge
    into under all lower ranks.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.tokens = dict(sorted((rank, token) for token, rank in ranks.items()))
        self.none = max(self.tokens, default=0) + 1
        self.bytes = [ranks.get(bytes([b])) for b in range(256)]
        if None in self.bytes:
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.rules: dict[tuple[int, int], int] = {}
        self.leaves: dict[bytes, tuple[int, ...]] = {}
        self.windows: dict[tuple[int, ...], tuple[int, ...]] = {}
        for rank, token in self.tokens.items():
            if len(token) > 1:
                parts = self.merge([self.bytes[b] for b in token])
                if len(parts) != 2:
                    raise ValueError(f"merging never makes token {rank}")
                self.rules[parts[0], parts[1]] = rank

    def merge(self, ids: list[int]) -> list[int]:
        """``ids`` after all merges, lower ranks first and from left to right.

        Every pass makes all merges of one rank, which no later pass can undo.
        """
        rule, none = self.rules.get, self.none
        ranks = [rule(pair, none) for pair in zip(ids, ids[1:], strict=False)]
        while ranks and (best := min(ranks)) != none:
            if len(ranks) > SCATTERED and ranks.count(best) > SCATTERED:
                ranks.append(none)
                merged, at = [], 0
                while at < len(ids):
                    hit = ranks[at] == best
                    merged.append(best if hit else ids[at])
                    at += 2 if hit else 1
                ids = merged
                ranks = [rule(pair, none) for pair in zip(ids, ids[1:], strict=False)]
                continue
            at = ranks.index(best)
            ids[at:at + 2] = [best]
            del ranks[at]
            if at:
                ranks[at - 1] = rule((ids[at - 1], best), none)
            if at < len(ranks):
                ranks[at] = rule((best, ids[at + 1]), none)
        return ids

    def leaf(self, data: bytes) -> tuple[int, ...]:
        """The token ids of a few bytes."""
        found = self.leaves.get(data)
        if found is None:
            if len(self.leaves) >= REMEMBERED:
                self.leaves.clear()
            found = self.leaves[data] = tuple(self.merge([self.bytes[b] for b in data]))
        return found

    def again(self, ids: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of the joined bytes of ``ids``."""
        found = self.windows.get(ids)
        if found is None:
            found = tuple(self.merge([self.bytes[b] for i in ids for b in self.tokens[i]]))
            if len(ids) == 2:
                if len(self.windows) >= REMEMBERED:
                    self.windows.clear()
                self.windows[ids] = found
        return found

    def apart(self, left: int, right: int) -> bool:
        """Whether two tokens are the encoding of their joined bytes."""
        return self.again((left, right)) == (left, right)

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of two neighbouring runs, from their own encodings."""
        if not left or not right or self.apart(left[-1], right[0]):
            return left + right
        before, after = 1, 1
        while True:
            outer, inner = left[:-before], right[after:]
            window = self.again(left[-before:] + right[:after])
            grow_before = outer and not self.apart(outer[-1], window[0])
            grow_after = inner and not self.apart(window[-1], inner[0])
            if not grow_before and not grow_after:
                return outer + window + inner
            if grow_before:
                before *= 2
            if grow_after:
                after *= 2

    def encode(self, data: bytes) -> tuple[int, ...]:
        """The token ids of one run."""
        if len(data) <= LEAF_BYTES:
            return self.leaf(data)
        half = len(data) // 2
        return self.join(self.encode(data[:half]), self.encode(data[half:]))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of ``ids``; raises KeyError for an id that is no token."""
        return b"".join(map(self.tokens.__getitem__, ids))


class _Runs(dict):
    """Token ids by run, encoded when first asked for."""

    def __init__(self, pairs: BytePairs) -> None:
        super().__init__()
        self.pairs = pairs

    def __missing__(self, run: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[run] = self.pairs.encode(run.encode())
        return ids


def load_ranks(path: str) -> BytePairs:
    """Read a rank file: per line a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return BytePairs({base64.b64decode(token): int(rank)
                          for token, rank in (line.split() for line in lines if line.strip())})


def _with_column(df: DataFrame, name: str, kind: T.DataType,
                 make: Callable[[], Callable[[pa.Array], pa.Array]], source: str) -> DataFrame:
    """``df`` with column ``name`` made from column ``source``, batch by batch.

    ``make`` runs once a task and returns what turns one array into another.
    """
    position = df.columns.index(source)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = make()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, turn(batch.column(position))],
                                             [*batch.schema.names, name])

    return df.mapInArrow(add, T.StructType([*df.schema.fields, T.StructField(name, kind)]))


def encode(docs: DataFrame, pairs: BytePairs, text_col: str = "text", ids_col: str = "ids",
           pattern: str = PATTERN) -> DataFrame:
    """``docs`` with the token ids of each whole text in ``ids_col``.

    A null or empty text has no ids. Other columns and repeated rows stay as
    they are. ``ids_col`` must be a new name. The vocabulary is broadcast; its
    size doesn't depend on the data.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def make() -> Callable[[pa.Array], pa.Array]:
        runs, split = _Runs(shared.value).__getitem__, regex.compile(pattern).findall

        def turn(texts: pa.Array) -> pa.Array:
            found = [np.fromiter(chain.from_iterable(map(runs, split(text.as_py() or ""))), np.int32)
                     for text in texts]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *found]))
        return turn

    return _with_column(docs, ids_col, T.ArrayType(T.IntegerType()), make, text_col)


def decode(encoded: DataFrame, pairs: BytePairs, ids_col: str = "ids",
           bytes_col: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes of each row's token ids in ``bytes_col``.

    Null ids give no bytes. An id outside the vocabulary is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(pairs)

    def make() -> Callable[[pa.Array], pa.Array]:
        bytes_of = shared.value.decode

        def turn(rows: pa.Array) -> pa.Array:
            ids, ends = rows.values.to_numpy(), rows.offsets.to_numpy()
            return pa.array([bytes_of(ids[start:end].tolist())
                             for start, end in zip(ends, ends[1:], strict=False)], pa.binary())
        return turn

    return _with_column(encoded, bytes_col, T.BinaryType(), make, ids_col)


def encoding_report(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and digest of what they decode to.

    ``ranks`` is a rank file, ``byte_bpe_50k.tiktoken`` of TOKENIZER_DIR by default.
    """
    pairs = load_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ids = encode(docs, pairs).drop("text")
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    told = ids.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(listed, 256).alias("ids_sha256"))
    return decode(told, pairs).select("doc_id", "n_tokens", "ids_sha256",
                                      F.sha2("decoded", 256).alias("decoded_sha256"))
