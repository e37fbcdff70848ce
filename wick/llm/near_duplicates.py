"""Near-duplicate groups through an LSH forest of sorted MinHash orders.

Every text becomes a MinHash signature of its word shingles. Signatures are
sorted in many column orders; in each, the neighbours that share the longest
prefix are candidates. Where texts are sparse a short common prefix is enough,
in crowded regions the nearest neighbours share a deeper one, so the depth
adapts by itself. Large groups are joined first, and neighbours that a short sketch
rules out make no pair. Texts that share a prefix with too many others are joined
exactly on each one's rarest shingles. Every candidate is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wick.llm.components import merge, relabel
from wick.llm.text import free_name
from wick.session import distilled, staged
from wick.sources.tables import read_table

#: Words in a shingle.
SHINGLE = 5
#: Sorted orders, and the signature columns that two texts must share in one.
#: Two texts of similarity 0.75 share 4 columns in none of 40 orders with
#: probability (1 - 0.75 ** 4) ** 40, below one in a million.
ORDERS, DEPTH = 40, 4
#: Orders in which adjacent texts are compared first, to join large groups cheaply.
FIRST_ORDERS = 12
#: Texts with a common prefix in an order up to which all are compared with each other.
NEIGHBOURS = 32
#: Signature columns, of which a sketch keeps two bits each, that must agree before
#: two texts are compared. Of 160, texts of similarity 0.75 share 130 on average and
#: fewer than 100 with a probability below one in ten million.
AGREEING = 100
#: Rounds that check one candidate per component before all that remain.
CONTRACTIONS = 3
#: Bits of the map that tells which texts are needed: 4 MB.
MARKS = 1 << 25
#: Bits of a shingle that choose its counter, when rare ones are told from common,
#: and how many times the mean a counter must hold for its shingles to be common.
COUNTER_BITS, COMMON = 22, 4

_rng = np.random.default_rng(7)
_PLACES = _rng.integers(1, 2 ** 63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SLOPES = _rng.integers(0, 2 ** 31, ORDERS * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 2 ** 32, ORDERS * DEPTH, dtype=np.uint32)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct 5-word shingles of ``text``.

    A-Z are lower-cased and words split at ASCII white space. Fewer words form
    one shingle together; no words, or null, give an empty set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - SHINGLE + 1)
    mixed = np.zeros(n, np.uint64)
    for i, place in enumerate(_PLACES[:len(words)]):
        mixed += codes[i:i + n] * place
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash signature: 16 bits for each of the orders' columns."""
    least = np.full(len(_SLOPES), 2 ** 32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 1024):
        hashed = short[at:at + 1024, None] * _SLOPES
        hashed += _SHIFTS
        np.minimum(least, hashed.min(axis=0), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype("<u2")


DESCRIBED = "id long, n_shingles long, shingles binary, signature binary"


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle set and signature of every (id, text), some hundred rows at a time."""
    names = [c.split()[0] for c in DESCRIBED.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    for batch in batches:
        for at in range(0, len(batch), 500):
            part, rows = batch.slice(at, 500), []
            for text in part.column("text"):
                found = shingle_set(text.as_py())
                rows.append((len(found), found.astype("<u8").tobytes(), signature(found).tobytes())
                            if len(found) else (0, None, None))
            columns = [part.column("id"), *zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle set of every (id, text), some hundred rows at a time."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            found = [shingle_set(text.as_py()).astype("<u8").tobytes() for text in part.column("text")]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, pa.binary())],
                                             ["id", "shingles"])


ROW = "tree int, prefix long, deeper long, id long, component long, size int, sketch binary"
PAIR = "a long, b long, ia long, ib long"


def _orders(orders: int):
    """Rows of each signature in every order: its first columns, then deeper ones."""
    rng = np.random.default_rng(0)
    first = rng.permutation(ORDERS * DEPTH).reshape(ORDERS, DEPTH)
    deeper = np.stack([rng.permutation(np.setdiff1d(first, own))[:DEPTH] for own in first])
    names = [c.split()[0] for c in ROW.split(", ")]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, data = len(batch), b"".join(batch.column("signature").to_pylist())
            signatures = np.frombuffer(data, "<u2").reshape(n, -1)
            bits = ((signatures[:, :, None] >> np.array([0, 1], np.uint16)) & 1).astype(np.uint8)
            sketches = pa.array([row.tobytes() for row in np.packbits(bits.reshape(n, -1), axis=1)],
                                pa.binary())
            for order in range(orders):
                keys = [np.ascontiguousarray(signatures[:, columns[order]]).view("<i8").ravel()
                        for columns in (first, deeper)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, order, np.int32)), *map(pa.array, keys), batch.column("id"),
                     batch.column("component"), batch.column("size"), sketches], names)
    return spread


def _agreeing(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """In how many columns the sketches of two rows agree."""
    differ = one ^ other
    differ = (differ | differ >> np.uint64(1)) & np.uint64(0x5555555555555555)
    return ORDERS * DEPTH - np.bitwise_count(differ).sum(axis=1)


def _columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Order, prefix, id, component, size and sketch of sorted rows."""
    names = ("tree", "prefix", "id", "component", "size")
    sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), "<u8")
    return [*(batch.column(c).to_numpy(zero_copy_only=False) for c in names),
            sketches.reshape(len(batch), -1)]


def _candidates(rows: list[np.ndarray], now: np.ndarray, then: np.ndarray, percent: int) -> np.ndarray:
    """The pairs of rows that may be linked and are not yet: components, then ids.

    Neither text is too short for the other, and their sketches agree.
    """
    _, _, ids, component, size, sketch = rows
    open_still = ((component[now] != component[then])
                  & (100 * np.minimum(size[now], size[then])
                     >= percent * np.maximum(size[now], size[then])))
    now, then = now[open_still], then[open_still]
    alike = _agreeing(sketch[now], sketch[then]) >= AGREEING
    now, then = now[alike], then[alike]
    return np.stack([component[now], component[then], ids[now], ids[then]])


def _pairs(found: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)],
                                      [c.split()[0] for c in PAIR.split(", ")])


def _adjacent(percent: int):
    """Candidates among rows next to each other, which share the longest prefixes."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _columns(batch)
            now = np.arange(1, len(batch))
            now = now[(rows[0][now] == rows[0][now - 1]) & (rows[1][now] == rows[1][now - 1])]
            yield _pairs([_candidates(rows, now, now - 1, percent)])
    return look


def _neighbours(percent: int, reach: int = NEIGHBOURS):
    """Candidates among all rows that share an order's prefix, and crowded texts.

    Where more than ``reach`` texts share the prefix no pairs are made. All these
    texts are crowded, which a pair of an id with itself says, and so are those at
    both ends of a task, as more of their neighbours may lie in the next one.
    """
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried, at_start = None, True
        for batch in batches:
            rows = _columns(batch)
            if carried:
                rows = [np.concatenate(pair) for pair in zip(carried, rows, strict=True)]
            tree, prefix, ids = rows[:3]
            if not len(ids):
                continue
            fresh = np.append(True, (tree[1:] != tree[:-1]) | (prefix[1:] != prefix[:-1]))
            run = np.cumsum(fresh) - 1
            crowded = np.bincount(run) > reach
            crowded[0] |= at_start
            last = run == run[-1]
            # The last run may go on in the next batch; of a long one, enough stays to know it.
            carried = [column[last][-reach - 1:] for column in rows]
            at_start &= run[-1] == 0
            marked = ids[crowded[run]]
            found, now = [np.stack([marked] * 4)], np.flatnonzero(~crowded[run] & ~last)
            for back in range(1, reach):
                now = now[now >= back]
                now = now[run[now] == run[now - back]]
                found.append(_candidates(rows, now, now - back, percent))
            yield _pairs(found)
        if carried:
            yield _pairs([np.stack([carried[2]] * 4)])
    return look


def _counters(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles fall to each counter, summed over the task."""
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    for batch in batches:
        shingles = np.frombuffer(b"".join(batch.column("shingles").to_pylist()), "<u8")
        counts += np.bincount(_counters(shingles), minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "n"])


def _commonness(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The counters of common shingles and what they hold, at most a quarter of all.

    They only order shingles; any order gives all links, a good one few candidates.
    """
    counted = staged(sets.select("shingles").mapInArrow(_count, "counter long, n long")
                     .groupBy("counter").agg(F.sum("n").alias("n")), "counters")
    total = counted.agg(F.sum("n")).first()[0] or 0
    table = counted.where(F.col("n") >= max(2, COMMON * total >> COUNTER_BITS)).toArrow()
    return table["counter"].to_numpy(), table["n"].to_numpy()


RARE = "shingle long, id long, component long, size long, reach long, shared long"


def _rarest(common: tuple[np.ndarray, np.ndarray], percent: int):
    """The shingles of each text of which a linked text must share one.

    Shingles are taken in one order for all texts, the rarest first. If two
    texts share none before this one, they share at most what follows it;
    ``reach`` is the largest size of a text that this is still enough for, and
    ``shared`` how often other texts hold the chosen shingles of this one.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RARE.split(", ")]
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        counts[common[0]] = common[1]
        for batch in batches:
            for at in range(0, len(batch), 500):
                parts = []
                for row in batch.slice(at, 500).to_pylist():
                    found = np.frombuffer(row["shingles"], "<u8")
                    size = len(found)
                    first = size - np.arange(size + 1 - -(-percent * size // 100))
                    chosen = found[np.lexsort((found, counts[_counters(found)]))[:len(first)]]
                    shared = counts[_counters(chosen)].sum()
                    parts.append((chosen.view("<i8"), *(np.full(len(first), n) for n in (
                        row["id"], row["component"], size)),
                        (100 + percent) * first // percent - size, np.full(len(first), shared)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)], names)
    return choose


def _central_pairs(sets: DataFrame, common: tuple[np.ndarray, np.ndarray],
                   percent: int) -> DataFrame:
    """Each text with the most central text that holds one of its rare shingles.

    The text with the fewest shingles of its own lies in the middle of its group,
    so most of the group is linked through it. There are at most as many pairs as
    rare shingles, however large a group is.
    """
    rare = staged(sets.mapInArrow(_rarest(common, percent), RARE), "rare")
    centres = rare.groupBy("shingle").agg(
        F.max(F.struct("shared", (-F.col("id")).alias("before"), "component", "size")).alias("centre"),
        F.count(F.lit(1)).alias("holders")).where("holders > 1")
    return rare.join(centres, "shingle").where(
        "component != centre.component and 100 * least(size, centre.size) >= "
        f"{percent} * greatest(size, centre.size)").select(
        F.col("component").alias("a"), F.col("centre.component").alias("b"), F.col("id").alias("ia"),
        (-F.col("centre.before")).alias("ib")).distinct()


def _exact_pairs(sets: DataFrame, common: tuple[np.ndarray, np.ndarray], percent: int) -> DataFrame:
    """All pairs of texts in different components that can be linked.

    ``sets`` holds id, component and shingles. Rare shingles that only one
    component holds make no pairs; of the others, the largest component of each
    is never paired with itself. Sizes are matched in bands, so that texts that
    share much, but too little for their sizes, do not meet.
    """
    rare = staged(sets.mapInArrow(_rarest(common, percent), RARE).drop("shared"), "rare")
    held = rare.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("shingle").agg(F.max_by("component", "n").alias("largest"),
                                F.count(F.lit(1)).alias("holders")).where("holders > 1")
    shared = staged(rare.join(held, "shingle").select(
        *rare.columns, (F.col("component") == F.col("largest")).alias("inner")), "shared")

    def band(size: str) -> Column:
        return F.floor(F.log(size) * 20)

    longer = shared.select("shingle", "inner", band("size").alias("band"), F.col("id").alias("other"),
                           F.col("component").alias("b"), F.col("size").alias("other_size"),
                           F.col("reach").alias("other_reach"))
    shorter = shared.where("reach >= size").withColumn(
        "band", F.explode(F.sequence(band("size"), band("reach")))).withColumn(
        "inner", F.explode(F.when(F.col("inner"), F.array(F.lit(False)))
                           .otherwise(F.array(F.lit(False), F.lit(True)))))
    return shorter.join(longer, ["shingle", "inner", "band"]).where(
        "component != b and other_size between size and reach and size <= other_reach").select(
        F.col("component").alias("a"), "b", F.col("id").alias("ia"), F.col("other").alias("ib")).distinct()


def _confirm(percent: int):
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for one, other in zip(batch["one"], batch["other"], strict=True):
                x, y = np.frombuffer(one, "<u8"), np.frombuffer(other, "<u8")
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[np.array(keep, bool), ["la", "lb"]].rename(
                columns={"la": "a", "lb": "b"})
    return links


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          percent: int = 75) -> DataFrame:
    """Per document: id, ``n_shingles`` and ``component_id``.

    Two texts are linked if they share ``percent`` of all their shingles. A
    component is named by its smallest id. Texts without words stand alone.
    Exact copies are represented by one of them during the search; rows that
    repeat an id count as copies or variants of that document, and a row without
    an id joins no group of its own.
    """
    return distilled(lambda: _groups(docs, id_col, text_col, percent), "groups")


def _groups(docs: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    described = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(_describe, DESCRIBED)
    every = staged(described.select("id", "n_shingles", F.sha2("shingles", 256).alias("digest"),
                                    "signature"), "signatures")
    classes = staged(every.where("digest is not null and id is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("n_shingles").cast("int").alias("size"),
        F.first("signature").alias("signature")), "classes")
    # Adjacent texts in some orders join large groups first, so that their members
    # make no more pairs with each other.
    labels = _link(docs, id_col, text_col, _search(classes, None, FIRST_ORDERS, _adjacent(percent)),
                   None, percent)
    found = _search(classes, labels, ORDERS, _neighbours(percent))
    labels = _link(docs, id_col, text_col, found.where("ia != ib"), labels, percent)
    crowded = found.where("ia = ib").select(F.col("ia").alias("id")).distinct()
    sets = _shingles(docs, id_col, text_col, crowded)
    common = _commonness(sets)
    # Texts join a large group through its centre first, and not by pairs with all its members.
    for pairs in (_central_pairs, _exact_pairs):
        labels = _link(docs, id_col, text_col, pairs(_with_component(sets, labels), common, percent),
                       labels, percent)
    first = _with_component(classes.select("digest", "id"), labels).drop("id")
    return every.join(first, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def _with_component(rows: DataFrame, labels: DataFrame | None) -> DataFrame:
    """``rows`` with the component of each id; its own id where it has no label."""
    if labels is None:
        return rows.withColumn("component", F.col("id"))
    return rows.join(labels, "id", "left").withColumn("component", F.coalesce("up", "id")).drop("up")


def _search(classes: DataFrame, labels: DataFrame | None, orders: int, look) -> DataFrame:
    """What ``look`` finds in the signatures, sorted in each of the first ``orders`` orders."""
    rows = _with_component(classes, labels).select("id", "component", "size", "signature") \
        .mapInArrow(_orders(orders), ROW)
    return staged(rows.repartitionByRange("tree", "prefix", "deeper", "id")
                  .sortWithinPartitions("tree", "prefix", "deeper", "id")
                  .mapInArrow(look, PAIR).distinct(), "pairs")


def _likely(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` without most of those whose id is not among ``ids``.

    ``ids`` mark slots of a bitmap of fixed size, which is broadcast, so that the
    texts left out are never shuffled. Others can share a slot by chance.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(MARKS)) + 1
    marks = ids.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("marks"))
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("marks", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return rows.withColumn("bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(marks), "bucket") \
        .where(F.getbit(byte.cast("int"), (at % 8).cast("int")) == 1).select(*rows.columns)


def _shingles(docs: DataFrame, id_col: str, text_col: str, ids: DataFrame) -> DataFrame:
    """id and shingle set of the texts named by ``ids``, one for each id."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ids = staged(ids, "ids")
    return staged(_likely(texts, ids).join(ids, "id", "left_semi")
                  .mapInArrow(_sets, "id long, shingles binary").dropDuplicates(["id"]), "sets")


def _link(docs: DataFrame, id_col: str, text_col: str, pairs: DataFrame,
          labels: DataFrame | None, percent: int) -> DataFrame | None:
    """``labels`` after confirming candidate ``pairs`` between components.

    ``a`` and ``b`` are components, ``ia`` and ``ib`` the texts to compare. First
    one pair per component is checked, which joins large groups of copies
    cheaply; what still lies between components is then checked in full.
    """
    return distilled(lambda: _checked(docs, id_col, text_col, pairs, labels, percent), "labels")


def _checked(docs: DataFrame, id_col: str, text_col: str, pairs: DataFrame,
             labels: DataFrame | None, percent: int) -> DataFrame | None:
    pairs = staged(pairs, "between")
    sets = _shingles(docs, id_col, text_col,
                     pairs.select(F.explode(F.array("ia", "ib")).alias("id")).distinct())
    for turn in range(CONTRACTIONS + 1):
        if pairs.isEmpty():
            break
        ordered = pairs.select(F.greatest("a", "b").alias("lb"), F.least("a", "b").alias("la"),
                               "ia", "ib")
        if turn < CONTRACTIONS:
            ordered = ordered.groupBy("lb").agg(F.min(F.struct("la", "ia", "ib")).alias("best")) \
                .select("lb", "best.*")
        checked = staged(
            ordered.join(sets.select(F.col("id").alias("ia"), F.col("shingles").alias("one")), "ia")
            .join(sets.select(F.col("id").alias("ib"), F.col("shingles").alias("other")), "ib")
            .select("la", "lb", "one", "other")
            .mapInPandas(_confirm(percent), "a long, b long").distinct(), "links")
        if checked.isEmpty():
            continue
        labels = merge(labels, checked)
        if turn < CONTRACTIONS:
            pairs = staged(relabel(pairs, labels), "between")
    return labels


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document; the smallest id is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         percent: int = 75) -> DataFrame:
    """One row of every near-duplicate group of ``docs``.

    Rows are grouped by their texts alone, so rows that repeat an id or have none
    are compared like all others. The row with the smallest id stays, one without
    an id only if no other has one; of equal ids any one row. Rows without words
    all stay.
    """
    row, component = free_name(docs, "row"), free_name(docs, "component")
    # Written once, so that every step sees the same row numbers.
    numbered = staged(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = near_duplicate_groups(numbered, row, text_col, percent).select(
        row, F.col("component_id").alias(component))
    first = numbered.select(row, id_col).join(groups, row).groupBy(component).agg(
        F.min(F.struct(F.col(id_col).isNull(), id_col, row)).getField(row).alias(row))
    return numbered.join(first, row, "left_semi").select(*[numbered[f"`{c}`"] for c in docs.columns])
