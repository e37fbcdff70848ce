"""Secret scan with corpus-wide ownership frequency.

Patterns find candidate credentials in every text. The digest of each value is
then counted over the whole corpus by distinct repository and owner: a value
that many owners hold is a copied example, one that few hold looks live. Plain
DataFrame operations throughout; texts never leave the scan that matches them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wick.session import staged
from wick.sources.tables import read_table


@dataclass(frozen=True)
class Kind:
    """A credential pattern.

    ``group`` is the secret value, of at least ``min_chars`` characters. A kind
    that is not ``certain`` is reported only where its value looks live.
    """

    name: str
    pattern: str
    group: int
    min_chars: int
    certain: bool = True


KINDS = (
    Kind("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 1, 6),
    Kind("access", r"AKIA[A-Z0-9]+", 0, 20),
    Kind("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+", 0, 24),
    # Long random-looking words: upper case, lower case and digits mixed.
    Kind("mixed", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[A-Z0-9_-]*+[a-z])"
                  r"(?=[a-z0-9_-]*+[A-Z])[A-Za-z0-9_-]{24,}+", 0, 24, certain=False),
)


def _matches(text: Column, kind: Kind, rank: int) -> Column:
    """All matches of ``kind`` as structs ordered by position.

    The lengths of the pieces between matches give the positions, in code
    points. Texts without a match are settled by one search.
    """
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group))
    gaps = F.transform(F.split(text, kind.pattern, -1), F.length)
    pieces = F.arrays_zip(gaps.alias("gap"), F.transform(found, F.length).alias("size"),
                          value.alias("value"))
    span = "array<struct<start:int,rank:int,stop:int,value:string>>"

    def place(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        stop = start + piece["size"]
        one = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"),
                               stop.alias("stop"), piece["value"].alias("value")))
        return F.struct(stop.alias("at"), F.concat(done["spans"], one).alias("spans"))

    placed = F.aggregate(F.filter(pieces, lambda p: p["value"].isNotNull()),
                         F.struct(F.lit(0).alias("at"), F.array().cast(span).alias("spans")),
                         place, lambda done: done["spans"])
    long_enough = F.filter(placed, lambda s: F.length(s["value"]) >= kind.min_chars)
    return F.when(text.rlike(kind.pattern), long_enough).otherwise(F.array().cast(span))


def find_candidates(text: Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """Candidate spans of one text, by start and then kind, values hashed.

    The value ends its span and begins at ``value_start``.
    """
    spans = F.flatten(F.array(*[_matches(text, k, i) for i, k in enumerate(kinds)]))
    return F.transform(F.sort_array(spans), lambda s: F.struct(
        s["start"].alias("start"), s["rank"].alias("rank"), s["stop"].alias("stop"),
        F.sha2(s["value"], 256).alias("digest"),
        (s["stop"] - F.length(s["value"])).alias("value_start")))


def ownership(candidates: DataFrame) -> DataFrame:
    """Per ``digest``: distinct repositories and owners that hold the value.

    Takes rows of digest, repository and owner. Two nested aggregations combine
    on the map side, so a value copied everywhere stays cheap. A null
    repository or owner counts as one of its own.
    """
    by_repository = candidates.groupBy("digest", "owner", "repository").agg(
        F.count(F.lit(1)).alias("copies"))
    by_owner = by_repository.groupBy("digest", "owner").agg(
        F.count(F.lit(1)).alias("repositories"), F.sum("copies").alias("copies"))
    return by_owner.groupBy("digest").agg(
        F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"),
        F.sum("copies").alias("copies"))


def scan(docs: DataFrame, text_col: str = "text", repository_col: str = "source",
         owner: Column | None = None, kinds: tuple[Kind, ...] = KINDS,
         max_owners: int = 2) -> DataFrame:
    """Struct ``doc`` (the input row without its text) and its ``spans``.

    A span holds start, rank of its kind, stop, digest, value_start and ``live``: at most
    ``max_owners`` owners hold the value. The owner defaults to the part of the
    repository name before a slash. Spans of kinds that are not certain are
    kept only if live and apart from every certain span. A null text counts as
    empty; repeated rows are scanned each on their own.
    """
    repository = F.col(repository_col)
    owner = F.substring_index(repository, "/", 1) if owner is None else owner
    rest = [c for c in docs.columns if c != text_col]
    found = staged(docs.select(
        F.struct(*rest).alias("doc"), repository.cast("string").alias("repository"),
        owner.cast("string").alias("owner"), F.monotonically_increasing_id().alias("row"),
        find_candidates(F.coalesce(F.col(text_col), F.lit("")), kinds).alias("spans")), "secrets")
    each = found.where(F.size("spans") > 0).select("row", "repository", "owner",
                                                   F.explode("spans").alias("span"))
    held = ownership(each.select("span.digest", "repository", "owner"))
    certain = [i for i, k in enumerate(kinds) if k.certain]
    judged = (each.select("row", "span", F.col("span.digest").alias("digest"))
              .join(held, "digest")
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                  "span.start", "span.rank", "span.stop", "digest", "span.value_start",
                  (F.col("owners") <= max_owners).alias("live")))).alias("judged")))
    sure = F.filter("judged", lambda s: s["rank"].isin(certain))
    kept = F.filter("judged", lambda s: s["rank"].isin(certain) | s["live"] & ~F.exists(
        sure, lambda b: (b["start"] < s["stop"]) & (s["start"] < b["stop"])))
    judged = judged.select("row", kept.alias("judged"))
    nothing = F.array().cast(judged.schema["judged"].dataType)
    return (found.select("doc", "row").join(judged, "row", "left")
            .select("doc", F.coalesce("judged", nothing).alias("spans")))


def spans_text(spans: Column, names: tuple[str, ...]) -> Column:
    """``kind:start:stop`` of every span, comma-joined in order."""
    kinds = F.array(*[F.lit(n) for n in names])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"], s["stop"])), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, spans, live and copied values."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    names = tuple(k.name for k in KINDS)
    certain = [i for i, k in enumerate(KINDS) if k.certain]
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["rank"].isin(certain))

    def how_many(test) -> Column:
        return F.size(F.filter(spans, test)).cast("long")

    def of_kind(rank: int):
        return lambda s: s["rank"] == rank

    return scan(docs).select(
        "doc.doc_id", *[how_many(of_kind(i)).alias(f"n_{names[i]}") for i in certain],
        F.sha2(spans_text(base, names), 256).alias("base_sha256"),
        spans_text(spans, names).alias("spans"),
        how_many(lambda s: s["live"]).alias("n_live"),
        how_many(lambda s: ~s["live"]).alias("n_copied"))


def redact(docs: DataFrame, text_col: str = "text", mark: str = "[secret]",
           repository_col: str = "source", max_owners: int = 2) -> DataFrame:
    """``docs`` with the value of every live credential replaced by ``mark``.

    Keywords before a value stay. Copied examples stay. Rows without a candidate pass through unshuffled; the
    others are matched to their spans by the digest of their text, as equal
    texts hold equal spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    suspect = F.lit(False)
    for kind in KINDS:
        suspect = suspect | text.rlike(kind.pattern)
    flagged = docs.where(suspect)
    keyed = flagged.select(F.col(repository_col).alias("repository"), F.col(text_col).alias("text"),
                           F.sha2(text, 256).alias("key"))
    live = (scan(keyed, repository_col="repository", max_owners=max_owners)
            .groupBy("doc.key").agg(F.first("spans").alias("spans"))
            .select("key", F.sort_array(F.transform(
                F.filter("spans", lambda s: s["live"]),
                lambda s: F.struct(s["value_start"].alias("start"), s["stop"].alias("stop")))).alias("spans")))

    def cut(done: Column, span: Column) -> Column:
        piece = F.substring(F.col("body"), done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] < done["at"], F.struct(
            F.greatest(done["at"], span["stop"]).alias("at"), done["out"].alias("out"))).otherwise(
            F.struct(span["stop"].alias("at"), F.concat(done["out"], piece, F.lit(mark)).alias("out")))

    redacted = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
                           lambda done: F.concat(done["out"], F.substring(
                               F.col("body"), done["at"] + 1, F.length("body"))))
    rows = flagged.select(F.struct(*docs.columns).alias("doc"), text.alias("body"),
                          F.sha2(text, 256).alias("key")).join(live, "key")
    changed = rows.select("doc", F.when(F.size("spans") > 0, redacted)
                          .otherwise(F.col(f"doc.{text_col}")).alias("redacted"))
    return docs.where(~suspect).unionByName(changed.select(*[
        F.col("redacted").alias(c) if c == text_col else F.col(f"doc.{c}").alias(c)
        for c in docs.columns]))
