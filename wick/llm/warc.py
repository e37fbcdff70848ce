"""Web archives written and read back as chunked records.

A payload is cut into chunks, and every chunk is one WARC record: the first
segment and its continuations, as the format's record segmentation defines
them. Writer and reader therefore handle rows of record id and chunk number,
never a whole oversized record, and the reader carries each payload's digest
from chunk to chunk. Spark's own text source reads and writes the files, so
archives can lie in any store Spark reaches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wick.session import new_work_dir
from wick.sources.tables import read_table

VERSION = "WARC/1.1"
#: What ends a record, and what then stands before the next one's headers.
RECORD_END = "\r\n\r\n"
BETWEEN_RECORDS = f"{RECORD_END}{VERSION}\r\n"

CHUNK_SCHEMA = ("record_id string, chunk long, record_type string, refers_to string, uri string, "
                "payload string, bytes_so_far long, digest_so_far string, last boolean")


def chunks(payload: Column, chunk_chars: int) -> Column:
    """``payload`` in pieces of at most ``chunk_chars`` code points, one if empty.

    Pieces also break inside the version line that opens a record, so a payload
    that quotes an archive can't be taken for a record boundary.
    """
    quoted = F.split(payload, r"(?<=WARC)(?=/1\.1)")
    cut = F.flatten(F.transform(quoted, lambda p: F.regexp_extract_all(
        p, F.lit(f"(?s).{{1,{chunk_chars}}}"), F.lit(0))))
    simple = (F.length(payload) <= chunk_chars) & ~F.contains(payload, F.lit(VERSION))
    return F.when(simple, F.array(payload)).otherwise(cut)


def plan_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 payload_col: str = "html", revisit_bytes: int = 1000) -> DataFrame:
    """One record per row: id, uri, payload, its digest, type and ``refers_to``.

    Among equal payloads of at least ``revisit_bytes`` the largest id is the
    response and the others revisit it. A null payload is an empty response.
    Ids should be unique; rows equal in id and payload are each written.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("uri"),
                        payload.alias("payload"), F.sha1(payload.cast("binary")).alias("digest"))
    copied = (rows.where(F.octet_length("payload") >= revisit_bytes)
              .groupBy(F.col("digest").alias("copied_digest"))
              .agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("copies"))
              .where("copies > 1"))
    revisits = F.coalesce(F.col("id") != F.col("original"), F.lit(False))
    return rows.join(copied, F.col("digest") == F.col("copied_digest"), "left").select(
        "id", "uri", "payload", "digest",
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.when(revisits, F.col("original")).alias("refers_to"))


def write_archives(records: DataFrame, path: str, chunk_chars: int = 1 << 18) -> None:
    """Write ``records`` as gzip-compressed WARC files under ``path``.

    A revisit holds no payload, only its digest and the record it refers to.
    All chunks of a record follow each other in one file.
    """
    def urn(number: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), number.cast("string"), F.lit(">"))

    stored = F.when(F.col("record_type") == "response", F.col("payload")).otherwise("")
    total = F.octet_length("stored")
    rows = (records.withColumn("stored", stored)
            .select("id", "uri", "digest", "record_type", "refers_to", total.alias("total"),
                    F.posexplode(chunks(F.col("stored"), chunk_chars)).alias("chunk", "piece"),
                    F.size(chunks(F.col("stored"), chunk_chars)).alias("pieces")))
    first, split = F.col("chunk") == 0, F.col("pieces") > 1
    last = F.col("chunk") == F.col("pieces") - 1

    def header(name: str, value: Column, where: Column) -> Column:
        return F.when(where, F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))) \
            .otherwise("")

    always, record_id = F.lit(True), urn(F.coalesce(F.col("id"), F.lit(-1)))
    head = F.concat(
        F.lit(f"{VERSION}\r\n"),
        header("WARC-Type", F.when(first, F.col("record_type")).otherwise("continuation"), always),
        header("WARC-Record-ID", F.when(first, record_id).otherwise(F.concat(
            F.regexp_replace(record_id, ">", ":"), F.col("chunk") + 1, F.lit(">"))), always),
        header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"), always),
        header("WARC-Target-URI", F.regexp_replace("uri", r"[\r\n]", " "),
               first & F.col("uri").isNotNull()),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")), first),
        header("WARC-Refers-To", urn(F.col("refers_to")), F.col("refers_to").isNotNull()),
        header("WARC-Segment-Number", F.col("chunk") + 1, split),
        header("WARC-Segment-Origin-ID", record_id, ~first),
        header("WARC-Segment-Total-Length", F.col("total"), split & last),
        header("Content-Type", F.lit("text/html; charset=utf-8"), always),
        header("Content-Length", F.octet_length("piece"), always), F.lit("\r\n"))
    rows.select(F.concat(head, "piece").alias("value")).write.option("lineSep", RECORD_END).option(
        "compression", "gzip").text(path)


def _follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Parse archive rows in file order, carrying the open record's digest."""
    record, digest, size, chunk = {}, hashlib.sha1(), 0, 0
    for batch in batches:
        rows = []
        for value in batch["value"]:
            head, _, body = value.removeprefix(f"{VERSION}\r\n").partition("\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.split("\r\n"))
            piece = body.encode()[:int(fields["Content-Length"])]
            if fields["WARC-Type"] != "continuation":
                record, digest, size, chunk = fields, hashlib.sha1(), 0, 0
            digest.update(piece)
            size, chunk = size + len(piece), chunk + 1
            last = "WARC-Segment-Number" not in fields or "WARC-Segment-Total-Length" in fields
            rows.append((record["WARC-Record-ID"], chunk, record["WARC-Type"],
                         record.get("WARC-Refers-To"), record.get("WARC-Target-URI"),
                         piece.decode(), size, digest.hexdigest(), last))
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in CHUNK_SCHEMA.split(", ")])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every chunk of the archives under ``path``, in order within its record.

    ``bytes_so_far`` and ``digest_so_far`` cover the payload up to and with this
    chunk; those of the ``last`` chunk cover all of it.
    """
    rows = spark.read.option("lineSep", BETWEEN_RECORDS).text(path)
    return rows.mapInPandas(_follow, CHUNK_SCHEMA)


def summarise(archived: DataFrame) -> DataFrame:
    """One row per record: size and digest of its full payload.

    A revisit takes both from the response it refers to.
    """
    ends = archived.where("last").select("record_id", "record_type", "refers_to",
                                         "bytes_so_far", "digest_so_far")
    kept = ends.where("record_type = 'response'").select(
        F.col("record_id").alias("origin"), F.col("bytes_so_far").alias("origin_bytes"),
        F.col("digest_so_far").alias("origin_digest"))
    revisits = (ends.where("record_type = 'revisit'").join(
        kept, F.col("refers_to") == F.col("origin"), "left")
        .select("record_id", "record_type", "refers_to", F.col("origin_bytes").alias("bytes"),
                F.col("origin_digest").alias("digest")))
    responses = ends.where("record_type = 'response'").select(
        "record_id", "record_type", "refers_to", F.col("bytes_so_far").alias("bytes"),
        F.col("digest_so_far").alias("digest"))
    return responses.unionByName(revisits)


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and describe each record."""
    path = f"{new_work_dir(spark, 'warc')}/archives"
    write_archives(plan_records(read_table(spark, data_dir, "pages")), path)

    def page(urn: str) -> Column:
        return F.regexp_extract(urn, r"<urn:page:(-?[0-9]+)>", 1).cast("long")

    return summarise(read_archives(spark, path)).select(
        page("record_id").alias("page_id"), F.col("bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"))
