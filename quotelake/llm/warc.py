"""Web archives: writing captures to WARC files and reading them back.

Long records are split into segments. The reader groups the segments by the
record they continue, orders them by number, verifies the total length and
decodes the chunked transfer coding. Archives are written and read by Spark
alone, so they can lie in any storage that Spark reaches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import warc_format as warc
from quotelake.operators.joins import join_bounded
from quotelake.session import fresh_dir

SEGMENT_BYTES = 1 << 16
# Bound an archive file, as readers hold one at a time.
RECORDS_PER_FILE = 4096
BYTES_PER_FILE = 1 << 28
# Equal payloads from this size on are stored once.
MIN_REVISIT_BYTES = 100
_CAPTURE = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
            "payload_bytes long, payload binary, intact boolean")
_SEGMENT = "origin_id string, number long, total_length long, uri string, digest string, block binary"


def _members(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None,
             segment_bytes: int) -> Iterator[bytes]:
    common = {"WARC-Target-URI": " ".join((uri or "").split()), "WARC-Payload-Digest": f"sha256:{digest}",
              "Content-Type": "application/http;msgtype=response"}
    if refers_to:
        yield warc.frame({"WARC-Type": "revisit", "WARC-Record-ID": f"<{record_id}>", "WARC-Refers-To": f"<{refers_to}>",
                          "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", **common},
                         warc.revisit_block(len(payload)))
        return
    block = warc.response_block(payload)
    pieces = [block[at:at + segment_bytes] for at in range(0, len(block), segment_bytes)]
    for number, piece in enumerate(pieces, 1):
        fields = {"WARC-Type": "response", "WARC-Record-ID": f"<{record_id}>"}
        if number > 1:
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<{record_id}:{number}>",
                      "WARC-Segment-Origin-ID": f"<{record_id}>"}
        if len(pieces) > 1:
            fields["WARC-Segment-Number"] = number
        if number == len(pieces) > 1:
            fields["WARC-Segment-Total-Length"] = len(block)
        yield warc.frame(fields | common, piece)


def write_archives(captures: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one capture for each row of ``captures`` to archives in ``path``.

    Columns: record_id, uri, payload (text), digest (SHA-256 of the payload in
    hex) and refers_to, the record id that holds the same payload, or null.
    Record ids must be unique, as the format demands. An archive has at most
    ``BYTES_PER_FILE`` bytes of segments.
    """
    if not 0 < segment_bytes < 1 << 24:
        raise ValueError("a segment has from 1 byte to 16 MiB")

    def frame(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                # Spark's text files end every row with one byte, here a zero. The
                # last byte of a gzip member is the high byte of its length, also
                # zero for any segment, and is left to it.
                yield pd.DataFrame({"member": [m[:-1] for m in _members(
                    row.record_id, row.uri, (row.payload or "").encode(), row.digest, row.refers_to, segment_bytes)]})
    framed = captures.select("record_id", "uri", "payload", "digest", "refers_to").mapInPandas(frame, "member binary")
    (framed.select(F.col("member").cast("string")).write.option("lineSep", "\0")
     .option("maxRecordsPerFile", min(RECORDS_PER_FILE, BYTES_PER_FILE // segment_bytes)).text(path))


def _bare(value: str | None) -> str | None:
    return value.strip("<>") if value else None


def _capture(record_id, kind, uri, refers_to, digest, length, payload):
    digest = (digest or "").removeprefix("sha256:")
    intact = kind == "revisit" or payload is not None and hashlib.sha256(payload).hexdigest() == digest
    return record_id, kind, uri, refers_to, digest, length if payload is None else len(payload), payload, intact


def _whole_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in _CAPTURE.split(", ")]
    for batch in batches:
        for archive in batch["content"]:
            rows = []
            for fields, block in warc.read_records(archive):
                kind = fields.get("warc-type")
                if kind not in ("response", "revisit") or "warc-segment-number" in fields:
                    continue
                length = int(warc.split_response(block)[0].get("content-length", 0)) if kind == "revisit" else None
                rows.append(_capture(_bare(fields["warc-record-id"]), kind, fields.get("warc-target-uri"),
                                     _bare(fields.get("warc-refers-to")), fields.get("warc-payload-digest"), length,
                                     None if kind == "revisit" else warc.payload_of(block)))
            yield pd.DataFrame(rows, columns=names)


def _segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [field.split()[0] for field in _SEGMENT.split(", ")]
    for batch in batches:
        for archive in batch["content"]:
            yield pd.DataFrame([(
                _bare(fields.get("warc-segment-origin-id") or fields["warc-record-id"]), int(fields["warc-segment-number"]),
                int(fields.get("warc-segment-total-length", 0)), fields.get("warc-target-uri"),
                fields.get("warc-payload-digest"), block)
                for fields, block in warc.read_records(archive) if "warc-segment-number" in fields], columns=names)


def _reassemble(parts: pd.DataFrame) -> pd.DataFrame:
    parts = parts.drop_duplicates("number").sort_values("number")
    block = b"".join(parts["block"])
    complete = parts["number"].tolist() == list(range(1, len(parts) + 1)) and len(block) == parts["total_length"].max()
    first = parts.iloc[0]
    row = _capture(first["origin_id"], "response", first["uri"], None, first["digest"], None,
                   warc.payload_of(block) if complete else None)
    return pd.DataFrame([row], columns=[field.split()[0] for field in _CAPTURE.split(", ")])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Captures in the archives of a folder, one row each.

    Columns: record_id, record_type (response or revisit), target_uri, refers_to,
    payload_digest (hex), payload_bytes, payload (null for revisits) and intact.
    A response that lacks a segment, has another total length than stated or
    breaks off inside a chunk comes back with a null payload and intact false.
    """
    archives = spark.read.format("binaryFile").load(path).select("content")
    segmented = archives.mapInPandas(_segments, _SEGMENT).groupBy("origin_id").applyInPandas(_reassemble, _CAPTURE)
    return archives.mapInPandas(_whole_records, _CAPTURE).unionByName(segmented)


def with_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``pages`` (page_id, url, html) with digest and refers_to, the smallest
    page_id with an equal payload of at least ``min_bytes``, null on that page."""
    hashed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")).withColumn(
        "digest", F.sha2("payload", 256))
    long_enough = hashed.where(F.octet_length("payload") >= min_bytes).select("page_id", "digest")
    first = long_enough.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    shared = first.where(F.col("refers_to") < F.col("last")).drop("last")
    revisits = long_enough.join(shared, "digest").where(F.col("page_id") != F.col("refers_to")).drop("digest").distinct()
    return join_bounded(hashed, revisits, ["page_id"], "left")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page in the session's shared folder and read it back."""
    return archived(spark.read.parquet(f"{data_dir}/pages.parquet"))


def archived(pages: DataFrame) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives and read them back, one row for each row.

    Rows that repeat a page_id, and those without one, have a running number in their record
    id and come back one by one. A row without a page_id is always a response.
    """
    spark = pages.sparkSession
    repeated = pages.groupBy("page_id").count().where("count > 1").select("page_id", F.lit(True).alias("repeated"))
    numbered = F.when(F.col("repeated") | F.col("page_id").isNull(), F.monotonically_increasing_id().cast("string"))
    rows = join_bounded(with_revisits(pages), repeated, ["page_id"], "left")
    folder = fresh_dir(spark, "archives")
    write_archives(rows.select(
        F.concat_ws(":", F.lit("urn:page"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), numbered).alias("record_id"),
        F.col("url").alias("uri"), "payload", "digest", F.concat(F.lit("urn:page:"), "refers_to").alias("refers_to")), folder)

    def page(record: str):
        return F.get(F.split(record, ":"), 2).try_cast("long")
    return read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "intact")
