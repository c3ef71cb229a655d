"""Exact duplicates, found by comparing complete texts.

Grace hashing: records are dealt by hash to buckets small enough for a table in the
memory of one task. A table that is full passes the contents it cannot hold on to
files, which are dealt out again by another hash, until every content has been
compared. Each task first matches the records it reads among themselves, so a text
with very many copies reaches its bucket once for each task, not once for each copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.session import fresh_dir

# Bytes of text that a task holds for comparison.
TABLE_BYTES = 64 << 20
_SPACE = b" \t\n\v\f\r"
_RECORDS = "row long, doc_id long, n_chars long, text_sha256 string, first long, content binary"
_MATCHES = "first long, same long, content binary"


def _records(docs: DataFrame, table_bytes: int) -> DataFrame:
    """Every row with the first equal one that its task has seen lately; only
    a row that is the first itself carries its content, the text without white space."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A dict is an open-addressing table that compares complete keys.
        seen: dict[bytes, int] = {}
        held = 0
        for batch in batches:
            firsts, contents, digests = [], [], []
            for row, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist(), strict=True):
                content = text.translate(None, _SPACE)
                first = seen.get(content)
                if first is None:
                    if held + len(content) > table_bytes:
                        seen, held = {}, 0
                    seen[content] = row
                    held += len(content)
                firsts.append(row if first is None else first)
                contents.append(content if first is None else None)
                digests.append(hashlib.sha256(content).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], batch["n_chars"], pa.array(digests, pa.string()),
                 pa.array(firsts, pa.int64()), pa.array(contents, pa.binary())],
                names=["row", "doc_id", "n_chars", "text_sha256", "first", "content"])
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                       F.char_length(text).cast("long").alias("n_chars"), text.cast("binary").alias("text")
                       ).mapInArrow(match, _RECORDS)


def _matched(bucketed: DataFrame, table_bytes: int) -> DataFrame:
    """``same``: the record of each partition that stands for this one's content. Where
    it is null the table was full, and the content is passed on."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table: dict[bytes, int] = {}
        room = table_bytes
        for batch in batches:
            same, rest = [], []
            for first, content in zip(batch["first"].to_pylist(), batch["content"].to_pylist(), strict=True):
                found = table.get(content)
                # The room never grows, so a content refused once is refused again.
                if found is None and (not table or len(content) <= room):
                    found = table[content] = first
                    room -= len(content)
                same.append(found)
                rest.append(content if found is None else None)
            yield pa.RecordBatch.from_arrays(
                [batch["first"], pa.array(same, pa.int64()), pa.array(rest, pa.binary())], names=["first", "same", "content"])
    return bucketed.mapInArrow(match, _MATCHES)


def _compared(records: DataFrame, folder: str, table_bytes: int) -> DataFrame:
    """(first, same) for all contents, equal ones having the same ``same``."""
    spark, paths = records.sparkSession, []
    while size := records.agg(F.sum(F.length("content") + 1)).first()[0]:
        level = len(paths)
        buckets = records.repartition(ceil(2 * size / table_bytes), F.xxhash64("content", F.lit(level)))
        paths.append(f"{folder}/{level}")
        _matched(buckets, table_bytes).write.parquet(paths[-1])
        records = spark.read.schema(_MATCHES).parquet(paths[-1]).where(F.col("same").isNull()).select("first", "content")
    if not paths:
        return spark.createDataFrame([], "first long, same long")
    return spark.read.schema(_MATCHES).parquet(*paths).where(F.col("same").isNotNull()).select("first", "same")


def exact_copies(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Groups of rows of ``docs`` (doc_id, text) with equal texts, white space aside.

    Returns a row for each row of ``docs``: doc_id, keep_id, group_size, kept and
    text_sha256, the digest of the text without white space. The row with the most
    characters in its original text is kept, of several that with the smallest
    doc_id (null last), and of rows that repeat a doc_id exactly one. A null text
    counts as empty.
    """
    folder = fresh_dir(docs.sparkSession, "exact_copies")
    _records(docs, table_bytes).write.parquet(f"{folder}/records")
    records = docs.sparkSession.read.schema(_RECORDS).parquet(f"{folder}/records")
    same = _compared(records.where(F.col("content").isNotNull()).select("first", "content"), f"{folder}/contents", table_bytes)
    rank = F.struct("n_chars", (-F.col("doc_id")).alias("id"), (-F.col("row")).alias("row"))
    parts = records.groupBy("first").agg(F.max(rank).alias("best"), F.count("*").alias("size")).join(same, "first")
    groups = parts.groupBy("same").agg(F.max("best").alias("best"), F.sum("size").alias("group_size"))
    # Rows are joined by the first equal one of their task, which no large group shares.
    chosen = parts.select("first", "same").join(groups, "same").select("first", "best", "group_size")
    return records.join(chosen, "first").select(
        "doc_id", (-F.col("best.id")).alias("keep_id"), "group_size", (F.col("row") == -F.col("best.row")).alias("kept"),
        "text_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
