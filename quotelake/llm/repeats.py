"""Removal of passages that repeat across documents.

Texts are split into the clauses of each line, and neighbouring clauses are joined into
units of at least ``MIN_WORDS`` words, one from each clause on and one up to each clause,
so that a repeated passage is covered to both its ends. Units are normalised and grouped
by digest over all documents; the earliest occurrence, by document id and place, is kept
and later ones are removed. Only clauses that occur more than once can be part of one, so
these are found first. Set phrases gathered from here and there are no unit elsewhere and
stay. Offsets are always those of the original text, in code points.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.hash_filter import SLOTS, slot_filter
from quotelake.operators.joins import join_bounded
from quotelake.session import checkpointed

MIN_WORDS = 30
_CLAUSE = re.compile(r"[^.!?,;:\n]+[.!?,;:]*")
_WORD = re.compile(r"\w+")
_ROWS = 100_000
_COLUMNS = ["doc_id", "number", "start", "end", "words", "digest"]


def _clauses(text: str | None) -> Iterator[tuple[int, int, int, str]]:
    """Start, end, number of words and normalised text of every clause with a word."""
    for clause in _CLAUSE.finditer(text or ""):
        words = _WORD.findall(clause[0].lower())
        if words:
            yield clause.start(), clause.end(), len(words), " ".join(words)


def _joined(ends: list[int], least: int) -> set[tuple[int, int]]:
    """First and last clause of every unit: the fewest clauses with ``least`` words from each
    clause on, and up to each clause. ``ends`` counts the words up to each clause, from 0."""
    count = len(ends) - 1
    ahead = ((k, bisect_left(ends, ends[k] + least) - 1) for k in range(count))
    behind = ((bisect_right(ends, ends[k + 1] - least) - 1, k) for k in range(count))
    return {(first, last) for first, last in (*ahead, *behind) if 0 <= first and last < count}


def text_units(text: str | None, least: int = 3, repeated: np.ndarray | None = None) -> Iterator[tuple[int, int, int, int, int]]:
    """Number of the first word, start, end, words and signed 64-bit digest of every unit.

    Units differ neither by case nor by white space or punctuation. A text of fewer than
    ``least`` words has none. With ``repeated``, a filter of clause digests, only units
    whose clauses all pass it are listed.
    """
    number, stretches = 0, [[]]
    for start, end, words, plain in _clauses(text):
        if repeated is None or repeated[xxhash.xxh64_intdigest(plain) % len(repeated)]:
            stretches[-1].append((number, start, end, words, plain))
        elif stretches[-1]:
            stretches.append([])
        number += words
    for clauses in stretches:
        ends, places = [0], [0]
        for *_, words, plain in clauses:
            ends.append(ends[-1] + words)
            places.append(places[-1] + len(plain) + 1)
        if ends[-1] >= least:
            whole = " ".join(clause[-1] for clause in clauses)
            for first, last in sorted(_joined(ends, least)):
                digest = xxhash.xxh64_intdigest(whole[places[first]:places[last + 1] - 1])
                yield (clauses[first][0], clauses[first][1], clauses[last][2], ends[last + 1] - ends[first],
                       digest - ((digest >> 63) << 64))


def _repeated_clauses(docs: DataFrame) -> np.ndarray:
    """A filter of the clauses that occur more than once."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"].to_pylist():
                found = np.array([xxhash.xxh64_intdigest(plain) for *_, plain in _clauses(text)], dtype=np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["digest"])
    often = docs.select("text").mapInArrow(digests, "digest long").groupBy("digest").count().where("count > 1")
    # The remainder of the digest read without sign, as in ``text_units``.
    return slot_filter(often.select(F.col("digest").bitwiseAND(SLOTS - 1).alias("slot")))


def _units(docs: DataFrame, least: int) -> DataFrame:
    repeated = _repeated_clauses(docs)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                for unit in text_units(text, least, repeated):
                    rows.append((doc_id, *unit))
                    if len(rows) == _ROWS:
                        yield pd.DataFrame(rows, columns=_COLUMNS)
                        rows = []
            yield pd.DataFrame(rows, columns=_COLUMNS)
    return docs.select("doc_id", "text").mapInPandas(
        split, "doc_id long, number long, start long, end long, words long, digest long")


def repeated_stretches(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Stretches to remove from ``docs`` (doc_id, text).

    Returns doc_id, start, end, words and kept_doc_id, the document that keeps
    the earliest occurrence. Stretches that follow different documents may overlap.
    Null and empty texts have no units. Rows that repeat a doc_id and text count as
    one document.
    """
    units = checkpointed(_units(docs.where(F.col("doc_id").isNotNull()), min_words))
    place = F.struct("doc_id", "number")
    first = (units.groupBy("digest", "words").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where(F.col("first") != F.col("last")).drop("last"))
    # Joined by digest alone, ``first`` is dealt out anew, which lets Spark split the rows of a very common unit.
    later = units.join(first.drop("words"), "digest").where(place != F.col("first"))
    # Units of one stretch lie as far apart as in the document they repeat, with no word between them.
    later = later.select("doc_id", "number", "start", "end", (F.col("number") + F.col("words")).alias("next"),
                         F.col("first.doc_id").alias("kept_doc_id"), (F.col("number") - F.col("first.number")).alias("shift"))
    order = Window.partitionBy("doc_id", "kept_doc_id", "shift").orderBy("number", "next")
    reached = F.max("next").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (later.withColumn("apart", F.coalesce(F.col("number") > reached, F.lit(False)).cast("long"))
            .withColumn("stretch", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "kept_doc_id", "shift", "stretch").agg(
                F.min("start").alias("start"), F.max("end").alias("end"),
                (F.max("next") - F.min("number")).alias("words"))
            .select("doc_id", "start", "end", "words", "kept_doc_id"))


def _cut(text: Column, spans: Column) -> Column:
    @F.pandas_udf("struct<text string, kept array<struct<start long, end long>>>")
    def apply(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        rows = []
        for text, gaps in zip(texts, removed, strict=True):
            kept, done = [], 0
            for gap in sorted(gaps if gaps is not None else [], key=lambda g: g["start"]):
                kept.append((done, gap["start"]))
                done = max(done, gap["end"])
            kept = [(a, b) for a, b in (*kept, (done, len(text or ""))) if a < b]
            rows.append((None if text is None else "".join(text[a:b] for a, b in kept),
                         [{"start": a, "end": b} for a, b in kept]))
        return pd.DataFrame(rows, columns=["text", "kept"])
    return apply(text, spans)


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` (doc_id, text) with repeated stretches removed, and ``kept``: the
    original offsets of what is left."""
    gaps = repeated_stretches(docs, min_words).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("gaps"))
    cut = _cut(F.col("text"), F.col("gaps"))
    return join_bounded(docs.select("doc_id", "text"), gaps, ["doc_id"], "left").select("doc_id", cut.alias("cut")).select(
        "doc_id", "cut.text", "cut.kept")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that repeat earlier ones, and the original
    offsets of what is left."""
    return without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
