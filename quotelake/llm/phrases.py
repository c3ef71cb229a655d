"""Collocations: phrases whose words occur together more often than apart.

Phrases are counted in three passes, of one word, of two, and of three or more, each
looking only at places whose parts were frequent in the pass before. Before pairs are
counted by their text, they are counted by a number of 30 bits, which takes few bytes, so
that most rare pairs are never exchanged as text. The counts of all lengths then form one stream. Sorted by prefix, every phrase follows its own first
parts, and sorted by suffix its last parts, so a single merge over each order finds
the counts of the parts and the most frequent extension without any lookup table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.hash_filter import SLOTS, slot_filter
from quotelake.session import checkpointed

MAX_WORDS = 5
MIN_COUNT = 100
BEST = 2000
# Words whose phrases a task counts before it hands the counts on.
WORDS_AT_ONCE = 1 << 20
_MARKS = b".,;:!?\n\v\f\r"
# Upper-case letters become lower-case ones, and every mark between pieces a full stop.
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + _MARKS, bytes(range(97, 123)) + b"." * len(_MARKS))
_STOP = b"."
# Pairs of words are numbered in so many shares of so many numbers each.
_SHARES, _SHARE_BITS = 1 << 10, 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _tokens(text: bytes) -> list[bytes]:
    """Words in lower case, with a full stop between pieces and at the end."""
    return text.translate(_PLAIN).replace(_STOP, b" . ").split() + [_STOP]


def _slot(lang: str, phrase: bytes, slots: int) -> int:
    return xxhash.xxh64_intdigest(phrase, xxhash.xxh32_intdigest(lang)) % slots


def _portions(batches: Iterator[pa.RecordBatch], words_at_once: int) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """The texts of a task as (lang, words, codes), for about ``words_at_once`` words at a time.
    ``codes`` has the number in ``words`` of the word at every place, 0 being a stop."""
    numbers: dict[str, dict[bytes, int]] = {}
    places: dict[str, list[np.ndarray]] = {}

    def held_texts() -> Iterator[tuple[str, list[bytes], np.ndarray]]:
        for lang, parts in places.items():
            yield lang, list(numbers[lang]), np.concatenate(parts)
        numbers.clear()
        places.clear()

    held = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            known = numbers.setdefault(lang, {_STOP: 0})
            codes = np.array([known.setdefault(word, len(known)) for word in _tokens(text)], dtype=np.int32)
            places.setdefault(lang, []).append(codes)
            held += len(codes)
            if held >= words_at_once:
                yield from held_texts()
                held = 0
    yield from held_texts()


def _pair_numbers(lang: str, words: list[bytes], codes: np.ndarray) -> np.ndarray:
    """A number of 30 bits for the word at every place but the last with the next one."""
    seed = xxhash.xxh32_intdigest(lang)
    hashes = np.array([xxhash.xxh64_intdigest(word, seed) for word in words], dtype=np.uint64)[codes]
    return ((hashes[:-1] * _ODD + hashes[1:]) * _ODD >> np.uint64(34)).astype(np.int64)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def _pair_filter(docs: DataFrame, min_count: int, words_at_once: int, slots: int) -> np.ndarray:
    """The slots of all pairs of words that may occur ``min_count`` times, as an array of fixed size.

    Different pairs can have the same number, so a rare one may pass, but no frequent one is missed.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, codes in _portions(batches, words_at_once):
            pairs = _pair_numbers(lang, words, codes)[(codes[:-1] > 0) & (codes[1:] > 0)]
            number, count = np.unique(pairs, return_counts=True)
            cells = np.stack([number & (1 << _SHARE_BITS) - 1, count]).astype("<u4").view(np.uint8).reshape(2, -1, 4)
            share, start = np.unique(number >> _SHARE_BITS, return_index=True)
            # Bytes of equal weight stand together, as most are zero and then take no room.
            data = [cells[:, a:b].transpose(0, 2, 1).tobytes() for a, b in zip(start, [*start[1:], len(number)], strict=True)] if len(share) else []
            yield pa.RecordBatch.from_arrays([pa.array(share, pa.int64()), pa.array(data, pa.binary())], names=["share", "cells"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, at = np.zeros(1 << _SHARE_BITS, dtype=np.int64), 0

        def frequent() -> pa.RecordBatch:
            found = np.flatnonzero(total >= min_count) + (at << _SHARE_BITS)
            return pa.RecordBatch.from_arrays([pa.array(found % slots, pa.int64())], names=["slot"])
        for batch in batches:
            for share, data in zip(batch["share"].to_pylist(), batch["cells"].to_pylist(), strict=True):
                if share != at:
                    yield frequent()
                    total[:], at = 0, share
                planes = np.frombuffer(data, dtype=np.uint8).reshape(2, 4, -1)
                number, count = np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u4")[:, :, 0]
                total[number] += count
        yield frequent()
    cells = _texts(docs).mapInArrow(packed, "share long, cells binary").repartition("share").sortWithinPartitions("share")
    return slot_filter(cells.mapInArrow(summed, "slot long"), slots)


def _counted(words: list[bytes], codes: np.ndarray, lengths: range, frequent: Callable[[bytes], bool],
             likely: np.ndarray | None = None) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """The phrases of each length with their counts. ``codes`` has the number in ``words`` of the
    word at every place, 0 being a stop; ``frequent`` tells which shorter phrases can be part of one,
    and ``likely`` at which places a pair of words can be frequent.
    The phrase without words is counted before every word."""
    known, texts, count = codes.astype(np.int64), words[1:], np.bincount(codes, minlength=len(words))[1:]
    if 0 in lengths:
        yield [b""], count.sum(keepdims=True)
    for size in range(1, lengths[-1] + 1):
        if size > 1:
            # A phrase is counted where both its parts of one word less are known.
            both = (known[:-1] > 0) & (known[1:] > 0)
            places = np.flatnonzero(both & likely if size == 2 and likely is not None else both)
            pairs = known[places] * (len(texts) + 1) + known[places + 1]
            _, first, number, count = np.unique(pairs, return_index=True, return_inverse=True, return_counts=True)
            texts = [b" ".join([words[code] for code in codes[at:at + size].tolist()]) for at in places[first].tolist()]
            known = np.zeros_like(known[1:])
            known[places] = number + 1
        if size >= lengths[0]:
            yield texts, count
        else:
            known = np.where(np.array([False, *map(frequent, texts)])[known], known, 0)


def _counts(docs: DataFrame, lengths: range, words_at_once: int, frequent: np.ndarray | None = None,
            pairs: np.ndarray | None = None) -> DataFrame:
    """(lang, phrase, count) of all phrases whose shorter parts pass the filter ``frequent``, and whose pairs of words pass ``pairs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, codes in _portions(batches, words_at_once):
            likely = None if pairs is None else pairs[_pair_numbers(lang, words, codes) % len(pairs)]
            for texts, count in _counted(words, codes, lengths,
                                         lambda phrase, lang=lang: frequent[_slot(lang, phrase, len(frequent))], likely):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(texts), pa.string()), pa.array(texts, pa.binary()).cast(pa.string()),
                     pa.array(count, pa.int64())], names=["lang", "phrase", "count"])
    return _texts(docs).mapInArrow(count, "lang string, phrase string, count long").groupBy("lang", "phrase").agg(
        F.sum("count").alias("count"))


def _filter(phrases: DataFrame, slots: int) -> np.ndarray:
    """The slots of the given phrases, as an array of fixed size."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_slot(lang, phrase.encode(), slots) for lang, phrase in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], names=["slot"])
    slot = phrases.select("lang", "phrase").mapInArrow(hashed, "slot long")
    return slot_filter(slot, slots)


def _merged(phrases: DataFrame, order: str, parts: str) -> DataFrame:
    """Merge the counts of all lengths in one order of words.

    ``words`` holds the words in that order, with ``count``. Adds ``parts``, the counts of the
    first 1, 2, … words, and raises ``extended`` to the count of the most frequent phrase of one word more.
    """
    columns = phrases.columns

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The phrases that the current one begins with, each a part of the next.
        open_parts: list[dict] = []
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                words = row[order]
                while open_parts and (open_parts[-1]["lang"] != row["lang"] or open_parts[-1][order] != words[:len(open_parts)]):
                    done.append(open_parts.pop())
                row[parts] = [part["count"] for part in open_parts]
                if open_parts:
                    open_parts[-1]["extended"] = max(open_parts[-1]["extended"], row["count"])
                open_parts.append(row)
            yield pa.RecordBatch.from_pylist(done, schema)
        yield pa.RecordBatch.from_pylist(open_parts, schema)
    kinds = {"lang": pa.string(), "phrase": pa.string(), "count": pa.int64(), "extended": pa.int64(),
             "forward": pa.list_(pa.string()), "backward": pa.list_(pa.string()),
             "left": pa.list_(pa.int64()), "right": pa.list_(pa.int64())}
    schema = pa.schema([(name, kinds[name]) for name in (*columns, parts)])
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in phrases.schema)
    ordered = phrases.repartitionByRange("lang", F.col(order)[0]).sortWithinPartitions("lang", order)
    return ordered.mapInArrow(merge, f"{fields}, `{parts}` array<bigint>")


def _scored(phrases: DataFrame) -> DataFrame:
    """Add a, l, r and score by the cut that scores lowest; ``n`` is the number of words of the language."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                # Python's integers are exact at any size. The part after k words has the count right[-k].
                best, k = min((1000 * row["count"] * row["n"] // (row["left"][k] * row["right"][-k - 1]), k)
                              for k in range(len(row["left"])))
                rows.append({"lang": row["lang"], "phrase": row["phrase"], "a": row["count"], "l": row["left"][k],
                             "r": row["right"][-k - 1], "n": row["n"], "score": best})
            yield pa.RecordBatch.from_pylist(rows, schema)
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), *((c, pa.int64()) for c in ("a", "l", "r", "n", "score"))])
    return phrases.mapInArrow(score, "lang string, phrase string, a long, l long, r long, n long, score long")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                 words_at_once: int = WORDS_AT_ONCE, filter_slots: int = SLOTS) -> DataFrame:
    """Phrases of 2 to ``max_words`` words that occur at least ``min_count`` times in a language.

    ``docs`` has lang (null: ``und``) and text (null: empty). Words are in lower case (A to Z) and
    phrases end at punctuation and line breaks. Returns lang, phrase, a (its occurrences), l and r
    (those of its two parts), n (words of the language) and score, 1000 * a * n / (l * r) rounded
    down, for the cut with the lowest score. A phrase that never occurs but inside a longer one is
    left out. Repeated rows count each time; a language without frequent phrases has no rows.
    """
    often = F.col("count") >= min_count
    words = checkpointed(_counts(docs, range(2), words_at_once).where(often | (F.col("phrase") == "")))
    totals = words.where(F.col("phrase") == "").select("lang", F.col("count").alias("n"))
    stream = words.where(F.col("phrase") != "")
    pairs = _pair_filter(docs, min_count, words_at_once, filter_slots)
    for lengths in (range(2, 3), range(3, max_words + 1)):
        if lengths:
            longer = _counts(docs, lengths, words_at_once, _filter(stream, filter_slots), pairs)
            stream = stream.unionByName(checkpointed(longer.where(often)))
    forward = F.split("phrase", " ")
    stream = stream.select("lang", "phrase", "count", F.lit(0).cast("long").alias("extended"),
                           forward.alias("forward"), F.reverse(forward).alias("backward"))
    both = _merged(_merged(stream, "forward", "left"), "backward", "right")
    whole = both.where((F.size("forward") > 1) & (F.col("extended") < F.col("count")))
    return _scored(whole.join(totals, "lang").select("lang", "phrase", "count", "n", "left", "right"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of each language in all documents, ranked from 1."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
            .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= BEST)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
