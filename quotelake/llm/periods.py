"""Periodic stretches of words: passages that repeat themselves over and over.

Stretches with a short period are detected directly. Longer periods come from string
synchronising sets: at the scales 8, 16, 32, … words, a hash of the words that follow
selects some places of the text, by the same rule wherever the same words stand. In a
stretch that repeats, the selected places repeat as well, so two neighbouring ones with
equal words ahead propose the period, which is then checked word by word. Places inside
stretches found at a smaller scale take no part, as they would all look alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_REPEATS = 4
# Periods below the first scale are detected directly.
_FIRST_SCALE = 8
_WORDS_AT_ONCE = 1 << 20
_NEVER = np.uint64(2**64 - 1)
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _mixed(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """A hash of two hashes in their order."""
    both = one * np.uint64(0x9E3779B97F4A7C15) + other
    both = (both ^ (both >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return both ^ (both >> np.uint64(29))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each place on."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _short_period(codes: np.ndarray, period: int) -> np.ndarray:
    """(start, length, period) of the stretches in which words ``period`` apart are equal."""
    same = np.concatenate([[False], codes[:-period] == codes[period:], [False]])
    starts, ends = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2).T
    return np.stack([starts, ends - starts + period, np.full(len(starts), period)], axis=1)


def _widened(codes: np.ndarray, place: int, period: int) -> tuple[int, int]:
    """Start and length of the longest stretch around ``place`` in which words ``period`` apart
    are equal. ``codes`` begins and ends with words that occur nowhere else."""
    def reach(one: np.ndarray, other: np.ndarray) -> int:
        done, size = 0, period
        while True:
            ahead = other[done:done + size]
            apart = np.flatnonzero(one[done:done + len(ahead)] != ahead)
            if len(apart):
                return done + int(apart[0])
            done, size = done + size, 2 * size
    right = reach(codes[place:], codes[place + period:])
    left = reach(codes[place + period - 1::-1], codes[place - 1::-1])
    return place - left, left + right + period


def _at_scale(codes: np.ndarray, names: np.ndarray, scale: int, known: np.ndarray) -> np.ndarray:
    """Stretches with a period from ``scale`` to twice that. ``names`` hashes the ``scale`` words from
    each place on; ``known`` has the stretches with shorter periods."""
    inside = known[(known[:, 2] * 4 <= scale) & (known[:, 1] >= scale)]
    steps = np.zeros(len(names) + 1, dtype=np.int64)
    np.add.at(steps, inside[:, 0], 1)
    np.add.at(steps, inside[:, 0] + inside[:, 1] - scale + 1, -1)
    marks = np.where(np.cumsum(steps[:-1]) > 0, _NEVER, names)
    least = _least(marks, scale + 1)
    chosen = np.flatnonzero((least != _NEVER) & ((least == marks[:-scale]) | (least == marks[scale:])))
    ahead = _mixed(names[chosen], names[chosen + scale])
    order = np.argsort(ahead, kind="stable")
    chosen, ahead = chosen[order], ahead[order]
    apart = np.diff(chosen)
    pairs = np.flatnonzero((ahead[1:] == ahead[:-1]) & (apart >= scale) & (apart < 2 * scale))
    found, last, end = [], 0, 0
    for period, place in sorted(zip(apart[pairs].tolist(), chosen[pairs].tolist(), strict=True)):
        if period != last or place + period > end:
            start, length = _widened(codes, place, period)
            found.append((start, length, period))
            last, end = period, start + length
    return np.array(found, dtype=np.int64).reshape(-1, 3)


def stretches(codes: np.ndarray, longest: int) -> np.ndarray:
    """(start, length, period) of every maximal stretch of at least ``MIN_WORDS`` words and
    ``MIN_REPEATS`` of its smallest period, by start and period.

    ``codes`` numbers the words, with a number of its own before, between and after texts, the
    longest of which has ``longest`` words.
    """
    def whole(found: np.ndarray) -> np.ndarray:
        return found[found[:, 1] >= np.maximum(MIN_WORDS, MIN_REPEATS * found[:, 2])]
    found = np.concatenate([whole(_short_period(codes, period)) for period in range(1, min(_FIRST_SCALE, len(codes)))])
    names, scale = _mixed(codes.astype(np.uint64), np.uint64(1)), 1
    while MIN_REPEATS * scale <= longest:
        if scale >= _FIRST_SCALE:
            found = np.concatenate([found, whole(_at_scale(codes, names, scale, found))])
        names, scale = _mixed(names[:-scale], names[scale:]), 2 * scale
    # Multiples of a period give the same stretch again.
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    found = found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))[:len(found)]]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapsed(texts: list[list[bytes]]) -> Iterator[tuple[list[dict], bytes]]:
    """The runs of each text, given as words, and the text without their repetitions."""
    numbers: dict[bytes, int] = {}
    parts, starts, place = [[0]], [], 1
    for k, words in enumerate(texts, 1):
        starts.append(place)
        # Words have odd numbers and borders even ones.
        parts += [[numbers.setdefault(word, 2 * len(numbers) + 1) for word in words], [2 * k]]
        place += len(words) + 1
    codes = np.fromiter((code for part in parts for code in part), dtype=np.int64, count=place)
    found = stretches(codes, max(map(len, texts)))
    bounds = np.searchsorted(found[:, 0], [*starts, place])
    for words, first, a, b in zip(texts, starts, bounds[:-1], bounds[1:], strict=True):
        runs = [{"start": start - first, "length": length, "period": period} for start, length, period in found[a:b].tolist()]
        if runs:
            stays = np.ones(len(words), dtype=bool)
            for run in runs:
                stays[run["start"] + run["period"]:run["start"] + run["length"]] = False
            words = compress(words, stays.tolist())
        yield runs, b" ".join(words)


def without_repetitions(docs: DataFrame) -> DataFrame:
    """Find and collapse the periodic runs of every text of ``docs`` (doc_id, text).

    Returns for each row doc_id, n_words, runs and text. A run is a stretch of words, numbered
    from 0, that no neighbouring word extends; it has at least six words and four of its smallest
    periods. Of every run only the first period stays in ``text``, whose words are joined by one
    space. Null texts count as empty and have no runs; repeated rows stay repeated.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def portion(ids: list[int], texts: list[list[bytes]]) -> pa.RecordBatch:
            runs, left = zip(*_collapsed(texts), strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(map(len, texts), pa.int64()), pa.array(runs, _RUNS),
                 pa.array(left, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "runs", "text"])
        for batch in batches:
            ids, texts, held = [], [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids.append(doc_id)
                texts.append(text.split())
                held += len(texts[-1])
                if held >= _WORDS_AT_ONCE:
                    yield portion(ids, texts)
                    ids, texts, held = [], [], 0
            if ids:
                yield portion(ids, texts)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(
        collapse, "doc_id long, n_words long, runs array<struct<start long, length long, period long>>, text string")
