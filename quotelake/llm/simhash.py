"""SimHash fingerprints of word shingles."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 4
_SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of a text, repeats included.

    Words are runs without ASCII white space, with A-Z in lower case. A text
    with fewer words than a shingle is one shingle; one without words (or null)
    has fingerprint zero. A bit is set if more than half the shingle hashes
    have it.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    count = max(1, len(tokens) - words + 1)
    shingles = (map(b" ".join, zip(*(tokens[k:] for k in range(words)), strict=False))
                if len(tokens) >= words else iter([b" ".join(tokens)]))
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, count, _BLOCK):
        size = min(_BLOCK, count - at)
        hashes = np.fromiter((digest(s, _SEED) for _, s in zip(range(size), shingles)), np.uint64, size)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count).view(np.uint64)[0])


def fingerprints(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` of a text column, as a signed long with the same bits."""
    @F.pandas_udf("long")
    def apply(batch: pd.Series) -> pd.Series:
        values = [fingerprint(t, words) for t in batch]
        return pd.Series(np.array(values, np.uint64).view(np.int64))
    return apply(text)
