"""Question templates: texts with numbers, names and units as typed slots."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import xxhash

WINDOW = 8
# A window says something about its source only if half of it is literal text.
LEAST_LITERAL = WINDOW // 2

# Words that count as a unit when they follow a number.
UNITS = frozenset(
    "mm cm m km in inch inches ft foot feet yd yard yards mi mile miles mg g kg t ton tons tonne tonnes oz ounce "
    "ounces lb lbs pound pounds ml cl l liter liters litre litres gallon gallons s sec second seconds min minute "
    "minutes h hr hour hours day days week weeks month months year years cent cents dollar dollars euro euros usd eur "
    "percent degree degrees celsius fahrenheit kmh mph w kw kwh v j kj cal kcal hz khz mhz ghz kb mb gb tb".split())

# Words, numbers, and the marks that end a run of names.
_TOKEN = re.compile(r"[^\W\d_]+|\d+(?:[.,]\d+)*|[.,;:!?\n]")
_MARKS = frozenset(".,;:!?\n")
_MOST_CACHED = 500_000
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, 2 * k + 1, 1 << 64) for k in range(WINDOW)], np.uint64)


def _code(token: str) -> int:
    return xxhash.xxh64_intdigest(token)


NUMBER, NAME, UNIT, MARK = (_code(slot) for slot in ("<number>", "<name>", "<unit>", "<mark>"))
_UNIT_WORDS = np.sort(np.array([_code(word) for word in UNITS], np.uint64))


class _Codes(dict):
    """Code of each token, remembered: that of its slot type or of the word."""

    def __missing__(self, token: str) -> int:
        if len(self) >= _MOST_CACHED:
            self.clear()
        first, word = token[0], token.lower()
        named = first != word[0] and not token.isupper()
        code = self[token] = (MARK if token in _MARKS else NUMBER if first.isdecimal() else NAME if named
                              else _code(word))
        return code


_codes = _Codes()
# Powers of an odd number have an inverse modulo 2^64, so sums from the start of a text give the hash of any part.
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class Windows:
    """Windows of a text: position, template hash, and its slots as
    ``offset:value`` strings."""

    position: np.ndarray
    hash: np.ndarray
    slots: list[list[str]]


def template_windows(text: str | None, known: np.ndarray | None = None) -> Windows:
    """Windows of ``WINDOW`` consecutive template tokens of a text.

    A capitalised word is a name, also at the start of a sentence, unless it is all in
    capitals, as in a shouted text. Names in a row are one slot, so that a name may be
    replaced by one of more words. Windows with too little literal text are left out, as
    are, with ``known`` (sorted hashes), those whose hash is not in it. A text shorter than
    a window has none.
    """
    tokens = _TOKEN.findall(text or "")
    codes = np.fromiter(map(_codes.__getitem__, tokens), np.uint64, len(tokens))
    numbers = codes == NUMBER
    if numbers.any():
        after = np.flatnonzero(numbers[:-1]) + 1
        codes[after[np.isin(codes[after], _UNIT_WORDS)]] = UNIT
    kept, names = codes != MARK, codes == NAME
    kept[1:] &= ~(names[1:] & names[:-1])
    places = np.flatnonzero(kept)
    codes = codes[places]
    count = len(codes) - WINDOW + 1
    if count < 1:
        return Windows(np.empty(0, np.int64), np.empty(0, np.uint64), [])
    hashes = np.zeros(count, np.uint64)
    for k, factor in enumerate(_FACTORS):
        hashes += codes[k:k + count] * factor

    def value(at: int) -> str:
        start = end = places[at]
        while end < len(tokens) and names[end]:
            end += 1
        return " ".join(tokens[start:max(end, start + 1)])

    position, slots = [], []
    for at in _known(hashes, known):
        held = [k for k in range(WINDOW) if codes[at + k] in (NUMBER, NAME, UNIT)]
        if WINDOW - len(held) >= LEAST_LITERAL:
            position.append(at)
            slots.append([f"{k}:{value(at + k)}" for k in held])
    position = np.array(position, np.int64)
    return Windows(position, hashes[position], slots)


def _known(hashes: np.ndarray, known: np.ndarray | None) -> np.ndarray:
    if known is None:
        return np.arange(len(hashes))
    if not len(known):
        return np.empty(0, np.int64)
    return np.flatnonzero(known[np.searchsorted(known, hashes).clip(max=len(known) - 1)] == hashes)


def literal_tokens(text: str | None) -> list[str]:
    """Words and numbers of a text, whatever their case and the marks between them."""
    return [token for token in _TOKEN.findall((text or "").lower()) if token not in _MARKS]


def literal_windows(tokens: list[str], lengths: list[int], known: np.ndarray | None = None) -> Windows:
    """Windows of each of ``lengths`` consecutive tokens, without slots."""
    codes = np.fromiter(map(_code, tokens), np.uint64, len(tokens))
    steps = np.full((2, len(tokens) + 1), [[_BASE], [_BACK]], np.uint64)
    steps[:, 0] = 1
    power, back = np.cumprod(steps, axis=1, dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * power[:-1], dtype=np.uint64)])
    positions, found = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for length in lengths:
        if 0 < length <= len(tokens):
            hashes = (sums[length:] - sums[:-length]) * back[:len(sums) - length] + np.uint64(_code(f"<{length}>"))
            at = _known(hashes, known)
            positions.append(at)
            found.append(hashes[at])
    position = np.concatenate(positions)
    return Windows(position, np.concatenate(found), [[] for _ in position])
