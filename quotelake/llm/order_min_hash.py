"""Order MinHash fingerprints: sensitive to which words occur, how often and in
which order, and so to edit distance.

The k-mers are pairs of neighbouring words, numbered where one occurs again; words
of more than ``PIECE`` characters, as in scripts without spaces, are cut into pieces. A
hash deals them to ``BINS`` bins; each bin selects its two smallest, keeps them
in text order and hashes them as a tuple. Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS = 64
PIECE = 12
_BIN_SHIFT = 58
# A long holds a hash above and a word position below.
_PLACE_BITS = 26
_PLACE = (1 << _PLACE_BITS) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _with_place(code: Column, place: Column) -> Column:
    return code.bitwiseAND(~_PLACE).bitwiseOR(place.bitwiseAND(_PLACE))


def _bin(code: Column) -> Column:
    return F.shiftrightunsigned(code, _BIN_SHIFT)


def _starts(codes: Column, group: Callable[[Column], Column]) -> Column:
    """Indexes at which a new group starts in a sorted array."""
    return F.filter(F.sequence(F.lit(0), F.size(codes) - 1),
                    lambda i: (i == 0) | (group(F.get(codes, i)) != group(F.get(codes, i - 1))))


def _numbered(pairs: Column) -> Column:
    """Sorted word pairs with their occurrence numbers mixed in, sorted again."""
    def kmer(code: Column) -> Column:
        return F.shiftright(code, _PLACE_BITS)

    def occurrences(starts: Column) -> Column:
        runs = F.transform(starts, lambda start, k: F.sequence(
            F.lit(0), F.coalesce(F.get(starts, k + 1), F.size(pairs)) - start - 1))
        return F.flatten(runs)
    return F.sort_array(F.zip_with(pairs, _let(_starts(pairs, kmer), occurrences), lambda pair, number: _with_place(
        F.xxhash64(kmer(pair), number), pair)))


def _tuple(codes: Column, at: Column) -> Column:
    """Bin number and 32-bit tuple hash of the bin that starts at an index."""
    one, two = F.get(codes, at), F.get(codes, at + 1)
    early, late = one.bitwiseAND(_PLACE), two.bitwiseAND(_PLACE)
    a, b = F.shiftright(one, _PLACE_BITS), F.shiftright(two, _PLACE_BITS)
    paired = F.when(_bin(one) != _bin(two), F.xxhash64(a)).when(early <= late, F.xxhash64(a, b)).otherwise(F.xxhash64(b, a))
    return F.shiftleft(_bin(one), 32).bitwiseOR(F.coalesce(paired, F.xxhash64(a)).bitwiseAND(0xFFFFFFFF))


def order_min_hash(text: Column) -> Column:
    """Fingerprint of a text column: one long for each bin in use, by bin.

    Null is read as the empty text, whose only word is empty. Beyond 67 million
    words positions start again, which only affects the order within a tuple.
    """
    pieces = F.regexp_replace(F.coalesce(text, F.lit("")), r"([^\x20\x09-\x0D]{%d})(?=[^\x20\x09-\x0D])" % PIECE, "$1 ")
    words = F.split(pieces, r"[\x20\x09-\x0D]+")
    pairs = _let(words, lambda found: F.sort_array(F.transform(
        found, lambda word, k: _with_place(F.xxhash64(word, F.get(found, k + 1)), k.cast("long")))))
    return F.array_sort(_let(_let(pairs, _numbered), lambda codes: F.transform(
        _starts(codes, _bin), lambda at: _tuple(codes, at))))


def likeness(one: Column, other: Column) -> Column:
    """Share of bins, of those in use in either fingerprint, that agree."""
    bins = F.array_distinct(F.transform(F.concat(one, other), lambda code: F.shiftright(code, 32)))
    return F.size(F.array_intersect(one, other)) / F.size(bins)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as a string of ten hex digits for each bin in use."""
    return F.array_join(F.transform(fingerprint, lambda code: F.lower(F.lpad(F.hex(code), 10, "0"))), "")
