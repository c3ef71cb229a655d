"""Split of the padded share-type label of a composition line.

A label such as 'ON  EJ  NM' carries the share class (ON), an optional class
suffix (EJ) and the governance tier (NM). The rules below reproduce the
historical parser exactly, quirks included:

* tail = text after the last space (the whole label when it has none);
* rest = the label with every occurrence of tail removed, trimmed;
* an empty rest means there is no tier and the tail is the base; otherwise
  the tail is the tier and rest is the base;
* double spaces in the base collapse once, left to right, and the base is
  split on single spaces: the first token is the class and the second is the
  suffix only when there are exactly two tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _parts(label: Column) -> tuple[Column, Column, Column]:
    tail = F.substring_index(label, " ", -1)
    rest = F.trim(F.when(tail == "", label).otherwise(F.replace(label, tail, F.lit(""))))
    has_tier = rest != ""
    base = F.when(has_tier, rest).otherwise(tail)
    tokens = F.split(F.replace(base, F.lit("  "), F.lit(" ")), " ")
    return tail, has_tier, tokens


def share_class(label: Column) -> Column:
    _, _, tokens = _parts(label)
    return F.when(label != "", F.get(tokens, 0))


def class_suffix(label: Column) -> Column:
    _, _, tokens = _parts(label)
    return F.when((label != "") & (F.size(tokens) == 2), F.get(tokens, 1))


def governance_tier(label: Column) -> Column:
    tail, has_tier, _ = _parts(label)
    return F.when((label != "") & has_tier, tail)


def split_label(label: Column) -> list[Column]:
    """The three label parts as aliased columns."""
    return [share_class(label).alias("share_class"),
            class_suffix(label).alias("class_suffix"),
            governance_tier(label).alias("governance_tier")]
