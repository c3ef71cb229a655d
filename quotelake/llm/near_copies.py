"""Near-duplicate documents by SimHash and multi-index hashing.

Two fingerprints that differ in at most ``max_bits`` bits must agree closely in
at least one of a few segments. The table of segment values is therefore probed
with the small Hamming ball around each segment of every fingerprint, and the
pairs it yields are kept only if their complete distance is within the limit.
The search is exact, and equal fingerprints are searched once.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.simhash import SHINGLE_WORDS, fingerprints
from quotelake.operators.pairs import connected_components
from quotelake.session import checkpointed

MAX_BITS = 4
# Fingerprints from which two wide segments need less work than three narrow
# ones: the latter have only about two million different values.
_WIDE_FROM = 1 << 26


def segments(max_bits: int, count: int) -> list[tuple[int, int, int]]:
    """Segments as (shift, width, radius) for ``count`` fingerprints.

    The radii sum to ``max_bits`` - segments + 1: a pair outside every ball
    would differ in more than ``max_bits`` bits.
    """
    n = 2 if count >= _WIDE_FROM or max_bits < 2 else 3
    ends = [64 * k // n for k in range(n + 1)]
    total = max_bits - n + 1
    radii = [total // n + (k < total % n) for k in range(n)] if total >= 0 else [0] * n
    return [(low, high - low, radius) for low, high, radius in zip(ends, ends[1:], radii, strict=False)]


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of ids whose fingerprints differ in at most ``max_bits`` bits.

    ``prints`` has one row per distinct fingerprint: id, fingerprint. A pair may
    come back once for each segment that finds it.
    """
    plan = segments(max_bits, prints.count())

    def value(shift: int, width: int):
        return F.shiftrightunsigned("fingerprint", shift).bitwiseAND((1 << width) - 1)

    table = prints.select(F.col("id").alias("b"), F.col("fingerprint").alias("other"), F.posexplode(
        F.array(*(value(shift, width) for shift, width, _ in plan))).alias("segment", "value"))

    def ball(shift: int, width: int, radius: int):
        flips = [sum(1 << bit for bit in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
        return F.transform(F.lit(flips).cast("array<bigint>"), lambda flip: value(shift, width).bitwiseXOR(flip))

    balls = F.array(*(ball(*segment) for segment in plan))
    probes = (prints.select(F.col("id").alias("a"), "fingerprint", F.posexplode(balls).alias("segment", "ball"))
              .select("a", "fingerprint", "segment", F.explode("ball").alias("value")))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    near = ((probes["segment"] == table["segment"]) & (probes["value"] == table["value"])
            & (F.col("fingerprint") < F.col("other")) & (distance <= max_bits))
    return probes.join(table, near).select("a", "b")


def near_copy_groups(docs: DataFrame, max_bits: int = MAX_BITS, words: int = SHINGLE_WORDS) -> DataFrame:
    """Near-copy group of every row of ``docs`` (doc_id, text).

    Returns doc_id, fingerprint (signed long) and component_id, the smallest
    doc_id that a chain of links reaches. Texts without words, null ones
    included, have fingerprint zero and are linked like any other. Repeated
    rows stay repeated.
    """
    prints = checkpointed(docs.select("doc_id", fingerprints(F.col("text"), words).alias("fingerprint")))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")))
    links = close_pairs(distinct.select("id", "fingerprint"), max_bits).toDF("src", "dst")
    groups = connected_components(links).select(F.col("vertex").alias("id"), "component")
    shared = (distinct.join(groups, "id", "left").where((F.col("copies") > 1) | F.col("component").isNotNull())
              .select("fingerprint", F.coalesce("component", "id").alias("component")))
    return prints.join(shared, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.coalesce("component", "doc_id").alias("component_id"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of all documents, fingerprints as 16 hex digits."""
    groups = near_copy_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
