"""Benchmark decontamination by question templates.

Numbers, names and units become typed slots, so that a benchmark question is
found again after its parameters were changed. Documents and benchmark items
are joined on the hashes of template windows. Windows that lie at about the same
distance from each other form one occurrence, so that words may have been added or
left out between them. It counts if it covers enough of the item and if equal values
of the item were replaced by equal values. Items too short for a template, or with
hardly any literal text, are looked for as a whole, word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm.templates import WINDOW, literal_tokens, literal_windows, template_windows
from quotelake.session import checkpointed

MIN_COVERAGE = 0.5
# Words that may be added or left out within one occurrence.
MOST_SHIFTED = WINDOW
# Benchmark windows whose hashes may travel to every task (8 bytes each).
# Beyond it every document window takes part in the shuffled join.
MOST_SHIPPED = 2_000_000
# How an item is read: as written, in lower case as in texts without or all in capitals, or as a whole.
WRITTEN, LOWERED, WHOLE = range(3)


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """Windows of every reading of ``benchmark`` (item_id, text)."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["item_id"], batch["text"], strict=True):
                tokens = literal_tokens(text)
                readings = {WRITTEN: template_windows(text), LOWERED: template_windows((text or "").lower())}
                if not len(readings[WRITTEN].position):
                    readings = {WHOLE: literal_windows(tokens, [len(tokens)])}
                for reading, found in readings.items():
                    if len(found.position):
                        yield pd.DataFrame({"item_id": key, "reading": reading, "length": len(tokens),
                                            "item_position": found.position, "hash": found.hash.view(np.int64),
                                            "item_slots": found.slots})
    kind = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", "text").dropDuplicates().mapInPandas(
        cut, f"item_id {kind}, reading int, length int, item_position long, hash long, item_slots array<string>").distinct()


def _document_windows(docs: DataFrame, lengths: list[int], known: np.ndarray | None) -> DataFrame:
    """Template windows of ``docs`` (doc_id, text), and literal ones of the given lengths."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["doc_id"], batch["text"], strict=True):
                kinds = [template_windows(text, known)]
                if lengths:
                    kinds.append(literal_windows(literal_tokens(text), lengths, known))
                for found in kinds:
                    if len(found.position):
                        yield pd.DataFrame({"doc_id": key, "position": found.position,
                                            "hash": found.hash.view(np.int64), "slots": found.slots})
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(cut, f"doc_id {kind}, position long, hash long, slots array<string>")


def _alike(one: str, other: str) -> bool:
    """Whether two values are equal, or one goes on with a name that stands next to it."""
    return one == other or f" {one} " in f" {other} " or f" {other} " in f" {one} "


def _agree(swaps: dict[str, str], more: dict[str, str]) -> bool:
    return all(old not in swaps or _alike(swaps[old], new) for old, new in more.items())


def best_occurrence(hits: list[dict], windows: int) -> tuple[float, bool]:
    """Coverage of the best occurrence of an item in a document, and whether its slots
    hold other values.

    ``hits`` have item_position, shift, item_slots and slots.
    """
    places, swaps, mixed = {}, {}, set()
    for hit in hits:
        shift = hit["shift"]
        places.setdefault(shift, set()).add(hit["item_position"])
        held = swaps.setdefault(shift, {})
        # Slots stand at the same offsets in both, as the window hashes are equal.
        for old, new in zip(hit["item_slots"], hit["slots"], strict=True):
            old, new = old.split(":", 1)[1], new.split(":", 1)[1]
            if not _alike(held.setdefault(old, new), new):
                mixed.add(shift)
    shifts = sorted(places.keys() - mixed)
    best, first, last = (0.0, False), 0, 0
    for shift in shifts:
        while shifts[first] < shift - MOST_SHIFTED:
            first += 1
        while last < len(shifts) and shifts[last] <= shift + MOST_SHIFTED:
            last += 1
        covered, values = set(), {}
        for near in sorted(shifts[first:last], key=lambda s: (s != shift, -len(places[s]), s)):
            if _agree(values, swaps[near]) and not places[near] <= covered:
                covered |= places[near]
                values = swaps[near] | values
        if len(covered) < min(2, windows) and not values:
            # A single window without a value may be an ordinary phrase.
            continue
        changed = any(not _alike(old, new) for old, new in values.items())
        best = max(best, (len(covered) / windows, changed), key=lambda b: (b[0], not b[1]))
    return best


def _best(hits: Column, windows: Column) -> Column:
    @F.pandas_udf("struct<coverage double, reparameterised boolean>")
    def apply(hits: pd.Series, windows: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([best_occurrence(h, n) for h, n in zip(hits, windows, strict=True)],
                            columns=["coverage", "reparameterised"])
    return apply(hits, windows)


def _telling(items: DataFrame, min_coverage: float) -> DataFrame:
    """For every reading of an item its number of ``windows``, and the ``hash`` of those shared with the
    fewest other items, so many that no occurrence of ``min_coverage`` can lack them all."""
    shared = items.groupBy("hash").agg(F.count("*").alias("shared"))
    places = items.join(shared, "hash").groupBy("item_id", "reading", "item_position").agg(
        F.max("shared").alias("shared"), F.collect_set("hash").alias("hashes"))
    item = Window.partitionBy("item_id", "reading")
    ranked = places.withColumn("rank", F.row_number().over(item.orderBy("shared", "item_position"))).withColumn(
        "windows", F.count("*").over(item))
    # The small addition is for rounding: one window more does no harm.
    needed = F.col("windows") * (1 - min_coverage) + 1 + 1e-9
    return ranked.where(F.col("rank") <= needed).select("item_id", "reading", "windows", F.explode("hashes").alias("hash"))


def contaminated(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Returns
    doc_id, item_id, coverage (share of the item's windows found in one
    occurrence, the best one) and reparameterised (whether its slots hold other
    values). Null and empty texts match nothing; repeated rows count once; rows
    without an id are left out.

    Many items may begin with the same instruction. So pairs are first sought by the
    windows that tell an item from others, and only these pairs are compared as a whole.
    """
    items = checkpointed(_item_windows(benchmark.where(F.col("item_id").isNotNull())))
    lengths = [r["length"] for r in items.where(F.col("reading") == WHOLE).select("length").distinct().collect()]
    hashes = items.select("hash").distinct()
    known = None
    if items.count() <= MOST_SHIPPED:
        known = np.unique(hashes.toPandas()["hash"].to_numpy(np.int64).view(np.uint64))
    windows = _document_windows(docs.where(F.col("doc_id").isNotNull()), lengths, known)
    windows = checkpointed(windows if known is not None else windows.join(hashes, "hash", "left_semi"))
    pairs = windows.select("doc_id", "hash").join(_telling(items, min_coverage), "hash").select(
        "doc_id", "item_id", "reading", "windows").distinct()
    hits = (windows.join(pairs, "doc_id").join(items, ["item_id", "reading", "hash"])
            .withColumn("shift", F.col("position") - F.col("item_position"))
            .groupBy("doc_id", "item_id", "reading", "windows").agg(
                F.collect_set(F.struct("item_position", "shift", "item_slots", "slots")).alias("hits"),
                F.size(F.collect_set("item_position")).alias("places")))
    # No occurrence covers more than all hits together.
    likely = hits.where(F.col("places") / F.col("windows") >= min_coverage)
    return (likely.select("doc_id", "item_id", _best(F.col("hits"), F.col("windows")).alias("best"))
            .select("doc_id", "item_id", "best.coverage", "best.reparameterised").where(F.col("coverage") >= min_coverage)
            .groupBy("doc_id", "item_id").agg(
                F.max("coverage").alias("coverage"),
                F.max_by("reparameterised", F.struct("coverage", ~F.col("reparameterised"))).alias("reparameterised")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold a benchmark item, one row for each pair."""
    return contaminated(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        spark.read.parquet(f"{data_dir}/benchmark.parquet"))
