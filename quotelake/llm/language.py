"""Language identification with a bidirectional recurrent network over bytes.

The network labels every byte position of a text; a document's probabilities
are the mean over its positions, however long it is. The network is fitted on a
bounded sample of labelled texts and is a few kilobytes large, so it travels to
the executors with the function that applies it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm import bigru

UNKNOWN = "und"
# Bounds of the training sample: texts per language, texts in all, and the
# characters read from each (from a place that depends on the text).
TEXTS_PER_LANGUAGE = 500
TEXTS = 20_000
EXCERPT = 512
_SHARES = 64
_BLOCK = 1024
# Texts whose sequences a task lays out at a time.
_TEXTS_AT_ONCE = 256
_RESULT = "lang_pred string, score double"


def _bytes(text: str) -> bytes:
    return text.encode("utf-8", "replace").lower()


def learn_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> bigru.Network | None:
    """Fit the network on ``labelled`` (text, lang).

    Rows without text, letter or language teach nothing; None when no row is
    left. The sample takes the same texts on every run: those whose hash is
    smallest within each language.
    """
    order = F.xxhash64("text")
    start = F.pmod(order, F.greatest(F.char_length("text") - EXCERPT, F.lit(1))) + 1

    def first(texts: DataFrame, *group: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("order", "excerpt"))
        return texts.withColumn("rank", rank).where(F.col("rank") <= texts_per_language)

    # Choosing in shares first bounds what meets in one task for a common language.
    share = F.pmod(F.spark_partition_id(), F.lit(_SHARES)).alias("share")
    excerpts = (labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
                .select("lang", share, order.alias("order"),
                        F.substring(F.col("text"), start.cast("int"), F.lit(EXCERPT)).alias("excerpt")))
    sample = (first(first(excerpts, "lang", "share"), "lang").orderBy("rank", "lang").limit(TEXTS)
              .select("lang", "excerpt").toPandas().sort_values(["lang", "excerpt"]))
    if sample.empty:
        return None
    labels = sorted(sample["lang"].unique())
    parts = [bigru.to_sequences(_bytes(text)) for text in sample["excerpt"]]
    target = np.repeat(sample["lang"].map(labels.index).to_numpy(), [len(p) for p in parts])
    return bigru.train(np.concatenate(parts), target, labels)


def document_probabilities(network: bigru.Network, texts: list[str]) -> np.ndarray:
    """Mean label probabilities over all byte positions of each text."""
    data = [_bytes(text) for text in texts]
    rows = [-(-len(d) // bigru.SEQUENCE) for d in data]
    sequences = np.concatenate([bigru.to_sequences(d) for d in data])
    pooled = np.zeros((len(sequences), len(network.labels)))
    for at in range(0, len(sequences), _BLOCK):
        block = sequences[at:at + _BLOCK]
        probs = bigru.label_positions(network, block)
        probs *= (block.T != bigru.PADDING)[..., None]
        pooled[at:at + _BLOCK] = probs.sum(axis=0)
    starts = np.concatenate([[0], np.cumsum(rows)[:-1]])
    totals = np.add.reduceat(pooled, starts, axis=0)
    return totals / totals.sum(axis=1, keepdims=True)


def language(text: Column, network: bigru.Network | None) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1) for a text column.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when there is no network.
    """
    @F.pandas_udf(_RESULT)
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=range(len(batch)))
            known = [k for k, t in enumerate(batch)
                     if network and isinstance(t, str) and any(map(str.isalpha, t))]
            for at in range(0, len(known), _TEXTS_AT_ONCE):
                some = known[at:at + _TEXTS_AT_ONCE]
                probs = document_probabilities(network, [batch.iloc[k] for k in some])
                found.loc[some, "lang_pred"] = [network.labels[k] for k in probs.argmax(axis=1)]
                found.loc[some, "score"] = probs.max(axis=1).clip(0, 1)
            yield found
    # Otherwise a filter on the result would run the network a second time.
    return identify.asNondeterministic()(text)


def held_out() -> Column:
    """Documents kept from training: a third, chosen by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with the held-out ones marked."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    network = learn_languages(docs.where(~held_out()).select("text", "lang"))
    return (docs.select("doc_id", held_out().alias("held_out"), language(F.col("text"), network).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))
