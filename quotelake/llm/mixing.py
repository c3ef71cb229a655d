"""Mixing sources to target weights by balanced sampling.

Each source gets a share of all words by its weight. A source is taken whole as
often as its share allows; for the rest, the cube method chooses documents so
that both the words and the number of documents come out as planned. Sources
are worked on in blocks of bounded size: the few documents that a block leaves
open meet in the next round, until one small block for each source lands.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import cube
from quotelake.session import checkpointed

# Weights of the sources in code point order, repeating; the last source is null.
WEIGHTS = (1, 2, 3)
# A source, and so each of its documents, is taken at most so many times.
MOST_REPEATS = 3
BLOCK_DOCUMENTS = 2_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(docs: DataFrame) -> DataFrame:
    """Words each source should give to the mix.

    ``docs`` has source and size. The sum of all sizes is shared by weight;
    where a source would exceed ``MOST_REPEATS`` times its size it stops there
    and the excess is shared again. Returns source, source_size, target.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size")).orderBy(F.asc_nulls_last("source"))
    weighted = checkpointed(sizes.rdd.zipWithIndex().map(
        lambda row: (row[0].source, row[0].source_size, float(WEIGHTS[row[1] % len(WEIGHTS)])))
        .toDF("source string, source_size long, weight double"))
    most = F.col("source_size") * float(MOST_REPEATS)
    level = 0.0
    while True:
        # Words for one unit of weight among the sources below their limit.
        full = F.col("weight") * level > most
        total, held, weight = weighted.agg(F.sum("source_size"), F.sum(F.when(full, most).otherwise(0.0)),
                                           F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        raised = ((total or 0) - (held or 0)) / weight if weight else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return weighted.select("source", "source_size", F.least(most, F.col("weight") * level).alias("target"))


def _fly(last: bool):
    def decide(block: pa.Table) -> pa.Table:
        # Small documents first: the large ones meet in the landing problem, where
        # all their combinations are compared.
        block = block.sort_by([("size", "ascending"), ("order", "ascending")])
        sizes = block["size"].to_numpy()
        step = cube.sample if last else cube.flight
        chances = step(block["chance"].to_numpy(), sizes, seed=len(block))
        return block.set_column(block.column_names.index("chance"), "chance", pa.array(chances))
    return decide


def _sampled(docs: DataFrame, block_documents: int) -> DataFrame:
    """Turn the column chance into 0 or 1, balanced within each source."""
    done, left = [docs.where(F.col("chance") == 0)], docs.where(F.col("chance") > 0)
    salt = 0
    while True:
        most = left.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        blocks = -(-most // block_documents) or 1
        block = F.pmod(F.xxhash64("order", F.lit(salt)), F.lit(blocks)).alias("block")
        flown = checkpointed(left.groupBy("source", block).applyInArrow(_fly(blocks == 1), left.schema))
        done.append(flown.where(F.col("chance").isin(0.0, 1.0)))
        if blocks == 1:
            break
        left, salt = flown.where(~F.col("chance").isin(0.0, 1.0)), salt + 1
    result = done[0]
    for part in done[1:]:
        result = result.union(part)
    return result


def mix(docs: DataFrame, block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has doc_id, source and size (words). Returns these with
    source_size, target (both of the source) and copies. The choice depends on
    the documents alone, so reruns agree. Null sources form one source; empty
    documents count for nothing; repeated rows are chosen one by one.
    """
    docs = checkpointed(docs.select("doc_id", "source", "size"))
    targets = source_targets(docs)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    shares = targets.withColumnRenamed("source", "name").withColumn("share", share)
    known = docs.join(shares, F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
    planned = (known.withColumn("whole", F.floor("share")).withColumn("chance", F.col("share") - F.col("whole"))
               .withColumn("order", F.xxhash64("doc_id", "size")).drop("share"))
    return _sampled(checkpointed(planned), block_documents).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("chance")).cast("long").alias("copies"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mixed = mix(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
