"""From raw documents to a training mix.

Run the whole pipeline with ``run(spark, data_dir)``, or single stages: each
takes the session, the documents its predecessor kept and the data folder.
Every stage but the last returns the columns doc_id, text, lang, source and
n_chars. Null texts have no language and leave with the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.llm import decontamination, language, mixing, near_copies, personal_data
from quotelake.operators.joins import join_bounded
from quotelake.session import checkpointed, fresh_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Below this mean probability the network has not recognised a language.
MIN_LANGUAGE_SCORE = 0.35


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no recognisable language; fill in a missing lang."""
    network = language.learn_languages(docs.where(~language.held_out()).select("text", "lang"))
    found = docs.select(*COLUMNS, language.language(F.col("text"), network).alias("found"))
    kept = found.where((F.col("found.lang_pred") != language.UNKNOWN) & (F.col("found.score") >= MIN_LANGUAGE_SCORE))
    return kept.withColumn("lang", F.coalesce("lang", "found.lang_pred")).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-copy group, and one of its rows."""
    groups = checkpointed(near_copies.near_copy_groups(docs))
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    kept = join_bounded(docs.select(COLUMNS), copies, ["doc_id"], "left_anti")
    repeated = checkpointed(groups.groupBy("doc_id", "fingerprint").count().where("count > 1").select("doc_id").distinct())
    if repeated.isEmpty():
        return kept
    once = join_bounded(kept, repeated, ["doc_id"], "left_semi").dropDuplicates(["doc_id", "text"])
    return join_bounded(kept, repeated, ["doc_id"], "left_anti").unionByName(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, parameters changed or not."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = decontamination.contaminated(docs, benchmark).select("doc_id").distinct()
    return join_bounded(docs.select(COLUMNS), leaks, ["doc_id"], "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; every document stays."""
    clean = docs.withColumn("text", personal_data.redacted(F.col("text")))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with the number of copies of each."""
    sizes = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    # Rows that repeat an id are mixed one by one, so each takes one of the results for it.
    taken = mixing.mix(sizes).where(F.col("copies") > 0).groupBy("doc_id").agg(
        F.sort_array(F.collect_list("copies"), asc=False).alias("taken"))
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    mixed = docs.select(COLUMNS).join(taken, "doc_id").withColumn("copies", F.get("taken", place - 1))
    return mixed.where("copies IS NOT NULL").drop("taken")


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each reading what the one
    before it wrote to the session's shared working folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
