"""Main text of web pages by the layout that the pages of a host share.

Each page scores its containers and votes for the path of the best one. The path
with most votes wins for its host, and every page is then read along that path,
so that a page with little text or a long side column is read like the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.html_tree import read_page
from quotelake.operators.joins import join_bounded


def _best_path(html: Column) -> Column:
    @F.pandas_udf("struct<path string, weight double>")
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([read_page(html).best_path() or (None, None) for html in batch], columns=["path", "weight"])
    return best(html)


def _text(html: Column, path: Column) -> Column:
    @F.pandas_udf("string")
    def extract(pages: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([read_page(html).text(path) for html, path in zip(pages, paths, strict=True)], dtype=object)
    return extract(html, path)


def host_paths(pages: DataFrame) -> DataFrame:
    """Winning container path of each host: host, path.

    ``pages`` has host and html. Votes count first, then the text found; pages
    without a host or text do not vote.
    """
    votes = pages.where(F.col("host").isNotNull()).select("host", _best_path(F.col("html")).alias("best"))
    counted = votes.where(F.col("best.path").isNotNull()).groupBy("host", F.col("best.path").alias("path")).agg(
        F.count("*").alias("votes"), F.sum("best.weight").alias("weight"))
    return counted.groupBy("host").agg(F.max_by("path", F.struct("votes", "weight", "path")).alias("path"))


def main_texts(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with text, the main text of each page.

    White space within a block is one space, as is every gap between blocks. A
    page without host uses its own best container; null and empty pages have an
    empty text; repeated rows stay repeated.
    """
    hosted = pages.select("page_id", "url", "html", F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"))
    known = join_bounded(hosted, host_paths(hosted.select("host", "html")), ["host"], "left")
    return known.select("page_id", "url", _text(F.col("html"), F.col("path")).alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    texts = main_texts(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
