"""Token counts of a byte-level BPE tokenizer without encoding every text.

Most pre-tokens of a text are vocabulary strings. Which of these encode alone as
one token is proved once, before the job; the merges can put some out of reach.
Texts are then split into pre-tokens, proven ones count as one token each, and
only the rest goes through the merges. Counts equal the library's.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CONTEXT_TOKENS = 1024
# Counts of merged pre-tokens that a Python worker remembers at a time.
_MOST_CACHED = 400_000
# The split of the byte-level pre-tokenizer.
_PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself where it
    is printable, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


_LETTERS = _byte_letters()
_AS_LETTERS = {byte: letter for byte, letter in enumerate(_LETTERS)}


def proven_tokens(tokenizer: str) -> frozenset[str]:
    """Vocabulary strings that encode alone as exactly one token.

    ``tokenizer`` is the JSON text of a tokenizer file. Strings that are no
    whole UTF-8 text cannot be pre-tokens and are left out.
    """
    loaded = Tokenizer.from_str(tokenizer)
    as_byte = {letter: byte for byte, letter in enumerate(_LETTERS)}
    proven = set()
    for string in json.loads(tokenizer)["model"]["vocab"]:
        if all(c in as_byte for c in string) and len(loaded.model.tokenize(string)) == 1:
            try:
                proven.add(bytes(as_byte[c] for c in string).decode())
            except UnicodeDecodeError:
                continue
    return frozenset(proven)


class TokenCounter(dict):
    """Counts tokens of texts; as a dict it holds the count of each pre-token."""

    def __init__(self, tokenizer: str, proven: frozenset[str]):
        settings = json.loads(tokenizer)
        if (settings["pre_tokenizer"] or {}).get("type") != "ByteLevel" or settings["normalizer"]:
            raise ValueError("only byte-level tokenizers without a normalizer are supported")
        if settings["pre_tokenizer"]["add_prefix_space"] or not settings["pre_tokenizer"].get("use_regex", True):
            raise ValueError("only the standard byte-level split is supported")
        added = settings["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("added tokens that depend on the text around them are not supported")
        strings = sorted((t["content"] for t in added), key=len, reverse=True)
        self._added = regex.compile("|".join(map(regex.escape, strings))) if strings else None
        self._merge = Tokenizer.from_str(tokenizer).model.tokenize
        self._proven = proven
        super().__init__(dict.fromkeys(proven, 1))

    def __missing__(self, pre_token: str) -> int:
        if len(self) >= _MOST_CACHED + len(self._proven):
            self.clear()
            self.update(dict.fromkeys(self._proven, 1))
        letters = pre_token.encode().decode("latin-1").translate(_AS_LETTERS)
        count = self[pre_token] = len(self._merge(letters))
        return count

    def count(self, text: str | None) -> int:
        """Tokens of a text; each added string in it is one token."""
        parts = self._added.split(text or "") if self._added else [text or ""]
        return len(parts) - 1 + sum(sum(map(self.__getitem__, _PRE_TOKEN.findall(part))) for part in parts)


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens of a text column under a tokenizer given as JSON text; null and
    empty texts have none."""
    proven = proven_tokens(tokenizer)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(tokenizer, proven)
        for batch in batches:
            yield pd.Series([counter.count(text) for text in batch], dtype="int64")
    return count(text)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context.

    The tokenizer file defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = file.read()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        token_count(F.col("text"), tokenizer).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))
