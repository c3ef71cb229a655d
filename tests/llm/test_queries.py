"""Whole queries over a small table, compared with plain computations of what they state.

The texts, addresses and numbers in them are made up for the tests.
"""

import hashlib
import os
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotelake.llm import mixing, near_copies, order_min_hash, personal_data, token_counts

SPACE = re.compile(r"[\x20\x09-\x0D]+")
COPIED = "the ferry leaves the old harbour at dawn and comes back with bread and letters for everybody on the island"
ROWS = [(1, None, "web"), (2, "", None), (3, " \t\n ", "web"), (4, COPIED, "books"), (5, COPIED.upper(), "web"), (5, COPIED.upper(), "web"),
        (6, "Mail ann.b@example.org or call +49 (30) 1234-5678, host 10.0.0.255, not 10.0.0.256", "mail"),
        (7, "card 4111 1111 1111 1111, not 4111 1111 1111 1112; été 中文 <|endoftext|>", "mail"),
        (8, "x" * 30_000, None), (9, "one two\x0bthree", "zoo"), (None, "a row without an id", "books")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    # Columns of these names also arise inside the queries.
    frame = spark.createDataFrame(ROWS, "doc_id long, text string, source string").withColumn("size", F.lit("?")).withColumn(
        "fingerprint", F.lit(0)).withColumn("spans", F.lit(None).cast("string"))
    frame.write.parquet(f"{path}/documents.parquet")
    return path


def _sorted(rows):
    return sorted(rows, key=repr)


def _words(text):
    return [word for word in SPACE.split(text or "") if word]


def _simhash(text):
    words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("wide_from", [0, 1 << 26])
def test_near_copies(spark, folder, monkeypatch, wide_from):
    monkeypatch.setattr(near_copies, "_WIDE_FROM", wide_from)
    prints = {k: _simhash(text) for k, text, _ in ROWS}
    group = {k: k for k in prints if k}
    for _ in group:
        group = {k: min(group[j] for j in group if (prints[j] ^ prints[k]).bit_count() <= 4) for k in group}
    found = near_copies.document_near_copies(spark, folder).where("doc_id IS NOT NULL").collect()
    assert _sorted((r["doc_id"], r["fingerprint"], r["component_id"]) for r in found) == _sorted(
        (k, f"{prints[k]:016x}", group[k]) for k, _, _ in ROWS if k)


def test_token_counts(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = []
    for k, text, _ in ROWS:
        tokens = len(library.encode(text or "", add_special_tokens=False).ids)
        expected.append((k, len((text or "").encode()), tokens, tokens > 1024))
    assert _sorted(map(tuple, token_counts.document_token_counts(spark, folder).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit").collect())) == _sorted(expected)


def _personal(text):
    def luhn(digits):
        return sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.findall("[0-9]", m)) <= 19 and luhn([*map(int, re.findall("[0-9]", m))])),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.findall("[0-9]", m)) <= 15)}
    return {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text or "") if valid(m[0])]
            for kind, (pattern, valid) in kinds.items()}


def test_personal_data(spark, folder):
    expected = []
    for k, text, _ in ROWS:
        spans = _personal(text)
        listed = ",".join(span for found in spans.values() for span in found)
        expected.append((k, *map(len, spans.values()), hashlib.sha256(listed.encode()).hexdigest(), listed))
    found = personal_data.document_personal_data(spark, folder).collect()
    assert _sorted(tuple(r)[:7] for r in found) == _sorted(expected)
    assert sum(sum(row[1:5]) for row in expected) == 4
    # A word like "card" or "call" nearby raises the score.
    assert {r["doc_id"]: r["scores"] for r in found if r["scores"]} == {6: [0.9, 0.9, 0.9], 7: [1.0]}


def test_mix_follows_the_weights(spark, folder):
    sizes = {}
    for _, text, source in ROWS:
        sizes[source] = sizes.get(source, 0) + len(_words(text))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {name: 1 + k % 3 for k, name in enumerate(names)}
    targets, left = dict.fromkeys(names, 0.0), float(sum(sizes.values()))
    while left > 1e-9:
        free = [name for name in names if targets[name] < 3 * sizes[name] - 1e-9]
        unit = left / sum(weights[name] for name in free)
        for name in free:
            targets[name] += weights[name] * unit
        left = sum(max(0.0, targets[name] - 3 * sizes[name]) for name in names)
        targets = {name: min(target, 3.0 * sizes[name]) for name, target in targets.items()}
    found = mixing.document_mix(spark, folder).collect()
    assert _sorted((r["doc_id"], r["size"], r["source_size"], round(r["target"], 6)) for r in found) == _sorted(
        (k, len(_words(text)), sizes[source], round(targets[source], 6)) for k, text, source in ROWS)
    assert all(r["taken"] <= 3 * r["size"] for r in found)


def _order_min_hash(text):
    """The fingerprint from its definition, with hashes like Spark's."""
    def hashed(*values):
        code = 42
        for value in values:
            code = xxhash.xxh64_intdigest(value, code)
        return code

    def upper_bits(code):
        return (code - (code >> 63 << 64)) >> 26
    words = text.split(" ")
    seen, bins = {}, {}
    for place in range(len(words)):
        pair = upper_bits(hashed(*words[place:place + 2]))
        number = seen[pair] = seen.get(pair, -1) + 1
        kmer = hashed(pair.to_bytes(8, "little", signed=True), number.to_bytes(4, "little"))
        bins.setdefault(kmer >> 58, []).append((upper_bits(kmer), place))
    prints = []
    for number, held in bins.items():
        chosen = sorted(sorted(held)[:2], key=lambda code: code[1])
        whole = hashed(*(code.to_bytes(8, "little", signed=True) for code, _ in chosen))
        prints.append(number << 32 | whole & 0xFFFFFFFF)
    return sorted(prints)


def test_order_min_hash_by_definition(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("ash bay elm fig fir oak yew".split()) for _ in range(size)) for size in (1, 2, 5, 60, 400)]
    found = spark.createDataFrame([(text,) for text in texts], "text string").select(
        "text", order_min_hash.order_min_hash(F.col("text")).alias("print")).collect()
    assert all(r["print"] == _order_min_hash(r["text"]) for r in found)
