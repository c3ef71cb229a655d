"""Exact copies against a brute-force grouping; all texts are made up for the tests."""

import hashlib
import random
import re

import pytest

from quotelake.llm.exact_copies import exact_copies

ROWS = "doc_id long, text string, first string, keep_id int, row int"


def _brute(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((doc_id, len(text or "")))
    found = []
    for content, members in groups.items():
        keep = min(members, key=lambda m: (-m[1], m[0]))
        left = 1
        for doc_id, size in members:
            kept = bool(left) and (doc_id, size) == keep
            left -= kept
            found.append((doc_id, keep[0], len(members), kept, hashlib.sha256(content.encode()).hexdigest()))
    return sorted(found)


@pytest.mark.parametrize("table_bytes", [1000, 1 << 20])
def test_groups_equal_brute_force_at_any_table_size(spark, table_bytes):
    rng = random.Random(table_bytes)
    texts = ["".join(rng.choice("ab é\n ") for _ in range(rng.randint(0, 6))) for _ in range(120)]
    texts += [None, "", " \t", "x" * 5000, "x " * 5000, "hot  copy"] + ["hot copy"] * 150
    rows = [(k, text, "", 0, 0) for k, text in enumerate(texts)]
    rows += [rows[3], rows[3], rows[-1]]
    found = exact_copies(spark.createDataFrame(rows, ROWS).repartition(5), table_bytes)
    assert sorted(tuple(r) for r in found.collect()) == _brute(rows)


def test_no_rows_and_no_id(spark):
    assert exact_copies(spark.createDataFrame([], ROWS)).count() == 0
    rows = spark.createDataFrame([(None, "a b", "", 0, 0), (7, "ab ", "", 0, 0)], ROWS)
    assert {(r["doc_id"], r["keep_id"], r["kept"]) for r in exact_copies(rows).collect()} == {(None, 7, False), (7, 7, True)}
