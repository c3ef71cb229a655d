"""Text parsing expressions against plain-Python statements of their rules."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotelake.functions.numbers import parse_price_text
from quotelake.operators.files import processed_dates
from quotelake.schemas import OBJECT_LISTING


def price_rule(text):
    m = re.fullmatch(r"R\$ *(\d{1,3}(?:\.\d{3})+|\d+),(\d+)", text)
    return float(m.group(1).replace(".", "") + "." + m.group(2)) if m else None


def day_rule(key):
    if not key.startswith("refined/daily_bars/") or "data=" not in key:
        return None
    cand = key.split("data=", 1)[1].split("/", 1)[0]
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", cand):
        return None
    try:
        return dt.date.fromisoformat(cand)
    except ValueError:
        return None


_price_texts = st.lists(st.sampled_from(["R$", " ", "1", "23", "456", ".", ",", "7", "0", "n/d"]),
                        max_size=8).map("".join)
_keys = st.tuples(
    st.sampled_from(["refined/daily_bars/", "refined/other/", "refined/daily_bars/_temporary/0/"]),
    st.sampled_from(["data=", "date=", ""]),
    st.sampled_from(["2026-03-09", "2026-02-30", "2026-3-9", "__HIVE_DEFAULT_PARTITION__",
                     "2026-03-09_$folder$", ""]),
    st.sampled_from(["/", "/part-0.parquet", ""])).map("".join)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_price_texts, min_size=1, max_size=60))
def test_price_text_follows_its_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", parse_price_text(F.col("t")).alias("p")).collect():
        assert r["p"] == price_rule(r["t"]), r["t"]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_keys, min_size=1, max_size=40))
def test_processed_dates_follow_their_rule(spark, keys):
    listing = spark.createDataFrame([(k, 0, dt.datetime(2026, 3, 9)) for k in keys], OBJECT_LISTING)
    got = {r["trade_date"] for r in processed_dates(listing).collect()}
    assert got == {d for d in map(day_rule, keys) if d is not None}
