"""Column expressions against plain-Python statements of their rules."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotelake.functions.labels import split_label
from quotelake.functions.timeparts import round_to_minute


def label_rule(label):
    if label is None or label == "":
        return (None, None, None)
    tail = label.rsplit(" ", 1)[-1]
    rest = (label if tail == "" else label.replace(tail, "")).strip(" ")
    tier, base = (tail, rest) if rest != "" else (None, tail)
    tokens = base.replace("  ", " ").split(" ")
    return (tokens[0], tokens[1] if len(tokens) == 2 else None, tier)


def minute_rule(t):
    floor = t.replace(second=0, microsecond=0)
    micros = t.second * 1_000_000 + t.microsecond
    up = micros > 30_000_000 or (micros == 30_000_000 and floor.minute % 2 == 1)
    return floor + dt.timedelta(minutes=1 if up else 0)


_labels = st.lists(st.sampled_from(["ON", "PN", "PNB", "UNT", "EJ", "ED", "EDJ", "NM", "N1",
                                    "N", "M2", "MA", " ", "  "]), max_size=6).map("".join)
_stamps = st.datetimes(min_value=dt.datetime(2026, 1, 1), max_value=dt.datetime(2026, 12, 31))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_labels, min_size=1, max_size=60))
def test_label_split_follows_its_rule(spark, labels):
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    for r in df.select("label", *split_label(F.col("label"))).collect():
        assert (r["share_class"], r["class_suffix"], r["governance_tier"]) == label_rule(r["label"])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_stamps, min_size=1, max_size=60))
def test_minute_rounding_follows_its_rule(spark, stamps):
    df = spark.createDataFrame([(t,) for t in stamps], "t timestamp_ntz")
    got = [r[0] for r in df.select(round_to_minute(F.col("t"))).collect()]
    assert got == [minute_rule(t) for t in stamps]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2030, 12, 31)),
                min_size=1, max_size=80))
def test_calendar_weeks_follow_iso(spark, days):
    from quotelake.functions.timeparts import iso_week, week_monday, weekday_name
    df = spark.createDataFrame([(d,) for d in days], "d date")
    for r in df.select("d", week_monday(F.col("d")).alias("m"), iso_week(F.col("d")).alias("w"),
                       weekday_name(F.col("d")).alias("n")).collect():
        d = r["d"]
        assert r["m"] == d - dt.timedelta(days=d.weekday())
        assert r["w"] == d.isocalendar().week
        assert r["n"] == d.strftime("%A")
