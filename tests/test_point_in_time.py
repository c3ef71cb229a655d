"""Classifications and memberships of the time; all files are made up for the tests."""

import datetime as dt

from quotelake.operators import dimension as D
from quotelake.plans import history, inputs, reports
from quotelake.schemas import PORTFOLIO_FILES

MARCH = [dt.date(2026, 3, day) for day in range(32) if day]


def _files(spark, tickers):
    """Composition files of March 2026: day -> tickers."""
    def text(names):
        return "title\nheader\n" + "".join(f"{name};Company;ON;1;{k},000;\n" for k, name in enumerate(names)) + "Redutor;;;1;\n"
    return spark.createDataFrame([(f"x/portfolio-{day:02}-03-26.csv", None, 0, bytearray(text(names).encode("iso-8859-1")))
                                  for day, names in tickers.items()], PORTFOLIO_FILES)


def test_a_file_without_constituents_ends_every_run(spark, tmp_path):
    files = _files(spark, {9: ["AAAA3"], 10: [], 12: ["AAAA3"], 13: ["AAAA3"]})
    runs = {(MARCH[8], MARCH[8], 1, False), (MARCH[11], MARCH[12], 2, True)}
    found = history.merge_into_history(spark, files, str(tmp_path / "history"))
    assert {tuple(r)[1:] for r in found.collect()} == runs and found.count() == 2
    changes = D.weight_changes(D.constituents(files), D.composition_days(files)).collect()
    assert [(r["prev_date"], r["as_of_date"]) for r in changes] == [(MARCH[11], MARCH[12])]


def test_the_latest_edition_on_or_before_a_day_holds(spark):
    days = spark.createDataFrame([(MARCH[k],) for k in (0, 4, 4, 9, 30)] + [(None,)], "day date")
    editions = spark.createDataFrame([(MARCH[k],) for k in (4, 20, 31 - 1)], "edition date")
    found = {tuple(r) for r in D.in_force(days, editions, "day", "edition").collect()}
    assert found == {(MARCH[0], None), (MARCH[4], MARCH[4]), (MARCH[9], MARCH[4]), (MARCH[30], MARCH[30])}


def test_versions_follow_classifications(spark):
    files = _files(spark, {2: ["AAAA3"], 3: ["AAAA3", "BBBB4"], 20: ["AAAA3"], 21: ["AAAA3"]})
    listings = spark.createDataFrame([(MARCH[2], "AAAA", "S", "x", None), (MARCH[19], "AAAA", "S", "y", None),
                                      (MARCH[19], "AAAA", "T", "z", None)],
                                     "edition date, issuer_code string, sector string, subsector string, segment string")
    found = D.instrument_versions(D.constituents(files), D.composition_days(files), listings, listings.select("edition"))
    company = "Company"
    assert {tuple(r) for r in found.collect()} == {
        ("AAAA3", company, None, None, None, MARCH[1], MARCH[1], 1, False),
        ("AAAA3", company, "S", "x", None, MARCH[2], MARCH[2], 1, False),
        ("BBBB4", company, None, None, None, MARCH[2], MARCH[2], 1, False),
        ("AAAA3", company, "S", "y", None, MARCH[19], MARCH[20], 2, True),
        ("AAAA3", company, "T", "z", None, MARCH[19], MARCH[20], 2, True)}


def test_landed_bars_and_instruments(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.001"
    bars = history.bars_point_in_time(spark, data).toPandas()
    keys = ["ticker", "trade_date"]
    assert set(map(tuple, bars[keys].to_numpy())) == {tuple(r) for r in inputs.moves(spark, data).select(keys).collect()}
    assert not bars.duplicated([*keys, *D.HIERARCHY]).any() and bars["is_constituent"].any() and bars["sector"].notna().any()
    assert bars.loc[~bars["is_constituent"], "index_weight_pct"].isna().all()
    root = str(tmp_path / "instruments")
    once = {tuple(r) for r in history.instrument_versions(spark, data, root, "versions_test").collect()}
    assert {tuple(r) for r in history.instrument_versions(spark, data, root, "versions_test").collect()} == once
    assert {tuple(r) for r in spark.table("quotelake.versions_test").collect()} == once


def test_reports_keep_line_breaks(spark, data_root, tmp_path, monkeypatch):
    row = ("AAAA3", 'A "quoted"\nname', "S", "two\r\nlines", None, MARCH[0], 1.0, 2.0, 100.0)
    report = spark.createDataFrame([row], "ticker string, company string, sector string, subsector string, segment string, "
                                          "trade_date date, open_price double, close_price double, change_pct double")
    monkeypatch.setattr(reports, "sector_day_report", lambda *_: report)
    assert [tuple(r) for r in reports.export_sector_report(spark, data_root, str(tmp_path / "report")).collect()] == [row]
