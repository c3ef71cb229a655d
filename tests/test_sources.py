import datetime as dt
import tracemalloc
import zipfile

from pyspark.sql import functions as F

from quotelake.operators.reports import sector_day
from quotelake.functions.files import daily_file_day
from quotelake.operators import dimension as D
from quotelake.plans import analyst_sql, catalog
from quotelake.plans.compaction import compact
from quotelake.schemas import DAILY_BARS, INSTRUMENTS
from quotelake.sources.files import list_files, read_composition_files
from quotelake.sources.workbook import read_workbook_rows, sheet_rows
from tests.test_dimension import FILE_1, FILE_2

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _workbook(path, rows, shared):
    """A minimal workbook with invented cells: rows maps row number to
    {column letter: ("s", shared index) | ("inlineStr", text) | ("n", text)}."""
    sheet_rows_xml = []
    for number, cells in rows.items():
        cs = []
        for col, (kind, value) in cells.items():
            ref = f"{col}{number}"
            if kind == "s":
                cs.append(f'<c r="{ref}" t="s"><v>{value}</v></c>')
            elif kind == "inlineStr":
                cs.append(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>')
            else:
                cs.append(f'<c r="{ref}"><v>{value}</v></c>')
        sheet_rows_xml.append(f'<row r="{number}">{"".join(cs)}</row>')
    parts = {
        "[Content_Types].xml": '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>',
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN}" xmlns:r="{_REL}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Type="x" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_MAIN}"><sheetData>{"".join(sheet_rows_xml)}</sheetData></worksheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN}">' + "".join(
            f"<si><t>{s}</t></si>" if "|" not in s else
            "<si>" + "".join(f"<r><t>{p}</t></r>" for p in s.split("|")) + "</si>"
            for s in shared) + "</sst>",
    }
    with zipfile.ZipFile(path, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)


def test_workbook_rows_feed_the_taxonomy(spark, tmp_path):
    shared = ["Classificação", "SETOR", "NOME DE PREGÃO", "Consumo", "Ali|mentos", "Açúcar",
              "ACUCAR A", "AAAA", "NM", "Crédito", "GAMA", "CCCC"]
    rows = {
        1: {"B": ("s", 0)},
        2: {"B": ("s", 1), "E": ("s", 2)},
        3: {"A": ("n", "1"), "B": ("s", 3), "C": ("s", 4), "D": ("s", 5), "E": ("s", 6),
            "F": ("s", 7), "G": ("s", 8)},
        5: {"D": ("s", 9)},
        6: {"E": ("inlineStr", "GAMA"), "F": ("s", 11)},
    }
    folder = tmp_path / "classification"
    folder.mkdir()
    _workbook(folder / "sector-classification.xlsx", rows, shared)
    assert [n for n, _ in sheet_rows((folder / "sector-classification.xlsx").read_bytes())] == \
        [1, 2, 3, 4, 5, 6]
    got = read_workbook_rows(spark, str(folder))
    by_row = {r["row_no"]: r for r in got.collect()}
    assert len(by_row) == 6 and by_row[4]["sector"] is None
    assert (by_row[3]["sector"], by_row[3]["subsector"], by_row[3]["listing_segment"]) == (
        "Consumo", "Alimentos", "NM")
    tax = {r["row_no"]: r for r in D.taxonomy(got).collect()}
    assert sorted(tax) == [3, 4, 5, 6]
    assert (tax[6]["issuer_code"], tax[6]["sector"], tax[6]["segment"]) == ("CCCC", "Consumo", "Crédito")
    freq = {(r["level"], r["value"]): r["n_rows"] for r in D.category_frequencies(D.taxonomy(got)).collect()}
    assert freq[("sector", "Consumo")] == 4 and freq[("segment", "Crédito")] == 2


def test_composition_folder_and_listing(spark, tmp_path):
    folder = tmp_path / "portfolio"
    folder.mkdir()
    for day, text in [("09-03-26", FILE_1), ("10-03-26", FILE_2)]:
        (folder / f"portfolio-{day}.csv").write_bytes(text.encode("iso-8859-1"))
    (folder / "README.txt").write_text("not a composition file")
    files = read_composition_files(spark, str(folder))
    cons = D.constituents(files)
    assert cons.count() == 6
    assert {r["as_of_date"] for r in cons.collect()} == {dt.date(2026, 3, 9), dt.date(2026, 3, 10)}
    listed = {r["file_name"]: r["size_bytes"] for r in list_files(spark, str(folder)).collect()}
    assert set(listed) == {"portfolio-09-03-26.csv", "portfolio-10-03-26.csv", "README.txt"}


def test_memory_stays_flat_on_a_long_sheet(tmp_path):
    def peak(n_rows):
        book = tmp_path / f"{n_rows}.xlsx"
        _workbook(book, {n: {"B": ("s", 0), "C": ("n", str(n))} for n in range(1, n_rows + 1)}, ["Consumo"])
        content = book.read_bytes()
        tracemalloc.start()
        assert sum(cells[1:] == ["Consumo", str(n)] for n, cells in sheet_rows(content)) == n_rows
        top = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return top
    assert peak(40_000) < 1.5 * peak(4_000)


def test_daily_file_day(spark):
    df = spark.createDataFrame([("daily/valores-acoes-2026-03-09.parquet",), ("x.parquet",)], "p string")
    assert [r[0] for r in df.select(daily_file_day(F.col("p"))).collect()] == [dt.date(2026, 3, 9), None]


def test_analyst_statements_over_published_tables(spark, tmp_path):
    bars = spark.createDataFrame(
        [("AAAA3", dt.date(2026, 3, 10), "Tuesday", 2, 1.0, 2.0, 1.5, 1.5, 0.7, 1.0, 2.0, 100.0, 11, 1.0, 2.0),
         ("BBBB4", dt.date(2026, 3, 10), "Tuesday", 1, 3.0, 3.0, 3.0, 3.0, None, 3.0, 3.0, 0.0, 11, 3.0, 3.0),
         ("AAAA3", dt.date(2026, 3, 11), "Wednesday", 1, 2.0, 2.0, 2.0, 2.0, None, 2.0, 2.0, 0.0, 11, 1.0, 2.0)],
        DAILY_BARS)
    dim = spark.createDataFrame(
        [("AAAA3", "ALFA", "ON", None, "NM", 1.0, 60.0, "Financeiro", "Bancos", "Bancos"),
         ("BBBB4", "BETA", "PN", None, None, 1.0, 40.0, "Consumo", "Alimentos", "Açúcar")],
        INSTRUMENTS)
    bars_path, dim_path = str(tmp_path / "bars"), str(tmp_path / "dim")
    bars.write.partitionBy("trade_date").parquet(bars_path)
    dim.write.parquet(dim_path)
    catalog.publish(spark, "daily_bars", bars_path, DAILY_BARS, ("trade_date",), database="analysts")
    catalog.publish(spark, "instruments", dim_path, INSTRUMENTS, database="analysts")
    catalog.publish(spark, "daily_bars", bars_path, DAILY_BARS, ("trade_date",), database="analysts")
    def run(name, **kw):
        return analyst_sql.run_statement(spark, name, "analysts", **kw).collect()
    assert run("fact_row_count")[0]["n_rows"] == 3
    assert tuple(run("fact_date_range")[0]) == (dt.date(2026, 3, 10), dt.date(2026, 3, 11))
    assert [r["ticker"] for r in run("fact_day_listing", day=dt.date(2026, 3, 10))] == ["AAAA3", "BBBB4"]
    assert len(run("fact_preview")) == 3 and run("dimension_row_count")[0]["n_rows"] == 2
    report = sector_day(spark.table("analysts.daily_bars"), spark.table("analysts.instruments"), "Financeiro",
                        dt.date(2026, 3, 10)).collect()
    assert [(r["ticker"], r["company"], r["change_pct"]) for r in report] == [("AAAA3", "ALFA", 100.0)]


def test_republishing_after_an_overwrite_sees_the_new_files(spark, tmp_path):
    path = str(tmp_path / "dim")
    rows = [("AAAA3", "ALFA", "ON", None, "NM", 1.0, 60.0, "Financeiro", "Bancos", "Bancos")]
    spark.createDataFrame(rows, INSTRUMENTS).write.mode("overwrite").parquet(path)
    catalog.publish(spark, "instruments", path, INSTRUMENTS, database="republish")
    assert spark.table("republish.instruments").count() == 1
    spark.createDataFrame(rows * 3, INSTRUMENTS).write.mode("overwrite").parquet(path)
    catalog.publish(spark, "instruments", path, INSTRUMENTS, database="republish")
    assert spark.table("republish.instruments").count() == 3


def test_command_line_lists_the_jobs(capsys):
    from quotelake.__main__ import jobs, main
    assert {"daily_moves", "refine_recompute_late", "sector_day_report"} <= set(jobs())
    assert main(["--list"]) == 0
    assert "daily_moves" in capsys.readouterr().out
