import datetime as dt

import pytest

from quotelake.operators import dimension as D
from quotelake.plans.history import merge_into_history
from quotelake.schemas import PORTFOLIO_FILES, SECTOR_ROWS

# Invented composition files, ISO-8859-1 encoded: trailing ';' missing on
# one line, a repeated line, a quantity without separators, CRLF endings.
FILE_1 = ("Carteira do Dia 09/03/26\n"
          "Código;Ação;Tipo;Qtde. Teórica;Part. (%);\n"
          "AAAA3;AÇÚCAR A;ON      NM;1.234.567;50,250;\n"
          "BBBB4;BETA;PN  EDJ N1;2.000.000;30,000\n"
          "CCCC11;GAMA;UNT;900;19,750;\n"
          "Quantidade Teórica Total;;;3.235.467;100,000\n"
          "Redutor;;;87.017,63;\n")
FILE_2 = ("Carteira do Dia 10/03/26\r\n"
          "Código;Ação;Tipo;Qtde. Teórica;Part. (%);\r\n"
          "AAAA3;AÇÚCAR A;ON      NM;1.234.567;50,000;\r\n"
          "AAAA3;AÇÚCAR A;ON      NM;1.234.567;50,000;\r\n"
          "DDDD3;DELTA;;n/d;0,000;\r\n"
          "Quantidade Teórica Total;;;2.469.135;100,000\r\n")

SHEET = [  # row_no, sector, subsector, segment, trading_name, issuer_code, listing
    (1, None, None, None, "Classificação setorial", None, None),
    (2, "SETOR", "SUBSETOR", "SEGMENTO", "NOME DE PREGÃO", "CÓDIGO", "SEGMENTO"),
    (3, None, None, None, "NOME DE PREGÃO", "CÓDIGO", None),
    (4, "Consumo", "Alimentos", "Açúcar", "ACUCAR A", "AAAA", "NM"),
    (5, "Financeiro", "Intermediários", "Bancos", "DELTA", "DDDD", "N1"),
    (6, "SETOR", "SUBSETOR", "SEGMENTO", "NOME DE PREGÃO", "CÓDIGO", None),
    (7, None, None, "Crédito", None, None, None),
    (8, None, None, None, "GAMA", "CCCC", None),
]


@pytest.fixture(scope="module")
def files(spark):
    rows = [(f"landing/portfolio/portfolio-{d}.csv", dt.datetime(2026, 3, 10), len(t),
             bytearray(t.encode("iso-8859-1"))) for d, t in
            [("09-03-26", FILE_1), ("10-03-26", FILE_2)]]
    return spark.createDataFrame(rows, PORTFOLIO_FILES)


@pytest.fixture(scope="module")
def sheet(spark):
    rows = [("sheet.xlsx", *r) for r in SHEET]
    # Read order must not matter: shuffle the rows.
    return spark.createDataFrame(list(reversed(rows)), SECTOR_ROWS)


def test_constituents(files):
    cons = {(r["as_of_date"], r["line_no"]): r for r in D.constituents(files).collect()}
    assert len(cons) == 6
    a = cons[(dt.date(2026, 3, 9), 3)]
    assert (a["ticker"], a["company"], a["issuer_code"], a["share_class"], a["class_suffix"],
            a["governance_tier"], a["index_shares"], a["index_weight_pct"]) == (
        "AAAA3", "AÇÚCAR A", "AAAA", "ON", None, "NM", 1234567.0, 50.25)
    b = cons[(dt.date(2026, 3, 9), 4)]
    assert (b["share_class"], b["class_suffix"], b["governance_tier"], b["index_weight_pct"]) == (
        "PN", "EDJ", "N1", 30.0)
    d = cons[(dt.date(2026, 3, 10), 5)]
    assert (d["share_class"], d["index_shares"], d["index_weight_pct"]) == (None, None, 0.0)
    issues = {(r["line_no"], r["reason"]) for r in D.constituent_issues(D.constituents(files)).collect()}
    assert issues == {(5, "empty_label")}


def test_taxonomy_and_profile(sheet):
    tax = {r["row_no"]: r for r in D.taxonomy(sheet).collect()}
    assert sorted(tax) == [4, 5, 7, 8]
    assert (tax[8]["sector"], tax[8]["subsector"], tax[8]["segment"]) == (
        "Financeiro", "Intermediários", "Crédito")
    prof = D.taxonomy_profile(D.taxonomy(sheet)).first().asDict()
    assert prof == {"n_rows": 4, "n_issuers": 3, "n_sectors": 2, "n_subsectors": 2,
                    "n_segments": 3}


def test_instruments_from_first_file(files, sheet, spark):
    cons = D.constituents(files)
    first = cons.where("as_of_date = DATE'2026-03-09'")
    inst = {r["ticker"]: r for r in D.instruments(first, D.taxonomy(sheet)).collect()}
    assert (inst["AAAA3"]["sector"], inst["AAAA3"]["segment"]) == ("Consumo", "Açúcar")
    assert inst["BBBB4"]["sector"] is None
    assert (inst["CCCC11"]["sector"], inst["CCCC11"]["segment"]) == ("Financeiro", "Crédito")
    latest = D.latest_constituents(cons)
    assert latest.count() == 3  # the repeated line is kept
    assert {r["ticker"]: r["n_matches"] for r in D.unmatched(latest, D.taxonomy(sheet)).collect()} == {}


def test_portfolio_totals(files):
    got = {r["as_of_date"]: r for r in D.portfolio_totals(files).collect()}
    one = got[dt.date(2026, 3, 9)]
    assert (one["n_lines"], one["sum_shares"], one["footer_shares"], one["weight_sum"],
            one["balanced"]) == (3, 3235467.0, 3235467.0, 100.0, True)
    two = got[dt.date(2026, 3, 10)]
    assert (two["n_lines"], two["sum_shares"], two["balanced"]) == (3, 2469134.0, False)


@pytest.mark.parametrize("order", [["09", "10", "10"], ["10", "09"]])
def test_history_batch_equals_file_by_file_merge(spark, files, tmp_path, order):
    batch = sorted(tuple(r) for r in D.membership_history(D.constituents(files), D.composition_days(files)).collect())
    for day in order:
        history = merge_into_history(spark, files.where(files.path.contains(f"-{day}-")), str(tmp_path / "history"))
    assert sorted(tuple(r) for r in history.collect()) == batch
    assert ("AAAA3", dt.date(2026, 3, 9), dt.date(2026, 3, 10), 2, True) in batch
    assert ("BBBB4", dt.date(2026, 3, 9), dt.date(2026, 3, 9), 1, False) in batch


def test_weight_changes_and_sector_totals(files, sheet):
    cons = D.constituents(files)
    changes = [tuple(r) for r in D.weight_changes(cons, D.composition_days(files)).collect()]
    assert changes == [("AAAA3", dt.date(2026, 3, 9), dt.date(2026, 3, 10), 50.25, 50.0, -0.25)]
    totals = {(r["as_of_date"], r["sector"]): (r["n_tickers"], r["weight_pct"])
              for r in D.sector_weight_totals(cons, D.taxonomy(sheet)).collect()}
    assert totals[(dt.date(2026, 3, 9), None)] == (1, 30.0)
    assert totals[(dt.date(2026, 3, 10), "Financeiro")] == (1, 0.0)
