"""Laws the jobs must satisfy over the sample data (generated test tables)."""

from pyspark.sql import functions as F

from quotelake.plans import inputs, reports
from quotelake.sources import landing


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_export_round_trip(spark, sf001, tmp_path):
    target = str(tmp_path / "export")
    exported = _rows(reports.export_sector_report(spark, sf001, target))
    assert exported == _rows(reports.sector_day_report(spark, sf001))
    again = reports.export_sector_report(spark, sf001, target)  # replaces the earlier export
    assert _rows(again) == exported


def test_quote_urls_match_the_fetched_pages(spark, sf001):
    urls = reports.quote_urls(spark, sf001)
    pages = landing.quote_pages(spark, sf001).select("ticker", F.col("url").alias("fetched_url"))
    mismatched = urls.join(pages, "ticker").where(F.col("url") != F.col("fetched_url"))
    assert mismatched.count() == 0
    assert urls.count() == reports.distinct_tickers(spark, sf001).count()


def test_previews_are_rows_of_their_tables(spark, sf001):
    fact = inputs.fact(spark, sf001)
    preview = reports.fact_preview(spark, sf001)
    assert preview.count() == 5 and preview.exceptAll(fact).count() == 0
    dim = inputs.instruments(spark, sf001)
    dim_preview = reports.dimension_preview(spark, sf001)
    assert dim_preview.count() == 5 and dim_preview.exceptAll(dim).count() == 0


def test_catalog_registration_counts(spark, sf001):
    summary = {r["table_name"]: r for r in reports.register_catalog_tables(spark, sf001).collect()}
    fact = inputs.fact(spark, sf001)
    assert summary["daily_bars"]["n_rows"] == fact.count()
    assert summary["daily_bars"]["n_partitions"] == fact.select("trade_date").distinct().count()
    assert summary["instruments"]["n_rows"] == reports.dimension_row_count(spark, sf001).first()[0]
    assert summary["instruments"]["n_partitions"] is None
    again = {r["table_name"]: tuple(r) for r in reports.register_catalog_tables(spark, sf001).collect()}
    assert again == {k: tuple(v) for k, v in summary.items()}


def test_dimension_counts_and_matches(spark, sf001):
    latest = inputs.latest_constituents(spark, sf001)
    tax = inputs.taxonomy(spark, sf001)
    matches = (latest.join(tax.select("issuer_code"), "issuer_code", "left")
               .groupBy("line_no").count())
    assert reports.dimension_row_count(spark, sf001).first()[0] == matches.agg(F.sum("count")).first()[0]
    assert {r["n_matches"] for r in reports.unmatched_constituents(spark, sf001).collect()} <= \
        {0} | set(range(2, 100))
