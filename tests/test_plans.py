"""Shape of the physical plans that matter at scale."""

import datetime as dt

from quotelake.operators import series
from quotelake.operators.bars import daily_bars, with_ordinal_weeks
from quotelake.plans import analyst_sql, catalog, inputs, reports
from quotelake.schemas import DAILY_BARS


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_aggregate_scans_ticks_once_without_joins(spark, sf001):
    plan = _plan(daily_bars(inputs.ticks(spark, sf001), "calendar"))
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan
    # Only the columns the bars need are read.
    assert "ReadSchema: struct<date:string,codigo:string,price:double>" in plan


def test_day_filters_reach_the_parquet_scan(spark, sf001):
    plan = _plan(reports.sector_day_report(spark, sf001, "Financeiro", dt.date(2026, 3, 10)))
    assert "StringStartsWith(date,2026-03-10)" in plan
    listing = _plan(reports.day_listing(spark, sf001, dt.date(2026, 3, 8)))
    assert "StringStartsWith(date,2026-03-02)" in listing  # the Monday of that week


def test_partition_pruning_on_the_published_fact(spark, tmp_path, sf001):
    path = str(tmp_path / "bars")
    daily_bars(inputs.ticks(spark, sf001, [dt.date(2026, 3, 9), dt.date(2026, 3, 10)]),
               "calendar").write.partitionBy("trade_date").parquet(path)
    catalog.publish(spark, "daily_bars", path, DAILY_BARS, ("trade_date",), database="plans")
    df = analyst_sql.run_statement(spark, "fact_day_listing", "plans", day=dt.date(2026, 3, 10))
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(trade_date" in plan and "2026-03-10" in plan
    assert {r["trade_date"] for r in df.collect()} == {dt.date(2026, 3, 10)}


def test_series_over_the_table_by_ticker_need_no_shuffle(spark, tmp_path, sf001):
    bars = daily_bars(inputs.ticks(spark, sf001, [dt.date(2026, 3, 9), dt.date(2026, 3, 10)]), "calendar")
    table = catalog.publish_by_ticker(bars, "by_ticker", str(tmp_path / "by_ticker"), 8, "plans")
    stored = spark.table(table)
    assert stored.count() == bars.count()
    assert "Exchange" not in _plan(series.breakouts(stored))
    assert "Exchange" not in _plan(with_ordinal_weeks(stored.drop("week_no", "week_min", "week_max")))
    lookup = stored.where("ticker = 'QHVL3'")
    assert len(lookup.collect()) == 2
    scan = lookup._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < stored.count() / 4  # one bucket of eight


def test_counts_and_date_range_of_the_stored_fact_read_no_columns(spark, tmp_path, sf001):
    path = str(tmp_path / "bars")
    daily_bars(inputs.ticks(spark, sf001, [dt.date(2026, 3, 9)]), "calendar").write.partitionBy("trade_date").parquet(path)
    catalog.publish(spark, "daily_bars", path, DAILY_BARS, ("trade_date",), database="footers")
    for statement in ("fact_row_count", "fact_date_range"):
        assert "ReadSchema: struct<>" in _plan(analyst_sql.run_statement(spark, statement, "footers"))


def test_preview_reduces_few_days(spark, sf001):
    rows = reports.fact_preview(spark, sf001)
    assert "StringStartsWith(date," in _plan(rows) and rows.count() == 5
    keys = rows.select("ticker", "trade_date")
    fact = inputs.fact(spark, sf001, [r["trade_date"] for r in keys.collect()])
    assert sorted(map(tuple, fact.join(keys, ["ticker", "trade_date"]).select(fact.columns).collect())) == \
        sorted(map(tuple, rows.collect()))
