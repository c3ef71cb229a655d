"""Pairs of (job, DuckDB statement) that must return the same rows."""

from quotelake.plans import analytics, monitoring, refine, reports, tick_store
from quotelake.plans import duckdb_sql as sql

CASES = {
    "daily_moves": (reports.daily_moves, sql.DAILY_MOVES),
    "refine_recompute_late": (refine.refine_recompute_late, sql.DAILY_BARS_CALENDAR),
    "refine_daily_bars": (refine.refine_daily_bars, sql.REFINED_BATCH_ORDINAL),
    "refine_daily_bars_calendar": (refine.refine_daily_bars_calendar, sql.REFINED_BATCH_CALENDAR),
    "refine_incremental_replay": (refine.refine_incremental_replay, sql.REPLAYED_RUNS),
    "fact_row_count": (reports.fact_row_count, sql.FACT_ROW_COUNT),
    "date_coverage": (reports.date_coverage, sql.DATE_COVERAGE),
    "day_listing": (reports.day_listing, sql.DAY_LISTING),
    "top_movers_per_day": (reports.top_movers_per_day, sql.TOP_MOVERS_PER_DAY),
    "ticker_period_summary": (reports.ticker_period_summary, sql.TICKER_PERIOD_SUMMARY),
    "close_to_close_returns": (analytics.close_to_close_returns, sql.CLOSE_TO_CLOSE_RETURNS),
    "opening_gaps": (analytics.opening_gaps, sql.OPENING_GAPS),
    "weekday_profile": (analytics.weekday_profile, sql.WEEKDAY_PROFILE),
    "moving_averages": (analytics.moving_averages, sql.MOVING_AVERAGES),
    "breakout_days": (analytics.breakout_days, sql.BREAKOUT_DAYS),
    "rolling_volatility_20d": (analytics.rolling_volatility_20d, sql.ROLLING_VOLATILITY_20D),
    "price_trend_fit": (analytics.price_trend_fit, sql.PRICE_TREND_FIT),
    "weekly_bars_calendar": (analytics.weekly_bars_calendar, sql.WEEKLY_BARS_CALENDAR),
    "intraday_hourly_bars": (analytics.intraday_hourly_bars, sql.INTRADAY_HOURLY_BARS),
    "first_last_seen": (monitoring.first_last_seen, sql.FIRST_LAST_SEEN),
    "stale_quotes": (monitoring.stale_quotes, sql.STALE_QUOTES),
    "duplicate_ticks_report": (monitoring.duplicate_ticks_report, sql.DUPLICATE_TICKS_REPORT),
    "late_arrivals_report": (monitoring.late_arrivals_report, sql.LATE_ARRIVALS_REPORT),
    "asof_noon_prices": (monitoring.asof_noon_prices, sql.ASOF_NOON_PRICES),
    "file_day_mismatch": (monitoring.file_day_mismatch, sql.FILE_DAY_MISMATCH),
    "tick_rejects": (monitoring.tick_rejects, sql.TICK_REJECTS),
    "tick_quality_report": (monitoring.tick_quality_report, sql.TICK_QUALITY_REPORT),
    "snapshot_file_inventory": (monitoring.snapshot_file_inventory, sql.SNAPSHOT_FILE_INVENTORY),
    "processed_dates": (monitoring.processed_dates, sql.PROCESSED_DATES),
    "pending_days": (monitoring.pending_days, sql.PENDING_DAYS),
    "refined_partition_sizes": (monitoring.refined_partition_sizes, sql.REFINED_PARTITION_SIZES),
    "compact_snapshots": (monitoring.compact_snapshots, sql.COMPACTED_SNAPSHOTS),
    "dedup_ticks": (monitoring.dedup_ticks, sql.DEDUPED_TICKS),
    "build_taxonomy": (reports.build_taxonomy, sql.TAXONOMY),
    "taxonomy_profile": (reports.taxonomy_profile, sql.TAXONOMY_PROFILE),
    "category_frequencies": (reports.category_frequencies, sql.CATEGORY_FREQUENCIES),
    "tick_anomaly_flags": (monitoring.tick_anomaly_flags, sql.TICK_ANOMALY_FLAGS),
    "price_profile_store": (refine.price_profile_store, sql.PRICE_PROFILES),
    "collection_outages": (monitoring.collection_outages, sql.COLLECTION_OUTAGES),
    "hourly_price_panel": (monitoring.hourly_price_panel, sql.HOURLY_PRICE_PANEL),
    "tick_store_compaction": (tick_store.tick_store_compaction, sql.TICK_STORE_DAYS),
}
