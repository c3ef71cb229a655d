"""Instrument dimension: index composition files and the sector taxonomy.

Composition files land whole (``path``, ``content`` bytes, ISO-8859-1).
Each is exploded into numbered lines inside Spark, so the files never pass
through the driver. Layout: line 1 a title, line 2 the header, then one
``ticker;company;label;quantity;weight;`` line per constituent and two
footer lines with an empty company field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.labels import split_label
from quotelake.functions.numbers import parse_quantity, parse_weight
from quotelake.schemas import INSTRUMENT_COLUMNS

# Text of the header-marker rows repeated inside the classification sheet.
HEADER_MARKER = "NOME DE PREGÃO"
# First field of the composition file's footer line with the total quantity.
FOOTER_TOTAL = "Quantidade Teórica Total"
# First field of its footer line with the index divisor.
FOOTER_DIVISOR = "Redutor"
# Character set of the composition files.
COMPOSITION_CHARSET = "ISO-8859-1"
# portfolio-DD-MM-YY.csv
_AS_OF = r"portfolio-(\d{2})-(\d{2})-(\d{2})\.csv$"
# sector-classification-YYYY-MM.xlsx
_EDITION = r"sector-classification-(\d{4}-\d{2})\.xlsx\z"
HIERARCHY = ["sector", "subsector", "segment"]


def composition_day(path: Column) -> Column:
    """Day in the name of a composition file."""
    return F.try_to_date(F.concat(F.lit("20"), F.regexp_extract(path, _AS_OF, 3), F.lit("-"), F.regexp_extract(path, _AS_OF, 2),
                                  F.lit("-"), F.regexp_extract(path, _AS_OF, 1)), "yyyy-MM-dd")


def composition_days(files: DataFrame) -> DataFrame:
    """as_of_date of every composition file, also of one without constituents."""
    return files.select(composition_day(F.col("path")).alias("as_of_date")).where("as_of_date IS NOT NULL").distinct()


def composition_lines(files: DataFrame, charset: str = COMPOSITION_CHARSET) -> DataFrame:
    """Every line of every composition file after the title and header:
    as_of_date, line_no (1-based), fields (split on ';')."""
    text = F.decode(F.col("content"), charset)
    return (files.select(composition_day(F.col("path")).alias("as_of_date"), "path",
                         F.posexplode(F.split(text, "\n")).alias("pos", "line"))
            .where(F.col("pos") >= 2)
            .select("as_of_date", "path", (F.col("pos") + 1).cast("int").alias("line_no"),
                    F.split(F.regexp_replace("line", "\r$", ""), ";").alias("fields")))


def _field(i: int):
    return F.get(F.col("fields"), i)


def constituents(files: DataFrame) -> DataFrame:
    """Typed constituent lines of all composition files.

    Lines whose second field (company) is empty are footers and are dropped;
    repeated lines are kept. Unparsable numbers give null.
    """
    lines = composition_lines(files)
    label = _field(2)
    return (lines.where(F.coalesce(_field(1), F.lit("")) != "")
            .select("as_of_date", "line_no",
                    _field(0).alias("ticker"), _field(1).alias("company"),
                    F.substring(_field(0), 1, 4).alias("issuer_code"),
                    *split_label(label),
                    parse_quantity(_field(3)).alias("index_shares"),
                    parse_weight(_field(4)).alias("index_weight_pct"),
                    label.alias("label"), _field(3).alias("quantity_text"),
                    _field(4).alias("weight_text")))


CONSTITUENT_COLUMNS = ["as_of_date", "line_no", "ticker", "company", "issuer_code",
                       "share_class", "class_suffix", "governance_tier", "index_shares",
                       "index_weight_pct"]


def constituent_issues(cons: DataFrame) -> DataFrame:
    """Constituent lines that need attention: empty labels, bad numbers."""
    reason = (F.when(F.coalesce(F.col("label"), F.lit("")) == "", F.lit("empty_label"))
              .when(F.col("index_shares").isNull(), F.lit("bad_quantity"))
              .when(F.col("index_weight_pct").isNull(), F.lit("bad_weight")))
    return (cons.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("as_of_date", "line_no", "ticker", "label", "quantity_text",
                    "weight_text", "reason"))


def latest_constituents(cons: DataFrame) -> DataFrame:
    """Lines of the file with the greatest as_of_date (a global max, then a
    filter; the max is one partial value per task)."""
    latest = cons.agg(F.max("as_of_date").alias("_latest"))
    return cons.join(latest, F.col("as_of_date") == F.col("_latest")).drop("_latest")


def first_weight_per_file(cons: DataFrame) -> DataFrame:
    """One row per file and ticker, with the weight of its first line."""
    return (cons.groupBy("as_of_date", "ticker")
            .agg(F.min_by("index_weight_pct", F.col("line_no")).alias("weight")))


def label_split(cons: DataFrame) -> DataFrame:
    """Every distinct non-empty label with its three parts."""
    labels = cons.select("label").where(F.col("label") != "").distinct()
    return labels.select("label", *split_label(F.col("label")))


def taxonomy(rows: DataFrame) -> DataFrame:
    """Cleaned issuer hierarchy from the classification sheet rows.

    Drops the title (row 1), the header (row 2) and repeated header-marker
    rows, keeps rows without a trading name (they can carry a segment), and
    fills each hierarchy column from the nearest earlier kept row of the same
    file. The fill window is partitioned by file, so no sheet becomes a
    single-task window over the whole table.
    """
    kept = rows.where((F.col("row_no") > 2)
                      & ~F.col("trading_name").eqNullSafe(F.lit(HEADER_MARKER)))
    above = (Window.partitionBy("source_file").orderBy("row_no")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    filled = [F.last(c, ignorenulls=True).over(above).alias(c) for c in HIERARCHY]
    return kept.select("source_file", "row_no", "issuer_code", "trading_name", *filled)


def taxonomy_profile(tax: DataFrame) -> DataFrame:
    """Row count, distinct issuers and categories per hierarchy level."""
    return tax.agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count_distinct("issuer_code").alias("n_issuers"),
                   F.count_distinct("sector").alias("n_sectors"),
                   F.count_distinct("subsector").alias("n_subsectors"),
                   F.count_distinct("segment").alias("n_segments"))


def instruments(latest: DataFrame, tax: DataFrame) -> DataFrame:
    """Latest constituents left-joined to the taxonomy on issuer code.

    An issuer classified twice doubles its constituent's rows, as the
    dimension has always done; ``unmatched`` reports those cases.
    """
    t = tax.select("issuer_code", *HIERARCHY).where(F.col("issuer_code").isNotNull())
    return latest.join(t, "issuer_code", "left").select(*INSTRUMENT_COLUMNS)


def unmatched(latest: DataFrame, tax: DataFrame) -> DataFrame:
    """Latest tickers whose issuer has no classification row or several."""
    tickers = latest.select("ticker").distinct().withColumn(
        "issuer_code", F.substring("ticker", 1, 4))
    counts = tax.where(F.col("issuer_code").isNotNull()).groupBy("issuer_code").agg(
        F.count(F.lit(1)).alias("n_matches"))
    return (tickers.join(counts, "issuer_code", "left")
            .select("ticker", "issuer_code",
                    F.coalesce("n_matches", F.lit(0)).cast("bigint").alias("n_matches"))
            .where((F.col("n_matches") == 0) | (F.col("n_matches") >= 2)))


def quote_urls(tickers: DataFrame,
               template: str = "https://quotes.example.com/quote/%s:XBSP?hl=pt") -> DataFrame:
    """Quote-page URL of each ticker (``%s`` in the template is the ticker)."""
    return tickers.select("ticker", F.format_string(template, "ticker").alias("url"))


def portfolio_totals(files: DataFrame) -> DataFrame:
    """Per file: constituent lines, quantity and weight sums against the footer."""
    lines = composition_lines(files)
    first = F.get(F.col("fields"), 0)
    company = F.coalesce(F.get(F.col("fields"), 1), F.lit(""))
    per_file = lines.groupBy("as_of_date").agg(
        F.count_if(company != "").alias("n_lines"),
        F.sum(F.when(company != "", parse_quantity(F.get(F.col("fields"), 3)))).alias("sum_shares"),
        F.max(F.when(first == FOOTER_TOTAL, parse_quantity(F.get(F.col("fields"), 3))))
        .alias("footer_shares"),
        F.round(F.sum(F.when(company != "", parse_weight(F.get(F.col("fields"), 4)))), 3)
        .alias("weight_sum"))
    balanced = F.coalesce((F.col("sum_shares") == F.col("footer_shares"))
                          & (F.col("weight_sum") == 100.0), F.lit(False))
    return per_file.withColumn("balanced", balanced)


def _file_sequence(files: DataFrame) -> DataFrame:
    """as_of_date -> position among all files. One row per file, so the
    unpartitioned window is over the file list, not over constituents."""
    files = files.select("as_of_date").distinct()
    return files.withColumn("file_seq", F.row_number().over(Window.orderBy("as_of_date")))


def listing_runs(listed: DataFrame, editions: DataFrame, keys: list[str], day: str, count: str) -> DataFrame:
    """Runs of consecutive editions that list the same ``keys`` (gaps and
    islands): keys, valid_from, valid_to, the number of editions as ``count``,
    and is_current. ``editions`` has one ``day`` per edition, listed or not;
    repeated rows count once and null keys are equal."""
    seq = editions.select(day).distinct().withColumn("seq", F.row_number().over(Window.orderBy(day)))
    seq = seq.withColumn("latest", F.max("seq").over(Window.partitionBy()))
    island = F.col("seq") - F.row_number().over(Window.partitionBy(*keys).orderBy("seq"))
    runs = (listed.select(day, *keys).distinct().join(seq, day).withColumn("island", island)
            .groupBy(*keys, "island")
            .agg(F.min(day).alias("valid_from"), F.max(day).alias("valid_to"), F.count(F.lit(1)).alias(count),
                 (F.max("seq") == F.max("latest")).alias("is_current")))
    return runs.drop("island")


def membership_history(cons: DataFrame, days: DataFrame) -> DataFrame:
    """Runs of consecutive composition files listing each ticker. ``days`` has the
    as_of_date of every file, also of one without constituents, which ends all runs."""
    return listing_runs(cons, days, ["ticker"], "as_of_date", "n_files")


def in_force(days: DataFrame, editions: DataFrame, day: str, edition: str) -> DataFrame:
    """The latest ``edition`` on or before each ``day``, null where there is none.

    Both lists have one row per date, so the unpartitioned window runs over a calendar.
    """
    dates = days.select(F.col(day).alias("_date"), F.lit(None).cast("date").alias(edition), F.lit(True).alias("_asked")).distinct()
    dates = dates.unionByName(editions.select(F.col(edition).alias("_date"), edition, F.lit(False).alias("_asked")).distinct())
    latest = F.last(edition, ignorenulls=True).over(
        Window.orderBy("_date").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return dates.select(F.col("_date").alias(day), latest.alias(edition), "_asked").where(F.col("_asked") & F.col(day).isNotNull()).drop("_asked")


def edition_listings(tax: DataFrame) -> DataFrame:
    """The distinct classifications of each issuer in each workbook edition."""
    return (tax.where("issuer_code IS NOT NULL").select(edition_month(F.col("source_file")).alias("edition"), "issuer_code", *HIERARCHY)
            .distinct())


def workbook_editions(files: DataFrame) -> DataFrame:
    """Edition of every workbook, also of one without rows."""
    return files.select(edition_month(F.col("path")).alias("edition")).where("edition IS NOT NULL").distinct()


def classified_at(rows: DataFrame, day: str, listings: DataFrame, editions: DataFrame) -> DataFrame:
    """``rows`` (issuer_code, ``day``) with the sector, subsector and segment that held on their day.

    A row comes once for each classification of its issuer, or once with nulls.
    """
    force = in_force(rows, editions, day, "edition")
    return rows.join(force, day, "left").join(listings, ["edition", "issuer_code"], "left").drop("edition")


def instrument_versions(cons: DataFrame, days: DataFrame, listings: DataFrame, editions: DataFrame) -> DataFrame:
    """Runs of consecutive composition files that have the same version of an
    instrument: its ticker, company and classification of the time."""
    lines = cons.select("as_of_date", "ticker", "company", "issuer_code").where("as_of_date IS NOT NULL").distinct()
    return listing_runs(classified_at(lines, "as_of_date", listings, editions), days, ["ticker", "company", *HIERARCHY],
                        "as_of_date", "n_files")


def edition_month(path: Column) -> Column:
    """First day of the month in a workbook name such as sector-classification-2026-03.xlsx."""
    return F.try_to_date(F.concat(F.regexp_extract(path, _EDITION, 1), F.lit("-01")), "yyyy-MM-dd")


def classification_history(tax: DataFrame, files: DataFrame) -> DataFrame:
    """Runs of consecutive workbook editions that list an issuer under the
    same sector, subsector and segment. ``files`` names every edition, also
    one without rows."""
    return listing_runs(edition_listings(tax), workbook_editions(files), ["issuer_code", *HIERARCHY], "edition", "n_editions")


def divisors(files: DataFrame) -> DataFrame:
    """Index divisor of each composition file: as_of_date, divisor (null when
    absent or unparsable)."""
    number = parse_weight(F.translate(_field(3), ".", ""))
    return composition_lines(files).where("as_of_date IS NOT NULL").groupBy("as_of_date").agg(
        F.max(F.when(_field(0) == FOOTER_DIVISOR, number)).alias("divisor"))


def weight_changes(cons: DataFrame, days: DataFrame) -> DataFrame:
    """Weight change of each ticker between consecutive composition files, whose
    dates are ``days``."""
    seq = _file_sequence(days)
    w = first_weight_per_file(cons).join(seq, "as_of_date")
    prev = w.select("ticker", (F.col("file_seq") + 1).alias("file_seq"),
                    F.col("as_of_date").alias("prev_date"), F.col("weight").alias("prev_weight"))
    return (w.join(prev, ["ticker", "file_seq"])
            .select("ticker", "prev_date", "as_of_date", "prev_weight", "weight",
                    (F.col("weight") - F.col("prev_weight")).alias("delta")))


def issuer_sectors(tax: DataFrame) -> DataFrame:
    """Distinct (issuer_code, sector) pairs with a non-null sector."""
    return (tax.where(F.col("issuer_code").isNotNull() & F.col("sector").isNotNull())
            .select("issuer_code", "sector").distinct())


def sector_weight_totals(cons: DataFrame, tax: DataFrame) -> DataFrame:
    """Index weight held by each sector (null = unclassified) per file."""
    w = first_weight_per_file(cons).withColumn("issuer_code", F.substring("ticker", 1, 4))
    return (w.join(issuer_sectors(tax), "issuer_code", "left")
            .groupBy("as_of_date", "sector")
            .agg(F.count(F.lit(1)).alias("n_tickers"), F.sum("weight").alias("weight_pct")))


def category_frequencies(tax: DataFrame) -> DataFrame:
    """How often each non-null sector, subsector and segment value occurs:
    level, value, n_rows."""
    levels = tax.unpivot(["source_file", "row_no"], HIERARCHY, "level", "value")
    return (levels.where(F.col("value").isNotNull())
            .groupBy("level", "value").agg(F.count(F.lit(1)).alias("n_rows")))
