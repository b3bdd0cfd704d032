"""Daily danger ratings: long form, de-duplication, targets and distribution reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firnline.functions.grid import CUTOFF, split_by_day
from firnline.functions.ratings import (band_char, digit_level, parse_day, season_index,
                                        strip_detail)

ZONE_COUNT = 6
LEVELS = (1, 2, 3, 4, 5)


def sheet_cells(sheet: DataFrame) -> DataFrame:
    """``(row_id, date_text, zone, code)`` for every non-null zone cell, detail digits removed."""
    cells = sheet.select(
        "row_id", "date_text",
        F.posexplode(F.array(*[F.col(f"zone_{k}") for k in range(1, ZONE_COUNT + 1)]))
        .alias("pos", "cell"))
    return cells.where(F.col("cell").isNotNull()).select(
        "row_id", "date_text", (F.col("pos") + 1).alias("zone"), strip_detail(F.col("cell")).alias("code"))


def split_bands(cells: DataFrame) -> DataFrame:
    """Two rows per coded cell: band 1 from the first character, band 2 from the second."""
    return (cells.select("*", F.explode(F.array(F.lit(1), F.lit(2))).alias("band"))
            .withColumn("level", digit_level(band_char(F.col("code"), F.col("band")))))


def drop_unrated(ratings: DataFrame) -> DataFrame:
    """Remove level 0 (not rated); a missing level is kept."""
    return ratings.where(~F.col("level").eqNullSafe(0))


def attach_region(df: DataFrame, zones: DataFrame) -> DataFrame:
    return df.join(zones.select("zone", "region"), "zone", "left")


def ratings_from_sheet(sheet: DataFrame, zones: DataFrame) -> DataFrame:
    """Long ratings ``(seq, zone, band, day, region, level, year, season)`` from the wide export."""
    long = drop_unrated(split_bands(sheet_cells(sheet)))
    long = attach_region(long, zones).withColumn("day", parse_day(F.col("date_text")))
    return long.select(
        F.col("row_id").alias("seq"), F.col("zone").cast("int").alias("zone"),
        F.col("band").cast("int").alias("band"), "day", "region",
        F.col("level").cast("int").alias("level"),
        F.year("day").alias("year"), season_index(F.col("day")).alias("season"))


def select_target(ratings: DataFrame, band: int = 1) -> DataFrame:
    """Integer level of one band per region and rating, dated rows only."""
    return (ratings.where((F.col("band") == band) & F.col("day").isNotNull())
            .select("region", "day", "seq", "level"))


def temporal_split(ratings: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Tag dated ratings as training (before the cutoff) or test."""
    return (ratings.where(F.col("day").isNotNull())
            .select("seq", "zone", "band", "day", split_by_day(F.col("day"), cutoff).alias("split")))


def dedupe_labels(ratings: DataFrame) -> DataFrame:
    """The first rating (smallest ``seq``) of each region, band and day, with its repeat count.

    An aggregate of ``min(struct(seq, level))`` keeps the level of the earliest row (null
    included) and combines partially before the shuffle.
    """
    first = F.min(F.struct("seq", "level")).alias("first")
    return (ratings.where(F.col("day").isNotNull())
            .groupBy("region", "band", "day")
            .agg(first, F.count("*").alias("n_repeats"))
            .select("region", "band", "day", F.col("first.level").alias("level"),
                    F.col("first.seq").alias("seq"), "n_repeats"))


def reconcile(pages: DataFrame, sheet: DataFrame) -> DataFrame:
    """Levels of bulletin pages beside those of the stored export, per day, region and band.

    ``pages`` may hold several rows per key and each is compared; ``sheet`` holds one. Rows
    without a partner stay, with ``status`` 'page only' or 'sheet only'.
    """
    keys = ["day", "region", "band"]
    left = pages.where(F.col("day").isNotNull()).select(
        *keys, "page_id", F.col("level").alias("page_level"), F.lit(True).alias("on_page"))
    right = sheet.select(*keys, F.col("level").alias("sheet_level"), F.lit(True).alias("on_sheet"))
    status = (F.when(F.col("on_sheet").isNull(), "page only").when(F.col("on_page").isNull(), "sheet only")
              .when(F.col("page_level").isNull() | F.col("sheet_level").isNull(), "unreadable")
              .when(F.col("page_level") == F.col("sheet_level"), "equal").otherwise("different"))
    return left.join(right, keys, "full").select(
        "page_id", *keys, "page_level", "sheet_level", status.alias("status"))


def band1_labels(deduped: DataFrame) -> DataFrame:
    """``(region, day, label)``: de-duplicated band-1 levels that are known."""
    return (deduped.where((F.col("band") == 1) & F.col("level").isNotNull())
            .select("region", "day", F.col("level").alias("label")))


# --- reports on the stored export -------------------------------------------------------------

def _sheet_bands(sheet: DataFrame, zones: DataFrame) -> DataFrame:
    cells = sheet_cells(sheet)
    return attach_region(cells, zones).select(
        "zone", "region", band_char(F.col("code"), 1).alias("upper"),
        band_char(F.col("code"), 2).alias("lower"))


def band_agreement(sheet: DataFrame, zones: DataFrame) -> DataFrame:
    """Percent of coded rows per zone whose upper and lower band characters are equal."""
    bands = _sheet_bands(sheet, zones)
    equal = F.count_if(F.col("upper").isNotNull() & F.col("lower").isNotNull()
                       & (F.col("upper") == F.col("lower")))
    return (bands.groupBy("zone", "region")
            .agg(F.count("*").alias("n"), equal.alias("n_equal"))
            .select(F.col("zone").cast("int").alias("zone"), "region", "n",
                    (100.0 * F.col("n_equal") / F.col("n")).alias("pct_equal")))


def band_difference(sheet: DataFrame, zones: DataFrame) -> DataFrame:
    """Distribution of upper minus lower level per zone in percent (two decimals, half-even)."""
    bands = _sheet_bands(sheet, zones)
    digits = bands.where(F.col("upper").rlike("^[0-9]$") & F.col("lower").rlike("^[0-9]$"))
    diffs = digits.select("zone", (F.col("upper").try_cast("int") - F.col("lower").try_cast("int")).alias("diff"))
    counts = diffs.groupBy("zone", "diff").agg(F.count("*").alias("n"))
    totals = diffs.groupBy("zone").agg(F.count("*").alias("total"))
    seen = [r["diff"] for r in counts.select("diff").distinct().collect()]
    grid = totals.select("zone", "total",
                         F.explode(F.array(*[F.lit(d) for d in sorted(seen)])).alias("diff"))
    return (grid.join(counts, ["zone", "diff"], "left")
            .select(F.col("zone").cast("int").alias("zone"), F.col("diff").cast("int").alias("diff"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    F.bround(100.0 * F.coalesce("n", F.lit(0)) / F.col("total"), 2).alias("pct")))


def _known(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("day").isNotNull() & F.col("level").isNotNull())


def level_counts(ratings: DataFrame) -> DataFrame:
    """Ratings per region, year, band and level; repeated dates count each time."""
    return (_known(ratings).groupBy("region", "year", "band", "level")
            .agg(F.count("*").alias("n")))


def level_crosstab(ratings: DataFrame, first_year: int = 2008) -> DataFrame:
    """Region by level counts of band-1 ratings, all years (year null) and per later year."""
    band1 = _known(ratings).where(F.col("band") == 1)
    cols = [F.coalesce(F.col(str(lv)), F.lit(0)).cast("long").alias(f"level_{lv}") for lv in LEVELS]
    overall = (band1.groupBy("region").pivot("level", list(LEVELS)).count()
               .select("region", F.lit(None).cast("int").alias("year"), *cols))
    yearly = (band1.where(F.col("year") > first_year)
              .groupBy("region", "year").pivot("level", list(LEVELS)).count()
              .select("region", F.col("year").cast("int"), *cols))
    return overall.unionByName(yearly)


def level_shares(ratings: DataFrame, first_year: int = 2008) -> DataFrame:
    """Share of each level within region and year (band 1, after ``first_year``), zeros kept."""
    band1 = _known(ratings).where((F.col("band") == 1) & (F.col("year") > first_year))
    levels = sorted(r["level"] for r in band1.select("level").distinct().collect())
    counts = band1.groupBy("region", "year", "level").agg(F.count("*").alias("n"))
    totals = band1.groupBy("region", "year").agg(F.count("*").alias("total"))
    cells = totals.select("region", "year", "total",
                          F.explode(F.array(*[F.lit(v) for v in levels])).alias("level"))
    return (cells.join(counts, ["region", "year", "level"], "left")
            .select("region", F.col("year").cast("int"), F.col("level").cast("int"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    (F.coalesce("n", F.lit(0)) / F.col("total")).alias("share")))


def rolling_mean_days(ratings: DataFrame, days: int = 10) -> DataFrame:
    """Trailing mean level over the window (d - days, d] per season and band, for all regions
    together (region null) and per region. Same-day rows and repeats all count.

    Rows are first summed per key and day, then a range window over day numbers runs on the
    daily totals.
    """
    known = _known(ratings).where(F.col("season").isNotNull())

    def scoped(keys: list[str]) -> DataFrame:
        daily = known.groupBy(*keys, "day").agg(F.sum("level").alias("s"), F.count("*").alias("c"))
        w = Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
        return daily.select(*keys, "day", (F.sum("s").over(w) / F.sum("c").over(w)).alias("mean_level"),
                            F.sum("c").over(w).alias("n"))

    all_regions = scoped(["season", "band"]).withColumn("region", F.lit(None).cast("string"))
    per_region = scoped(["season", "region", "band"])
    cols = ["season", "region", "band", "day", "mean_level", "n"]
    return all_regions.select(*cols).unionByName(per_region.select(*cols))
