"""Column expressions for danger-rating codes and seasons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first date format of the rating export and of bulletin headings.
DAY_FIRST = "d.M.yyyy"

# Seasons start after 1 August; the boundaries counted are those of 2008 through 2017.
FIRST_SEASON_YEAR = 2008
LAST_SEASON_YEAR = 2017


def strip_detail(code: Column) -> Column:
    """A rating code without its last three characters (detail digits) when longer than three."""
    n = F.length(code)
    return F.when(n > 3, F.substring(code, F.lit(1), n - 3)).otherwise(code)


def band_char(code: Column, band: int | Column) -> Column:
    """Character ``band`` (1 = upper band, 2 = lower band) of a stripped code, null if absent."""
    ch = F.substring(code, band if isinstance(band, Column) else F.lit(band), F.lit(1))
    return F.when(F.length(ch) == 1, ch)


def digit_level(ch: Column) -> Column:
    """The digit as an integer level, null when not a single digit."""
    return F.when(ch.rlike("^[0-9]$"), ch.try_cast("int"))


def parse_day(text: Column) -> Column:
    """Strict day-first date; null when the text is not a valid date."""
    return F.try_to_date(text, DAY_FIRST)


def season_index(day: Column) -> Column:
    """1 + the number of 1 August dates of 2008..2017 strictly before ``day``.

    1 August itself still belongs to the season that ends there.
    """
    y = F.year(day)
    after_aug1 = F.when(day > F.make_date(y, F.lit(8), F.lit(1)), 1).otherwise(0)
    crossed = y - FIRST_SEASON_YEAR + after_aug1
    clamped = F.greatest(F.lit(0), F.least(F.lit(LAST_SEASON_YEAR - FIRST_SEASON_YEAR + 1), crossed))
    # greatest/least skip nulls, so an unknown day must give an unknown season explicitly
    return F.when(day.isNotNull(), 1 + clamped)
