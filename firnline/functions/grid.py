"""Column expressions for the 10-minute time grid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

STEP_MINUTES = 10
SLOTS_PER_DAY = 24 * 60 // STEP_MINUTES

# Default grid bounds, both inclusive: the archive covers 2008-07-01 to 2019-06-30.
GRID_START = dt.datetime(2008, 7, 1, 0, 0)
GRID_END = dt.datetime(2019, 6, 30, 23, 50)

# Modelling cutoff: training days lie before it, test days from it on.
CUTOFF = dt.date(2017, 8, 1)


def on_grid(ts: Column) -> Column:
    """True where ``ts`` lies exactly on a 10-minute mark (no seconds, no fractions)."""
    return (F.minute(ts) % STEP_MINUTES == 0) & (ts == F.date_trunc("minute", ts))


def ts_lit(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def slot_in_day(ts: Column) -> Column:
    """0-based position of an on-grid timestamp within its calendar day."""
    return ((F.hour(ts) * 60 + F.minute(ts)) / STEP_MINUTES).cast("int")


def slot_ts(day: Column, slot: Column) -> Column:
    """Timestamp of slot ``slot`` of calendar day ``day``."""
    return F.timestamp_add("MINUTE", slot * STEP_MINUTES, day.cast("timestamp_ntz"))


def minutes_between(start: Column, ts: Column) -> Column:
    return F.timestamp_diff("MINUTE", start, ts)


def split_by_day(day: Column, cutoff: dt.date = CUTOFF) -> Column:
    """``'train'`` before the cutoff, ``'test'`` from the cutoff on."""
    return F.when(day < F.lit(cutoff), F.lit("train")).otherwise(F.lit("test"))


def split_by_ts(ts: Column, cutoff: dt.date = CUTOFF) -> Column:
    """As :func:`split_by_day` for a timestamp: the cutoff day's midnight starts the test."""
    start = F.lit(dt.datetime(cutoff.year, cutoff.month, cutoff.day)).cast("timestamp_ntz")
    return F.when(ts < start, F.lit("train")).otherwise(F.lit("test"))
