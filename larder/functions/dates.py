"""Lenient date-time parsing and whole-day differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.numbers import int_div

# 'YYYY-MM-DD', optionally 'T' or a space and 'hh:mm:ss' with an optional fraction.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"

RUN_STAMP_PATTERN = r"^([0-9]{4})([0-9]{2})([0-9]{2})_([0-9]{2})([0-9]{2})([0-9]{2})\z"

MICROS_PER_DAY = 86_400_000_000


def parse_local_datetime(c: Column) -> Column:
    """Plain (zone-less) timestamp of a well-formed text; anything else, or an impossible date, is null."""
    return F.when(c.rlike(DATETIME_PATTERN), c.try_cast("timestamp_ntz"))


def is_bad_datetime(c: Column) -> Column:
    """Text is present but does not parse."""
    return c.isNotNull() & parse_local_datetime(c).isNull()


def floor_days_between(start: Column, end: Column) -> Column:
    """Whole days from start to end, floored (47 h -> 1, -1 h -> -1); null if either is null."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return int_div(micros - F.pmod(micros, F.lit(MICROS_PER_DAY)), F.lit(MICROS_PER_DAY))


def run_stamp_time(stamp: Column) -> Column:
    """Plain timestamp encoded in a run stamp 'YYYYMMDD_HHMMSS', the same in every session time zone."""
    text = F.regexp_replace(stamp, RUN_STAMP_PATTERN, "$1-$2-$3 $4:$5:$6")
    return F.when(stamp.rlike(RUN_STAMP_PATTERN), text.try_cast("timestamp_ntz"))
