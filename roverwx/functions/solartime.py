"""Local solar time text.

True solar time (LTST) reads ``SSSS HH:MM:SS``: the time of day is the second
space-separated token.  Mean solar time (LMST) reads ``SSSSSMHH:MM:SS.fff``:
the time of day follows the first ``M`` and needs a 1-6 digit fraction.
Parsed times land on 1900-01-01 as ``timestamp_ntz``; anything out of range
(hour 24, minute 61, a missing fraction, another separator) becomes null.
Validation happens before the timestamp is built, so nothing raises under
ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roverwx.defaults import TIME_OF_DAY_DATE

HMS = r"^([0-9]{2}):([0-9]{2}):([0-9]{2})$"
HMS_FRACTION = r"^([0-9]{2}):([0-9]{2}):([0-9]{2})\.([0-9]{1,6})$"


def _time_of_day(text: Column, pattern: str, with_fraction: bool) -> Column:
    hour = F.regexp_extract(text, pattern, 1).try_cast("int")
    minute = F.regexp_extract(text, pattern, 2).try_cast("int")
    second = F.regexp_extract(text, pattern, 3)
    if with_fraction:
        second = F.concat(second, F.lit("."), F.regexp_extract(text, pattern, 4))
    seconds = second.try_cast("decimal(8,6)")
    valid = text.rlike(pattern) & (hour <= 23) & (minute <= 59) & (seconds < 60)
    year, month, day = TIME_OF_DAY_DATE
    stamp = F.make_timestamp_ntz(F.lit(year), F.lit(month), F.lit(day), hour, minute, seconds)
    return F.when(valid, stamp)


def ltst_token(text: Column) -> Column:
    """The second space-separated token, null when there is none."""
    return F.get(F.split(text, " "), 1)


def lmst_token(text: Column) -> Column:
    """The text after the first 'M', null when there is no 'M'."""
    pos = F.instr(text, "M")
    return F.when(pos > 0, F.substring(text, pos + 1, 1 << 30))


def ltst_valid(text: Column) -> Column:
    return F.coalesce(ltst_token(text).rlike(HMS), F.lit(False)) & _in_range(ltst_token(text), HMS)


def lmst_valid(text: Column) -> Column:
    return F.coalesce(lmst_token(text).rlike(HMS_FRACTION), F.lit(False)) & _in_range(
        lmst_token(text), HMS_FRACTION)


def _in_range(token: Column, pattern: str) -> Column:
    hour = F.regexp_extract(token, pattern, 1).try_cast("int")
    minute = F.regexp_extract(token, pattern, 2).try_cast("int")
    second = F.regexp_extract(token, pattern, 3).try_cast("int")
    return F.coalesce((hour <= 23) & (minute <= 59) & (second <= 59), F.lit(False))


def parse_ltst(text: Column) -> Column:
    """LTST text to a time of day on 1900-01-01, or null."""
    return _time_of_day(ltst_token(text), HMS, with_fraction=False)


def parse_lmst(text: Column) -> Column:
    """LMST text to a time of day with fraction on 1900-01-01, or null."""
    return _time_of_day(lmst_token(text), HMS_FRACTION, with_fraction=True)
