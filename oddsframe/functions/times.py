"""Match times from the partial and relative dates that pages show.

All results are UTC epoch seconds as ``long``, or null when the text does not
parse; jobs turn null into the -1 sentinel. Nothing here depends on the
session time zone: capture instants are split into UTC days and seconds with
integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddsframe.functions.patterns import MONTHS

SECONDS_PER_DAY = 86400

_MONTH_ABBREVIATIONS = [m[:3].upper() for m in MONTHS]

_DAY_MONTH = r"^(\d{1,2})\.(\d{1,2})\z"
_HOUR_MINUTE = r"^(\d{1,2}):(\d{1,2})\z"
_MONTH_DAY = r"^([A-Za-z]{3})\s+(\d{1,2})\z"
_LOOSE_HOUR_MINUTE = r"^(\d+):(\d+)\z"
_ORDINAL = r"(?<=\d)(st|nd|rd|th)"
_HEADING_DATE = r"^(\S+)\s+(\d{1,2})\s+(\d{4})\z"
_LONG_DATE = r"^(" + "|".join(MONTHS) + r") (\d{1,2})(st|nd|rd|th), (\d{4})\z"


def epoch_seconds(ts: Column) -> Column:
    """Epoch seconds of a timestamp."""
    return F.unix_seconds(ts)


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the timestamp's UTC date."""
    secs = F.unix_seconds(ts)
    return ((secs - F.pmod(secs, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("long")


def utc_date(ts: Column) -> Column:
    """The timestamp's calendar date in UTC."""
    return F.date_from_unix_date(utc_day_number(ts).cast("int"))


def utc_year(ts: Column) -> Column:
    """The timestamp's calendar year in UTC."""
    return F.year(utc_date(ts))


def second_of_minute(ts: Column) -> Column:
    """The seconds field of the timestamp (0-59)."""
    return F.pmod(F.unix_seconds(ts), F.lit(60))


def epoch_of(year: Column, month: Column, day: Column, hour: Column, minute: Column,
             second: Column | int = 0) -> Column:
    """UTC epoch seconds of the given fields; null when they name no valid instant."""
    ts = F.try_make_timestamp(year.cast("int"), month.cast("int"), day.cast("int"),
                              hour.cast("int"), minute.cast("int"),
                              F.lit(second) if isinstance(second, int) else second,
                              F.lit("UTC"))
    return F.unix_seconds(ts)


def _int_group(text: Column, pattern: str, group: int) -> Column:
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group)).try_cast("int")


def _is_feb_29(month: Column, day: Column) -> Column:
    return (month == 2) & (day == 29)


def hour_minute(time_text: Column) -> tuple[Column, Column]:
    """Hour and minute of an 'H:m' token (one or two digits each), or nulls."""
    return _int_group(time_text, _HOUR_MINUTE, 1), _int_group(time_text, _HOUR_MINUTE, 2)


def day_month(date_text: Column) -> tuple[Column, Column]:
    """Month and day of a 'd.M' token, or nulls."""
    return _int_group(date_text, _DAY_MONTH, 2), _int_group(date_text, _DAY_MONTH, 1)


def month_day(date_text: Column) -> tuple[Column, Column]:
    """Month and day of an 'MMM d' token (English abbreviation, any case), or nulls."""
    abbrev = F.upper(F.regexp_extract(date_text, _MONTH_DAY, 1))
    month = F.array_position(F.array(*[F.lit(m) for m in _MONTH_ABBREVIATIONS]), abbrev)
    ok = F.coalesce(date_text.rlike(_MONTH_DAY), F.lit(False)) & (month > 0)
    return F.when(ok, month.cast("int")), F.when(ok, _int_group(date_text, _MONTH_DAY, 2))


def in_year(year: Column, month: Column, day: Column, hour: Column, minute: Column,
            feb_29_fails: bool = True) -> Column:
    """Epoch seconds of month/day/hour/minute in ``year``.

    With ``feb_29_fails`` the 29th of February never parses, in any year, as the
    historical parser read the date before it knew the year.
    """
    value = epoch_of(year, month, day, hour, minute)
    if feb_29_fails:
        value = F.when(~_is_feb_29(month, day), value)
    return value


def in_nearest_year(captured_at: Column, month: Column, day: Column, hour: Column,
                    minute: Column) -> Column:
    """Epoch seconds in whichever of the capture's year, the one before or the one
    after puts the moment closest to the capture; ties go to the later year.

    The 29th of February is valid in a leap year only.
    """
    year = utc_year(captured_at)
    captured_us = F.unix_micros(captured_at)
    best = F.lit(None).cast("long")
    best_gap = F.lit(None).cast("long")
    # Later years first, so that a tie keeps the later year.
    for delta in (1, 0, -1):
        cand = epoch_of(year + delta, month, day, hour, minute)
        gap = F.abs(cand * 1_000_000 - captured_us)
        better = cand.isNotNull() & (best_gap.isNull() | (gap < best_gap))
        best = F.when(better, cand).otherwise(best)
        best_gap = F.when(better, gap).otherwise(best_gap)
    return best


def day_month_time(date_text: Column, time_text: Column, year: Column) -> Column:
    """egb style: 'd.M' and 'H:m' in ``year``; the 29th of February fails."""
    month, day = day_month(date_text)
    hour, minute = hour_minute(time_text)
    return in_year(year, month, day, hour, minute)


def month_day_time(date_text: Column, time_text: Column, year: Column) -> Column:
    """ggbet style: 'MMM d' and 'H:m' in ``year``; the 29th of February fails."""
    month, day = month_day(date_text)
    hour, minute = hour_minute(time_text)
    return in_year(year, month, day, hour, minute)


def relative_time(day: Column, time_text: Column, seconds: Column | int) -> Column:
    """rivalry style: a 'H:m UTC' token on ``day`` (a date).

    The last four characters of the token are dropped; the rest must be hour
    0-23 and minute 0-59. ``seconds`` is added to the minute.
    """
    rest = F.left(time_text, F.greatest(F.length(time_text) - 4, F.lit(0)))
    hour = _int_group(rest, _LOOSE_HOUR_MINUTE, 1)
    minute = _int_group(rest, _LOOSE_HOUR_MINUTE, 2)
    ok = day.isNotNull() & hour.between(0, 23) & minute.between(0, 59)
    secs = F.lit(seconds) if isinstance(seconds, int) else seconds
    return F.when(ok, F.unix_date(day).cast("long") * SECONDS_PER_DAY
                  + hour * 3600 + minute * 60 + secs)


def heading_date(text: Column) -> Column:
    """Results headings such as 'Results for August 14th 2019' to UTC midnight.

    The first 12 characters are dropped, an ordinal suffix after a digit is
    removed and the month is cut to three letters. Null for texts shorter than
    8 characters, 'Featured results' and anything that does not parse.
    """
    rest = F.regexp_replace(F.substring(text, 13, 1 << 30), _ORDINAL, "")
    word = F.regexp_extract(rest, _HEADING_DATE, 1)
    month = F.array_position(F.array(*[F.lit(m) for m in _MONTH_ABBREVIATIONS]),
                             F.upper(F.substring(word, 1, 3)))
    matched = F.coalesce(rest.rlike(_HEADING_DATE), F.lit(False)) & (F.length(word) >= 3)
    day = _int_group(rest, _HEADING_DATE, 2)
    year = _int_group(rest, _HEADING_DATE, 3)
    usable = (F.length(text) >= 8) & (text != "Featured results") & matched & (month > 0)
    return F.when(usable, epoch_of(year, month.cast("int"), day, F.lit(0), F.lit(0)))


def long_date(text: Column) -> Column:
    """A label such as 'August 16th, 2019' as a date, or null."""
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]),
                             F.regexp_extract(text, _LONG_DATE, 1))
    day = _int_group(text, _LONG_DATE, 2)
    year = _int_group(text, _LONG_DATE, 4)
    secs = epoch_of(year, month.cast("int"), day, F.lit(0), F.lit(0))
    return F.when(F.coalesce(text.rlike(_LONG_DATE), F.lit(False)) & secs.isNotNull(),
                  F.date_from_unix_date((secs / SECONDS_PER_DAY).cast("int")))


def or_missing(value: Column) -> Column:
    """Null to the -1 sentinel."""
    return F.coalesce(value, F.lit(-1).cast("long"))
