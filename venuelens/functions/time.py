"""Column functions for the text times of the feeds.

Times arrive as text ``yyyy-MM-dd HH:mm:ss``.  Validity is decided on the text
itself (shape plus a real calendar date), so results never depend on the session
time zone or on daylight-saving gaps, and malformed items become null instead of
raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from venuelens.functions.text import ColumnOrName, _col

_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_FULL_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}\z"


def _real_date(text: Column) -> Column:
    return F.when(text.rlike(_DATE_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))


def valid_date(c: ColumnOrName) -> Column:
    """Calendar date of a valid time, else null.

    Valid means ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` with a real date and time
    ('oops', '', '2019-02-30 10:00:00' and '2017/05/04 10:11:12' are not).
    """
    text = _col(c)
    return F.when(text.rlike(_TIME_SHAPE), _real_date(F.substring(text, 1, 10)))


def valid_timestamp(c: ColumnOrName) -> Column:
    """Timestamp (without time zone) of a valid time, else null; a date alone is midnight."""
    text = _col(c)
    day = valid_date(text)
    padded = F.when(F.length(text) == 10, F.concat(text, F.lit(" 00:00:00"))).otherwise(text)
    return F.when(day.isNotNull(),
                  F.to_timestamp_ntz(padded, F.lit("yyyy-MM-dd HH:mm:ss")))


def valid_full_time_date(c: ColumnOrName) -> Column:
    """Date of an item that has both a real date and a real time, else null."""
    text = _col(c)
    return F.when(text.rlike(_FULL_TIME_SHAPE), _real_date(F.substring(text, 1, 10)))


def day_text(c: ColumnOrName) -> Column:
    """Calendar day ``yyyy-MM-dd`` of a valid time, else null."""
    return F.date_format(valid_date(c), "yyyy-MM-dd")


def month_text(c: ColumnOrName) -> Column:
    """Year and month ``yyyy-MM`` of a valid time, else null."""
    return F.date_format(valid_date(c), "yyyy-MM")


def leading_date(c: ColumnOrName) -> Column:
    """Date of the first ten characters when they form a real date, else null.

    Anything after the date must start with a space or ``T`` (a time, even an
    invalid one), as when casting text to a date.
    """
    text = _col(c)
    head = F.substring(text, 1, 10)
    tail_ok = (F.length(text) == 10) | F.substring(text, 11, 1).isin(" ", "T")
    return F.when(tail_ok, _real_date(head))


def iso_week(d: Column) -> Column:
    """ISO-8601 week number 1-53 of a date (2019-12-30 is week 1)."""
    return F.weekofyear(d)


def iso_year(d: Column) -> Column:
    """ISO-8601 week-based year of a date (2019-12-30 belongs to 2020)."""
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def iso_weekday(d: Column) -> Column:
    """Weekday 1 (Monday) to 7 (Sunday)."""
    return (F.weekday(d) + 1).cast("int")


def week_start(d: Column) -> Column:
    """Monday of the ISO week of a date."""
    return F.date_sub(d, F.weekday(d))
