"""Payment-date expressions.

Payment files write times as ``M/d/yy h:mm`` and were parsed leniently: hours
0-23, four-digit years and trailing text (such as ``PM``) are accepted, and
out-of-range days roll over (``2/30`` is 2 March). The day is rebuilt from the
extracted numbers with date arithmetic, which stays exact under ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional white space, month/day/year, one or more spaces, hour:minute; the rest is ignored.
DATE_TIME_PREFIX = r"^\s*(\d+/\d+/\d+ +\d+:\d+)"
# A number with more digits (leading zeros aside) leads beyond every day that a DATE can hold.
_MOST_DIGITS = 14
_LAST_DAY = 2**31 - 1
# Two-digit years fall in the hundred years starting here.
CENTURY_START = 1950
MINUTES_PER_DAY = 1440

MICROS_PER_DAY = 86_400_000_000


def _day_number(year: Column, month: Column) -> Column:
    """Days from 1 January 1970 to the first of a month of the Gregorian calendar, for any year."""
    # Years that begin in March put the leap day last.
    shifted = year - F.when(month <= 2, 1).otherwise(0)
    days_before = F.floor((F.pmod(month + 9, F.lit(12)) * 153 + 2) / 5)
    return shifted * 365 + F.floor(shifted / 4) - F.floor(shifted / 100) + F.floor(shifted / 400) + days_before - 719_468


def parse_payment_date(text: Column, century_start: int = CENTURY_START) -> Column:
    """DATE from lenient ``M/d/yy h:mm`` text, or null when the text does not match.

    The day is 1 January of the year, plus month - 1 months, plus day - 1 days,
    plus the whole days in the time (``2/30`` rolls into March, ``24:00`` into the
    next day). Numbers may have any length; the result is null only if no DATE can
    hold the day.
    """
    numbers = F.split(F.regexp_extract(text, DATE_TIME_PREFIX, 1), "[/ :]+")
    return _day_of(numbers, century_start)


def _day_of(parts: Column, century_start: int) -> Column:
    """The day of month, day, year, hour and minute as texts."""

    def number(group: int) -> Column:
        digits = F.get(parts, F.lit(group - 1))
        return F.when(F.length(F.ltrim(digits, F.lit("0"))) <= _MOST_DIGITS, digits.try_cast("long"))

    written = number(3)
    pivot = century_start % 100
    century = F.when(written >= pivot, century_start - pivot).otherwise(century_start - pivot + 100)
    year = written + F.when(F.length(F.get(parts, F.lit(2))) == 2, century).otherwise(0)
    months = year * 12 + number(1) - 1
    first_of_month = _day_number(F.floor(months / 12), F.pmod(months, F.lit(12)) + 1)
    day = first_of_month + number(2) - 1 + F.floor((number(4) * 60 + number(5)) / MINUTES_PER_DAY)
    return F.when(day <= _LAST_DAY, F.date_from_unix_date(F.least(day, F.lit(_LAST_DAY)).cast("int")))


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def event_date(ts: Column) -> Column:
    """The payment day of a message's transaction instant (its UTC calendar day)."""
    return utc_day(ts)
