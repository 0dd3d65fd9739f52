"""Date and 12-hour clock parsing for export lines.

An export line carries the date in two CSV fields: field 2 holds month and
day (``July 6``) and field 3 opens with the year, followed by a 12-hour clock
with a mandatory fraction (``2024 10:15:30.123 PM ...``). Everything here is
plain string work, so no session time zone can shift a value.

Parsing runs in steps so that the message is searched once per line:
:func:`year_and_clock` finds its opening, :func:`year_text` and :func:`clock_text`
cut that into columns, and :func:`date_from` and :func:`time_from_clock` build the
values from those columns with cheap string functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fwlens.functions.text import strip_ws

# English month names, January to December; their three-letter prefixes are also accepted.
MONTHS = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

_MONTH_NUMBERS = {**{m[:3]: i for i, m in enumerate(MONTHS, 1)}, **{m: i for i, m in enumerate(MONTHS, 1)}}

_MONTH_DAY = r"^[A-Za-z]+\s+(\d{1,2})\z"
# The hour must be 1-12, minutes and seconds 0-59.
_YEAR_AND_CLOCK = r"^\s*(\d{4}(?:\s+(?:0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d\.\d{1,6}\s+[AaPp][Mm])?)"


def year_and_clock(message: Column) -> Column:
    """The year that opens the message, with the valid clock after it if there is one; empty without a year."""
    return F.regexp_extract(message, _YEAR_AND_CLOCK, 1)


def year_text(opening: Column) -> Column:
    """The four digits of the year in what :func:`year_and_clock` found; NULL when absent."""
    return F.nullif(F.substring(opening, 1, 4), F.lit(""))


def clock_text(opening: Column) -> Column:
    """The ``h:mm:ss.f AM`` clock in what :func:`year_and_clock` found; NULL when absent."""
    return F.nullif(strip_ws(F.substr(opening, F.lit(5))), F.lit(""))


def month_number(word: Column) -> Column:
    """1-12 for a full or three-letter English month name in any case, else NULL."""
    months = F.create_map(*[x for k, v in _MONTH_NUMBERS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(months, F.lower(word))


def date_from(month_day: Column, year: Column) -> Column:
    """Date from trimmed ``month day`` text and the year text.

    NULL when a part is missing or the parts are not a real calendar date.
    """
    month = month_number(F.regexp_extract(month_day, r"^[A-Za-z]+", 0))
    day = F.regexp_extract(month_day, _MONTH_DAY, 1)
    # Without a match the day is empty, and "00" is no day.
    iso = F.concat(year, F.lit("-"), F.lpad(month.cast("string"), 2, "0"), F.lit("-"), F.lpad(day, 2, "0"))
    return iso.try_cast("date")


def time_from_clock(clock: Column) -> Column:
    """``HH:mm:ss.SSSSSS`` on a 24-hour dial from the text that :func:`clock_text` found.

    12 AM is hour 00 and 12 PM is hour 12; the fraction is padded right with zeros.
    """
    pm = F.upper(F.substring(clock, -2, 2)) == "PM"
    hour24 = F.substring_index(clock, ":", 1).cast("int") % 12 + F.when(pm, 12).otherwise(0)
    minute_second = F.right(F.substring_index(clock, ".", 1), F.lit(5))
    fraction = F.regexp_extract(clock, r"\.(\d+)", 1)
    return F.concat(F.lpad(hour24.cast("string"), 2, "0"), F.lit(":"), minute_second, F.lit("."), F.rpad(fraction, 6, "0"))


def event_date(odate: Column, message: Column) -> Column:
    """Parse ``odate`` (month and day) in the year that opens ``message``."""
    return date_from(strip_ws(odate), year_text(year_and_clock(message)))


def event_time(message: Column) -> Column:
    """The clock after the year as ``HH:mm:ss.SSSSSS``; NULL when missing or invalid."""
    return time_from_clock(clock_text(year_and_clock(message)))


_DAY_MICROS = 86_400_000_000


def micros_of(date: Column, time: Column) -> Column:
    """Microseconds since 1970 of a date and its ``HH:mm:ss.SSSSSS`` clock text, in no time zone."""
    parts = [(1, 2, 3_600_000_000), (4, 2, 60_000_000), (7, 2, 1_000_000), (10, 6, 1)]
    micros = F.unix_date(date).cast("long") * F.lit(_DAY_MICROS)
    for position, length, unit in parts:
        micros = micros + F.substring(time, position, length).cast("long") * F.lit(unit)
    return micros


def day_and_time_of(micros: Column) -> tuple[Column, Column]:
    """The date and clock text that :func:`micros_of` was given."""
    of_day = F.pmod(micros, F.lit(_DAY_MICROS))
    day = F.date_from_unix_date(((micros - of_day) / F.lit(_DAY_MICROS)).cast("int"))

    def digits(unit: int, limit: int, width: int) -> Column:
        return F.lpad((F.floor(of_day / F.lit(unit)) % F.lit(limit)).cast("string"), width, "0")

    clock = F.concat_ws(":", digits(3_600_000_000, 24, 2), digits(60_000_000, 60, 2), digits(1_000_000, 60, 2))
    return day, F.concat(clock, F.lit("."), digits(1, 1_000_000, 6))
