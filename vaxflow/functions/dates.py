"""Date expressions.

Spreadsheet cells reach the campaign as text, timestamps or day numbers;
these helpers turn them into calendar dates and do the date arithmetic the
reports need.  All are built-in Spark expressions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date text, optionally followed by a space and a clock time.
ISO_DATE_TEXT = r"^(\d{4})-(\d{2})-(\d{2})( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$"
# Text made of digits only: a spreadsheet day number.
DAY_NUMBER_TEXT = r"^0*\d{1,7}$"
# Day numbers count from this origin (so 44237 is 2021-02-12).
DAY_NUMBER_ORIGIN = "1900-01-01"
# Largest day number that still falls in year 9999 from that origin.
MAX_DAY_NUMBER = 2958463


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(c: Column | str) -> Column:
    """The calendar date of a timestamp (or date) column."""
    return F.to_date(_col(c))


def day_start(c: Column | str) -> Column:
    """Midnight at the start of the value's calendar date, as timestamp_ntz."""
    return F.to_date(_col(c)).cast("timestamp_ntz")


def repair_date_text(c: Column | str) -> Column:
    """Turn a raw, mixed date cell into a date.

    * ``YYYY-MM-DD``, optionally followed by a space and a time: that date;
      a day past the month's end (``2021-02-29``, ``2021-04-31``) becomes the
      month's last day.
    * Digits only, ``n``: 1900-01-01 plus ``n`` days.
    * Anything else, an empty string or NULL: NULL.
    """
    s = _col(c)
    year, month, day = (F.substring(s, at, n).try_cast("int") for at, n in ((1, 4), (6, 2), (9, 2)))
    valid_parts = s.rlike(ISO_DATE_TEXT) & (year >= 1) & month.between(1, 12) & (day >= 1)
    first_of_month = F.make_date(year, month, F.lit(1))
    clamped_day = F.least(day, F.dayofmonth(F.last_day(first_of_month)))
    from_text = F.date_add(first_of_month, clamped_day - 1)
    number = s.try_cast("int")
    from_number = F.date_add(F.lit(DAY_NUMBER_ORIGIN).cast("date"), number)
    return (F.when(valid_parts, from_text)
            .when(s.rlike(DAY_NUMBER_TEXT) & (number <= MAX_DAY_NUMBER), from_number))




def weekday_name(c: Column | str) -> Column:
    """Full English weekday name of a date, such as ``Monday``."""
    return F.date_format(_col(c), "EEEE")




def age_years(birthday: Column | str, as_of: Column | str | dt.date | None = None) -> Column:
    """Completed years from ``birthday`` to ``as_of`` (default: today).

    Someone born on 29 February has their birthday on 1 March in other
    years, so they are 20 on 2021-02-28 and 21 on 2021-03-01.  Birthdays in
    the future give a negative or zero age.
    """
    b = F.to_date(_col(birthday))
    if as_of is None:
        a = F.current_date()
    elif isinstance(as_of, (str, dt.date)):
        a = F.lit(str(as_of)).cast("date")
    else:
        a = F.to_date(as_of)
    not_yet = (F.month(a) < F.month(b)) | ((F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b)))
    return (F.year(a) - F.year(b) - F.when(not_yet, 1).otherwise(0)).cast("int")
