"""Labels, ratios and key formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_band(age: Column | str) -> Column:
    """Age band of a completed-years age; NULL for a NULL age.

    Negative ages (birthdays in the future) fall in the lowest band.
    """
    a = _col(age)
    return (F.when(a.isNull(), F.lit(None).cast("string"))
            .when(a < 10, "0-9")
            .when(a < 20, "10-19")
            .when(a < 40, "20-39")
            .when(a < 60, "40-59")
            .otherwise("60+"))


def frequency_label(rate: Column | str) -> Column:
    """Label a symptom rate per 100 doses: very common from 10, common from 5,
    rare above 0; NULL otherwise."""
    r = _col(rate)
    return (F.when(r >= 10, "very common")
            .when(r >= 5, "common")
            .when(r > 0, "rare"))


def percent_truncated(numerator: Column | str, denominator: Column | str) -> Column:
    """Integer percentage rounded down, as integer division of n * 100 by d."""
    n = _col(numerator).cast("bigint")
    d = _col(denominator).cast("bigint")
    return F.when(d != 0, F.floor((n * 100) / d).cast("bigint"))


def percent_exact(numerator: Column | str, denominator: Column | str) -> Column:
    """Fractional percentage; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double") * F.lit(100.0), _col(denominator).cast("double"))


def fill_missing(c: Column | str, value: str = "-") -> Column:
    return F.coalesce(_col(c), F.lit(value))



def key_text(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """A key part as text for audit reports: timestamps as
    ``yyyy-MM-dd HH:mm:ss`` and NULL as ``\\N``."""
    col = _col(c)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        text = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    elif isinstance(dtype, T.DateType):
        text = F.date_format(col, "yyyy-MM-dd")
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit("\\N"))
