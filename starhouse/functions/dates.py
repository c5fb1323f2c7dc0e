"""Date helpers for SAS day numbers and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starhouse.functions.codes import nan_to_null

# Day 0 of the SAS calendar.
SAS_EPOCH = "1960-01-01"
# Days 0001-01-01 and 9999-12-31 of that calendar.
FIRST_SAS_DAY, LAST_SAS_DAY = -715_509, 2_936_549


def sas_date(days: Column | str) -> Column:
    """Days since 1960-01-01 (a double, possibly fractional) to a date.

    The day is ``floor(days)``, so -0.5 is 1959-12-31. NULL and NaN give NULL: NaN is turned
    into NULL before ``floor``, which would otherwise map it to day 0. So do day numbers
    beyond the year 9999 or before the year 1.
    """
    d = F.col(days) if isinstance(days, str) else days
    whole = F.floor(nan_to_null(d))
    known = F.when(whole.between(FIRST_SAS_DAY, LAST_SAS_DAY), whole).cast("int")
    return F.date_add(F.lit(SAS_EPOCH).cast("date"), known)


def iso_week_year(d: Column) -> Column:
    """ISO 8601 week-numbering year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def iso_week_date(d: Column) -> Column:
    """ISO week date text ``YYYY-WW-D`` (week-year, two-digit week, Monday = 1).

    2016-04-01 gives ``2016-13-5`` and 2018-12-31 gives ``2019-01-1``. NULL stays NULL.
    """
    text = F.format_string("%04d-%02d-%d", iso_week_year(d), F.weekofyear(d), F.weekday(d) + 1)
    return F.when(d.isNotNull(), text)


def date_key(d: Column) -> Column:
    """``yyyyMMdd`` text of a date."""
    return F.date_format(d, "yyyyMMdd")


# Exact text forms of the documented date columns, as (shape regex, datetime pattern).
DATE_FORMS = {
    "yyyyMMdd": (r"^[0-9]{8}$", "yyyyMMdd"),
    "MMddyyyy": (r"^[0-9]{8}$", "MMddyyyy"),
    "yyyy-MM-dd": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
}


def strict_date(text: Column, form: str) -> Column:
    """Parse ``text`` only when it has exactly the given form and names a real calendar day.

    Anything else (padding, wrong length, 2016-02-30) gives NULL instead of raising.
    """
    shape, pattern = DATE_FORMS[form]
    return F.when(text.rlike(shape), F.try_to_date(text, pattern))
