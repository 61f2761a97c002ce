"""Report dates.

Sales exports and ads reports write dates as ISO text (sometimes with a
time part), as month/day/year, or - in workbooks - as day serials counted
from 1899-12-30. Anything else, including impossible calendar dates, is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = "[\\s\\u00A0\\uFEFF]"
_TRIM = "^" + _SPACE + "+|" + _SPACE + "+$"

SERIAL_PATTERN = "^[0-9]{1,5}$"
ISO_PATTERN = "^([0-9]{4})-([0-9]{2})-([0-9]{2})"
US_PATTERN = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"

# Day zero of workbook date serials.
SERIAL_EPOCH = "1899-12-30"


def trim_space(text: Column) -> Column:
    return F.regexp_replace(text, _TRIM, "")


def coerce_date(text: Column) -> Column:
    """Calendar date of a report date cell, or null."""
    # Most cells begin with an ISO date, which the cast reads without a pattern.
    day = F.substring(text, 1, 10)
    dashes = (F.substring(text, 5, 1) == "-") & (F.substring(text, 8, 1) == "-")
    iso = dashes & F.substring(text, 10, 1).between("0", "9") & (F.octet_length(day) == 10)
    return F.coalesce(F.when(iso, day.try_cast("date")), F.when(text != "", _other_date(text)))


def _other_date(text: Column) -> Column:
    t = trim_space(text)
    iso = F.regexp_extract(t, ISO_PATTERN, 0)
    us_month = F.regexp_extract(t, US_PATTERN, 1)
    us_day = F.regexp_extract(t, US_PATTERN, 2)
    us_year = F.regexp_extract(t, US_PATTERN, 3)
    us_iso = F.concat_ws("-", us_year, F.lpad(us_month, 2, "0"), F.lpad(us_day, 2, "0"))
    return (
        F.when(t.rlike(SERIAL_PATTERN), F.date_add(F.lit(SERIAL_EPOCH).cast("date"), t.cast("int")))
        .when(iso != "", F.try_to_date(iso, "yyyy-MM-dd"))
        .when(us_year != "", F.try_to_date(us_iso, "yyyy-MM-dd"))
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
