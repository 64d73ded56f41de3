"""Column functions over times and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelflow.schemas import RATING_DATE_FORMAT, RELEASE_DATE_FORMAT


_RELEASE_DATE = r"^[0-9]{2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}$"

# Unix milliseconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.999 UTC, the range a
# 'yyyy-MM-dd HH:mm:ss' text can show.
MIN_TEXT_MS, MAX_TEXT_MS = -62135596800000, 253402300799999


def seconds_to_ms(col: Column) -> Column:
    """Unix seconds to Unix milliseconds; null stays null, overflow gives null."""
    return F.try_multiply(col.cast("bigint"), F.lit(1000).cast("bigint"))


def _two_digits(col: Column) -> Column:
    return F.lpad(col.cast("string"), 2, "0")


def ms_to_text(col: Column) -> Column:
    """Unix milliseconds to UTC 'yyyy-MM-dd HH:mm:ss', the fraction dropped.

    Computed from the day number and the second of the day, so the text is
    UTC whatever the session time zone. Times outside years 1-9999 give null.
    """
    in_range = F.when(col.between(MIN_TEXT_MS, MAX_TEXT_MS), col)
    secs = F.floor(in_range / F.lit(1000))
    day = F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))
    second_of_day = F.pmod(secs, F.lit(86400))
    return F.concat(day.cast("string"), F.lit(" "),
                    _two_digits(F.floor(second_of_day / F.lit(3600))), F.lit(":"),
                    _two_digits(F.floor(F.pmod(second_of_day, F.lit(3600)) / F.lit(60))), F.lit(":"),
                    _two_digits(F.pmod(second_of_day, F.lit(60))))


def release_date(col: Column) -> Column:
    """'dd-MMM-yyyy' text to a date; empty, partial or impossible dates give null.

    Months count only as written in the files: Jan, Feb and so on.
    """
    return F.when(col.rlike(_RELEASE_DATE), F.try_to_date(col, RELEASE_DATE_FORMAT))


def rating_time(col: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text read as UTC to a timestamp; bad text gives null.

    The zone is parsed from the text, so the instant does not depend on the
    session time zone.
    """
    return F.try_to_timestamp(F.concat(col, F.lit(" UTC")), F.lit(RATING_DATE_FORMAT + " z"))
