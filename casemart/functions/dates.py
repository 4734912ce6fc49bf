"""Date parsing and calendar expressions. All are independent of the time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemart.functions.values import fail_if_null

_YEAR = r"(?!0000)[0-9]{4}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_MONTH_FIRST = rf"^[0-9]{{1,2}}/[0-9]{{1,2}}/{_YEAR}\z"
_YEAR_FIRST = rf"^{_YEAR}-[0-9]{{2}}-[0-9]{{2}}(?: {_TIME})?\z"


def parse_date(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse ``text`` as a date, returning null if it is invalid.

    The entire string must be a valid ``M/d/yyyy``, ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``, or
    match one of ``extra_formats`` (Spark datetime patterns). A plain cast is too lenient: it
    parses ``'2024'`` as January 1 and ignores trailing text.
    """
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    reordered = F.concat_ws("-", F.substring_index(text, "/", -1), month_and_day)
    iso = F.when(text.contains("/"), F.when(text.rlike(_MONTH_FIRST), reordered)).when(
        text.rlike(_YEAR_FIRST), text
    )
    return F.coalesce(
        iso.try_cast("date"), *[F.try_to_date(text, fmt) for fmt in extra_formats]
    )


def parse_date_or_fail(text: Column) -> Column:
    return fail_if_null(parse_date(text), text, "date")


def calendar_day(timestamp: str) -> Column:
    return F.col(timestamp).cast("date")


def calendar_parts(date: str) -> dict[str, Column]:
    return {
        "day": F.dayofmonth(date),
        "month": F.month(date),
        "year": F.year(date),
        "quarter": F.quarter(date),
    }


def week_start(date: Column | str) -> Column:
    """Return the Monday of the date's week."""
    return F.trunc(date, "week")


def week_end(date: Column | str) -> Column:
    """Return the Sunday of the date's week."""
    return F.date_add(week_start(date), 6)


def month_label(date: Column) -> Column:
    """Format a date as a month label, e.g. ``2024-03``. Labels sort chronologically."""
    return F.substring(date.cast("string"), 1, 7)


def quarter_label(date: Column) -> Column:
    """Format a date as a quarter label, e.g. ``2024-Q1``."""
    return F.concat(year_label(date), F.lit("-Q"), F.quarter(date).cast("string"))


def year_label(date: Column) -> Column:
    return F.substring(date.cast("string"), 1, 4)
