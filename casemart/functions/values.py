"""Null handling and numeric parsing for raw feed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value in a feed.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "#N/A",
    "<NA>",
)

_INTEGER = r"^[+-]?[0-9]+\z"
_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_null(text: Column, markers: tuple[str, ...] = MISSING_MARKERS) -> Column:
    return F.when(~text.isin(*markers), text)


def nan_to_null(number: Column) -> Column:
    return F.when(~F.isnan(number), number)


def is_integer(text: Column) -> Column:
    return text.rlike(_INTEGER)


def is_number(text: Column) -> Column:
    """Return whether ``text`` is numeric.

    Stricter than a cast, which also accepts ``' 12'``, ``'12d'`` and ``'Infinity'``.
    """
    return text.rlike(_NUMBER)


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a double, returning null if it is not numeric."""
    return F.when(is_number(text), text.try_cast("double"))


def fail_if_null(parsed: Column, text: Column, label: str) -> Column:
    """Return ``parsed``, or fail the job with an error quoting the raw ``text`` if it is null."""
    message = F.concat(
        F.lit(f"Unreadable {label}: '"), F.coalesce(text, F.lit("")), F.lit("'")
    )
    return F.coalesce(parsed, F.raise_error(message))
