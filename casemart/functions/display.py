"""Number and name formatting for dashboards."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemart.schemas import COUNT_COLUMNS


def truncate_toward_zero(value: Column) -> Column:
    """Truncate toward zero, keeping the double type so that large totals cannot overflow."""
    return value - value % 1


def thousands_text(value: Column) -> Column:
    """Truncate a number and format it with thousands separators.

    ``1234567.9`` becomes ``1,234,567`` and ``-0.5`` becomes ``0``.
    """
    return F.format_number(truncate_toward_zero(value), 0)


def format_counts() -> list[Column]:
    """Format the three totals as ``<count>_text`` columns, e.g. ``confirmed_text``."""
    return [
        thousands_text(F.col(f"total_{count}")).alias(f"{count}_text")
        for count in COUNT_COLUMNS
    ]


def format_percent(value: Column, decimals: int) -> Column:
    """Format a percentage, e.g. ``26.53%``, with half-even rounding and no thousands separators."""
    pattern = f"{0:.{decimals}f}"
    # Adding zero normalizes -0.0 to 0.0, so it is not printed with a minus sign.
    return F.concat(
        F.call_function("format_number", value + 0.0, F.lit(pattern)), F.lit("%")
    )


def title_text(name: Column | str) -> Column:
    return F.upper(name)
