"""Cleaning rules that convert raw feed rows to staged rows, and staged rows to loadable reports.

Every step is a projection or a filter, so cleaning never shuffles and also works on streams.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.functions.dates import calendar_day, parse_date
from casemart.functions.values import (
    MISSING_MARKERS,
    named,
    nan_to_null,
    fail_if_null,
    parse_number,
    text_or_null,
)
from casemart.operators.columns import with_column_once
from casemart.schemas import COUNT_COLUMNS, LOCATION_COLUMNS, STAGED_FEED


@dataclass(frozen=True)
class CleaningRules:
    """A feed's missing-value conventions and date formats."""

    missing_markers: tuple[str, ...] = MISSING_MARKERS
    sentinel_date: str = "0"
    unknown_province: str = "Unknown"
    extra_date_formats: tuple[str, ...] = ()


STANDARD_RULES = CleaningRules()


def clean_feed(raw_df: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Keep rows with a valid date, fill missing values, and conform to the staging schema.

    Extra columns follow the staging columns. Duplicate reports and negative or fractional counts
    are preserved, names are not trimmed or case-folded, and a missing country stays null.
    """
    valid_df = drop_undated(with_parsed_date(drop_sentinel_dates(raw_df, rules), rules))
    filled_df = with_suspected(
        fill_counts(fill_province(nullify_missing(valid_df, rules), rules))
    )
    staged_df = to_staging_names(filled_df.drop("observation_date"))
    extra_columns = [
        named(name) for name in staged_df.columns if name not in STAGED_FEED.types
    ]
    return staged_df.select(*STAGED_FEED.columns, *extra_columns)


def get_valid_reports(
    raw_df: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Clean a raw feed and return its valid rows in the warehouse report schema."""
    return as_reports(clean_feed(raw_df, rules))


def as_reports(staged_df: DataFrame) -> DataFrame:
    """Apply warehouse column names and fill null locations with ``''``, as keys cannot be null."""
    renames = {"last_update": "full_date", "country": "country_region"}
    filled_columns = {name: F.coalesce(name, F.lit("")) for name in LOCATION_COLUMNS}
    return staged_df.withColumnsRenamed(renames).withColumns(filled_columns)


def drop_sentinel_dates(
    raw_df: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Drop the placeholder rows that some exports pad their files with."""
    return raw_df.where(~_is_sentinel(rules))


def with_parsed_date(
    raw_df: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Add ``full_date``, which is null where ``observation_date`` is not a valid date."""
    if dict(raw_df.dtypes)["observation_date"] in (
        "date",
        "timestamp",
        "timestamp_ntz",
    ):
        return raw_df.withColumn("full_date", calendar_day("observation_date"))
    return with_column_once(
        raw_df, "full_date", parse_date(_date_text(), rules.extra_date_formats)
    )


def drop_undated(df: DataFrame) -> DataFrame:
    return df.where(F.col("full_date").isNotNull())


def nullify_missing(df: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    """Replace missing-value markers and NaNs with null in all columns."""
    replacements = {}
    for name, dtype in df.dtypes:
        if dtype == "string":
            replacements[name] = text_or_null(named(name), rules.missing_markers)
        elif dtype in ("double", "float"):
            replacements[name] = nan_to_null(named(name))
    return df.withColumns(replacements)


def fill_province(df: DataFrame, rules: CleaningRules = STANDARD_RULES) -> DataFrame:
    province = F.coalesce("province_state", F.lit(rules.unknown_province))
    return df.withColumn("province_state", province)


def fill_counts(df: DataFrame) -> DataFrame:
    """Cast counts to double and fill nulls with 0."""
    return typed_counts(df).withColumns(
        {name: F.coalesce(name, F.lit(0.0)) for name in COUNT_COLUMNS}
    )


def typed_counts(df: DataFrame, strict: bool = True) -> DataFrame:
    """Cast counts to double. Non-numeric text fails the job if ``strict``, else becomes null."""
    dtypes = dict(df.dtypes)

    def cast_count(name: str) -> Column:
        value = F.col(name)
        if dtypes[name] != "string":
            return value.cast("double")
        number = parse_number(value)
        return (
            F.when(value.isNotNull(), fail_if_null(number, value, name))
            if strict
            else number
        )

    return df.withColumns({name: cast_count(name) for name in COUNT_COLUMNS})


def with_suspected(df: DataFrame) -> DataFrame:
    """Set ``suspected`` to 0 regardless of the feed, as suspected cases are not collected yet."""
    return df.withColumn("suspected", F.lit(0))


def to_staging_names(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {"full_date": "last_update", "country_region": "country"}
    )


def rejection_reason(rules: CleaningRules = STANDARD_RULES) -> Column:
    """Return the rejection reason for a raw row without a valid date."""
    return (
        F.when(_is_sentinel(rules), "sentinel")
        .when(
            text_or_null(_date_text(), rules.missing_markers).isNull(), "missing_date"
        )
        .otherwise("invalid_date")
    )


def _is_sentinel(rules: CleaningRules) -> Column:
    return _date_text().eqNullSafe(rules.sentinel_date)


def _date_text() -> Column:
    return F.col("observation_date").cast("string")
