"""Schemas and shared column groups for the input and warehouse tables."""

from dataclasses import dataclass

LOCATION_COLUMNS = ("province_state", "country_region")
COUNT_COLUMNS = ("confirmed", "deaths", "recovered")
TOTAL_COLUMNS = tuple(f"total_{name}" for name in COUNT_COLUMNS)
# Rows that match on these columns are duplicates of the same report.
REPORT_COLUMNS = ("full_date", *LOCATION_COLUMNS, *COUNT_COLUMNS)

LOCATION_TYPES = dict.fromkeys(LOCATION_COLUMNS, "string")
COUNT_TYPES = dict.fromkeys(COUNT_COLUMNS, "double")
TOTAL_TYPES = dict.fromkeys(TOTAL_COLUMNS, "double")

# Hash partition expression for tables that store per-location state.
LOCATION_BUCKET = "pmod(xxhash64(province_state, country_region), 16)"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition with a name and ordered column types.

    ``partition`` is a low-cardinality, non-null SQL expression. A merge into the stored table
    rewrites only the partitions that receive incoming rows.
    ``partition_range`` is an optional predicate on a plain column that selects the rows of
    partition value ``{0}``, allowing Spark to skip files.
    """

    name: str
    types: dict[str, str]
    partition: str | None = None
    partition_range: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    @property
    def casts(self) -> list[str]:
        """Expressions for ``selectExpr`` that cast a DataFrame to this table's schema."""
        return [
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in self.types.items()
        ]


CASE_FEED = Table(
    "case_feed",
    {
        "row_id": "bigint",
        "observation_date": "string",
        **LOCATION_TYPES,
        **COUNT_TYPES,
        "remark": "string",
        "received_at": "timestamp_ntz",
    },
)

CUMULATIVE_FEED = Table(
    "cumulative_feed",
    {
        "row_id": "bigint",
        "report_date": "date",
        **LOCATION_TYPES,
        **COUNT_TYPES,
        "received_at": "timestamp_ntz",
    },
)

FEED_LINES = Table(
    "feed_lines", {"file_id": "bigint", "line_no": "bigint", "line_text": "string"}
)

STAGED_FEED = Table(
    "staged_feed",
    {
        "last_update": "date",
        "province_state": "string",
        "country": "string",
        **COUNT_TYPES,
        "suspected": "int",
    },
)

DIM_LOCATION = Table("dim_location", {"location_id": "bigint", **LOCATION_TYPES})

DIM_DATE = Table(
    "dim_date",
    {
        "date_id": "bigint",
        "full_date": "date",
        "day": "int",
        "month": "int",
        "year": "int",
        "quarter": "int",
    },
)

# Date keys are assigned in roughly chronological order, so a 32-key partition is about a month.
FACT_CASES = Table(
    "fact_cases",
    {"location_id": "bigint", "date_id": "bigint", **COUNT_TYPES, "suspected": "int"},
    partition="shiftright(date_id, 5)",
    partition_range="date_id BETWEEN 32L * {0} AND 32L * {0} + 31",
)

STAR_TABLES = (DIM_LOCATION, DIM_DATE, FACT_CASES)

# Per-feed bitmap of the row ids already applied to a store: one bit per id, in blocks of 64.
APPLIED_ROWS = Table(
    "applied_rows", {"feed_name": "string", "row_bits": "bigint", "row_block": "bigint"}
)
