"""Ad hoc SQL queries over the three warehouse tables."""

import re
from collections.abc import Mapping
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from casemart.errors import StatementError
from casemart.schemas import STAR_TABLES
from casemart.session import configured
from casemart.sources.database import Database
from casemart.sources.warehouse import Warehouse, open_star

# Aggregate facts before joining to dim_location so that a hot key cannot skew the join.
COUNTRY_DRILLDOWN = """
WITH monthly AS (
  SELECT location_id, year, month,
         count(*) AS fact_rows,
         sum(confirmed) AS total_confirmed,
         sum(deaths) AS total_deaths,
         sum(recovered) AS total_recovered
  FROM fact_cases JOIN dim_date USING (date_id)
  WHERE full_date BETWEEN :first_day AND :last_day
  GROUP BY location_id, year, month
)
SELECT province_state, monthly.* EXCEPT (location_id)
FROM monthly JOIN dim_location USING (location_id)
WHERE country_region = :country
"""

# Matches plan nodes that let a query call a JVM method or run an external program.
_CODE_EXECUTION_PATTERN = re.compile(
    r'"class":"[\w.]+\.(CallMethodViaReflection|TryReflect|ScriptTransformation)"'
)


def run_sql(
    spark: SparkSession,
    warehouse: Warehouse,
    statement: str,
    params: Mapping[str, object] | None = None,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run a single query over ``dim_location``, ``dim_date`` and ``fact_cases``.

    ``params`` are bound to the ``:name`` parameter markers and never parsed as SQL. Table names
    are scoped to this statement. A statement is rejected if it is not a query, reads files by
    path, or executes code. It can still access the session's other tables and functions, so this
    is not a sandbox for untrusted callers.

    ``aliases`` maps table names to alternative names so that statements written for another schema
    run unchanged. For a database warehouse, it defaults to the database's table names.
    """
    star = open_star(spark, warehouse)
    tables = {table.name: star.read(table) for table in STAR_TABLES}
    if aliases is None and isinstance(warehouse, Database):
        aliases = warehouse.table_names
    tables |= {alias: tables[name] for name, alias in (aliases or {}).items()}
    ctes = ", ".join(f"{name} AS (TABLE {{{name}}})" for name in tables)
    query = statement.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    try:
        with configured(spark, {"spark.sql.runSQLOnFiles": "false"}):
            # Spark's grammar only allows a query inside these parentheses.
            result = spark.sql(f"WITH {ctes} ({query}\n)", dict(params or {}), **tables)
    except AnalysisException as error:
        raise StatementError(
            f"Not a single, valid query: {error.getMessage()}"
        ) from error
    if _CODE_EXECUTION_PATTERN.search(result._jdf.queryExecution().analyzed().toJSON()):
        raise StatementError("A query may not call JVM methods or run scripts.")
    return result


def country_drilldown(
    spark: SparkSession,
    warehouse: Warehouse,
    country: str,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Return one country's monthly totals by province over an inclusive date range."""
    params = {"country": country, "first_day": first_day, "last_day": last_day}
    star = open_star(spark, warehouse).in_country(country)
    return run_sql(spark, star, COUNTRY_DRILLDOWN, params)
