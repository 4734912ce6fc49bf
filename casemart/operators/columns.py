"""Helpers for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if later used in a filter or lambda.

    With plain ``withColumn``, Spark would inline the expression and re-evaluate it for every row
    or element. The optimiser never inlines through a generator, so the value is wrapped in one.
    """
    return rows.withColumn(name, F.explode(F.array(value)))
