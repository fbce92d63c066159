"""Shared column expressions. All use Spark built-ins, so they run entirely in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column
