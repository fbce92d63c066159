"""Helpers for writing small source datasets and comparing Spark results against DuckDB."""

import math
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wardstar.sources.locations import table_file_name
from wardstar.sources.schemas import SOURCE_TABLES, schema_ddl, declared_columns

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_SPARK_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write source table rows to a single Parquet file. Omitted columns are null."""
    columns, rows = declared_columns(table), list(rows)
    assert all(set(row) <= set(columns) for row in rows), f"unknown column in {table}"
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns.items())
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_source(source_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the source tables to a directory and return its path. Omitted tables are empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for table in {*SOURCE_TABLES, *tables}:
        write_table(source_dir / table_file_name(table), table, tables.get(table, ()))
    return str(source_dir)


def create_source_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with a source table's schema. Omitted columns are null."""
    return spark.createDataFrame(list(rows), schema_ddl(table))


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the source directory."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob(table_file_name("*")):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, optionally selecting only the given columns."""
    return sort_rows(df.select(*columns).collect() if columns else df.collect())


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Sort rows with nulls first, comparing float columns last so rounding can't reorder them."""
    rows = [tuple(row) for row in rows]
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }
    column_order = (
        sorted(range(len(rows[0])), key=float_indices.__contains__) if rows else []
    )
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, source_dir: str, sql: str) -> int:
    """Assert that columns, types and rows match the DuckDB query result. Return the row count."""
    with connect_duckdb(source_dir) as connection:
        result = connection.execute(sql)
        dtypes = [(column[0], str(column[1]).lower()) for column in result.description]
        expected = result.fetchall()
    assert df.dtypes == [
        (name, _SPARK_NAMES.get(dtype, dtype)) for name, dtype in dtypes
    ], dtypes
    assert_same_rows(df.collect(), expected)
    return len(expected)


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which is final if the DataFrame has been collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
