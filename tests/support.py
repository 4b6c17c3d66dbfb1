"""Shared test helpers."""

import csv
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from broadsheet.queries import sql
from tests import made_up_tables

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FIXED_PARTITIONS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}

_SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int"}


def get_sample_dir(scale: str) -> str:
    """Return the directory of sample tables for the given scale."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def table(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def physical_plan(df: DataFrame) -> str:
    """Return the plan that `explain` prints. Capturing stdout would not be thread-safe."""
    return df._jdf.queryExecution().simpleString()


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the DataFrame and return the total shuffle bytes written. AQE must be disabled."""
    df.collect()
    total_bytes = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        metric = node.metrics().get("shuffleBytesWritten")
        total_bytes += metric.get().value() if metric.isDefined() else 0
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total_bytes


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory, recursively."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def read_csv_rows(directory: Path) -> list[dict[str, str]]:
    """Read all CSV files in a directory without Spark, as an external tool would."""
    rows = []
    for part_file in sorted(directory.glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in made_up_tables.COLUMNS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_sql_query(data_dir: str, name: str) -> list[dict]:
    """Run the named library SQL statement in DuckDB and return its rows as dicts."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql.render_statement(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that a DataFrame's column names, types and rows match a DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement)
        types = [
            _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(df, expected.fetchall())


def assert_same_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal within floating-point tolerance, ignoring order."""
    actual_rows = sorted(df.collect(), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_is_close, got, want)
        ), f"{got} is not {want}"


def _is_close(got: object, want: object) -> bool:
    if isinstance(got, float) and want is not None:
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return got == want


def _sort_key(row: Sequence) -> tuple:
    """Return a key with non-numeric columns first, so floating-point error can't reorder rows."""
    non_numeric = [repr(value) for value in row if not isinstance(value, (int, float))]
    numeric = [
        (round(value, 7),) if isinstance(value, (int, float)) else () for value in row
    ]
    return non_numeric, numeric
