"""Shared test helpers."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Force large-table query plans on small inputs: no auto-broadcast joins or partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

PRODUCT_HEADER = (
    "productid,productname,supplierid,categoryid,quantityperunit,unitprice,unitsinstock,"
    "unitsonorder,reorderlevel,discontinued"
)

_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without Spark."""
    table = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(table[column].to_pylist() for column in columns), strict=True))


def write_file(path: Path, text: str) -> str:
    """Write text verbatim, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def write_order_line_file(path: Path, *lines: str) -> str:
    """Write an order lines CSV file with a header and no trailing newline."""
    return write_file(
        path, "\n".join(["orderid,productid,unitprice,quantity,discount", *lines])
    )


def list_parquet_files(directory: Path) -> list[Path]:
    """Recursively list the Parquet part files in a directory."""
    return sorted(directory.rglob("part-*.parquet"))


def get_compression_codecs(directory: Path) -> set[str]:
    """Return the compression codecs used by the Parquet files under a directory."""
    footers = (pq.read_metadata(file) for file in list_parquet_files(directory))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def run_checks_concurrently(
    request: pytest.FixtureRequest, param_name: str, check: Callable
) -> dict:
    """Run a check for each selected value of a test parameter and return futures keyed by value.

    Checks run concurrently because small Spark jobs leave most cores idle.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    values = dict.fromkeys(item.callspec.params[param_name] for item in tests)
    with ThreadPoolExecutor(4) as pool:
        return {value: pool.submit(check, value) for value in values}


def collect_sorted_rows(data: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as plain tuples, sorted for order-independent comparison."""
    rows = data.collect() if isinstance(data, DataFrame) else data
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, counting duplicates. Floats are compared approximately."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_equal(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_duckdb_sql(
    sql: str, data_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the tables in ``data_dir`` with DuckDB and return Spark-style dtypes and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                file_pattern = (
                    table_path / "*.parquet" if table_path.is_dir() else table_path
                )
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
                )
        schema_rows = connection.execute(f"DESCRIBE {sql}").fetchall()
        rows = connection.execute(sql).fetchall()
    dtypes = [(name, dtype.lower()) for name, dtype, *_ in schema_rows]
    return [(name, _SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in dtypes], rows


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    expected_dtypes, expected_rows = run_duckdb_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df, expected_rows)


def assert_hot_keys(hot_keys_df: DataFrame, keys: list[str]) -> None:
    """Assert that every key with at least 1% of the rows is reported, and none below 0.5%.

    Each estimated count may be off by at most 0.5% of the total row count.
    """
    key_counts = Counter(keys)
    estimates = dict(hot_keys_df.collect())
    assert {
        key for key, count in key_counts.items() if count >= len(keys) / 100
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert abs(estimate - key_counts[key]) <= len(keys) / 200 <= key_counts[key]


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by the DataFrame's Parquet scans after statistics-based data skipping."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    total = 0
    for scan in (scan for scan in scans if scan.nodeName().startswith("Scan parquet")):
        output_rows_metric = scan.metrics().apply("numOutputRows")
        output_rows_metric.reset()
        scan.executeColumnar().count()
        total += output_rows_metric.value()
    return total


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def _sort_key(row: tuple) -> tuple:
    return tuple((value is not None, _normalize_sort_value(value)) for value in row)


def _normalize_sort_value(value):
    return float(f"{value:.9g}") if isinstance(value, float) else value


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
