"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.session import BROADCAST_BYTES, HOT_KEY_ROWS, materialize
from tillhouse.sources.schemas import DELIVERED_LINE

# Exercise large-scale code paths on small inputs: disable broadcast joins and partition coalescing.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES: 0,
    HOT_KEY_ROWS: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(ddl: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from a DDL schema and rows. Timestamps, dates and decimals may be given as strings."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def cast_value(value: object, data_type: pa.DataType) -> object:
        if not isinstance(value, str) or pa.types.is_string(data_type):
            return value
        if pa.types.is_decimal(data_type):
            return Decimal(value)
        return (
            at(value) if pa.types.is_timestamp(data_type) else date.fromisoformat(value)
        )

    records = [
        {
            c.name: cast_value(value, c.type)
            for c, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from a DDL schema and rows using :func:`make_arrow_table`."""
    return SparkSession.active().createDataFrame(make_arrow_table(ddl, rows), ddl)


def line(
    invoice: str | None = "1", stock_code: str | None = "A", **changes: object
) -> tuple:
    """Build an invoice line with default values, overridden by ``changes``."""
    defaults = {
        "invoice": invoice,
        "stock_code": stock_code,
        "description": "Mug",
        "quantity": 1,
        "invoice_date": "2020-03-01 10:00",
        "price": "1",
        "customer_id": 1,
        "country": "France",
        "ingestion_time": "2020-03-02",
    }
    assert changes.keys() <= defaults.keys()
    return tuple({**defaults, **changes}.values())


def make_lines_df(rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from rows created by :func:`line`."""
    return make_df(DELIVERED_LINE, rows)


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order. Timestamps are in UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats are excluded from the sort key because of possible rounding differences."""
    return sorted(
        rows,
        key=lambda row: [
            (1, v) if v is not None and not isinstance(v, float) else (0,) for v in row
        ],
    )


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as a sorted list of tuples."""
    return sort_rows(collect_rows(table))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(c.name, _normalize_type(c.type)) for c in actual.schema] == [
        (c.name, _normalize_type(c.type)) for c in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def query_duckdb(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{table_path}')"
            )
        return pa.table(connection.sql(sql))


def list_data_files(directory: str | Path) -> set[Path]:
    """Recursively list the Parquet files in a directory."""
    return set(Path(directory).rglob("*.parquet"))


def get_query_plan(df: DataFrame) -> str:
    """Return the query plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    row_counts = [
        count
        for _, count in collect_rows(
            materialize(df).groupBy(F.spark_partition_id()).count()
        )
    ]
    return max(row_counts) / sum(row_counts)


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"array<{_normalize_type(data_type.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
