"""Schema definitions and enforcement. Schemas are never inferred, and mismatched data is rejected."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

LINE_COLUMNS = (
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
)
LINE = (
    "invoice string, stock_code string, description string, quantity int, invoice_date timestamp, "
    "price decimal(18,4), customer_id bigint, country string"
)
DELIVERED_LINE = f"{LINE}, ingestion_time timestamp"
ARCHIVED_LINE = "file_name string, line_no bigint, raw_line string"

_VALIDITY = "is_current boolean, start_date timestamp, end_date timestamp"
CUSTOMER_VERSION = (
    f"customer_key bigint, customer_id bigint, country_name string, {_VALIDITY}"
)
PRODUCT_VERSION = (
    f"product_key bigint, stock_code string, description string, {_VALIDITY}"
)
COUNTRY_VERSION = f"country_key bigint, country_name string, {_VALIDITY}"
DATE_VERSION = (
    "date_key bigint, date date, year int, month int, day int, day_of_week int, week_of_year int, quarter int, "
    f"{_VALIDITY}"
)
TRANSACTION = (
    "transaction_key bigint, customer_key bigint, product_key bigint, country_key bigint, date_key bigint, "
    "invoice string, quantity int, price decimal(18,4), revenue decimal(18,4), invoice_date_date date"
)

_INTEGERS = (ByteType(), ShortType(), IntegerType(), LongType())


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns or types do not match the table's declared schema."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema (as DDL), file layout and labels.

    ``cluster_by`` sorts rows across files, which enables file-level data skipping. ``sort_by`` only sorts within
    each file, which avoids a shuffle and still lets filters skip most pages.
    """

    name: str
    ddl: str
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    labels: Mapping[str, str] = field(default_factory=dict, compare=False)

    @cached_property
    def schema(self) -> StructType:
        """The schema parsed from the DDL string."""
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        """The column names in their declared order."""
        return self.schema.fieldNames()

    def conform(self, df: DataFrame) -> DataFrame:
        """Reorder columns and widen numeric types. Raise :class:`SchemaMismatchError` for any other difference."""
        expected_schema = self.schema
        if sorted(df.columns) != sorted(expected_schema.names):
            raise SchemaMismatchError(
                f"{self.name} has the columns {expected_schema.names}, not {df.columns}."
            )
        for column in expected_schema:
            actual_type = df.schema[column.name].dataType
            if not _is_compatible_type(actual_type, column.dataType):
                raise SchemaMismatchError(
                    f"{self.name}.{column.name} is {column.dataType.simpleString()}, not {actual_type.simpleString()}."
                )
        return df.to(expected_schema)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the declared schema."""
        return (
            spark.range(0)
            .select([F.lit(None).cast(c.dataType).alias(c.name) for c in self.schema])
            .limit(0)
        )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if actual in _INTEGERS and expected in _INTEGERS:
        return _INTEGERS.index(actual) <= _INTEGERS.index(expected)
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        return (
            actual.scale <= expected.scale
            and actual.precision - actual.scale <= expected.precision - expected.scale
        )
    return actual.simpleString() == expected.simpleString()
