"""Point-of-sale invoice CSV files: a header followed by eight fields per line, mapped by position.

Fields are read as strings and cast afterwards. Spark's typed CSV reader would parse ``2,50`` as 250, reject
the customer ID ``13085.0``, and accept timestamps in other formats.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_utc
from tillhouse.functions.money import AMOUNT_TYPE
from tillhouse.sources.files import LANDING_OPTIONS
from tillhouse.sources.schemas import LINE_COLUMNS

# The header row of every file. Its spelling varies between tills and is not validated.
HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer_ID,Country"

_FIELD_TO_COLUMN = dict(zip(HEADER.split(","), LINE_COLUMNS, strict=True))
_RAW_SCHEMA = ", ".join(f"{field} string" for field in _FIELD_TO_COLUMN)
_DIALECT = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}
_FILE_OPTIONS = {**_DIALECT, "header": "true", "recursiveFileLookup": "true"}
_QUOTED_FIELD = r'(^|,)"(?:[^"]++|"")*+"'
_HAS_CONTENT = r"[^\x00-\x20]"

# Parsers for the non-string columns. Each returns null for invalid input.
_PARSERS = {
    "quantity": lambda col: col.try_cast("int"),
    "invoice_date": parse_utc,
    "price": lambda col: col.try_cast(AMOUNT_TYPE),
    "customer_id": lambda col: F.regexp_replace(col, r"\.0+$", "").try_cast("bigint"),
}


def read_files(
    spark: SparkSession,
    path: str,
    options: Mapping[str, str] | None = None,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Read a CSV file or directory as typed invoice lines. ``options`` are passed to Spark's CSV reader.

    Malformed rows are kept: missing, empty and unparseable fields become null, and extra fields are dropped.
    Pass file URIs in ``only`` to read just those files without opening the others.
    """
    raw_df = (
        spark.read.schema(_RAW_SCHEMA)
        .options(**{**_FILE_OPTIONS, **(options or {})})
        .csv(path)
    )
    return _parse_fields(
        raw_df
        if only is None
        else raw_df.where(F.col("_metadata.file_path").isin(list(only)))
    )


def stream_files(
    spark: SparkSession, folder: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream the files that land in ``folder``, parsing them like :func:`read_files` and adding ``file_name``."""
    reader = spark.readStream.schema(_RAW_SCHEMA).options(
        **{**_FILE_OPTIONS, **LANDING_OPTIONS, **(options or {})}
    )
    raw_df = reader.csv(folder)
    return _parse_fields(
        raw_df.withColumn("file_name", _file_name(F.col("_metadata.file_path")))
    )


def restore_files(
    archive: DataFrame, folder: str, lines_per_piece: int = 1_000_000
) -> None:
    """Write archived lines (``file_name``, ``line_no``, ``raw_line``) back to ``folder`` for reingestion.

    Each file becomes a ``file_name=<name>`` directory of chunks, each with its own header, so that a very large
    file is not written by a single task.
    """
    partition_cols = ["file_name", "piece"]
    data_lines = archive.where(F.col("line_no") != 1).withColumn(
        "piece", F.floor(F.col("line_no") / lines_per_piece)
    )
    headers = (
        data_lines.select(partition_cols)
        .distinct()
        .withColumn("raw_line", F.lit(HEADER))
    )
    all_lines = data_lines.unionByName(headers, allowMissingColumns=True).repartition(
        *partition_cols
    )
    sorted_lines = all_lines.sortWithinPartitions(
        *partition_cols, F.asc_nulls_first("line_no")
    ).drop("line_no")
    sorted_lines.write.mode("append").partitionBy(partition_cols).text(folder)


def validate_lines(archive: DataFrame) -> DataFrame:
    """Parse archived data lines into typed columns, adding ``field_count`` and comma-separated ``faults``.

    ``faults`` lists the errors that :func:`read_files` ignores: a wrong field count, or values that fail to parse.
    """
    data_lines = archive.where(
        (F.col("line_no") != 1) & F.col("raw_line").rlike(_HAS_CONTENT)
    )
    # Use a generator (inline) so that downstream filters do not each re-parse the line.
    raw_df = data_lines.select(
        "*",
        F.inline(F.array(F.from_csv("raw_line", _RAW_SCHEMA, _DIALECT))).alias(
            *LINE_COLUMNS
        ),
    )
    errors = F.concat_ws(
        ",",
        F.when(F.col("field_count") != len(LINE_COLUMNS), "field_count"),
        *[
            F.when(F.isnotnull(name) & parse(F.col(name)).isNull(), name)
            for name, parse in _PARSERS.items()
        ],
    )
    return _parse_fields(
        raw_df.withColumn("field_count", _count_fields(F.col("raw_line"))).withColumn(
            "faults", errors
        )
    )


def _count_fields(line: Column) -> Column:
    """Count fields as the number of unquoted commas plus one. Most lines have no quotes and skip the regex."""
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_FIELD, "$1")
    ).otherwise(line)
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    )


def _parse_fields(raw_df: DataFrame) -> DataFrame:
    renamed_df = raw_df.withColumnsRenamed(_FIELD_TO_COLUMN)
    return renamed_df.withColumns(
        {name: parse(F.col(name)) for name, parse in _PARSERS.items()}
    )


def _file_name(uri: Column) -> Column:
    """Extract the file name from ``uri``. For a chunk of a restored file, return the original file name."""
    path = _unescape(uri)
    original_name = F.regexp_extract(path, r"/file_name=([^/]+)/piece=[^/]+/[^/]+$", 1)
    return F.when(original_name != "", _unescape(original_name)).otherwise(
        F.substring_index(path, "/", -1)
    )


def _unescape(encoded: Column) -> Column:
    """Decode percent-encoding. Plus signs are literal in paths, unlike in form data, so they are preserved."""
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
