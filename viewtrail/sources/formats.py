"""Typed CSV and Parquet readers and writers that round-trip values losslessly."""

import re
import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring
from pyspark.sql.types import StructField, StructType

from viewtrail.functions.viewing import view_month
from viewtrail.schemas import TEXT, TIME
from viewtrail.session import run_concurrently
from viewtrail.sources.files import glob_exists, join_path, is_file
from viewtrail.sources.versioned import VersionedTable

CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# With a unique null marker, an unquoted empty field reads as null and "" stays an empty string.
_CSV_NULL_MARKER = uuid.uuid4().hex

MONTH_COLUMN = "view_month"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the ``schema`` columns from a Parquet file or directory."""
    return spark.read.schema(schema).parquet(str(path)).select(*schema.names)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files that have a header and exactly the columns of ``schema``.

    Only string columns can contain newlines, so large files without them are split across tasks.
    """
    return _load_csv(spark.read, [str(path)], schema)


def read_csv_by_name(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read the ``schema`` columns from CSV files by name, ignoring order and extra columns.

    All files must have the same header; a mismatch raises an error on read.
    """
    paths = path if isinstance(path, list) else [str(path)]
    header = spark.read.options(**CSV_DIALECT).csv(paths).columns
    missing = [name for name in schema.names if name not in header]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    # Spark names unnamed columns by position, but treats their names as null in header validation.
    raw_header = [
        _CSV_NULL_MARKER if name == f"_c{i}" else name for i, name in enumerate(header)
    ]
    fields = [
        schema[name] if name in schema.names else StructField(name, TEXT)
        for name in raw_header
    ]
    validating_reader = spark.read.option("enforceSchema", "false")
    return _load_csv(validating_reader, paths, StructType(fields)).select(*schema.names)


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a Parquet file or a (possibly partitioned) Parquet directory."""
    return str(path).rstrip("/").endswith(".parquet") or any(
        glob_exists(spark, join_path(path, pattern))
        for pattern in ("*.parquet", "*=*/*.parquet")
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an input table stored as Parquet, CSV with a header, or a versioned table."""
    table = VersionedTable.as_stored(spark, path, schema)
    if table.commits():
        return table.read().select(*schema.names)
    reader = read_parquet if is_parquet(spark, path) else read_csv_by_name
    return reader(spark, path, schema)


def list_table_files(spark: SparkSession, path: str) -> list[str]:
    """List the data files of an append-only input table without opening them."""
    placeholder_schema = StructType([StructField("value", TEXT)])
    table = VersionedTable(spark, path, placeholder_schema)
    return (
        table.read() if table.commits() else spark.read.text(str(path))
    ).inputFiles()


def read_table_files(
    spark: SparkSession, path: str, files: Sequence[str], schema: StructType
) -> DataFrame:
    """Read a subset of the files returned by ``list_table_files`` for ``path``."""
    escaped_paths = [re.sub(r"([][{}*?\\])", r"\\\1", unquote(file)) for file in files]
    if not all(file.endswith(".parquet") for file in files) and not is_parquet(
        spark, path
    ):
        return read_csv_by_name(spark, escaped_paths, schema)
    options = {} if is_file(spark, path) else {"basePath": str(path)}
    return (
        spark.read.options(**options)
        .schema(schema)
        .parquet(*escaped_paths)
        .select(*schema.names)
    )


def write_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Write CSV files with a header, overwriting existing output, and read them back."""
    writer = rows.write.options(**CSV_DIALECT, timestampNTZFormat=_CSV_TIME_FORMAT)
    writer.mode("overwrite").csv(folder)
    return read_csv(rows.sparkSession, folder, rows.schema)


def write_csv_all(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Run ``write_csv`` concurrently for DataFrames keyed by output directory."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, *(partial(write_csv, df, path) for path, df in tables.items())
    )


def write_report(report: DataFrame, folder: str) -> DataFrame:
    """Write an aggregated report as a single CSV file ordered by ``position``."""
    return write_csv(report.coalesce(1).sortWithinPartitions("position"), folder)


def write_parquet(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Write Parquet files, overwriting existing output, and read them back."""
    writer = rows.write.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    )
    writer.mode("overwrite").parquet(folder, compression=compression)
    return read_parquet(rows.sparkSession, folder, rows.schema)


def write_by_month(
    views: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    """Write views partitioned by month of ``view_date``, with a separate partition for null dates.

    Rows are not repartitioned by month first, so a high-volume month is written by many tasks.
    """
    month = coalesce(substring(view_month().cast("string"), 1, 7), lit("undated"))
    views_with_month = views.withColumn(MONTH_COLUMN, month)
    return write_parquet(views_with_month, folder, [MONTH_COLUMN], compression).drop(
        MONTH_COLUMN
    )


def _load_csv(
    reader: DataFrameReader, paths: list[str], schema: StructType
) -> DataFrame:
    """Load CSV files, reading timestamps as strings and then casting them.

    Unlike the CSV parser, the cast accepts a time zone offset and drops it.
    """
    has_strings = any(field.dataType == TEXT for field in schema)
    timestamp_casts = {
        f.name: col(f.name).try_cast(TIME) for f in schema if f.dataType == TIME
    }
    read_schema = StructType(
        [StructField(f.name, TEXT) if f.name in timestamp_casts else f for f in schema]
    )
    reader = reader.options(
        **CSV_DIALECT, multiLine=has_strings, nullValue=_CSV_NULL_MARKER
    )
    return reader.schema(read_schema).csv(paths).withColumns(timestamp_casts)
