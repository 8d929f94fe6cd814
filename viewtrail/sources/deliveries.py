"""Read unvalidated deliveries from raw files or a Parquet landing table.

In both cases, each record has an id that increases within its file and the file's arrival time.
Together they determine the latest version of a user or video.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    timestamp_add,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamReader

from viewtrail import schemas
from viewtrail.sources.formats import is_parquet, read_parquet
from viewtrail.sources.records import parse_csv_records

Reader = DataFrameReader | DataStreamReader


def load_lines(reader: Reader, path: str) -> DataFrame:
    """Load raw text files as one row per ``line``, with ``loaded_at``."""
    return reader.text(str(path)).select(
        _file_modification_time(), col("value").alias("line")
    )


def load_csv_lines(reader: Reader, path: str) -> DataFrame:
    """Load each ``line`` with its ``file`` and ``loaded_at``, preserving carriage returns."""
    lines = reader.text(str(path), lineSep="\n")
    file_path = col("_metadata.file_path").alias("file")
    return lines.select(
        file_path, _file_modification_time(), col("value").alias("line")
    )


def parse_video_rows(raw_df: DataFrame) -> DataFrame:
    """Parse video CSV lines (a row index and eleven fields) into rows, dropping headers.

    Landing table rows are returned unchanged.
    """
    if "row_id" in raw_df.columns:
        return raw_df
    columns = schemas.VIDEO.names
    records = parse_csv_records(with_record_id(raw_df, "line_id"), 1 + len(columns))
    data_rows = records.filter(F.slice("fields", 2, len(columns)) != lit(columns))
    field_exprs = [nullif(get("fields", 1 + i), lit("")) for i in range(len(columns))]
    return data_rows.select("line_id", "loaded_at", *field_exprs).toDF(
        "row_id", "loaded_at", *columns
    )


def with_record_id(df: DataFrame, id_col: str) -> DataFrame:
    """Add a monotonically increasing id in read order, unless ``id_col`` already exists."""
    if id_col in df.columns:
        return df
    return df.select(monotonically_increasing_id().alias(id_col), "*")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines as ``line_id``, ``loaded_at`` and ``line``."""
    if is_parquet(spark, path):
        return read_parquet(spark, path, schemas.DELIVERED_LINE)
    return with_record_id(load_lines(spark.read, path), "line_id")


def read_video_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read raw video rows as ``row_id``, ``loaded_at`` and eleven string columns."""
    if is_parquet(spark, path):
        return read_parquet(spark, path, schemas.DELIVERED_VIDEO)
    return parse_video_rows(load_csv_lines(spark.read, path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read multiline documents, one per file, as ``document_id`` and ``body``."""
    if is_parquet(spark, path):
        return read_parquet(spark, path, schemas.DOCUMENT)
    return with_record_id(
        spark.read.text(str(path), wholetext=True).toDF("body"), "document_id"
    )


def _file_modification_time() -> Column:
    """Return the source file's modification time in UTC, regardless of the session time zone."""
    epoch_micros = unix_micros("_metadata.file_modification_time")
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", epoch_micros, epoch).alias("loaded_at")
