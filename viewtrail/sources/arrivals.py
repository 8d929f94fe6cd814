"""Streaming file sources for logged views and deliveries (raw files or a Parquet landing table)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewtrail import schemas
from viewtrail.sources.deliveries import load_csv_lines, load_lines
from viewtrail.sources.files import is_file
from viewtrail.sources.formats import is_parquet

# By default, Spark ignores new files that are over a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"


class LandingSource:
    """Stream the files at ``path``. Name a landing table ``*.parquet`` if it may start empty."""

    def __init__(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ):
        self._is_parquet = is_parquet(spark, path)
        self._reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        if files_per_batch:
            self._reader.option("maxFilesPerTrigger", files_per_batch)
        # Streaming sources reject a single file path but accept a glob that matches the file.
        self._pattern = f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path

    def views(self) -> DataFrame:
        """Stream logged views from Parquet files."""
        return self._parquet(schemas.LOGGED_VIEW)

    def lines(self) -> DataFrame:
        """Stream raw lines. For text files, assign ids per micro-batch with ``with_record_id``."""
        if self._is_parquet:
            return self._parquet(schemas.DELIVERED_LINE)
        return load_lines(self._reader, self._pattern)

    def video_rows(self) -> DataFrame:
        """Stream raw video rows. CSV yields lines; call ``parse_video_rows`` per micro-batch."""
        if self._is_parquet:
            return self._parquet(schemas.DELIVERED_VIDEO)
        return load_csv_lines(self._reader, self._pattern)

    def _parquet(self, schema: StructType) -> DataFrame:
        return self._reader.schema(schema).parquet(self._pattern).select(*schema.names)
