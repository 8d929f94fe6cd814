"""The standard layout of a site's data: one Parquet file or directory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewtrail import schemas
from viewtrail.sources.files import join_path
from viewtrail.sources.formats import read_parquet


@dataclass(frozen=True)
class SiteTable:
    """The path and schema of a Parquet table."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""
        return read_parquet(self.spark, self.path, self.schema)


class Site:
    """The source tables under ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        def build_table(name: str, schema: StructType) -> SiteTable:
            return SiteTable(spark, join_path(data_dir, f"{name}.parquet"), schema)

        self.history = build_table("watch_history", schemas.LOGGED_VIEW)
        self.users = build_table("user_profiles", schemas.USER)
        self.videos = build_table("videos", schemas.VIDEO)
        self.quotas = build_table("user_quotas", schemas.QUOTA)
        self.categories = build_table("categories", schemas.CATEGORY)
        self.category_documents = build_table("category_documents", schemas.DOCUMENT)
        self.user_lines = build_table("raw_user_lines", schemas.DELIVERED_LINE)
        self.video_rows = build_table("raw_videos", schemas.DELIVERED_VIDEO)
        self.history_lines = build_table("raw_history_lines", schemas.DELIVERED_LINE)

    def viewing(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Read the history, users and videos, in the argument order that analyses expect."""
        return self.history.read(), self.users.read(), self.videos.read()
