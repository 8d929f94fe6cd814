"""Upsert validated records into the user and video tables, keeping the latest version per key."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when
from pyspark.sql.types import StructType

from viewtrail import schemas
from viewtrail.cleaning.users import (
    USER_URL_PREFIX,
    get_valid_users,
    validate_user_lines,
)
from viewtrail.cleaning.videos import VIDEO_URL_PREFIX, get_valid_videos
from viewtrail.sources.deliveries import read_lines, read_video_rows
from viewtrail.sources.folds import MergeSpec, latest_record_spec
from viewtrail.sources.formats import read_table
from viewtrail.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Entity:
    """A record type that is keyed by its first column and replaced in full on upsert.

    The table tracks the load each row came from, so replayed or late-arriving data
    never overwrites a newer version.
    """

    schema: StructType
    record_id: str
    validate: Callable[[DataFrame], DataFrame]

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return self.schema.names[0]

    @property
    def latest(self) -> MergeSpec:
        """The transform that deduplicates by key, keeping the latest version."""
        return latest_record_spec(self.key, self.record_id)

    def table(self, spark: SparkSession, table_dir: str) -> VersionedTable:
        """Return the target table in ``table_dir``."""
        version_fields = {"loaded_at": schemas.TIME, self.record_id: schemas.LONG}
        return VersionedTable(
            spark,
            table_dir,
            schemas.build_schema(self.schema, **version_fields),
            self.latest,
        )

    def open(
        self, spark: SparkSession, table_dir: str, initial_path: str
    ) -> VersionedTable:
        """Open the target table, initializing it from ``initial_path`` if it does not exist."""
        table = self.table(spark, table_dir)
        version_fields = table.schema[len(self.schema) :]
        null_version_columns = {
            field.name: lit(None).cast(field.dataType) for field in version_fields
        }
        table.initialize(
            read_table(spark, initial_path, self.schema).withColumns(
                null_version_columns
            )
        )
        return table

    def incoming(self, raw_records: DataFrame) -> DataFrame:
        """Return the valid incoming records with a non-null key."""
        return self.validate(raw_records).filter(isnotnull(self.key))

    def upsert(self, table: VersionedTable, raw_records: DataFrame) -> DataFrame:
        """Upsert ``raw_records`` into ``table`` and return its rows with the ``action`` taken."""
        existing = table.read()
        merged = table.replace(
            self.latest(existing.unionByName(self.incoming(raw_records)))
        )
        record = struct(*self.schema.names)
        action = (
            when(isnull("_earlier"), "inserted")
            .when(col("_earlier") == record, "unchanged")
            .otherwise("updated")
        )
        joined = merged.join(
            existing.select(self.key, record.alias("_earlier")), self.key, "left"
        )
        return joined.select(*self.schema.names, action.alias("action"))


def user_entity(url_mark: str = USER_URL_PREFIX) -> Entity:
    """Return the entity definition for users, which are ingested as raw lines."""

    def validate(lines: DataFrame) -> DataFrame:
        return get_valid_users(validate_user_lines(lines, url_mark))

    return Entity(schemas.USER, "line_id", validate)


def video_entity(url_mark: str = VIDEO_URL_PREFIX) -> Entity:
    """Return the entity definition for videos, which are ingested as rows of strings."""
    return Entity(schemas.VIDEO, "row_id", lambda df: get_valid_videos(df, url_mark))


def run_user_upsert(
    spark: SparkSession,
    users_path: str,
    lines_path: str,
    table_dir: str,
    *,
    url_mark: str = USER_URL_PREFIX,
) -> DataFrame:
    """Upsert raw user lines into the user table, initializing it from ``users_path`` if needed."""
    entity = user_entity(url_mark)
    return entity.upsert(
        entity.open(spark, table_dir, users_path), read_lines(spark, lines_path)
    )


def run_video_upsert(
    spark: SparkSession,
    videos_path: str,
    rows_path: str,
    table_dir: str,
    *,
    url_mark: str = VIDEO_URL_PREFIX,
) -> DataFrame:
    """Upsert raw video rows into the catalogue, initializing it from ``videos_path`` if needed."""
    entity = video_entity(url_mark)
    table = entity.open(spark, table_dir, videos_path)
    return entity.upsert(table, read_video_rows(spark, rows_path))
