"""Incrementally update daily view counts per video, reading only new files."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from viewtrail.operators.stacking import union_by_name, sum_by
from viewtrail.schemas import DATE, LONG, build_schema
from viewtrail.sources.folds import MergeSpec
from viewtrail.sources.formats import list_table_files, read_table_files
from viewtrail.sources.versioned import VersionedTable

_KEY = build_schema(view_date=DATE, wh_video_id=LONG)


def daily_views_table(spark: SparkSession, table_dir: str) -> VersionedTable:
    """Return the daily views table in ``table_dir``. Each commit records its source files."""
    return VersionedTable(
        spark, table_dir, build_schema(_KEY, view_count=LONG), MergeSpec(_KEY.names)
    )


def get_processed_files(table: VersionedTable) -> set[str]:
    """Return the history files already aggregated into ``table``."""
    return {file for note in table.notes() for file in json.loads(note)}


def run_daily_update(
    spark: SparkSession, history_path: str, table_dir: str
) -> DataFrame:
    """Incrementally update the daily view counts per video from the watch history.

    Loads are tracked by file, so files must not be modified or renamed after they arrive. Only
    unprocessed files are read, regardless of their load time or view dates.
    Returns the table's rows with their ``added_views`` and the ``action`` taken.
    """
    table = daily_views_table(spark, table_dir)
    existing = table.read()
    new_files = sorted(
        set(list_table_files(spark, history_path)) - get_processed_files(table)
    )
    new_counts = (
        _merge_daily_counts(table, history_path, new_files)
        if new_files
        else existing.limit(0)
    )
    merged = union_by_name(
        existing, new_counts.withColumn("added_views", col("view_count"))
    )
    action = (
        when(col("added_views") == 0, "unchanged")
        .when(col("added_views") == col("view_count"), "inserted")
        .otherwise("updated")
    )
    return merged.transform(sum_by(*_KEY.names)).withColumn("action", action)


def _merge_daily_counts(
    table: VersionedTable, history_path: str, files: Sequence[str]
) -> DataFrame:
    """Commit view counts and source file names atomically to prevent partial or duplicate loads."""
    views = read_table_files(table.spark, history_path, files, _KEY).dropna()
    counts = views.groupBy(*_KEY.names).agg(count("*").alias("view_count"))
    return table.append(counts, note=json.dumps(files))
