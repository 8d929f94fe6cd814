"""Streaming ingestion of users, videos and views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from viewtrail.cleaning import users as cleaning
from viewtrail.cleaning.users import STATUS_CLEAN, STATUS_HEADER
from viewtrail.cleaning.videos import VIDEO_URL_PREFIX
from viewtrail.operators.stacking import union_by_name
from viewtrail.schemas import (
    DELIVERED_LINE,
    LONG,
    TEXT,
    TIME,
    USER,
    VIDEO,
    VIEW,
    build_schema,
)
from viewtrail.session import run_concurrently
from viewtrail.sources.arrivals import LandingSource
from viewtrail.sources.deliveries import parse_video_rows, with_record_id
from viewtrail.sources.files import join_path
from viewtrail.sources.scratch import materialize
from viewtrail.sources.versioned import VersionedTable
from viewtrail.streaming.running import Pace, deduplicate_stream, run_stream
from viewtrail.upkeep.upserts import video_entity


def run_user_stream(
    spark: SparkSession,
    lines_path: str,
    output_dir: str,
    *,
    url_mark: str = cleaning.USER_URL_PREFIX,
    pace: Pace = Pace(),
) -> DataFrame:
    """Route each incoming user line to ``users``, ``user_quarantine`` or ``headers``.

    Returns every line ingested so far with its ``status`` and, if valid, its ``user_id``.
    """

    def open_table(name: str, *base_schemas, **columns) -> VersionedTable:
        return VersionedTable(
            spark, join_path(output_dir, name), build_schema(*base_schemas, **columns)
        )

    users = open_table("users", USER, line_id=LONG, loaded_at=TIME)
    quarantine = open_table("user_quarantine", DELIVERED_LINE, rule=TEXT)
    headers = open_table("headers", DELIVERED_LINE)

    def commit_batch(batch_df: DataFrame, tag: str) -> None:
        validated = cleaning.validate_user_lines(
            with_record_id(batch_df, "line_id"), url_mark
        )
        validated = materialize(validated, "user_lines")
        run_concurrently(
            spark,
            lambda: users.append(cleaning.get_valid_users(validated), tag),
            lambda: quarantine.append(cleaning.get_rejected_lines(validated), tag),
            lambda: headers.append(
                validated.filter(col("status") == STATUS_HEADER), tag
            ),
        )

    run_stream(
        LandingSource(spark, lines_path, pace.files_per_batch).lines(),
        commit_batch,
        output_dir,
        pace,
    )
    return union_by_name(
        users.read().select("line_id", lit(STATUS_CLEAN).alias("status"), "user_id"),
        quarantine.read().select("line_id", col("rule").alias("status")),
        headers.read().select("line_id", lit(STATUS_HEADER).alias("status")),
    )


def run_video_stream(
    spark: SparkSession,
    videos_path: str,
    rows_path: str,
    output_dir: str,
    *,
    url_mark: str = VIDEO_URL_PREFIX,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert incoming video rows into ``videos``, which is initialized from the catalogue.

    Returns the catalogue with the ``source_row_id`` of each upserted record.
    """
    entity = video_entity(url_mark)
    table = entity.open(spark, join_path(output_dir, "videos"), videos_path)

    def commit_batch(batch_df: DataFrame, tag: str) -> None:
        table.append(entity.latest(entity.incoming(parse_video_rows(batch_df))), tag)

    video_stream = LandingSource(spark, rows_path, pace.files_per_batch).video_rows()
    run_stream(video_stream, commit_batch, output_dir, pace)
    return table.read().select(*VIDEO.names, col("row_id").alias("source_row_id"))


def run_view_stream(
    spark: SparkSession, history_path: str, output_dir: str, *, pace: Pace = Pace()
) -> DataFrame:
    """Append each incoming view to ``views`` exactly once, however late its duplicates arrive."""
    table = VersionedTable(spark, join_path(output_dir, "views"), VIEW)
    history_stream = LandingSource(spark, history_path, pace.files_per_batch).views()
    run_stream(
        deduplicate_stream(history_stream, VIEW.names), table.append, output_dir, pace
    )
    return table.read()
