"""Tests that streaming results are consistent across batch boundaries, restarts and replays."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import pairwise
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    USER_HEADER,
    csv_line,
    day,
    user_line,
    video,
    view,
    write_table,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from viewtrail import schemas
from viewtrail.sources import versioned
from viewtrail.streaming import activity, counting, intake, monitoring, sql
from viewtrail.streaming.running import STATE_SETTINGS, Pace

DIMENSION_TABLES = ("user_profiles", "videos")
JOBS = [
    (intake.run_user_stream, (), "raw_user_lines", sql.STREAM_CLEAN_USERS),
    (intake.run_video_stream, ("videos",), "raw_videos", sql.STREAM_UPSERT_VIDEOS),
    (intake.run_view_stream, (), "watch_history", sql.STREAM_DEDUPE_VIEWS),
    (
        activity.run_daily_stream,
        ("videos",),
        "watch_history",
        sql.STREAM_DAILY_CATEGORY_VIEWS,
    ),
    (activity.run_chart_stream, (), "watch_history", sql.STREAM_TRENDING_VIDEOS),
    (activity.run_streak_stream, (), "watch_history", sql.STREAM_VIEWING_STREAKS),
    (
        counting.run_count_stream,
        DIMENSION_TABLES,
        "watch_history",
        sql.STREAM_NB_COUNTS,
    ),
    (
        monitoring.run_recall_stream,
        DIMENSION_TABLES,
        "watch_history",
        sql.STREAM_NB_ONLINE_SCORING,
    ),
]


@pytest.fixture
def run_with_a_stop(spark, odd_site, tmp_path, monkeypatch):
    """Run a job with one file per batch, fail after the second batch's first commit, then restart."""

    def run(job, static_tables, batches):
        input_dir = tmp_path / "inbox"
        original_write_text = versioned.write_text
        input_dir.mkdir()
        paths = [
            *(f"{odd_site}/{name}.parquet" for name in static_tables),
            input_dir,
            tmp_path / "out",
        ]

        def write_and_run(*batch_ids: int):
            for batch_id in batch_ids:
                pq.write_table(batches[batch_id], input_dir / f"{batch_id}.parquet")
            return job(spark, *map(str, paths), pace=Pace(files_per_batch=1))

        def commit_then_fail(*args):
            original_write_text(*args)
            raise OSError("made-up outage")

        write_and_run(0)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(versioned, "write_text", commit_then_fail)
            write_and_run(1)
        return write_and_run(2)

    return run


@pytest.mark.parametrize(
    "job, standing, source, statement", JOBS, ids=[job.__name__ for job, *_ in JOBS]
)
def test_stream_matches_sql_with_out_of_order_input_and_restart(
    run_with_a_stop, odd_site, job, standing, source, statement
):
    rows = pq.read_table(Path(odd_site, f"{source}.parquet"))
    permutation = random.Random(6).sample(range(len(rows)), len(rows))
    result = run_with_a_stop(
        job, standing, [rows.take(permutation[i::3]) for i in range(3)]
    )
    assert_matches_sql(result, odd_site, statement)


@pytest.mark.parametrize("busy_lessons", [10, monitoring.BUSY_LESSONS])
def test_online_recall_matches_sql_when_batched_by_load_date(
    run_with_a_stop, odd_site, monkeypatch, busy_lessons
):
    monkeypatch.setattr(monitoring, "BUSY_LESSONS", busy_lessons)
    rows = pq.read_table(Path(odd_site, "watch_history.parquet"))
    load_date = pc.field("loaded_at").cast("date32")
    bounds = [day(-99), day(1), day(40), day(999)]
    batches = [
        rows.filter((load_date >= start) & (load_date < end))
        for start, end in pairwise(bounds)
    ]
    result = run_with_a_stop(monitoring.run_recall_stream, DIMENSION_TABLES, batches)
    assert_matches_sql(result, odd_site, sql.STREAM_NB_ONLINE_SCORING)


def test_late_view_merges_two_streaks(spark, tmp_path):
    def write_and_run(name: str, *day_offsets: int):
        views = [view(1, None, day(offset)) for offset in day_offsets]
        write_table(tmp_path / "inbox" / f"{name}.parquet", views, schemas.LOGGED_VIEW)
        return activity.run_streak_stream(
            spark, str(tmp_path / "inbox"), str(tmp_path / "out")
        )

    separate_streaks = [(1, day(0), day(1), 2, 2), (1, day(3), day(3), 1, 1)]
    assert_same_rows(write_and_run("first", 0, 1, 3), separate_streaks)
    assert_same_rows(write_and_run("late", 2, 0), [(1, day(0), day(3), 4, 5)])


def test_compaction_between_batches_preserves_results(
    run_with_a_stop, odd_site, monkeypatch
):
    table_factory = partial(versioned.VersionedTable, compact_after=1)
    monkeypatch.setattr(activity, "VersionedTable", table_factory)
    rows = pq.read_table(Path(odd_site, "watch_history.parquet"))
    batches = [rows[:100], rows[100:300], rows[300:]]
    result = run_with_a_stop(activity.run_streak_stream, (), batches)
    assert_matches_sql(result, odd_site, sql.STREAM_VIEWING_STREAKS)


def test_processing_time_trigger_ingests_new_files_until_stopped(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    table = versioned.VersionedTable(spark, str(output_dir / "views"), schemas.VIEW)
    job = partial(
        intake.run_view_stream,
        spark,
        str(input_dir),
        str(output_dir),
        pace=Pace("1 second"),
    )
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        try:
            for count in (1, 2):
                staged_file = tmp_path / f"{count}.parquet"
                write_table(
                    staged_file, [view(1, 1), view(1, count)], schemas.LOGGED_VIEW
                )
                staged_file.rename(input_dir / staged_file.name)
                while len(table.commits()) < count and time.monotonic() < deadline:
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().count() == 2


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    for count, days_old in enumerate((0, 400), 1):
        path = tmp_path / "inbox" / f"{count}.parquet"
        write_table(path, [view(1, count)], schemas.LOGGED_VIEW)
        os.utime(path, (time.time() - days_old * 86_400,) * 2)
        views = intake.run_view_stream(spark, str(path.parent), str(tmp_path / "out"))
        assert views.count() == count


def test_load_time_is_read_from_partition_column(spark, tmp_path):
    partition = tmp_path / "inbox" / "loaded_at=2021-01-09 00%3A00%3A00"
    write_table(partition / "views.parquet", [view(1, 1)], schemas.VIEW)
    videos_path = write_table(tmp_path / "videos.parquet", [video(1)], schemas.VIDEO)
    totals = activity.run_daily_stream(
        spark, videos_path, str(partition.parent), str(tmp_path / "out")
    )
    assert_same_rows(totals, [(day(0), "Music", 1, 1, 1.5)])


def test_deduplicates_signed_zeros_and_restores_config(spark, tmp_path):
    views = [view(1, 1, minutes=0.0), view(1, 1, minutes=-0.0)]
    path = write_table(tmp_path / "views.parquet", views, schemas.LOGGED_VIEW)
    assert intake.run_view_stream(spark, path, str(tmp_path / "out")).count() == 1
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_streams_ingest_raw_csv_files(spark, tmp_path):
    (tmp_path / "users.csv").write_text(
        "\n".join([USER_HEADER, user_line(7), "cut,off"])
    )
    users = intake.run_user_stream(
        spark, str(tmp_path / "users.csv"), str(tmp_path / "users")
    )
    assert_same_rows(
        users.drop("line_id"), [("header", None), ("clean", 7), ("shape", None)]
    )

    versions = ([0, *video(1, title=title).values()] for title in ("old", "new"))
    lines = [["", *schemas.VIDEO.names], *versions]
    (tmp_path / "videos.csv").write_text("\n".join(map(csv_line, lines)))
    existing_path = write_table(
        tmp_path / "stored.parquet", [video(1), video(2)], schemas.VIDEO
    )
    paths = existing_path, str(tmp_path / "videos.csv"), str(tmp_path / "videos")
    videos = intake.run_video_stream(spark, *paths)
    assert_same_rows(videos.select("video_id", "title"), [(1, "new"), (2, "Episode 2")])
