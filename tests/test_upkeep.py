"""Tests that merges are idempotent and handle out-of-order batches."""

from pathlib import Path

from tests.building import (
    day,
    raw_line_rows,
    hours_later,
    user,
    user_line,
    view,
    write_table,
)
from tests.comparing import assert_same_rows
from viewtrail import schemas
from viewtrail.upkeep import backfill, daily, upserts


def test_upsert_ignores_replayed_and_stale_records(spark, tmp_path):
    existing_path = write_table(
        tmp_path / "users.parquet", [user(1), user(2)], schemas.USER
    )

    def upsert(name: str, *lines: tuple):
        path = write_table(tmp_path / f"{name}.parquet", lines, schemas.DELIVERED_LINE)
        merged = upserts.run_user_upsert(
            spark, existing_path, path, str(tmp_path / "table")
        )
        return merged.select("user_id", "age", "action")

    batch = [
        (1, hours_later(1), user_line(1, age=41)),
        (2, hours_later(0), user_line(1, age=42)),
        (3, hours_later(2), user_line(1, age=999)),
        (4, hours_later(1), user_line(3)),
    ]
    expected = [(1, 41, "updated"), (2, 30, "unchanged"), (3, 30, "inserted")]
    assert_same_rows(upsert("first", *batch), expected)
    stale_record = (9, hours_later(0), user_line(1, age=43))
    unchanged = [(*row[:2], "unchanged") for row in expected]
    assert_same_rows(upsert("again", batch[3], stale_record), unchanged)


def test_backfill_inserts_new_views_once_with_earliest_load_time(spark, tmp_path):
    existing_views = [view(1, 1, minutes=0.0)] * 2
    history_path = write_table(
        tmp_path / "stored.parquet", existing_views, schemas.LOGGED_VIEW
    )
    lines = [
        *raw_line_rows(["1,1,2021-01-04,-0.0", "2,,,", "cut off"]),
        (9, hours_later(-5), "2,,,"),
    ]
    paths = history_path, write_table(
        tmp_path / "lines.parquet", lines, schemas.DELIVERED_LINE
    )

    first_run = backfill.run_backfill(spark, *paths, str(tmp_path)).collect()
    second_run = backfill.run_backfill(spark, *paths, str(tmp_path))

    assert_same_rows(first_run, [(day(0), 2, 0, 1, 2), (None, 0, 1, 1, 1)])
    assert_same_rows(second_run, [(day(0), 2, 0, 1, 2), (None, 1, 0, 2, 1)])
    inserted = (
        backfill.history_table(spark, str(tmp_path)).read().filter("wh_user_id = 2")
    )
    assert_same_rows(inserted, [(2, None, None, None, hours_later(-5))])
    assert (
        spark.read.parquet(str(tmp_path / "history_quarantine")).first().line
        == "cut off"
    )


def test_daily_update_processes_each_load_once(spark, tmp_path):
    def update(name: str, *views: tuple):
        write_table(
            tmp_path / "history" / f"{name}.parquet", views, schemas.LOGGED_VIEW
        )
        return daily.run_daily_update(
            spark, str(tmp_path / "history"), str(tmp_path / "daily")
        )

    update("base", view(1, 1), view(None, 1), view(1, 2))
    new_views = [
        view(2, 1, day(offset), loaded_at=hours_later(1)) for offset in (0, -90)
    ]
    expected = [
        (day(0), 1, 3, 1, "updated"),
        (day(0), 2, 1, 0, "unchanged"),
        (day(-90), 1, 1, 1, "inserted"),
    ]
    assert_same_rows(update("more", *new_views), expected)
    assert_same_rows(
        update("nothing"), [(*row[:3], 0, "unchanged") for row in expected]
    )


def test_daily_update_counts_late_loads_and_skips_processed_files(spark, tmp_path):
    paths = str(tmp_path / "history"), str(tmp_path / "daily")
    for load_count, hours in enumerate([0, 48, 24, 48], 1):
        load_path = Path(paths[0], f"load [{load_count}] 100%.parquet")
        write_table(
            load_path, [view(1, 1, loaded_at=hours_later(hours))], schemas.LOGGED_VIEW
        )
        assert daily.run_daily_update(spark, *paths).first().view_count == load_count
        load_path.write_text("deliberately corrupted, so that reading it would fail")
    assert_same_rows(
        daily.run_daily_update(spark, *paths), [(day(0), 1, 4, 0, "unchanged")]
    )


def test_daily_update_skips_processed_partitions(spark, tmp_path):
    for load_count, loaded_at in enumerate(
        ["2022-03-01 02%3A00%3A00", "2022-03-02 02%3A00%3A00"], 1
    ):
        path = tmp_path / "history" / f"loaded_at={loaded_at}" / "views.parquet"
        write_table(path, [view(1, 1)], schemas.VIEW)
        counts = daily.run_daily_update(
            spark, str(tmp_path / "history"), str(tmp_path / "daily")
        )
        assert counts.first().view_count == load_count
        path.write_text("deliberately corrupted, so that reading it would fail")
