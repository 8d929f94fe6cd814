"""Test multi-stage pipelines, invoking them through the CLI where a user would."""

import math

import pytest

from tests.building import (
    read_csv_rows,
    hours_later,
    user,
    user_line,
    video,
    video_row,
    view,
    write_dataset,
    write_table,
)
from tests.comparing import assert_same_rows
from viewtrail import cli, schemas
from viewtrail.plans import queries
from viewtrail.plans.refresh import run_delivery_refresh
from viewtrail.plans.stages import StageTracker, Stage
from viewtrail.sources.site import Site


def test_new_input_file_invalidates_stage_and_downstream_stages(spark, tmp_path):
    runs = []
    tracker = StageTracker(spark, str(tmp_path))
    input_dir = tmp_path / "inbox" / "day"
    input_dir.mkdir(parents=True)
    for filename in ("first.csv", "first.csv", "second.csv"):
        if not (input_dir / filename).exists():
            (input_dir / filename).touch()
        tracker.resume(
            Stage("a", lambda _: runs.append("a"), (), inputs=(str(input_dir.parent),))
        )
        tracker.resume(Stage("b", lambda _: runs.append("b"), (), after=("a",)))
    assert runs == ["a", "b", "a", "b"]


def test_refresh_writes_only_when_new_deliveries_arrive(spark, tmp_path):
    tables = {
        "users": [user(1)],
        "videos": [video(5)],
        "history": [view(1, 5), view(2, 5)],
    }
    site = Site(spark, write_dataset(tmp_path, **tables))
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    table_paths = (
        site.categories.path,
        site.users.path,
        site.videos.path,
        site.history.path,
    )

    def refresh():
        delivery_paths = str(input_dir), site.video_rows.path, site.history_lines.path
        reports = run_delivery_refresh(
            spark, *table_paths, *delivery_paths, str(output_dir)
        )
        return reports.where("report = 'query_2'").drop("report")

    def write_delivery(hour: int, *lines: str) -> None:
        rows = [
            (10 * hour + i, hours_later(hour), line) for i, line in enumerate(lines)
        ]
        write_table(input_dir / f"{hour}.parquet", rows, schemas.DELIVERED_LINE)

    write_delivery(1, user_line(1, location="UK"), "a line cut off for the test")
    assert_same_rows(refresh(), [(1, "UK", 1, None, None), (2, None, 1, 2, 1)])
    part_files = set(output_dir.rglob("part-*"))
    refresh()
    assert set(output_dir.rglob("part-*")) == part_files
    write_delivery(2, user_line(1), user_line(2))
    assert_same_rows(refresh(), [(1, "US", 2, 1, 1)])
    assert spark.read.parquet(str(output_dir / "user_quarantine")).count() == 1


def test_reports_read_streamed_catalogue(spark, tmp_path):
    tables = {"videos": [video(5)], "video_rows": [video_row(0, 5, category="Art")]}
    site = Site(spark, write_dataset(tmp_path, history=[view(1, 5)], **tables))
    cli.main(
        [
            "stream-videos",
            site.videos.path,
            site.video_rows.path,
            str(tmp_path / "live"),
        ]
    )
    inputs = (
        site.categories.path,
        site.users.path,
        str(tmp_path / "live/videos"),
        site.history.path,
    )
    cli.main(["report", *inputs, str(tmp_path)])
    assert read_csv_rows(tmp_path / "statistical/query_9")[1:] == [["1", "Art", "1"]]


def test_predictions_are_written_and_evaluated_in_one_command(
    spark, small_site, tmp_path
):
    options = ["--normalized", "--watched-scope", "train", "--experiment", "fair"]
    cli.main(["predict-and-judge", small_site, str(tmp_path), *options])
    assert (tmp_path / "fair_keep_1.0_smoothing_1.0_normalized_watched_train").is_dir()
    assert (tmp_path / "result.txt").read_text().startswith("accuracy=")


def test_sampled_quotas_have_expected_mean_and_stddev(spark, large_site):
    sampled = queries.seed_experiment(spark, large_site).toPandas()
    tolerance = 25 / math.sqrt(len(sampled)) + 0.1
    moments = {
        "req_for_user": (99.5, 5),
        "from_low": (4.5, 2.9),
        "from_mid": (34.3, 3.4),
    }
    for name, expected in moments.items():
        values = sampled[f"views_{name}"]
        assert (values.mean(), values.std(ddof=0)) == pytest.approx(
            expected, abs=tolerance
        )
    quotas = sampled.filter(like="views_from")
    assert (quotas.sum(axis=1) == sampled.views_req_for_user).all()
    assert sampled.built_views.between(1, (quotas - 1).clip(lower=0).sum(axis=1)).all()
    assert len(sampled) == Site(spark, large_site).users.read().count()
