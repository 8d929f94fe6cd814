"""Tests for the resumable pipeline and the CLI."""

import duckdb
import pytest

from tests.building import read_csv_rows
from tests.comparing import assert_matches_sql
from viewtrail import cli
from viewtrail.affinity.sql import AFFINITY_BUCKET_COUNTS
from viewtrail.cleaning.sql import CLEAN_USERS, CLEAN_VIDEOS
from viewtrail.plans.stages import StageTracker, Stage, StageFailed
from viewtrail.reports.sql import STATISTICAL_REPORTS, TOP_VIEWERS
from viewtrail.sources.site import Site


def test_pipeline_resumes_from_failed_stage(spark, tmp_path):
    executed = []
    failing = {"second"}
    tracker = StageTracker(spark, str(tmp_path))

    def job(_, name: str, **options) -> None:
        executed.append(name)
        if name in failing:
            raise OSError("made-up outage")

    def resume(**options) -> list[str]:
        executed.clear()
        tracker.resume(Stage("first", job, ("first",), options))
        tracker.resume(Stage("second", job, ("second",), after=("first",)))
        return executed

    with pytest.raises(StageFailed, match="stage second failed: made-up outage"):
        resume()
    with pytest.raises(StageFailed, match="needs second"):
        tracker.run(Stage("third", job, ("third",), after=("second",)))
    failing.clear()
    assert resume() == ["second"]
    assert resume() == []
    assert resume(fraction=0.5) == ["first", "second"]


def test_cli_reports_failed_stage(spark, tmp_path):
    with pytest.raises(SystemExit, match="stage clean_users failed"):
        cli.main(["run", str(tmp_path)])


def test_cli_passes_typed_options(spark, small_site, tmp_path):
    site = Site(spark, small_site)
    options = ["--low-share", "0", "--mid-share", "1"]
    cli.main(
        ["build-quotas", site.users.path, site.quotas.path, str(tmp_path), *options]
    )
    _, *rows = read_csv_rows(tmp_path / "quotas")
    assert rows and all(
        bucket_quotas == ["0", total, "0"] for _, total, *bucket_quotas in rows
    )


def test_cli_passes_model_config(spark, small_site, tmp_path):
    cli.main(
        ["experiment", small_site, str(tmp_path), "--smoothing", "2", "--normalized"]
    )
    assert list(tmp_path.glob("experiments/*/*/smoothing=2.0/normalized=true"))


def test_cli_runs_stream_and_prints_result(spark, small_site, tmp_path, capsys):
    options = ["--size", "1", "--files-per-batch", "1", "--show", "2"]
    cli.main(
        ["stream-charts", Site(spark, small_site).history.path, str(tmp_path), *options]
    )
    assert "window_start" in capsys.readouterr().out


def test_cli_runs_query_by_name(spark, small_site, tmp_path):
    cli.main(["query", "top_viewers", small_site, str(tmp_path)])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "top_viewers")), small_site, TOP_VIEWERS
    )


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert f"viewtrail {job}" in capsys.readouterr().out
