"""Tests for the published report files."""

from tests.building import read_csv_rows, day, user, video, view, write_dataset
from viewtrail.reports.publishing import run_reports
from viewtrail.sources.site import Site


def test_each_report_is_written_as_single_sorted_csv(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path / "site",
        history=[view(2, 1), view(1, 1, day(40)), view(9, 2, day(-9)), view(None, 2)],
        users=[user(1), user(2, first="Bo", location="UK")],
        videos=[video(1, title='A, "B"'), video(2)],
    )
    site = Site(spark, data_dir)
    input_paths = (
        site.categories.path,
        site.users.path,
        site.videos.path,
        site.history.path,
    )
    run_reports(spark, *input_paths, str(tmp_path), year=2020)
    run_reports(spark, *input_paths, str(tmp_path))

    reports = {n: tmp_path / "statistical" / f"query_{n}" for n in range(1, 11)}
    assert all(len(list(report.glob("*.csv"))) == 1 for report in reports.values())
    assert read_csv_rows(reports[1]) == [
        [
            "position",
            "user_id",
            "first",
            "last",
            "location",
            "number_of_videos_watched",
        ],
        ["1", "1", "Ann", "Lee", "US", "1"],
        ["2", "2", "Bo", "Lee", "UK", "1"],
        ["3", "9", "", "", "", "1"],
    ]
    assert read_csv_rows(reports[2])[1:] == [
        ["1", "UK", "1"],
        ["2", "US", "1"],
        ["3", "", "1"],
    ]
    assert read_csv_rows(reports[5])[1:] == [
        ["1", "1", 'A, "B"', "2"],
        ["2", "2", "Episode 2", "0"],
    ]
    assert read_csv_rows(reports[8])[1:] == [
        ["1", "January", "1"],
        ["2", "February", "1"],
    ]
