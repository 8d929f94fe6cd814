"""Test the cleaning rules and jobs on synthetic, deliberately corrupted input."""

import datetime

from tests.building import (
    USER_HEADER,
    csv_line,
    read_csv_rows,
    day,
    raw_line_rows,
    create_df,
    user_line,
    video,
    video_row,
)
from tests.comparing import assert_same_rows
from viewtrail import schemas
from viewtrail.cleaning import users, videos, views
from viewtrail.sources.formats import read_table

USER_CASES = {
    USER_HEADER: "header",
    user_line(1): "clean",
    user_line(
        1, first='Ann, "Annie"', age=5, location_bias=0, toleration_level="1e0"
    ): "clean",
    user_line("guest", lat="north", age="+80", gender="f"): "clean",
    "": "shape",
    user_line(1) + ",more": "shape",
    '0,2010-03-04 05:06:07,"Ann, cut off': "shape",
    user_line(1, last="", age=4): "empty",
    user_line(1, url="http://other.example/user=1"): "url",
    user_line(1, location_bias=-0.1): "bias",
    user_line(1, toleration_level="NaN"): "bias",
    user_line(1, location="us"): "location",
    user_line(1, age=81): "age",
    user_line(1, age=" 30"): "age",
    user_line(1, join_date="2016-05-01"): "join_date",
    user_line(1, join_date="2020-01-01 00:00:00"): "join_date",
    user_line(1, join_date="2015-02-29 00:00:00"): "join_date",
    user_line(1, gender="female"): "gender",
}


def test_user_line_status_is_first_violated_rule(spark):
    validated = users.validate_user_lines(
        create_df(spark, raw_line_rows(USER_CASES), schemas.DELIVERED_LINE)
    )
    assert dict(validated.select("line", "status").collect()) == USER_CASES


def test_user_cleaning_reads_text_files_and_overwrites_output(spark, tmp_path):
    source = tmp_path / "users.csv"
    output = tmp_path / "clean"
    source.write_text(user_line(9))
    users.run_user_cleaning(spark, str(source), str(output))
    quoted = user_line(1, first=' Jo, "J"')
    lines = [USER_HEADER, quoted, "", USER_HEADER, "cut,off", user_line("?")]
    source.write_text("\r\n".join(lines))

    users.run_user_cleaning(spark, str(source), str(output))
    rejected = users.run_user_quarantine(spark, str(source), str(output))

    written = read_table(spark, str(output / "user"), schemas.USER)
    assert_same_rows(
        written.select("user_id", "first"), [(1, ' Jo, "J"'), (None, "Ann")]
    )
    assert_same_rows(
        rejected.select("line", "rule"), [("", "shape"), ("cut,off", "shape")]
    )


def test_unparseable_video_values_become_null_without_dropping_rows(spark):
    rows = [
        video_row(
            1, "7.0", duration="12.0", duration_bucket="Tiring", posted_on="2019-01-03"
        ),
        video_row(
            2, "x", duration="12.5", lat="1e999", posted_on="2019-01-03T04:05:06.789Z"
        ),
        video_row(3, "9" * 20, duration="3000000000", posted_on="2019-02-30 00:00:00"),
    ]
    clean = videos.get_valid_videos(create_df(spark, rows, schemas.DELIVERED_VIDEO))
    assert_same_rows(
        clean.select("video_id", "duration", "duration_bucket", "lat", "posted_on"),
        [
            (7, 12, "tiring", 39.5, datetime.datetime(2019, 1, 3)),
            (None, None, "short", None, datetime.datetime(2019, 1, 3, 4, 5, 6)),
            (None, None, "short", 39.5, None),
        ],
    )


def test_video_cleaning_round_trips_titles_with_special_characters(spark, tmp_path):
    titles = ["a, b", 'say "hi"', "two\nlines", "two\r\nlines", " ", "🎥 é"]
    records = [video(i, title=title) for i, title in enumerate([*titles, ""])]
    lines = [
        ["", *schemas.VIDEO.names],
        *([i, *r.values()] for i, r in enumerate(records)),
    ]
    source = tmp_path / "videos.csv"
    output = tmp_path / "clean"
    source.write_bytes("\n".join(map(csv_line, lines)).encode())

    videos.run_video_cleaning(spark, str(source), str(output))
    rejected = videos.run_video_quarantine(spark, str(source), str(output))

    header, *written = read_csv_rows(output / "video")
    assert header == schemas.VIDEO.names and [record[1] for record in written] == titles
    reasons = rejected.select("video_id", "rule", "missing_fields")
    assert_same_rows(reasons, [("6", "missing", "title")])


def test_history_load_writes_valid_lines_and_quarantines_malformed_lines(
    spark, tmp_path
):
    source = tmp_path / "history.csv"
    output = tmp_path / "loaded"
    malformed = [
        "",
        "1,2",
        "1,2,2021-02-30,1",
        "1,2,2021-01-04,NaN",
        " 1,2,2021-01-04,1",
    ]
    lines = [",".join(schemas.VIEW.names), '1,2,"2021-01-04",2.5E-1', ",,,", *malformed]
    source.write_text("\n".join(lines))

    views.run_history_load(spark, str(source), str(output))

    loaded = read_table(spark, str(output / "views"), schemas.VIEW)
    assert_same_rows(loaded, [(1, 2, day(0), 0.25), (None, None, None, None)])
    assert (output / "views" / "view_month=2021-01").is_dir()
    quarantined = spark.read.parquet(str(output / "history_quarantine"))
    assert_same_rows(quarantined.select("line"), zip(malformed))
