"""Test that deliberately corrupted lines and files neither crash jobs nor get silently misread."""

import csv

import pytest

from tests.building import (
    csv_line,
    raw_line_rows,
    create_df,
    user_line,
    video,
    write_dataset,
)
from tests.comparing import assert_same_rows
from viewtrail import schemas
from viewtrail.cleaning import queries as cleaning
from viewtrail.cleaning import users, videos, views
from viewtrail.dimensions.categories import parse_category_titles
from viewtrail.plans import queries as plans
from viewtrail.sources.deliveries import read_video_rows
from viewtrail.sources.formats import read_table
from viewtrail.streaming import intake
from viewtrail.streaming import queries as streaming
from viewtrail.upkeep import queries as upkeep

COMMAS = "," * 30_000
LONG_URL = f"{users.USER_URL_PREFIX}1{COMMAS}"


@pytest.fixture(scope="module")
def site(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("commas"),
        user_lines=raw_line_rows([COMMAS, user_line(1, url=LONG_URL)]),
        history_lines=raw_line_rows([f'"1"{COMMAS}', "1,2,,1.5"]),
    )


@pytest.mark.parametrize(
    "query, condition, columns, expected",
    [
        (cleaning.clean_users, "true", ["line_id", "url"], [(1, LONG_URL)]),
        (cleaning.user_rejects, "true", ["line_id", "rule"], [(0, "shape")]),
        (cleaning.user_rule_violations, "violations > 0", ["rule"], [("shape",)]),
        (cleaning.load_history_csv, "status = 'malformed'", ["line_id"], [(0,)]),
        (upkeep.upsert_users, "true", ["user_id", "action"], [(1, "inserted")]),
        (upkeep.append_history, "true", ["added_rows"], [(1,)]),
        (streaming.stream_clean_users, "true", ["status"], [("shape",), ("clean",)]),
        (plans.end_to_end_run, "output = 'clean_users'", ["row_count"], [(1,)]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_excess_fields_are_flagged_as_malformed(
    spark, site, query, condition, columns, expected
):
    assert_same_rows(query(spark, site).filter(condition).select(columns), expected)


def test_closing_quote_must_precede_comma_or_end_of_line(spark):
    lines = {'1,2,2021-01-01,"1.5': False, '"1" ,2,,': False, '"1","",,"1.5"': True}
    validated = views.validate_view_lines(
        create_df(spark, raw_line_rows(lines), schemas.DELIVERED_LINE)
    )
    assert_same_rows(validated.select("line", "well_formed"), lines.items())


@pytest.mark.parametrize("later_title", ["plain", "with, a comma"])
def test_truncated_video_row_does_not_affect_other_rows(spark, tmp_path, later_title):
    titles = {1: "two\nlines", 50: later_title}
    rows = [
        csv_line([i, *video(i, title=titles.get(i, "plain")).values()])
        for i in range(100)
    ]
    rows[2] = '2,2,"cut off'
    path = tmp_path / "videos.csv"
    path.write_text("\n".join([csv_line(["", *schemas.VIDEO.names]), *rows, ""]))
    clean = videos.run_video_cleaning(spark, str(path), str(tmp_path)).select(
        "video_id", "title"
    )
    assert_same_rows(clean, [(i, titles.get(i, "plain")) for i in range(100) if i != 2])
    rejected = videos.run_video_quarantine(spark, str(path), str(tmp_path))
    assert_same_rows(rejected.select("video_id", "rule"), [("2", "missing")])


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_multiline_video_csv_across_input_splits(
    spark, tmp_path, tiny_splits, line_end
):
    titles = [
        "plain",
        "a\n\nb",
        'say "so"\n"1,2"\n',
        "a\r\nb\rc",
        "top\n2,000",
        "x\na,b,c",
    ] * 8
    path = tmp_path / "videos.csv"
    with path.open("w", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow(["", *schemas.VIDEO.names])
        writer.writerows(
            [i, *video(i, title=title).values()] for i, title in enumerate(titles)
        )
    assert path.stat().st_size > 10 * 300
    rows = read_video_rows(spark, str(path)).orderBy("row_id").collect()
    expected = [(str(i), title, video(i)["url"]) for i, title in enumerate(titles)]
    assert [(row.video_id, row.title, row.url) for row in rows] == expected


def test_video_row_with_excess_fields_does_not_fail_batch_or_stream(
    spark, site, tmp_path
):
    first, second = (csv_line([i, *video(i, title="a\nb").values()]) for i in (1, 2))
    header = csv_line(["", *schemas.VIDEO.names])
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    lines = [header, first, f"9,9{COMMAS}", "", header, second]
    (input_dir / "videos.csv").write_text("\n".join(lines))
    rejected = videos.run_video_quarantine(spark, str(input_dir), output_dir)
    assert_same_rows(rejected.select("video_id", "rule"), [("9", "missing")])
    streamed = intake.run_video_stream(
        spark, f"{site}/videos.parquet", str(input_dir), output_dir
    )
    assert_same_rows(streamed.select("video_id", "title"), [(1, "a\nb"), (2, "a\nb")])


def test_mismatched_csv_headers_raise_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        ",wh_video_id,wh_user_id,view_date,view_duration\n0,100,1,,\n"
    )
    assert_same_rows(
        read_table(spark, str(tmp_path), schemas.VIEW), [(1, 100, None, None)]
    )
    (tmp_path / "b.csv").write_text(
        ",wh_user_id,wh_video_id,view_date,view_duration\n0,2,200,,\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_table(spark, str(tmp_path), schemas.VIEW).collect()


def test_category_parsing_requires_single_json_value_and_string_titles(spark):
    def make_json(title: str) -> str:
        return '{"items":[{"snippet":{"title":' + title + "}}]}"

    suffixes = [',"etag":"x"', ",1", '],"more":[1', ',"complete":true}']
    documents = [make_json('"Tail"') + suffix for suffix in suffixes]
    documents += [make_json(title) for title in ['{"a":1}', "7", "true", '"7 kept"']]
    titles = parse_category_titles(
        create_df(spark, enumerate(documents), schemas.DOCUMENT)
    )
    assert_same_rows(titles, [("7 kept",)])
