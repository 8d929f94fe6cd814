"""Tests for file formats, scratch storage and versioned tables."""

import datetime
import math
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.building import read_csv_rows, day, create_df, video
from tests.comparing import assert_same_rows
from viewtrail import schemas
from viewtrail.graph.walk import compute_pagerank
from viewtrail.operators.components import connected_components
from viewtrail.operators.stacking import sum_by
from viewtrail.sources import formats, scratch
from viewtrail.sources.files import check_folder_name, join_path
from viewtrail.sources.versioned import VersionedTable

COUNTS_SCHEMA = schemas.build_schema(key=schemas.TEXT, n=schemas.LONG)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    line_breaks = ["a\nb", "a\r\nb", "a\rb"]
    quotes = ['"', 'a""b', '\\"']
    titles = ["", " ", None, "a,b", "\\", "#", "🎥", "\0", *line_breaks, *quotes]
    timestamp = datetime.datetime(2021, 3, 14, 2, 30, 0, 123456)
    rows = [
        video(i, title=title, posted_on=timestamp) for i, title in enumerate(titles)
    ]
    rows += [
        video(99, lat=math.nan, long=-math.inf),
        dict.fromkeys(schemas.VIDEO.names),
    ]
    videos = create_df(spark, rows, schemas.VIDEO)
    assert_same_rows(formats.write_csv(videos, str(tmp_path)), videos)
    assert_same_rows(formats.read_table(spark, str(tmp_path), schemas.VIDEO), videos)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_csv_columns_are_resolved_by_name(spark, tmp_path, ending):
    path = tmp_path / "categories.csv"
    path.write_text(
        ",sd,cat_code,target_age,category\n0,5.5,MUSI,25,Music\n", newline=ending
    )
    assert_same_rows(
        formats.read_table(spark, str(path), schemas.CATEGORY), [("Music", 25, 5.5)]
    )
    with pytest.raises(ValueError, match="lacks the columns user_id"):
        formats.read_table(spark, str(path), schemas.QUOTA)


def test_csv_accepts_iso_timestamps(spark, tmp_path):
    path = tmp_path / "times.csv"
    path.write_text("id,at\n1,2019-05-06T07:08:09.000-04:00\n2,2019-05-06 07:08:09\n")
    df = formats.read_table(spark, str(path), schemas.build_schema(at=schemas.TIME))
    assert_same_rows(df, [(datetime.datetime(2019, 5, 6, 7, 8, 9),)] * 2)


def test_report_is_written_as_single_sorted_file(spark, tmp_path):
    formats.write_report(
        spark.range(1, 30).toDF("position").repartition(5), str(tmp_path)
    )
    assert read_csv_rows(tmp_path) == [["position"], *([str(n)] for n in range(1, 30))]


def test_write_by_month_overwrites_all_partitions(spark, tmp_path):
    formats.write_by_month(
        create_df(spark, [(1, 1, day(0), 1.0)], schemas.VIEW), str(tmp_path)
    )
    rows = [(1, 1, day(40), 1.0), (2, 2, None, None)]
    assert_same_rows(
        formats.write_by_month(create_df(spark, rows, schemas.VIEW), str(tmp_path)),
        rows,
    )
    partitions = sorted(path.name for path in tmp_path.glob("view_month=*"))
    assert partitions == ["view_month=2021-02", "view_month=undated"]


def test_scratch_tables_are_stored_in_checkpoint_dir(spark):
    materialized = scratch.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized.inputFiles()
    )


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3), "kept")
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(root.iterdir())
    with scratch.scratch_scope(spark):
        scratch.materialize_all(first=outer_df, second=outer_df)
        assert len(set(root.iterdir()) - initial_paths) == 2
    assert set(root.iterdir()) == initial_paths and outer_df.count() == 3


def test_iterative_algorithms_keep_only_last_checkpoint(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(root.iterdir())
    edges = spark.range(8).selectExpr("id AS wh_user_id", "id + 1 AS wh_video_id")
    assert (
        connected_components(edges).count()
        == compute_pagerank(edges, steps=3).count()
        == 8
    )
    labels = [path.name.split("-")[1] for path in set(root.iterdir()) - initial_paths]
    assert sorted(labels) == ["links", "links", "scores", "users", "videos"]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden", "a*"])
def test_rejects_unsafe_folder_names(name):
    with pytest.raises(ValueError):
        check_folder_name(name)


def test_join_path_rejects_empty_base_path():
    with pytest.raises(ValueError):
        join_path("", "user")


def test_failed_commit_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), COUNTS_SCHEMA)
    table.initialize(create_df(spark, [("a", 1)], COUNTS_SCHEMA))
    failing_df = spark.range(4).selectExpr(
        "'b' AS key", "bigint(raise_error('stop')) AS n"
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df)
    assert_same_rows(table.read(), [("a", 1)])


def test_read_table_accepts_versioned_tables_unless_increments_need_merging(
    spark, tmp_path
):
    df = create_df(spark, [("a", 1)], COUNTS_SCHEMA)
    append_table = VersionedTable(spark, str(tmp_path / "plain"), COUNTS_SCHEMA)
    agg_table = VersionedTable(
        spark, str(tmp_path / "summed"), COUNTS_SCHEMA, sum_by("key")
    )
    for table in (append_table, agg_table):
        table.initialize(df)
        table.append(df)
    assert_same_rows(
        formats.read_table(spark, append_table.path, COUNTS_SCHEMA), [("a", 1)] * 2
    )
    with pytest.raises(ValueError, match="has increments"):
        formats.read_table(spark, agg_table.path, COUNTS_SCHEMA)
    agg_table.replace(agg_table.read())
    assert_same_rows(
        formats.read_table(spark, agg_table.path, COUNTS_SCHEMA), [("a", 2)]
    )


def test_tagged_append_is_idempotent_after_compaction(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, sum_by("key"), compact_after=2
    )
    assert table.read().isEmpty()
    for tag in ("x", "y", "z", "x", "z"):
        table.append(create_df(spark, [("a", 1), (None, 2)], COUNTS_SCHEMA), tag)
    assert_same_rows(table.read(), [("a", 3), (None, 6)])
    active_dirs = {Path(path).parent.name for path in table.read().inputFiles()}
    assert len(active_dirs) == 1 and not active_dirs & {
        Path(path).name for path in table.superseded()
    }
