"""Check that the enriched history is built in bounded-size partitions and written compressed."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.building import user, video, view, write_dataset
from tests.comparing import assert_matches_sql
from tests.scaling.plans import with_row_counter
from viewtrail.operators.joins import HotKeys, KeySample
from viewtrail.sources.site import Site
from viewtrail.upkeep import derived, queries, sql


def test_enriched_rows_stay_partitioned_by_video_id(spark, busy_site, needed_tasks):
    site = Site(spark, busy_site)
    enriched_df = derived.enrich_history(*site.viewing(), site.categories.read())
    rows = enriched_df.withColumn("task", spark_partition_id()).collect()
    assert len({row.task for row in rows}) == needed_tasks
    assert len({(row.wh_video_id, row.task) for row in rows}) == 310


def test_writes_all_enriched_rows_with_zstd_compression(spark, busy_site):
    written_df = queries.enriched_history(spark, busy_site)
    metadata = pq.read_metadata(urlparse(written_df.inputFiles()[0]).path)
    assert metadata.row_group(0).column(0).compression == "ZSTD"
    assert_matches_sql(written_df, busy_site, sql.ENRICHED_HISTORY)


def test_planning_both_joins_scans_history_once(spark, busy_site, needed_tasks):
    site = Site(spark, busy_site)
    history_df, rows_read = with_row_counter(site.history.read())
    derived.enrich_history(
        history_df, site.users.read(), site.videos.read(), site.categories.read()
    )
    assert rows_read.value == 6_000


@pytest.mark.parametrize("hot_videos", [1, 50])
def test_shared_sample_detects_hot_keys_for_each_join(spark, needed_tasks, hot_videos):
    views_df = spark.range(200_000).selectExpr(
        "if(id % 5 = 0, null, id) AS user_id",
        f"if(id < 100000, id % {hot_videos}, id) AS video_id",
    )
    sample = KeySample(views_df, *views_df.columns)
    assert sample.tasks == 400
    for join_key, n_hot_keys in [("user_id", 1), ("video_id", hot_videos)]:
        from_sample, from_views = (
            HotKeys(source, [join_key], sample.tasks) for source in (sample, views_df)
        )
        assert len(from_sample.fingerprints) == n_hot_keys
        assert set(from_sample.fingerprints) == set(from_views.fingerprints)


def test_task_count_increases_as_table_grows(spark, tmp_path, needed_tasks):
    for n_appends in (1, 2):
        spark.range(6_000).write.mode("append").parquet(str(tmp_path))
        assert (
            KeySample(spark.read.parquet(str(tmp_path)), "id").tasks
            == n_appends * needed_tasks
        )


@pytest.mark.parametrize("copies", [0, 3])
def test_salted_enrichment_handles_null_duplicate_and_unmatched_ids(
    spark, tmp_path, salted_joins, copies
):
    site = write_dataset(
        tmp_path,
        users=[user(1), user(1), user(2, first=None)],
        videos=[video(1), video(2, category=None), video(2)],
        categories=[("Music", 30, 5.0)],
        history=[view(1, 2), view(2, 1, None), view(None, 1), view(1, None), view(9, 9)]
        * copies,
    )
    assert_matches_sql(
        queries.enriched_history(spark, site), site, sql.ENRICHED_HISTORY
    )
