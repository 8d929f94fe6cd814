"""A PageRank iteration shuffles a few partial sums per user and video, not one per edge."""

from tests.comparing import assert_matches_sql
from viewtrail.graph import queries, sql, walk
from viewtrail.sources.site import Site


def count_shuffle_records(spark, job_group: str, action) -> int:
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages)


def test_iteration_shuffles_far_fewer_rows_than_edges(
    spark, busy_site, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    history = Site(spark, busy_site).history.read()
    edge_count = history.select("wh_user_id", "wh_video_id").distinct().count()
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 64)
    try:
        one_step_records = count_shuffle_records(
            spark, "one step", lambda: walk.compute_pagerank(history, steps=1)
        )
        two_step_records = count_shuffle_records(
            spark, "two steps", lambda: walk.compute_pagerank(history, steps=2)
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    assert 0 < two_step_records - one_step_records < edge_count / 2


def test_small_tiles_preserve_scores_and_session_config(spark, busy_site, monkeypatch):
    monkeypatch.setattr(walk, "_TILE_NODES", 30)
    assert_matches_sql(
        queries.video_walk_rank(spark, busy_site), busy_site, sql.VIDEO_WALK_RANK
    )
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"
