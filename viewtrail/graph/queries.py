"""Entry points that run the graph analyses on a site's data directory."""

from pyspark.sql import DataFrame, SparkSession

from viewtrail.graph import related, walk
from viewtrail.graph.coviewing import CoViewing
from viewtrail.sources.site import Site


def co_watched_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar videos for each video, based on same-day co-viewing."""
    return related.find_most_similar_videos(
        CoViewing(Site(spark, data_dir).history.read())
    )


def co_watch_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster videos that are watched together, such as episodes of a series."""
    return related.cluster_videos(CoViewing(Site(spark, data_dir).history.read()))


def video_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's PageRank in the bipartite user-video graph."""
    return walk.compute_pagerank(Site(spark, data_dir).history.read())
