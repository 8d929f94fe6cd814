"""Video similarity and clustering based on same-day co-viewing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, sqrt, stack

from viewtrail.functions.measures import to_fixed_point
from viewtrail.graph.coviewing import CoViewing, HeavyUserVideoClasses
from viewtrail.operators.components import connected_components
from viewtrail.operators.joins import lookup_join
from viewtrail.operators.ranking import top_per_group
from viewtrail.sources.scratch import materialize

_PAIR_KEYS = ("video_id", "other_video_id")
_ENDPOINT_COLUMNS = ("video_id", "viewers", "other_video_id", "other_viewers")


def find_most_similar_videos(co_viewing: CoViewing, limit: int = 5) -> DataFrame:
    """Return each video's top ``limit`` neighbors by cosine similarity of same-day audiences."""
    pairs = _symmetrize_pairs(co_viewing.pairs)
    if co_viewing.classes:
        candidates = pairs.unionByName(
            _find_most_similar_by_class(co_viewing.classes, limit)
        )
        pairs = candidates.groupBy(*_ENDPOINT_COLUMNS).agg(
            F.max("co_viewers").alias("co_viewers")
        )
    similarity = col("co_viewers") / sqrt(
        col("viewers").cast("double") * col("other_viewers")
    )
    order_by = [to_fixed_point(col("similarity")).desc(), "other_video_id"]
    return top_per_group(
        pairs.withColumn("similarity", similarity), ["video_id"], order_by, limit
    ).select("video_id", "position", "other_video_id", "co_viewers", "similarity")


def cluster_videos(co_viewing: CoViewing, max_viewer_ratio: int = 20) -> DataFrame:
    """Assign each video to a cluster using connected components.

    Two videos share an edge if at least 1 / ``max_viewer_ratio`` of each one's viewers are
    co-viewers.
    """
    is_strong = max_viewer_ratio * col("co_viewers") >= greatest(
        "viewers", "other_viewers"
    )
    edges = co_viewing.pairs.filter(is_strong).select(*_PAIR_KEYS)
    if classes := co_viewing.classes:
        edges = edges.union(
            _build_class_edges(
                classes.members, classes.pairs.filter(is_strong), max_viewer_ratio
            )
        )
    members = connected_components(edges).toDF("video_id", "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    assignments = co_viewing.viewers.join(members, "video_id", "left").select(
        "video_id", coalesce("cluster_id", "video_id").alias("cluster_id")
    )
    return lookup_join(assignments, cluster_sizes, "cluster_id", probe=members).select(
        "video_id", "cluster_id", coalesce("cluster_size", lit(1)).alias("cluster_size")
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    swapped_columns = (*_ENDPOINT_COLUMNS[2:], *_ENDPOINT_COLUMNS[:2])
    return pairs.select(
        stack(lit(2), *_ENDPOINT_COLUMNS, *swapped_columns).alias(*_ENDPOINT_COLUMNS),
        "co_viewers",
    )


def _find_most_similar_by_class(
    classes: HeavyUserVideoClasses, limit: int
) -> DataFrame:
    """Find each class member's nearest neighbors, counting only heavy users as co-viewers.

    Within a class, videos with fewer viewers rank higher. All members of a class share one
    neighbor list, which has ``limit`` + 1 entries because a member may appear in its own list.
    """
    top_members = top_per_group(
        classes.members, ["class_id"], ["viewers", "video_id"], limit + 1
    )
    top_members = top_members.select("class_id", "video_id", "viewers").toDF(
        "other_class", *_ENDPOINT_COLUMNS[2:]
    )
    class_pairs = (
        _symmetrize_pairs(classes.pairs).select(*_PAIR_KEYS, "co_viewers").distinct()
    )
    class_pairs = materialize(
        class_pairs.toDF("class_id", "other_class", "co_viewers"), "partners"
    )
    ranking_score = col("co_viewers") * col("co_viewers") / col("other_viewers")
    candidates = lookup_join(class_pairs, top_members, "other_class", "inner")
    class_neighbors = top_per_group(
        candidates, ["class_id"], [ranking_score.desc(), "other_video_id"], limit + 1
    )
    video_neighbors = lookup_join(
        classes.members,
        materialize(class_neighbors, "class_lists"),
        "class_id",
        "inner",
    )
    return video_neighbors.filter(col("video_id") != col("other_video_id")).select(
        *_ENDPOINT_COLUMNS, "co_viewers"
    )


def _build_class_edges(
    members: DataFrame, strong_pairs: DataFrame, max_viewer_ratio: int
) -> DataFrame:
    """Build a sparse edge set with the same connectivity as the fully expanded strong pairs.

    A class's least-viewed video has every edge its other members have, so it can represent them.
    """
    pairs_by_class = _symmetrize_pairs(strong_pairs).groupBy(
        col("video_id").alias("class_id")
    )
    viewer_limits = materialize(
        pairs_by_class.agg((max_viewer_ratio * F.max("co_viewers")).alias("most")),
        "class_limits",
    )
    connected_members = lookup_join(members, viewer_limits, "class_id", "inner").filter(
        col("viewers") <= col("most")
    )
    return strong_pairs.select(*_PAIR_KEYS).union(
        connected_members.select("video_id", "class_id")
    )
