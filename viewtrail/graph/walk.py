"""Rank videos with PageRank, using a random walk over the bipartite user-video graph."""

import math
from contextlib import closing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, lit, pmod, xxhash64

from viewtrail.functions.measures import sum_columns
from viewtrail.functions.viewing import aggregate_user_video_pairs
from viewtrail.operators.joins import repartition_for_compute, estimate_task_count
from viewtrail.session import setting
from viewtrail.sources.scratch import drop_materialized, materialize, materialize_all

DAMPING = 0.85
NUM_ITERATIONS = 10

# Maximum number of user scores, and of video scores, held by one task.
_TILE_NODES = 2_000_000
# Must be disabled, or a join on tile and ID reshuffles rows already co-partitioned by tile.
_CO_PARTITION_CONFIG_KEY = "spark.sql.requireAllClusterKeysForCoPartition"


def compute_pagerank(
    history: DataFrame, steps: int = NUM_ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Return each watched video's ``viewers`` and ``score`` after ``steps`` iterations.

    The scores sum to 1.
    """
    spark = history.sparkSession
    partitioned_history = repartition_for_compute(
        history,
        "wh_user_id",
        "wh_video_id",
        tasks=estimate_task_count(spark, history.count()),
    )
    edges = materialize(
        aggregate_user_video_pairs(partitioned_history).drop("view_count"), "links"
    )
    videos, users = materialize_all(
        videos=edges.select("video_id").distinct(),
        users=edges.select("user_id").distinct(),
    )
    video_count = videos.count()
    uniform_score = 1 / max(video_count, 1)
    damped_score = (1 - damping) * uniform_score + damping * col("score")
    with (
        setting(spark, _CO_PARTITION_CONFIG_KEY, "false"),
        closing(_EdgeGrid(edges, users.count(), video_count)) as grid,
    ):
        initial_scores = grid.nodes("video_id").withColumn("score", lit(uniform_score))
        scores = previous_scores = materialize(initial_scores, "scores")
        for _ in range(steps):
            propagated_scores = grid.hop(
                grid.hop(scores, "video_id", "user_id"), "user_id", "video_id"
            )
            scores = materialize(
                propagated_scores.withColumn("score", damped_score), "scores"
            )
            drop_materialized(previous_scores)
            previous_scores = scores
    return scores.select("video_id", col("degree").alias("viewers"), "score")


class _EdgeGrid:
    """Edges 2D-partitioned by user and video into tiles that are cached and never reshuffled.

    Each user or video appears in only one row or column of tiles, so an iteration shuffles a few
    partial sums per node regardless of its degree. More tiles mean more partial sums, so the grid
    uses about one tile per core unless the tiles would be too large for a task. A lost tile is
    recomputed from the materialized edges.
    """

    def __init__(self, edges: DataFrame, users: int, videos: int):
        num_cores = edges.sparkSession.sparkContext.defaultParallelism
        num_rows, num_columns = _compute_grid_shape(users, videos, num_cores)
        tile_id = _block_index("user_id", num_rows) * num_columns + _block_index(
            "video_id", num_columns
        )
        self._tiles = num_rows * num_columns
        self._links = self._by_tile(edges.withColumn("tile", tile_id)).cache()

    def nodes(self, id_column: str) -> DataFrame:
        """Return each node in ``id_column`` with its ``degree``, ``tiles`` and a ``score`` of 0."""
        return self._gathered(self._links.withColumn("share", lit(0.0)), id_column)

    def hop(self, nodes: DataFrame, source: str, target: str) -> DataFrame:
        """Split each node's score evenly across its edges and sum the result per ``target``."""
        contribution = (col("score") / col("degree")).alias("share")
        contributions = self._by_tile(
            nodes.select(source, contribution, explode("tiles").alias("tile"))
        )
        messages = self._links.join(
            contributions.hint("shuffle_hash"), ["tile", source]
        )
        return self._gathered(messages, target)

    def close(self) -> None:
        """Unpersist the cached edges."""
        self._links.unpersist()

    def _by_tile(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._tiles, "tile")

    def _gathered(self, messages: DataFrame, target: str) -> DataFrame:
        aggs = count("*").alias("degree"), F.sum("share").alias("score")
        partial_sums = repartition_for_compute(
            messages.groupBy("tile", target).agg(*aggs), target, tasks=self._tiles
        )
        tiles = collect_list("tile").alias("tiles")
        return partial_sums.groupBy(target).agg(*sum_columns("degree", "score"), tiles)


def _compute_grid_shape(users: int, videos: int, num_cores: int) -> tuple[int, int]:
    """Return the number of user blocks and video blocks. Square tiles minimize partial sums."""
    ideal_rows = min(round(math.sqrt(num_cores * users / max(videos, 1))), num_cores)
    num_rows = max(ideal_rows, math.ceil(users / _TILE_NODES), 1)
    return num_rows, max(num_cores // num_rows, math.ceil(videos / _TILE_NODES), 1)


def _block_index(id_column: str, num_blocks: int) -> Column:
    return pmod(xxhash64(lit(id_column), id_column), lit(num_blocks)).cast("int")
