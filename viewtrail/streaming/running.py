"""Shared helpers for running streaming queries and for stateful deduplication."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from viewtrail.sources.files import join_path
from viewtrail.sources.scratch import scratch_scope

# Default to off-heap RocksDB state with changelog checkpointing. Session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a streaming query.

    With an ``interval`` such as ``5 minutes`` the query runs until stopped; without one it
    processes the available files and terminates. ``files_per_batch`` limits the micro-batch size.
    """

    interval: str | None = None
    files_per_batch: int | None = None


def run_stream(
    stream_df: DataFrame,
    commit_batch: Callable[[DataFrame, str], object],
    output_dir: str,
    pace: Pace,
) -> None:
    """Call ``commit_batch`` with each batch's new or updated rows and a tag stable on replay."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            commit_batch(batch_df, f"batch_{batch_id}")

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", join_path(output_dir, "_checkpoint"))
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with _use_state_settings(stream_df.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of ``keys`` once, in the batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. A key is new if its first batch is also its latest.
    """
    timestamped = stream_df.withColumn("batch_time", current_timestamp())
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return timestamped.groupBy(*keys).agg(is_new).filter("is_new").drop("is_new")


@contextmanager
def _use_state_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the state store defaults temporarily; a query copies the session config at startup."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
