"""The standard layout of a text corpus: one Parquet file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from viewtrail.sources.files import join_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``conversations`` from ``data_dir``."""
    return spark.read.parquet(join_path(data_dir, f"{table_name}.parquet"))
