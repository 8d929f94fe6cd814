"""Working folders in the shared storage that the cluster names in ``spark.checkpoint.dir``."""

import uuid
import weakref
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viewtrail.session import (
    CHECKPOINT_SETTING,
    checkpoint_folder,
    is_local,
    run_concurrently,
)
from viewtrail.sources.files import NO_SUCCESS_MARKER, join_path, locate

_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")
_folder_by_table: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the warehouse directory in local mode."""
    root = checkpoint_folder(spark)
    if not root and not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return root or spark.conf.get("spark.sql.warehouse.dir")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory under the scratch root. It is deleted on application exit."""
    folder = join_path(get_scratch_root(spark), f"viewtrail-{label}-{uuid.uuid4().hex}")
    fs, hadoop_path = locate(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in this block on exit, as long-running streams require."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            _delete_folder(spark, folder)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    Unlike a cache, the table survives executor loss and gives the optimizer accurate size stats.
    """
    return _write_scratch_table(rows, create_scratch_folder(rows.sparkSession, label))


def materialize_scoped(
    spark: SparkSession, build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark, label)
    with scratch_scope(spark):
        return _write_scratch_table(build_df(), folder)


def drop_materialized(*tables: DataFrame) -> None:
    """Delete the files of tables returned by ``materialize``. They must not be read afterwards."""
    for table in tables:
        _delete_folder(table.sparkSession, _folder_by_table.pop(table))


def materialize_all(**tables: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently, using each keyword as the label."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, *(partial(materialize, df, name) for name, df in tables.items())
    )


def _write_scratch_table(rows: DataFrame, scratch_folder: str) -> DataFrame:
    rows.write.options(**NO_SUCCESS_MARKER).mode("append").parquet(scratch_folder)
    table = rows.sparkSession.read.schema(rows.schema).parquet(scratch_folder)
    _folder_by_table[table] = scratch_folder
    return table


def _delete_folder(spark: SparkSession, scratch_folder: str) -> None:
    fs, hadoop_path = locate(spark, scratch_folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
