"""A single-writer, versioned Parquet table with atomic commits.

Each write goes to a new directory and is committed only once an empty marker file of the same
name exists in ``_commits``. A snapshot holds the full table, an addition holds appended rows, and
an increment holds rows to merge on read. Nothing is modified in place, so a failure at any point
leaves the previous version readable.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from viewtrail.sources.files import (
    NO_SUCCESS_MARKER,
    join_path,
    list_names,
    read_text,
    write_text,
)
from viewtrail.sources.folds import MergeSpec

SNAPSHOT = "snapshot"
ADDITION = "addition"
INCREMENT = "increment"

_LAYOUT_FILE = "layout.json"

Transform = Callable[[DataFrame], DataFrame]


class Commit(NamedTuple):
    """The components of a commit's directory name. ``tag`` identifies the input it applied."""

    number: str
    kind: str
    attempt: str
    tag: str

    @property
    def name(self) -> str:
        """The name of the commit's directory and marker file."""
        return "-".join(self)


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table stored at ``path``.

    ``fold`` merges rows from multiple commits on read, for example into the latest row or the sum
    per key; rows within a single commit must already be merged. Without it, rows are simply
    appended. A merge-on-read table is compacted into one snapshot after ``compact_after``
    increments to keep reads cheap. If ``fold`` is a ``MergeSpec``, it is saved in the commit log
    so other jobs can read the table, and data files are sorted by its keys.
    """

    spark: SparkSession
    path: str
    schema: StructType
    fold: Transform | None = None
    compact_after: int = 32

    @classmethod
    def as_stored(
        cls, spark: SparkSession, path: str, schema: StructType
    ) -> "VersionedTable":
        """Open the table with its stored schema and merge spec, falling back to ``schema``."""
        default_table = cls(spark, path, schema)
        commits_dir = join_path(path, "_commits")
        if not default_table.commits() or _LAYOUT_FILE not in list_names(
            spark, commits_dir
        ):
            return default_table
        layout = json.loads(read_text(spark, join_path(commits_dir, _LAYOUT_FILE)))
        return cls(
            spark,
            path,
            StructType.fromJson(layout["schema"]),
            MergeSpec(**layout["fold"]),
        )

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        names = list_names(self.spark, join_path(self.path, "_commits"))
        return [Commit(*name.split("-", 3)) for name in names if name[0].isdigit()]

    def notes(self) -> list[str]:
        """Return the notes attached to completed commits, oldest first."""
        commits_dir = join_path(self.path, "_commits")
        existing = set(list_names(self.spark, commits_dir))
        names = (f"note-{commit.name}" for commit in self.commits())
        return [
            read_text(self.spark, join_path(commits_dir, name))
            for name in names
            if name in existing
        ]

    def read(self, key_filter: Transform | None = None) -> DataFrame:
        """Read the current version; later commits do not affect the returned DataFrame.

        ``key_filter`` filters rows by key before commits are merged.
        """
        active_commits = self._live()
        if not self.fold and any(commit.kind == INCREMENT for commit in active_commits):
            raise ValueError(
                f"{self.path} has increments, which only its own job can fold"
            )
        df = (
            key_filter(self._rows(active_commits))
            if key_filter
            else self._rows(active_commits)
        )
        return self.fold(df) if self.fold and len(active_commits) > 1 else df

    def initialize(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not already exist."""
        if not self.commits():
            self.replace(df)

    def replace(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Overwrite the table with ``df`` and return the committed rows. Idempotent per ``tag``."""
        return self._commit(df, SNAPSHOT, tag)

    def append(self, df: DataFrame, tag: str = "", note: str = "") -> DataFrame:
        """Append ``df`` and ``note`` atomically, once per ``tag``; return the committed rows."""
        committed_df = self._commit(df, INCREMENT if self.fold else ADDITION, tag, note)
        if self.fold and len(self._live()) > self.compact_after:
            self.replace(self.read())
        return committed_df

    def superseded(self) -> list[str]:
        """List directories the current version does not use, for a retention policy to expire.

        This includes any write in progress, so expire directories only between runs.
        """
        in_use = {"_commits", *(commit.name for commit in self._live())}
        names = list_names(self.spark, self.path)
        return [join_path(self.path, name) for name in names if name not in in_use]

    def _live(self) -> list[Commit]:
        commits = self.commits()
        snapshot_indices = [
            i for i, commit in enumerate(commits) if commit.kind == SNAPSHOT
        ]
        return commits[max(snapshot_indices, default=0) :]

    def _rows(self, commits: list[Commit]) -> DataFrame:
        if not commits:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(1).select(*null_cols).filter(lit(False))
        data_dirs = (join_path(self.path, commit.name) for commit in commits)
        return self.spark.read.schema(self.schema).parquet(*data_dirs)

    def _commit(self, df: DataFrame, kind: str, tag: str, note: str = "") -> DataFrame:
        prior_commits = self.commits()
        version = int(prior_commits[-1].number) + 1 if prior_commits else 0
        commit = Commit(f"{version:010d}", kind, uuid.uuid4().hex[:8], tag)
        df = df.select(*self.schema.names)
        metadata_files = {f"note-{commit.name}": note} if note else {}
        if isinstance(self.fold, MergeSpec):
            df = df.sortWithinPartitions(*self.fold.keys)
            layout = {"schema": self.schema.jsonValue(), "fold": asdict(self.fold)}
            metadata_files |= (
                {} if prior_commits else {_LAYOUT_FILE: json.dumps(layout)}
            )
        # Write replayed batches too: a stateful stream saves its state only if all rows are read.
        df.write.options(**NO_SUCCESS_MARKER).parquet(join_path(self.path, commit.name))
        same_tag_commits = [
            prior for prior in prior_commits if tag and prior.tag == tag
        ]
        if not same_tag_commits:
            for name, text in [*metadata_files.items(), (commit.name, "")]:
                write_text(self.spark, join_path(self.path, "_commits", name), text)
        return self._rows(same_tag_commits or [commit])
