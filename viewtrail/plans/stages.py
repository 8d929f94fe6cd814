"""Run pipeline stages in order, tracking their completion and inputs."""

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from viewtrail.sources.files import (
    join_path,
    exists,
    listing_digest,
    read_text,
    write_text,
)
from viewtrail.sources.scratch import scratch_scope


class StageFailed(RuntimeError):
    """Raised when a stage cannot complete; ``stage`` holds its name."""

    def __init__(self, stage: str, reason: object):
        super().__init__(f"stage {stage} failed: {reason}")
        self.stage = stage


@dataclass(frozen=True)
class Stage:
    """A job with its paths, options, upstream stages (``after``) and external ``inputs``."""

    name: str
    job: Callable[..., object]
    paths: tuple[str, ...]
    options: dict = field(default_factory=dict)
    after: tuple[str, ...] = ()
    inputs: tuple[str, ...] = ()


class StageTracker:
    """Track each stage with a marker file in ``_stages`` holding its fingerprint and run id.

    The marker is cleared before the stage starts and written after it succeeds, so partial output
    is never treated as complete. The fingerprint covers paths, options, upstream run ids and input
    files, so a new delivery, a changed option or a rerun invalidates all downstream stages.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = join_path(base_dir, "_stages")

    def resume(self, stage: Stage) -> None:
        """Run the stage unless its output is complete and up to date."""
        if self._marker(stage.name)[0] != (fingerprint := self._recipe(stage)):
            self._run(stage, fingerprint)

    def run(self, stage: Stage) -> None:
        """Run the stage. Its upstream stages must have completed."""
        self._run(stage, self._recipe(stage))

    def _run(self, stage: Stage, fingerprint: str) -> None:
        marker_path = join_path(self._folder, stage.name)
        write_text(self._spark, marker_path, "")
        try:
            with scratch_scope(self._spark):
                stage.job(self._spark, *stage.paths, **stage.options)
        except Exception as error:
            raise StageFailed(stage.name, error) from error
        write_text(self._spark, marker_path, f"{fingerprint}\n{uuid.uuid4().hex}\n")

    def _recipe(self, stage: Stage) -> str:
        upstream_runs = {name: self._marker(name)[1] for name in stage.after}
        incomplete = [name for name, run_id in upstream_runs.items() if not run_id]
        if incomplete:
            raise StageFailed(
                stage.name, f"it needs {' and '.join(incomplete)} to finish first"
            )
        digests = [listing_digest(self._spark, path) for path in stage.inputs]
        return json.dumps(
            [stage.paths, stage.options, upstream_runs, digests], sort_keys=True
        )

    def _marker(self, name: str) -> tuple[str, str]:
        path = join_path(self._folder, name)
        lines = (
            read_text(self._spark, path).split("\n")
            if exists(self._spark, path)
            else []
        )
        return (lines[0], lines[1]) if len(lines) == 3 else ("", "")
