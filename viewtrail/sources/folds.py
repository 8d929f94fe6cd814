"""Serializable rules for merging a versioned table's commits into its current state."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from viewtrail.operators.ranking import first_per_group
from viewtrail.operators.stacking import sum_by


@dataclass(frozen=True)
class MergeSpec:
    """Merge rows by ``keys``: keep the latest by ``latest_by`` if set, otherwise sum them.

    When summing, groups whose ``cancelled_by`` column sums to 0 are dropped.
    """

    keys: Sequence[str]
    latest_by: Sequence[str] = ()
    cancelled_by: str | None = None

    def __call__(self, df: DataFrame) -> DataFrame:
        if self.latest_by:
            return first_per_group(
                df, self.keys, [desc(name) for name in self.latest_by]
            )
        totals = df.transform(sum_by(*self.keys))
        return (
            totals.filter(col(self.cancelled_by) != 0) if self.cancelled_by else totals
        )


def latest_record_spec(key: str, record_id: str) -> MergeSpec:
    """Return a spec that keeps the latest record per key. A null ``loaded_at`` sorts as oldest."""
    return MergeSpec([key], latest_by=["loaded_at", record_id])
