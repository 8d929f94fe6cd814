"""Watch history that is aggregated once and shared across recommenders."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from viewtrail.operators.joins import KeySample


@dataclass(frozen=True)
class GroupedHistory:
    """A pre-aggregated watch history that avoids recounting, resampling and regrouping views.

    ``pairs`` is a materialized table with one row per non-null ``user_id`` and ``video_id`` pair
    and its ``view_count``. ``sample`` covers both id columns of the underlying views, or of a
    superset of them.
    """

    pairs: DataFrame
    sample: KeySample
