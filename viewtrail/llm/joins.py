"""Join helpers that avoid shuffling large text columns where possible."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from viewtrail.operators.joins import lookup_join

# Assumes a few numeric columns per row, giving a join hash table of tens of megabytes.
BROADCAST_ROWS = 1_000_000


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a materialized, narrow ``table`` has few enough rows to broadcast."""
    return table.count() <= BROADCAST_ROWS


def lookup_by_row_count(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` that are expensive to shuffle to a materialized, narrow lookup ``table``.

    The table is counted and broadcast if it has at most ``BROADCAST_ROWS`` rows. Otherwise this
    falls back to ``lookup_join``, shuffling both sides and salting hot keys.
    """
    if is_broadcastable(table):
        return facts.join(broadcast(table), on, how)
    return lookup_join(facts, table, on, how, probe)
