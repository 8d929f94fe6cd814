"""Ranked lists that serve many top-N lookups without joining each one to the full list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least

from viewtrail.functions.measures import total
from viewtrail.operators.joins import BROADCAST_ROWS, lookup_join, estimate_task_count
from viewtrail.operators.ranges import explode_range
from viewtrail.operators.ranking import Order, number_rows
from viewtrail.session import fits_broadcast
from viewtrail.sources.scratch import materialize


class RankedLists:
    """One list of ``entries`` per ``key`` value, sorted by ``order_by``.

    Every entry gets a global row ``number``, so each list is a contiguous range whose
    ``list_start`` and ``list_size`` are stored in ``extents``. Fetching a slice of a list is an
    equi-join on the row number.
    """

    def __init__(self, entries: DataFrame, key: str, order_by: Order):
        numbered = number_rows(entries, [key, *order_by], "number")
        self.key = key
        self.entries = numbered.drop(key)
        self._is_small = fits_broadcast(self.entries, BROADCAST_ROWS)
        extent_aggs = F.min("number").alias("list_start"), count("*").alias("list_size")
        self.extents = materialize(numbered.groupBy(key).agg(*extent_aggs), "extents")

    def locate(self, requests: DataFrame) -> DataFrame:
        """Add ``list_start`` and ``list_size``, dropping requests with no matching list."""
        return lookup_join(requests, self.extents, self.key, "inner")

    def heads(self, located: DataFrame, limit: Column, *keep_cols: str) -> DataFrame:
        """Return the first ``limit`` entries for each located request, with its ``keep_cols``."""
        stop = col("list_start") + least("list_size", limit)
        ranges = self.settled(
            located.select(*keep_cols, "list_start", stop.alias("list_stop"))
        )
        lookups = explode_range(ranges, col("list_start"), col("list_stop"), "number")
        total_length = ranges.agg(total(col("list_stop") - col("list_start")))
        expected_rows = 0 if self._is_small else total_length.first()[0]
        return self.fetch(lookups.select(*keep_cols, "number"), expected_rows)

    def settled(self, requests: DataFrame) -> DataFrame:
        """Materialize ``requests`` if hot key detection would otherwise recompute them."""
        return requests if self._is_small else materialize(requests, "requests")

    def fetch(self, lookups: DataFrame, expected_rows: int = 0) -> DataFrame:
        """Replace the ``number`` in each row with the matching entry.

        A few requests can explode into many rows, so ``lookups`` is never broadcast.
        """
        tasks = estimate_task_count(lookups.sparkSession, expected_rows)
        return lookup_join(lookups, self.entries, "number", "inner", tasks=tasks).drop(
            "number"
        )
