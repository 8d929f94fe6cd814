"""Skew-aware joins that broadcast only after a size check and salt hot keys when shuffling."""

import math
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, GroupedData, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    rand,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from viewtrail.session import fits_broadcast, plan_hash, shuffle_partitions
from viewtrail.sources.scratch import materialize

# Maximum number of rows a lookup join broadcasts through the driver when ``tasks`` is set.
BROADCAST_ROWS = 500_000

_SALT = "_salt"
_PROBE_FRACTION = 0.02
_PROBE_MIN_ROWS = 10
_SHARES_PER_PARTITION = 4
_SALTS_PER_SHARE = 8
_TILE_ROWS = 2_048
_TASK_ROWS = 500_000
_MAX_PUSHDOWN_KEYS = 1_000
_PROBE_CACHE_SIZE = 64

_probes: dict[tuple, list[Row]] = {}


class KeySample:
    """The row count of ``rows`` and a sample of each ``keys`` column, computed in a single pass.

    ``tasks`` is the task count needed for that many rows. An instance can be passed as the
    ``probe`` of a join on any one of the keys.
    """

    def __init__(self, rows: DataFrame, *keys: str):
        self.rows = rows
        self._keys = keys
        self._known = {}
        # Position 0 counts every row; sampled rows are also counted at one position per key.
        sampled = array(lit(0), *(_key_hash(rows, [key]) for key in keys))
        key_hashes = when(rand(0) < _PROBE_FRACTION, sampled).otherwise(lit([0]))
        self._entries = rows.select(posexplode(key_hashes).alias("place", "key"))
        self._count = max((size for *_, size in self._largest()), default=0)
        self.tasks = estimate_task_count(rows.sparkSession, self._count)

    def sizes(self, key: str, shares: int) -> dict[int | None, float]:
        """Return the sampled sizes of the largest ``key`` groups in descending order.

        The ``None`` entry holds the total. The input is rescanned only if every collected group
        exceeds ``1 / shares`` of the sample.
        """
        total, groups = self._count * _PROBE_FRACTION, self._largest()
        if all(size > max(total / shares, _PROBE_MIN_ROWS) for *_, size in groups):
            groups = self._largest(shares)
        key_pos = self._keys.index(key) + 1
        return {None: total} | {
            key_hash: size for pos, key_hash, size in groups if pos == key_pos
        }

    def _largest(self, shares: int | None = None) -> list[Row]:
        shares = shares or _SHARES_PER_PARTITION * shuffle_partitions(
            self.rows.sparkSession
        )
        groups = self._entries.groupBy("place", "key")
        return _largest_groups(
            self._entries, groups, shares * len(self._keys), self._known
        )


class HotKeys:
    """Detect keys that would overload a shuffle partition and salt them for a join.

    A sample of ``probe`` is divided into a few equal shares per partition. A key is hot if it
    exceeds one share, which bounds the number of hot keys. Its salt count is proportional to its
    size, which bounds replication of the other side. Sampling affects only partition balance,
    not the join result.
    """

    def __init__(
        self,
        probe: DataFrame | KeySample,
        keys: Sequence[str],
        tasks: int | None = None,
    ):
        rows = probe.rows if isinstance(probe, KeySample) else probe
        key_hash = _key_hash(rows, keys)
        shares = _SHARES_PER_PARTITION * (
            tasks or shuffle_partitions(rows.sparkSession)
        )
        if isinstance(probe, KeySample):
            sizes = probe.sizes(*keys, shares=shares)
        else:
            hashed = rows.select(key_hash.alias("key"))
            groups = hashed.sample(_PROBE_FRACTION, seed=0).rollup("key")
            sizes = dict(_largest_groups(hashed, groups, shares, _probes))
        threshold = max(sizes.pop(None, 0) / shares, _PROBE_MIN_ROWS)
        self.fingerprints = [key for key, size in sizes.items() if size > threshold]
        self.salted_keys = [*keys, _SALT] if self.fingerprints else list(keys)

        def get_salt_count(key: int) -> int:
            """Return the salt count, rounded up to a power of two to limit distinct values."""
            return _SALTS_PER_SHARE * 2 ** math.ceil(math.log2(sizes[key] / threshold))

        self._salts = lit(1)
        for salt_count, hashes in groupby(self.fingerprints, get_salt_count):
            self._salts = when(key_hash.isin(*hashes), salt_count).otherwise(
                self._salts
            )

    def scatter(self, facts: DataFrame) -> DataFrame:
        """Add a salt column that spreads each hot key across partitions.

        The salt is a hash of the row and its input partition id, so duplicate rows are spread too
        and task retries are deterministic.
        """
        if not self.fingerprints:
            return facts
        salt = pmod(_row_hash(facts, spark_partition_id()), self._salts)
        return facts.withColumn(_SALT, salt)

    def join(self, salted_facts: DataFrame, table: DataFrame, how: str) -> DataFrame:
        """Join ``salted_facts`` to ``table``, replicating the table's hot-key rows per salt."""
        if self.fingerprints:
            table = table.withColumn(_SALT, explode(sequence(lit(0), self._salts - 1)))
        return salted_facts.join(table, self.salted_keys, how).drop(_SALT)


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    probe: DataFrame | KeySample | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``table`` with few rows per key, as a left, inner, semi or anti join.

    The table is broadcast if it is within the broadcast threshold. Otherwise both sides are
    shuffled and hot keys (including null) are salted. ``probe`` is a cheaper source than ``facts``
    for detecting hot keys, usually the upstream scan. Set ``tasks`` when ``facts`` is known to be
    large: the broadcast is then also capped at ``BROADCAST_ROWS``, with ``salted_merge_join`` as
    the fallback.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = _as_list(on)
    if fits_broadcast(table, BROADCAST_ROWS if tasks else None):
        return facts.join(broadcast(table), keys, how)
    if tasks:
        return salted_merge_join(facts, table, keys, tasks, how, probe)
    hot_keys = HotKeys(facts if probe is None else probe, keys)
    return hot_keys.join(hot_keys.scatter(facts), table, how)


def salted_merge_join(
    facts: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    tasks: int,
    how: str = "left",
    probe: DataFrame | KeySample | None = None,
) -> DataFrame:
    """Run a salted sort-merge join that distributes ``facts`` evenly over ``tasks`` partitions.

    Neither side is ever broadcast. Spark estimates exploded rows at the size of their source
    table, and would otherwise collect them all on the driver for an inner join.
    """
    hot_keys = HotKeys(facts if probe is None else probe, _as_list(on), tasks)
    salted = repartition_for_compute(
        hot_keys.scatter(facts), *hot_keys.salted_keys, tasks=tasks
    )
    return hot_keys.join(salted.hint("merge"), table, how)


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` to those matching ``keys``, a single-column DataFrame of distinct values.

    A small key set is pushed down to the scan, which skips most of a table sorted by that key.
    """
    (key_col,) = keys.columns
    key_values = [row[key_col] for row in keys.take(_MAX_PUSHDOWN_KEYS + 1)]
    if len(key_values) <= _MAX_PUSHDOWN_KEYS:
        return rows.filter(col(key_col).isin(key_values))
    return lookup_join(rows, keys, key_col, "semi")


def with_user_and_video(
    views: DataFrame,
    users: DataFrame,
    videos: DataFrame,
    how: str = "left",
    probe: DataFrame | KeySample | None = None,
    tasks: int | None = None,
    by_user: bool = False,
) -> DataFrame:
    """Enrich ``views`` with all video and user columns.

    With ``by_user``, ``users`` is never broadcast, so each user's views are co-located in one
    partition and can be grouped there, except for hot users.
    """
    probe = views if probe is None else probe
    with_videos = lookup_join(views, videos, "video_id", how, probe, tasks)
    if by_user:
        return salted_merge_join(with_videos, users, "user_id", tasks, how, probe)
    return lookup_join(with_videos, users, "user_id", how, probe, tasks)


def tiled_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join on keys that may be skewed on both sides.

    Unless ``right`` can be broadcast, each key's output is split into tiles of a few million rows,
    and each tile gets its own join key.
    """
    keys = _as_list(on)
    if fits_broadcast(right):
        return left.join(broadcast(right), keys)

    def count_buckets(rows: DataFrame, output_col: str) -> DataFrame:
        return rows.groupBy(*keys).agg(ceil(count("*") / _TILE_ROWS).alias(output_col))

    grid = materialize(
        count_buckets(left, "_left").join(count_buckets(right, "_right"), keys), "tiles"
    )
    tile_keys = [*keys, "_left", "_right"]

    def assign_tiles(rows: DataFrame, own_col: str, other_col: str) -> DataFrame:
        bucketed = lookup_join(rows, grid, keys, "inner").withColumn(
            own_col, pmod(_row_hash(rows), own_col)
        )
        replicated = bucketed.withColumn(
            other_col, explode(sequence(lit(0), col(other_col) - 1))
        )
        return repartition_for_compute(replicated, *tile_keys)

    joined = assign_tiles(left, "_left", "_right").join(
        assign_tiles(right, "_right", "_left"), tile_keys
    )
    return joined.drop("_left", "_right")


def repartition_for_compute(
    rows: DataFrame, *keys: Column | str, tasks: int | None = None
) -> DataFrame:
    """Repartition ``rows`` across all tasks before a step that is expensive for its input size.

    Adaptive query execution sizes partitions by input and would run such a step in only a few tasks.
    """
    return rows.repartition(tasks or shuffle_partitions(rows.sparkSession), *keys)


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return the shuffle partition count, increased if needed to cap the rows per task."""
    return max(shuffle_partitions(spark), math.ceil(rows / _TASK_ROWS))


def _largest_groups(
    keys: DataFrame, groups: GroupedData, limit: int, cache: dict
) -> list[Row]:
    """Return the sizes of the sampled ``groups`` of ``keys``: the total, then the top ``limit``.

    Results are cached by query plan to avoid resampling the same keys of the same table. A stale
    entry affects only partition balance.
    """
    cache_key = plan_hash(keys), limit, _PROBE_FRACTION
    if (largest := cache.get(cache_key)) is None:
        largest = groups.count().orderBy(desc("count")).take(limit + 1)
        if len(cache) >= _PROBE_CACHE_SIZE:
            cache.clear()
        cache[cache_key] = largest
    return largest


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash ``keys`` after casting them to their types in ``rows``.

    Equal values of different types hash differently, so both join sides must use the same types.
    """
    return xxhash64(
        *(col(key).try_cast(dtype) for key, dtype in rows.select(*keys).dtypes)
    )


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _row_hash(rows: DataFrame, *extra_cols: Column) -> Column:
    return F.hash(
        *extra_cols,
        *(f.name for f in rows.schema if isinstance(f.dataType, AtomicType)),
    )
