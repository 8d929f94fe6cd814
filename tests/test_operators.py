"""Tests for the generic operators, checked against plain Python."""

import bisect
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    least,
    lit,
    nullif,
    spark_partition_id,
)

from tests.building import create_df
from tests.comparing import assert_same_rows
from viewtrail.operators import joins
from viewtrail.operators.components import connected_components
from viewtrail.operators.medians import exact_median
from viewtrail.operators.ranges import count_below, explode_range
from viewtrail.operators.ranking import number_rows, with_ranks
from viewtrail.operators.sampling import sample_by_key, sample_exactly
from viewtrail.sources.scratch import materialize


def get_max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(spark, no_broadcasts, how):
    key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END").alias("key")
    fact_df = spark.range(6_000).select("id", key)
    lookup_df = spark.range(0, 3_000, 7).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    assert len(joins.HotKeys(fact_df, ["key"]).fingerprints) == 2
    assert_same_rows(
        joins.lookup_join(fact_df, lookup_df, "key", how),
        fact_df.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("of_facts, of_table", [("int", "long"), ("long", "int")])
def test_salting_handles_mismatched_join_key_types(
    spark, no_broadcasts, of_facts, of_table
):
    fact_df = spark.range(6_000).withColumn("key", (col("id") % 2).cast(of_facts))
    lookup_df = spark.range(2).select(col("id").cast(of_table).alias("key"))
    assert joins.lookup_join(fact_df, lookup_df, "key", "inner").count() == 6_000


def test_hot_key_is_spread_across_partitions(spark, no_broadcasts, fixed_partitions):
    fact_df = spark.range(20_000).withColumn(
        "key", col("id") * (col("id") % 10 == 0).cast("int")
    )
    joined = joins.lookup_join(
        fact_df, spark.range(100).toDF("key").withColumn("value", lit(1)), "key"
    )
    assert get_max_partition_size(joined) < 12_000


def test_tiled_join_returns_each_match_once(spark, no_broadcasts, monkeypatch):
    monkeypatch.setattr(joins, "_TILE_ROWS", 8)
    left = spark.range(90).select(
        least("id", lit(5)).alias("key"), col("id").alias("a")
    )
    right = spark.range(3, 60).select(
        least("id", lit(5)).alias("key"), col("id").alias("b")
    )
    joined = joins.tiled_join(left, right, "key")
    assert_same_rows(joined, left.join(right, "key"))
    assert get_max_partition_size(joined) < joined.count() / 2


def test_rows_are_numbered_in_order_across_partitions(spark, fixed_partitions):
    values = random.Random(1).sample(range(10_000), 500)
    numbered = number_rows(
        create_df(spark, zip(values), "value long"), [desc("value")], "number"
    )
    assert_same_rows(numbered, zip(sorted(values, reverse=True), range(500)))


def test_tied_counts_share_minimum_rank(spark):
    ranked = with_ranks(create_df(spark, zip([9, 9, 4, 0, 2, 4]), "n long"), rank="n")
    assert_same_rows(ranked, [(9, 1), (9, 1), (4, 3), (4, 3), (2, 5), (0, None)])


def test_large_range_is_spread_across_partitions(spark):
    ranges = create_df(spark, [(0, 300_000), (5, 5), (9, 7), (None, 3)], "a int, b int")
    exploded = explode_range(ranges, col("a"), col("b"), "n")
    summary = exploded.agg(F.count("n"), count_distinct("n"), F.max("n")).first()
    assert summary == (300_000, 300_000, 299_999)
    assert get_max_partition_size(exploded) < 200_000


def test_unrolled_binary_search_matches_bisect(spark):
    cases = [
        (list(range(0, 2 * size, 2)), value)
        for size in range(10)
        for value in range(-1, 20)
    ]
    df = create_df(spark, cases, "items array<long>, value long")
    result = count_below(df, "items", "value", 9, "n")
    assert all(
        row.n == bisect.bisect_left(row["items"], row.value) for row in result.collect()
    )


@pytest.mark.parametrize("limit", [5, 1_000])
def test_medians_are_exact_for_small_and_large_groups(spark, fixed_partitions, limit):
    rng = random.Random(2)
    groups = {
        size: [rng.random() for _ in range(size)] for size in (1, 2, 5, 6, 7, 200, 201)
    }
    groups[0] = [1.0] * 150 + [3.0] * 150
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians = exact_median(
        create_df(spark, rows, "key int, value double"), "key", "value", limit
    )
    assert_same_rows(
        medians, [(key, statistics.median(values)) for key, values in groups.items()]
    )


def test_connected_components_handles_long_chains_and_stars(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    star = range(1_000, 1_200)
    edges = [
        *zip(chain, chain[1:]),
        *((1_100, leaf) for leaf in star),
        (-7, 2**50),
        (2**50, -7),
    ]
    expected = (
        [(n, 0) for n in range(1, 300)] + [(n, 1_000) for n in star[1:]] + [(2**50, -7)]
    )
    assert_same_rows(
        connected_components(create_df(spark, edges, "a long, b long")), expected
    )


def test_sample_by_key_is_independent_of_partitioning(spark):
    ids = spark.range(5_000)
    sample = sample_by_key(ids, "id", 0.1, seed=4)
    assert_same_rows(sample, sample_by_key(ids.repartition(7), "id", 0.1, seed=4))
    assert sample.intersect(sample_by_key(ids, "id", 0.1, seed=5)).count() < 100
    with pytest.raises(ValueError):
        sample_by_key(ids, "id", 1.5, seed=4)


def test_exact_sample_treats_duplicate_rows_separately(spark):
    df = spark.range(9_000).select(nullif(col("id") % 3, lit(0)).alias("kind"))
    materialized = materialize(df, "kinds")
    counts = Counter(
        row.kind for row in sample_exactly(materialized, 900, seed=0).collect()
    )
    assert counts.total() == 900 and all(
        240 < counts[kind] < 360 for kind in (None, 1, 2)
    )
    assert sample_exactly(materialized, 20_000, seed=0).count() == 9_000


def test_skew_probe_is_cached_per_table_and_key(spark, no_broadcasts, monkeypatch):
    monkeypatch.setattr(joins, "_probes", {})
    fact_df = materialize(spark.range(100).selectExpr("id % 3 AS key", "id"), "facts")
    for df in (fact_df, fact_df.drop("id"), fact_df.withColumn("more", lit(1))):
        joins.lookup_join(df, spark.range(3).toDF("key"), "key")
    assert len(joins._probes) == 1


@pytest.mark.parametrize("count", [3, 2_000])
def test_filter_by_keys_joins_only_for_large_key_sets(spark, count):
    filtered = joins.filter_by_keys(
        materialize(spark.range(5_000), "ids"), spark.range(count)
    )
    assert filtered.count() == count
    assert ("Join" in filtered._jdf.queryExecution().optimizedPlan().toString()) == (
        count > 3
    )
