"""Tests for data mix targets, fitted sampling rates and rounded copy counts."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows
from viewtrail.llm import mixing, queries
from viewtrail.llm.mixing import MixSpec

SIZED_DOCS_SCHEMA = "doc_id long, source string, lang string, size long, score double"


@pytest.fixture(scope="module")
def sized(table):
    rng = random.Random(3)
    rows = [
        (
            i,
            rng.choice("aab"),
            rng.choice(["en", None]),
            rng.randint(0, 50),
            rng.uniform(1, 3),
        )
        for i in range(2_000)
    ]
    return table(rows, SIZED_DOCS_SCHEMA)


def sum_weighted_words_by(df, group_col: str, weight_col: str) -> dict:
    return dict(
        df.groupBy(group_col).agg(F.sum(col("size") * col(weight_col))).collect()
    )


def test_excess_budget_from_capped_sources_is_redistributed():
    spec = queries.standard_recipe({"A": 10, "a": 100, "b": 50, None: 0})
    assert spec.targets["source"] == {"A": 20.0, "a": 120.0, "b": 100.0, None: 0.0}


@pytest.mark.parametrize("prior", [None, "score"])
def test_meets_targets_on_two_columns_simultaneously(sized, prior):
    targets = {
        "source": {"a": 20_000, "b": 30_000},
        "lang": {"en": 28_000, None: 22_000},
    }
    mixed_df = mixing.fit_mix(sized, MixSpec(targets, prior=prior)).with_copies(sized)
    for column, expected in targets.items():
        assert sum_weighted_words_by(mixed_df, column, "rate") == pytest.approx(
            expected, rel=1e-6
        )
        assert sum_weighted_words_by(mixed_df, column, "copies") == pytest.approx(
            expected, abs=50
        )
    assert mixed_df.filter("copies > 2 or abs(copies - rate) >= 1").isEmpty()


def test_uncapped_rates_are_products_of_per_target_factors(sized):
    targets = {"source": {"a": 9_000, "b": 9_000}, "lang": {"en": 12_000}}
    mixed_df = mixing.fit_mix(sized, MixSpec(targets)).with_copies(sized)
    rates = {
        (src, lang): r
        for src, lang, r in mixed_df.select("source", "lang", "rate")
        .distinct()
        .collect()
    }
    assert rates["a", "en"] * rates["b", None] == pytest.approx(
        rates["a", None] * rates["b", "en"]
    )


def test_copy_counts_are_independent_of_partitioning(sized, large_corpus_plans):
    spec = MixSpec({"source": {"a": 0, "b": 20_000}})
    base_df, repartitioned_df = (
        mixing.fit_mix(df, spec).with_copies(df) for df in (sized, sized.repartition(7))
    )
    assert_same_rows(base_df, repartitioned_df)
    assert sum_weighted_words_by(base_df, "source", "copies") == pytest.approx(
        {"a": 0, "b": 20_000}, abs=25
    )


def test_infeasible_targets_raise_value_error(sized, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_NEWTON_STEPS", 5)
    with pytest.raises(ValueError, match="more copies"):
        mixing.fit_mix(sized, MixSpec({"source": {"a": 1e9}}))


def test_resample_duplicates_edge_case_rows_unchanged(table):
    texts = [
        (None, None),
        (1, ""),
        (2, "two words"),
        (2, "two words"),
        (3, "long " * 100_000),
    ]
    rows = [(*row, None, "c", "s", "w") for row in texts]
    schema = "doc_id long, text string, source string, copies string, size string, _whole string"
    for docs_df, expected in [(table(rows, schema), rows * 2), (table([], schema), [])]:
        sized_df = mixing.measure_sizes(docs_df, "source")
        doubled_sizes = {
            source: 2 * size
            for source, size in mixing.group_sizes(sized_df, "source").items()
        }
        mix = mixing.fit_mix(sized_df, MixSpec({"source": doubled_sizes}))
        assert_same_rows(mix.resample(docs_df), expected)


def test_sample_corpus_sources_are_within_half_a_document_of_target(spark, medium_site):
    by_source = queries.source_mix(spark, medium_site).groupBy(
        "source", "source_size", "target"
    )
    source_stats = by_source.agg(
        F.sum("size"), F.sum("taken"), F.max("size"), F.max("copies")
    ).collect()
    assert sum(row.target for row in source_stats) == pytest.approx(
        1.5 * sum(r[1] for r in source_stats)
    )
    for (
        _,
        source_size,
        target,
        total_size,
        sampled_size,
        max_size,
        max_copies,
    ) in source_stats:
        assert (
            total_size == source_size
            and abs(sampled_size - target) <= max_size / 2 + 1
            and max_copies <= 2
        )
