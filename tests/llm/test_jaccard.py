"""Tests that the Jaccard similarity join and its connected components match brute force."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from viewtrail.llm import jaccard, queries
from viewtrail.llm.corpus import read_corpus_table
from viewtrail.llm.divide_skip import find_similar_pairs, merge_skip
from viewtrail.llm.shingles import SimilarityConfig

SMALL_SETS = st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=1, max_size=12)


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(sets: dict, threshold: Fraction) -> list[tuple]:
    numerator, denominator = threshold.as_integer_ratio()
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(sorted(sets), 2)
    )
    candidates = (
        (a, b, n, len(sets[a]) + len(sets[b]) - n) for a, b, n in overlaps if n
    )
    return [pair for pair in candidates if denominator * pair[2] >= numerator * pair[3]]


def find_min_reachable_ids(ids, edges) -> dict:
    labels = {node: node for node in ids}
    for a, b, *_ in edges:
        low, high = sorted([labels[a], labels[b]])
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def expected_components(texts: dict, config: SimilarityConfig) -> list[tuple]:
    sets = {doc_id: shingles(text, config.width) for doc_id, text in texts.items()}
    component_ids = find_min_reachable_ids(
        sets, brute_force_similar_pairs(sets, config.ratio)
    )
    return [(doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in sets]


@pytest.fixture(scope="module")
def drifting_texts() -> dict:
    """Generate chains of near-duplicate texts with a shared prefix, plus edge cases, keyed by ID."""
    rng = random.Random(11)
    prefix = [f"p{i}" for i in range(25)]
    sizes = range(0, 60, 6)
    word_lists = [
        prefix[:n] + [f"w{rng.randrange(400)}" for _ in range(n + 3)] for n in sizes
    ]
    for _ in range(260):
        words = list(rng.choice(word_lists))
        for _ in range(rng.randint(0, 3)):
            i = rng.randrange(len(words) + 1)
            words[i : i + rng.randint(0, 1)] = [f"w{rng.randrange(400)}"] * rng.randint(
                0, 1
            )
        word_lists.append(words)
    long_text = " ".join(f"l{i}" for i in range(30_000))
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "A\tb",
        "a B",
        "É",
        "é",
        "a b a b a b",
        long_text,
        f"{long_text} more",
    ]
    texts = [" ".join(words) for words in word_lists] + edge_cases
    return dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))


@settings(max_examples=300, deadline=None, derandomize=True)
@given(SMALL_SETS, st.integers(1, 6))
def test_merge_skip_matches_counter(posting_lists, min_count):
    counts = Counter(value for values in posting_lists for value in values)
    expected = sorted(pair for pair in counts.items() if pair[1] >= min_count)
    assert (
        list(merge_skip([sorted(values) for values in posting_lists], min_count))
        == expected
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    SMALL_SETS,
    st.sampled_from([Fraction(1, 5), Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
def test_find_similar_pairs_yields_all_pairs_or_spanning_forest(sets, threshold):
    arrays = [np.array(sorted(members)) for members in sets]
    ids = range(len(sets))
    expected = [
        pair[:3] for pair in brute_force_similar_pairs(dict(enumerate(sets)), threshold)
    ]
    assert (
        sorted(find_similar_pairs(arrays, ids, threshold, spanning=False)) == expected
    )
    spanning_edges = list(find_similar_pairs(arrays, ids, threshold, spanning=True))
    assert len(spanning_edges) < len(sets)
    assert find_min_reachable_ids(ids, spanning_edges) == find_min_reachable_ids(
        ids, expected
    )


def test_components_match_brute_force_with_forced_tiling(
    table, drifting_texts, large_corpus_plans, monkeypatch
):
    monkeypatch.setattr(jaccard, "CHUNK_SHINGLES", 300)
    config = SimilarityConfig(4, 0.85)
    components_df = jaccard.jaccard_components(table(drifting_texts.items()), config)
    assert_same_rows(
        components_df.drop("class_id"), expected_components(drifting_texts, config)
    )


def test_join_returns_all_similar_pairs_of_equivalence_classes(
    table, drifting_texts, monkeypatch
):
    monkeypatch.setattr(jaccard, "CHUNK_SHINGLES", 1_000)
    classes_df, pairs_df = jaccard.jaccard_join(
        table(drifting_texts.items()), SimilarityConfig(3, 0.6)
    )
    sets = {
        doc_id: shingles(text, 3)
        for doc_id, text in sorted(drifting_texts.items(), reverse=True)
    }
    class_ids = {members: doc_id for doc_id, members in sets.items() if members}
    assert_same_rows(
        classes_df,
        [
            (doc_id, len(members), class_ids.get(members, doc_id))
            for doc_id, members in sets.items()
        ],
    )
    assert_same_rows(
        pairs_df,
        brute_force_similar_pairs(
            {doc_id: members for members, doc_id in class_ids.items()}, Fraction(3, 5)
        ),
    )


def test_deduplication_keeps_one_row_per_cluster(table):
    words = [f"w{i}" for i in range(14)]
    full_text = " ".join(words)
    at_threshold = " ".join(words[:12])
    expected = [(1, full_text), (3, None), (4, None), (5, "alone"), (None, full_text)]
    rows = [
        *expected,
        (1, full_text),
        (2, at_threshold),
        (2, at_threshold),
        (5, "alone"),
    ]
    docs = table(
        [(*row, 8, 9) for row in rows],
        "doc_id long, text string, row int, is_first int",
    )
    assert_same_rows(
        jaccard.drop_near_duplicates(docs), [(*row, 8, 9) for row in expected]
    )


def test_empty_table_has_no_components(table):
    assert jaccard.jaccard_components(table([])).collect() == []


def test_sample_corpus_components_match_brute_force(spark, medium_site):
    docs = read_corpus_table(spark, medium_site, "documents")
    texts = dict(docs.select("doc_id", "text").collect())
    components_df = queries.near_copy_components(spark, medium_site).drop("class_id")
    assert_same_rows(
        components_df, expected_components(texts, SimilarityConfig(4, 0.85))
    )
