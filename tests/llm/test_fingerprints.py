"""Tests for fingerprint IDF filtering, robustness to small edits and similarity scoring."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, xxhash64

from tests.comparing import assert_same_rows
from viewtrail.llm.fingerprints import (
    IdfBand,
    build_lexicon,
    fingerprint_texts,
    fingerprint_similarity,
    match_keys,
)

FULL_BAND = IdfBand(0, 20)


def collect_fingerprints(table, texts: list[str], band: IdfBand) -> list[str]:
    docs = table(enumerate(texts))
    fingerprints_df = fingerprint_texts(docs, build_lexicon(docs, band))
    assert not re.search(
        "Python|ArrowEval", fingerprints_df._jdf.queryExecution().toString()
    )
    return [row.fingerprint for row in fingerprints_df.orderBy("doc_id").collect()]


@pytest.mark.parametrize("plans", [None, "large_corpus_plans"])
def test_fingerprint_depends_only_on_distinct_terms_in_idf_band(table, request, plans):
    if plans:
        request.getfixturevalue(plans)
    texts = ["the red fox", "Fox, fox: RED typo!", "the red hen", "the hen"]
    band = IdfBand(math.log(20 / 3), math.log(20 / 2))
    fingerprints = collect_fingerprints(
        table, texts + [f"the w{i}" for i in range(16)], band
    )
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 19


def test_signatures_hash_sorted_terms_of_each_subset(table):
    docs = table([(1, " ".join(f"w{i}" for i in range(300)))])
    lexicon_df = build_lexicon(docs, FULL_BAND)
    subsets: dict[int, list[int]] = {}
    for term in sorted(row.term for row in lexicon_df.collect()):
        large_subsets = [subset for subset in (1, 2, 3) if (term >> 8 * subset) % 3]
        for subset in [0, *large_subsets, 4 + int(-12 * math.log(term / 2**63))]:
            subsets.setdefault(subset, []).append(term)
    subsets_df = table(sorted(subsets.items()), "subset int, terms array<long>")
    digests = [
        (s, h % 2**64)
        for s, h in subsets_df.select("subset", xxhash64("terms")).collect()
    ]
    expected = ",".join(f"{s}:{h >> 36 if s > 3 else h:x}" for s, h in digests)
    assert_same_rows(fingerprint_texts(docs, lexicon_df), [(1, expected, 300)])


@pytest.mark.parametrize("length", [40, 400, 20_000])
def test_similarity_decreases_with_edit_fraction(table, length):
    def make_edited_text(fraction: float) -> str:
        return " ".join(
            f"{'new' if i < fraction * length else 'old'}{i}" for i in range(length)
        )

    fingerprints = collect_fingerprints(
        table, [make_edited_text(fraction) for fraction in (0, 0.05, 0.4, 1)], FULL_BAND
    )
    df = table(
        [(fingerprints[0], other) for other in fingerprints], "one string, other string"
    )
    identical, small_edit, large_edit, disjoint = (
        r[0] for r in df.select(fingerprint_similarity(df.one, df.other)).collect()
    )
    assert (
        1 == identical >= small_edit > large_edit > disjoint == 0 and small_edit > 0.6
    )


def test_every_signature_contributes_to_similarity(table):
    (original,) = collect_fingerprints(
        table, [" ".join(f"w{i}" for i in range(2_000))], FULL_BAND
    )
    signatures = original.split(",")
    variants = [
        ",".join(f"{sig}0" if sig == target else sig for sig in signatures)
        for target in signatures
    ]
    df = table([(original, other) for other in variants], "one string, other string")
    assert all(
        0.8 < row[0] < 1
        for row in df.select(fingerprint_similarity(df.one, df.other)).collect()
    )


def test_most_near_duplicates_with_one_extra_term_share_match_key(table):
    rng = random.Random(2)
    originals = [
        " ".join(f"w{rng.randrange(10**6)}" for _ in range(50)) for _ in range(100)
    ]
    docs = table(
        enumerate(originals + [f"{text} x{i}" for i, text in enumerate(originals)])
    )
    fingerprints_df = fingerprint_texts(docs, build_lexicon(docs, FULL_BAND))
    keys_df = fingerprints_df.select(
        "doc_id", explode(match_keys(col("fingerprint"))).alias("key")
    )
    groups = keys_df.groupBy("key").agg(F.min("doc_id"), F.max("doc_id")).collect()
    pairs = {(min_id, max_id) for _, min_id, max_id in groups if min_id != max_id}
    assert len(pairs) > 55 and all(max_id == min_id + 100 for min_id, max_id in pairs)


def test_handles_edge_case_rows(table):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "a b"),
        (4, "a b"),
        (4, "a b"),
        (4, "c"),
    ]
    schema = "doc_id long, text string, fingerprint int, term int, `key.0` int"
    docs = table([(*row, 7, 8, 9) for row in rows], schema)
    fingerprints_df = fingerprint_texts(docs, build_lexicon(docs, FULL_BAND))
    assert fingerprints_df.columns == [
        "doc_id",
        "term",
        "key.0",
        "fingerprint",
        "n_terms",
    ]
    counts_df = (
        fingerprints_df.groupBy("fingerprint", "n_terms").count().drop("fingerprint")
    )
    assert_same_rows(counts_df, [(0, 3), (2, 2), (1, 1)])
    assert (
        fingerprint_texts(docs.limit(0), build_lexicon(docs.limit(0))).collect() == []
    )
