"""Check quality metrics against reference code, and policies and ablations against known results."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from tests.comparing import assert_matches_sql, assert_same_rows
from viewtrail.llm import quality, queries, sql
from viewtrail.llm.corpus import read_corpus_table
from viewtrail.llm.quality import Policy

PROSE = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60))


def expected_quality_counts(text: str) -> tuple[int, ...]:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = text.split("\n")
    trigrams = [words[i : i + 3] for i in range(len(words) - 2)]
    repeated_positions = {
        i + k
        for i, gram in enumerate(trigrams)
        if trigrams.count(gram) > 1
        for k in range(3)
    }
    n_duplicate_lines = sum(
        line in lines[:i]
        for i, line in enumerate(lines)
        if re.search(word_pattern, line)
    )
    symbols = re.findall("[#*$%&|<>]", text)
    return (
        len(words),
        len("".join(words)),
        len(symbols),
        n_duplicate_lines,
        len(repeated_positions),
    )


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.text("ab#|🙂\xa0\x1c \n\r\x0b", max_size=40))
def test_metrics_match_reference_implementation(text):
    assert quality.measure(text.encode())[:5] == expected_quality_counts(text)


def test_each_failed_rule_sets_its_own_bit(table):
    cases = {
        PROSE: [],
        None: ["too_short"],
        "": ["too_short"],
        f"{PROSE} {PROSE}": ["repeated_windows"],
        PROSE.upper(): ["shouting"],
        PROSE.replace(" ", "# "): ["many_symbols"],
        PROSE + "\nsame" * 3: ["duplicate_lines"],
        PROSE + "".join(f" {i}" for i in range(40)): ["few_letters"],
        PROSE.replace("word", "word" * 4): ["odd_word_length"],
        f"- {PROSE}...": ["bullet_list", "trailing_off"],
        " ".join(f"w{i}" for i in range(100_001)): ["too_long"],
    }
    rows = [(i, text, 1) for i, text in enumerate(cases)]
    docs_df = table(rows, "doc_id long, text string, failures int")
    bits = quality.rule_bits()
    expected = [
        (i, sum(map(bits.get, failed_rules)))
        for i, failed_rules in enumerate(cases.values())
    ]
    assert_same_rows(
        quality.build_ledger(docs_df).select("doc_id", "failures"), expected
    )


def test_preserves_duplicate_rows_and_handles_empty_input(table):
    ledger_df = quality.build_ledger(table([(None, PROSE)] * 2))
    assert_same_rows(
        quality.apply_policy(ledger_df).select("doc_id", "kept"), [(None, True)] * 2
    )
    assert quality.ablations(quality.build_ledger(table([]))).collect() == []


def test_policies_and_ablations_are_computed_from_failure_bitmask(table):
    policy = Policy(7, hard=["too_short"], soft=["repeated_windows", "many_symbols"])
    rows = [(0, 1), (1, 10), (1, 20), (2, 100), (6, 1000), (7, 5)]
    ledger_df = table(rows, "failures long, n_words long")
    accepted_df = (
        quality.apply_policy(ledger_df, policy)
        .filter("kept")
        .select("failures", "policy_version")
    )
    assert_same_rows(accepted_df, [(0, 7), (2, 7)])
    assert_same_rows(
        quality.ablations(ledger_df, policy).filter("bit < 16"),
        [
            ("too_short", 1, 3, 2, 30, 7, 1),
            ("repeated_windows", 2, 3, 1, 1000, 7, 2),
            ("many_symbols", 4, 2, 1, 1000, 7, 6),
            ("duplicate_lines", 8, 0, 0, 0, None, None),
        ],
    )


def test_sample_corpus_metrics_match_sql(spark, small_site):
    verdicts_df = queries.quality_verdicts(spark, small_site)
    assert_matches_sql(
        verdicts_df.select(verdicts_df.columns[:7]), small_site, sql.BASE_MEASUREMENTS
    )


def test_sample_corpus_filter_keeps_prose_and_drops_low_quality_text(
    spark, medium_site
):
    verdicts_df = queries.quality_verdicts(spark, medium_site)
    assert verdicts_df.filter("base_failed and kept").isEmpty()
    labels_df = read_corpus_table(spark, medium_site, "labels")
    labeled_df = verdicts_df.filter("not base_failed").join(labels_df, "doc_id")
    pass_rates = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1
