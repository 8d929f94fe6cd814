"""End-to-end CLI tests for every job. All texts, turns, toxic terms and addresses are synthetic."""

import json
from itertools import compress

import pytest

from tests.comparing import assert_same_rows
from viewtrail.llm.__main__ import main

SAMPLE_TEXT = " ".join(f"tale{i}" for i in range(100))


@pytest.fixture
def at(tmp_path):
    """Return a function that resolves a name to a path in the test's temporary directory."""
    return lambda name: str(tmp_path / name)


def test_extract_sanitize_encode_decode_pipeline(spark, table, at):
    page = f"<nav><a href='/'>Home</a></nav><article><p>{SAMPLE_TEXT} nobody@example.org</p></article>"
    table([(1, page)], "doc_id long, html string").write.parquet(at("pages"))
    main(["extract", at("pages"), at("texts")])
    main(["sanitize", at("texts"), at("masked")])
    main(["encode", at("masked"), at("tokens")])
    main(["decode", at("tokens"), at("decoded")])
    assert spark.read.parquet(at("decoded")).first().decoded == f"{SAMPLE_TEXT} [EMAIL]"
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(["extract", at("pages"), at("pages")])


def test_applies_two_policy_versions_to_same_ledger(spark, table, at):
    table([(1, SAMPLE_TEXT), (2, SAMPLE_TEXT.upper()), (3, None)]).write.parquet(
        at("docs")
    )
    main(["build-ledger", at("docs"), at("ledger")])
    for version, expected in {"1": [(1,), (2,)], "2": [(1,)]}.items():
        main(["apply-policy", at("ledger"), at(version), "--version", version])
        decisions_df = spark.read.parquet(at(f"{version}/verdicts"))
        assert_same_rows(decisions_df.filter("kept").select("doc_id"), expected)
    ablations_df = spark.read.parquet(at("2/ablations")).filter("saved_docs > 0")
    assert_same_rows(ablations_df.select("rule"), [("too_short",), ("shouting",)])


def test_saved_toxicity_model_scores_unseen_texts(spark, table, at):
    texts = [
        (n, f"{SAMPLE_TEXT} {n} " + "vileworm " * (n % 2) * (3 + n % 3))
        for n in range(60)
    ]
    table(texts).write.parquet(at("docs"))
    table([(n, n % 2) for n in range(60)], "doc_id long, toxic int").write.parquet(
        at("labels")
    )
    table([(0, SAMPLE_TEXT), (1, SAMPLE_TEXT + " vileworm" * 4)]).write.parquet(
        at("new")
    )
    main(["train-toxicity", at("docs"), at("labels"), at("model.json")])
    main(["score-toxicity", at("new"), at("model.json"), at("scored")])
    scored_df = spark.read.parquet(at("scored"))
    assert_same_rows(scored_df.select("doc_id", "toxic"), [(0, False), (1, True)])
    with pytest.raises(FileExistsError):
        main(["train-toxicity", at("docs"), at("labels"), at("model.json")])


def test_files_inherit_license_from_ancestor_directory(spark, table, at):
    files = [
        (1, "a/LICENSE", "Released under the MIT License."),
        (2, "a/b/c.py", "pass"),
    ]
    table(files, "doc_id long, path string, text string").write.parquet(at("files"))
    main(["scan-licenses", at("files"), at("found")])
    licenses_df = spark.read.parquet(at("found")).select("license", "origin")
    assert_same_rows(licenses_df, [("MIT", "license_file"), ("MIT", "inherited")])


def test_fingerprints_new_batch_with_existing_lexicon(spark, table, at):
    table([(1, SAMPLE_TEXT), (2, "something else")]).write.parquet(at("first"))
    table([(3, f"{SAMPLE_TEXT} unseen")]).write.parquet(at("later"))
    main(["fingerprint", at("first"), at("one")])
    main(["fingerprint", at("later"), at("two"), "--lexicon-path", at("one/lexicon")])
    old_df, new_df = (
        spark.read.parquet(at(f"{name}/fingerprints")) for name in ("one", "two")
    )
    assert_same_rows(
        old_df.join(new_df, "fingerprint").select(old_df.doc_id, new_df.doc_id),
        [(1, 3)],
    )


def test_finds_and_removes_near_duplicates(spark, table, at):
    table(
        [(1, SAMPLE_TEXT), (2, SAMPLE_TEXT), (3, f"{SAMPLE_TEXT} again"), (4, "other")]
    ).write.parquet(at("docs"))
    main(["join", at("docs"), at("joined"), "--width", "3"])
    assert_same_rows(spark.read.parquet(at("joined/pairs")), [(1, 3, 98, 99)])
    main(["deduplicate", at("docs"), at("kept")])
    assert_same_rows(spark.read.parquet(at("kept")), [(1, SAMPLE_TEXT), (4, "other")])


def test_recipe_file_configures_source_mix(spark, table, at, tmp_path):
    rows = [(n, "two words", "ab"[n % 2]) for n in range(40)]
    table(rows, "doc_id long, text string, source string").write.parquet(at("docs"))
    recipe = {"targets": {"source": {"a": 20, "b": 100}}, "max_copies": 3}
    (tmp_path / "recipe.json").write_text(json.dumps(recipe))
    main(["mix", at("docs"), at("recipe.json"), at("mixed")])
    mixed_df = spark.read.parquet(at("mixed"))
    assert_same_rows(mixed_df.groupBy("source").count(), [("a", 10), ("b", 50)])


def test_loss_roles_are_configurable(spark, table, at, library):
    turns = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes")]
    table(turns, "conv_id long, turn long, role string, text string").write.parquet(
        at("turns")
    )
    main(["format-chats", at("turns"), at("ids"), "--loss-roles", "user"])
    row = spark.read.parquet(at("ids")).first()
    assert library.decode(list(compress(row.input_ids, row.loss_mask))) == "Hi"
