"""Tests for the toxicity model's held-out accuracy and edge cases. Insults and texts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from tests.comparing import assert_same_rows
from viewtrail.llm.corpus import read_corpus_table
from viewtrail.llm.ordinal import SparseRows, fit_ordinal
from viewtrail.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_severity,
    score_severity,
)

TOXIC_WORDS_BY_GRADE = {0: [], 1: ["sillyhead"] * 3, 3: ["vileworm"] * 3}
LABELS_SCHEMA = "doc_id long, toxic int"


def make_synthetic_text(seed: int, grade: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        [
            *(f"plain{rng.randrange(200)}" for _ in range(40)),
            *TOXIC_WORDS_BY_GRADE[grade],
        ]
    )


@pytest.fixture(scope="module")
def model(table):
    labels = [(doc_id, [0, 0, 0, 1, 3][doc_id % 5]) for doc_id in range(300)]
    texts = [(doc_id, make_synthetic_text(doc_id, grade)) for doc_id, grade in labels]
    docs_df = table([*texts, (300, None), (None, "a")])
    return fit_severity(
        docs_df, table([*labels, (3, 0), (300, 0), (1, None), (None, 1)], LABELS_SCHEMA)
    )


def test_fit_ordinal_recovers_true_parameters():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = [1.0, -2.0, 0.0]
    thresholds = [-1.0, 0.5, 2.0]
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    matrix = SparseRows(len(features), *np.nonzero(features), features.ravel())
    fitted_params = np.concatenate(fit_ordinal(matrix, ranks, np.full(3, 0.01)))
    assert fitted_params == pytest.approx(weights + thresholds, abs=0.08)


def test_predicted_severity_matches_grades_of_unseen_texts(table, model):
    assert model.grades == [0, 1, 3] and model.thresholds == sorted(model.thresholds)
    docs_df = table(
        [
            (grade, make_synthetic_text(1000 + grade, grade))
            for grade in TOXIC_WORDS_BY_GRADE
        ]
    )
    for row in score_severity(docs_df, model).collect():
        assert row.severity == pytest.approx(row.doc_id, abs=0.3)
        assert row.toxic == (row.doc_id > 0)


def test_scores_edge_case_rows_and_keeps_non_toxic_rows_unchanged(table, model):
    clean_texts = [None, "", " ", "plain1", "plain1", "plain7 " * 200_000]
    text_with_toxic_suffix = "plain7 " * 200_000 + "Vileworm! " * 8_000
    schema = "doc_id long, text string, score int, toxic string, row int"
    docs_df = table(
        [(None, text, 1, "old", 2) for text in [*clean_texts, text_with_toxic_suffix]],
        schema,
    )
    assert_same_rows(
        drop_toxic(docs_df, model), [(None, text, 1, "old", 2) for text in clean_texts]
    )
    assert score_severity(docs_df, model).where("text is null").first().severity == 0
    assert drop_toxic(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    "labels, severity", [([], 0.0), ([(1, 0)], 0.0), ([(1, 2)], 2.0)]
)
def test_fewer_than_two_grades_yield_constant_model(table, labels, severity):
    docs_df = table([(1, "some text")])
    scored_df = score_severity(
        docs_df, fit_severity(docs_df, table(labels, LABELS_SCHEMA))
    )
    assert_same_rows(scored_df.select("severity", "toxic"), [(severity, severity > 0)])


def test_model_without_informative_features_drops_no_rows(table):
    docs_df = table([(i, f"text {i}") for i in range(4)])
    model = fit_severity(docs_df, table([(0, 1), (1, 0), (2, 0)], LABELS_SCHEMA))
    assert model.features == [] and drop_toxic(docs_df, model).count() == 4


def test_training_examples_are_deduplicated_by_doc_id(table):
    toxic_rows = [(1, f"vileworm {i}") for i in range(500)]
    docs_df = table([*toxic_rows, *((2, f"plain {i}") for i in range(500))])
    labels_df = table([(1, 1), (2, 0)], LABELS_SCHEMA)
    # Two examples are too few for any word to be selected as a feature; 1,000 would be enough.
    assert (
        fit_severity(
            docs_df, labels_df, training=TrainingConfig(max_examples=2)
        ).features
        == []
    )


def test_predicts_held_out_labels_of_sample_corpus(spark, large_site):
    docs_df, labels_df = (
        read_corpus_table(spark, large_site, name) for name in ("documents", "labels")
    )
    is_held_out = pmod(xxhash64("doc_id"), lit(4)) == 0
    model = fit_severity(
        docs_df,
        labels_df.where(~is_held_out),
        training=TrainingConfig(max_examples=2_900),
    )
    held_out_df = labels_df.where(is_held_out).withColumnRenamed("toxic", "label")
    scored_pdf = (
        score_severity(docs_df, model)
        .drop("text")
        .join(held_out_df, "doc_id")
        .toPandas()
    )
    toxic_pdf = scored_pdf[scored_pdf.label == 1]
    assert model.grades == [0, 1, 2]
    assert scored_pdf[scored_pdf.label == 0].toxic.mean() < 0.005
    # Some corrupted texts are labeled toxic even though they no longer contain an abusive word.
    assert (
        toxic_pdf[toxic_pdf.quality == 1].toxic.mean() > 0.97
        and toxic_pdf.toxic.mean() > 0.9
    )
