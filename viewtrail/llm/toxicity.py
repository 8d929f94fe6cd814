"""Score toxicity as expected severity, using ordinal regression on word and prefix features.

Spark counts features in a bounded sample of labelled texts and selects those associated with
toxicity. The regression is fitted on this small feature set. Scoring a corpus needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, exp, lit, log, when, xxhash64

from viewtrail.llm.batches import limit_arrow_batch_size, make_slice_udf, iter_slices
from viewtrail.llm.columns import pack_row, text_or_empty, unpack_row
from viewtrail.llm.ordinal import SparseRows, fit_ordinal
from viewtrail.sources.scratch import drop_materialized, materialize

# Prefix features let the model recognize inflections that are missing from the training data.
PREFIX_LENGTHS = (4, 5, 7)
# Added to the word count when normalizing, so one word cannot dominate a short text's score.
LENGTH_PRIOR = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for the severity model.

    Training uses at most ``max_examples`` labelled texts, sampled by a hash of their ID. A feature
    qualifies if it is ``min_ratio`` times as common in toxic texts, with a G statistic of at least
    ``min_evidence``; the top ``max_features`` are selected. For binary labels, ``split_binary``
    splits the toxic texts into two grades: 2 for those above the median density of selected
    features, and 1 for the rest.
    """

    max_examples: int = 40_000
    max_features: int = 4_096
    min_ratio: float = 3.0
    min_evidence: float = 10.8
    penalty: float = 0.1
    split_binary: bool = True


@dataclass(frozen=True)
class SeverityModel:
    """Feature weights, the training ``grades`` in ascending order, and thresholds between them."""

    features: list[str]
    weights: list[float]
    grades: list[int]
    thresholds: list[float]


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> SeverityModel:
    """Fit a model on the ``docs`` whose ``doc_id`` has an integer grade in ``label_col`` (0 = clean).

    Null grades are ignored. An ID or text with multiple labels counts once, with its highest
    grade. For duplicate IDs, only the text that sorts last is used. If there is only one distinct
    grade the model always predicts it, and if there are none it predicts 0.
    """
    examples = _sample_examples(docs, labels, label_col, training.max_examples)
    grade_counts = dict(examples.groupBy("grade").count().collect())
    if len(grade_counts) < 2:
        return SeverityModel([], [], list(grade_counts) or [0], [])
    feature_stats = _select_features(examples, grade_counts, training)
    features = feature_stats["feature"].to_pylist()
    matrix, grades = _build_design_matrix(examples, features)
    drop_materialized(examples)
    log_ratios = feature_stats["log_ratio"].to_numpy()
    if training.split_binary and set(grade_counts) == {0, 1}:
        density = matrix.times(log_ratios)
        grades = grades + (grades == 1) * (density > np.median(density[grades == 1]))
    unique_grades, ranks = np.unique(grades, return_inverse=True)
    weights, thresholds = fit_ordinal(
        matrix, ranks, training.penalty * (5 / log_ratios) ** 2
    )
    return SeverityModel(
        features, weights.tolist(), unique_grades.tolist(), thresholds.tolist()
    )


def score_severity(
    docs: DataFrame, model: SeverityModel, cutoff: float = 0.5
) -> DataFrame:
    """Add ``severity`` (expected grade), ``p_toxic`` (probability of grade > 0) and ``toxic``.

    A text is toxic if ``p_toxic`` exceeds ``cutoff``. Null or blank texts have severity 0. All
    rows are kept, and existing columns with these names are overwritten.
    """
    features = pa.array(model.features, pa.string())
    weights = np.array(model.weights)
    score_udf = make_slice_udf(
        lambda texts: _compute_feature_densities(texts, features).times(weights),
        "double",
    )
    text = text_or_empty("row.text")
    scored = pack_row(docs).withColumn("score", score_udf(text))
    tail_probs = [
        lit(1.0),
        *(1 / (1 + exp(threshold - col("score"))) for threshold in model.thresholds),
    ]
    grade_deltas = np.diff(model.grades, prepend=0).tolist()
    severity = sum(delta * p for delta, p in zip(grade_deltas, tail_probs))
    p_toxic = next(
        (p for grade, p in zip(model.grades, tail_probs) if grade > 0), lit(0.0)
    )
    severity, p_toxic = (
        when(text.rlike(r"\S"), x).otherwise(0.0) for x in (severity, p_toxic)
    )
    return unpack_row(
        scored, severity=severity, p_toxic=p_toxic, toxic=p_toxic > cutoff
    )


def drop_toxic(docs: DataFrame, model: SeverityModel, cutoff: float = 0.5) -> DataFrame:
    """Return the non-toxic rows of ``docs``, unchanged."""
    scored = score_severity(
        pack_row(docs).withColumn("text", col("row.text")), model, cutoff
    )
    return unpack_row(scored.filter(~col("toxic")))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Sample at most ``limit`` distinct labelled texts, returning ``text`` and ``grade``."""
    doc_grades = (
        labels.groupBy("doc_id")
        .agg(F.max(col(label_col).cast("int")).alias("grade"))
        .dropna()
    )
    matched_labels = doc_grades.join(
        docs.groupBy("doc_id").agg(F.count("*").alias("rows")), "doc_id"
    )
    sampled_labels = materialize(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(limit), "drawn"
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    if not sampled_labels.filter(col("rows") > 1).isEmpty():
        texts = texts.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
    examples = materialize(
        texts.groupBy("text").agg(F.max("grade").alias("grade")), "examples"
    )
    drop_materialized(sampled_labels)
    return examples


def _extract_word_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Split texts into dictionary-encoded words and extract whole-word and prefix features.

    Returns each word's row index and dictionary ID, plus one array per feature type, indexed by
    dictionary ID.
    """
    tokenized = pc.utf8_split_whitespace(texts)
    words = tokenized.flatten().dictionary_encode()
    terms = pc.utf8_lower(
        pc.replace_substring_regex(words.dictionary, r"[^\pL\pM\pN]+", "")
    )
    lengths = pc.utf8_length(terms)
    feature_arrays = [pc.if_else(pc.greater(lengths, 0), terms, None)]
    for length in PREFIX_LENGTHS:
        prefixes = pc.utf8_replace_slice(terms, length, 2**31, "*")
        feature_arrays.append(
            pc.if_else(pc.greater_equal(lengths, length), prefixes, None)
        )
    return (
        pc.list_parent_indices(tokenized).to_numpy(),
        words.indices.to_numpy(),
        feature_arrays,
    )


def _count_occurrences(
    row_indices: np.ndarray, word_ids: np.ndarray, feature_ids: pa.Array
):
    """Return the row index, feature ID and count of each observed (text, feature) pair."""
    word_feature_ids = feature_ids.fill_null(-1).to_numpy()[word_ids]
    has_feature = word_feature_ids >= 0
    pairs, counts = np.unique(
        row_indices[has_feature] << 32 | word_feature_ids[has_feature],
        return_counts=True,
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _compute_feature_densities(texts: pa.Array, features: pa.Array) -> SparseRows:
    """Compute the smoothed frequency per 100 words of each feature in each text."""
    row_indices, word_ids, feature_arrays = _extract_word_features(texts)
    occurrences = [
        _count_occurrences(row_indices, word_ids, pc.index_in(array, features))
        for array in feature_arrays
    ]
    rows, columns, counts = map(np.concatenate, zip(*occurrences))
    smoothed_lengths = np.bincount(row_indices, minlength=len(texts)) + LENGTH_PRIOR
    return SparseRows(len(texts), rows, columns, 100 * counts / smoothed_lengths[rows])


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_slice in (
        batch_slice for batch in batches for batch_slice in iter_slices(batch)
    ):
        row_indices, word_ids, feature_arrays = _extract_word_features(
            batch_slice["text"]
        )
        is_positive = batch_slice["is_marked"].to_numpy(zero_copy_only=False)
        for encoded in map(pc.dictionary_encode, feature_arrays):
            rows, columns, _ = _count_occurrences(
                row_indices, word_ids, encoded.indices
            )
            n_features = len(encoded.dictionary)
            pos_counts = np.bincount(columns[is_positive[rows]], minlength=n_features)
            neg_counts = np.bincount(columns, minlength=n_features) - pos_counts
            yield pa.record_batch(
                {
                    "feature": encoded.dictionary,
                    "marked": pos_counts,
                    "plain": neg_counts,
                }
            )


def _select_features(
    examples: DataFrame, grade_counts: dict[int, int], training: TrainingConfig
) -> pa.Table:
    """Return features significantly more common above the lowest grade, with their log ratios."""
    n_negative = grade_counts[min(grade_counts)]
    n_positive = sum(grade_counts.values()) - n_negative
    binarized = examples.select(
        "text", (col("grade") > min(grade_counts)).alias("is_marked")
    )
    limit_arrow_batch_size(examples.sparkSession)
    partial_counts = binarized.mapInArrow(
        _count_features, "feature string, marked long, plain long"
    )
    counts = partial_counts.groupBy("feature").agg(
        *(F.sum(c).alias(c) for c in ("marked", "plain"))
    )
    pos_count = col("marked")
    neg_count = col("plain")
    pooled_rate = (pos_count + neg_count) / (n_positive + n_negative)

    def compute_g_term(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    g_statistic = sum(
        compute_g_term(count, pooled_rate * total)
        + compute_g_term(total - count, (1 - pooled_rate) * total)
        for count, total in [(pos_count, n_positive), (neg_count, n_negative)]
    )
    log_ratio = log(pos_count / n_positive) - log(
        (neg_count + 0.5) / (n_negative + 0.5)
    )
    feature_stats = counts.select(
        "feature", g_statistic.alias("evidence"), log_ratio.alias("log_ratio")
    )
    exceeds_min_ratio = exp("log_ratio") > max(training.min_ratio, 1)
    significant_features = feature_stats.filter(
        (col("evidence") >= training.min_evidence) & exceeds_min_ratio
    )
    return (
        significant_features.orderBy(desc("evidence"), "feature")
        .limit(training.max_features)
        .toArrow()
    )


def _build_design_matrix(
    examples: DataFrame, features: list[str]
) -> tuple[SparseRows, np.ndarray]:
    """Collect the feature matrix and grades of all examples in a deterministic order."""
    vocabulary = pa.array(features, pa.string())

    def featurize(texts: pa.Array) -> pa.Array:
        matrix = _compute_feature_densities(texts, vocabulary)
        order = np.argsort(matrix.rows, kind="stable")
        offsets = np.searchsorted(matrix.rows[order], np.arange(len(texts) + 1))
        fields = [
            matrix.columns[order].astype(np.int32),
            matrix.values[order].astype(np.float32),
        ]
        entries = pa.StructArray.from_arrays(fields, ["feature", "density"])
        return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)

    featurize_udf = make_slice_udf(
        featurize, "array<struct<feature: int, density: float>>"
    )
    columns = [
        xxhash64("text").alias("draw"),
        "grade",
        featurize_udf(col("text")).alias("entries"),
    ]
    table = examples.select(*columns).toArrow().sort_by("draw")
    entries = table["entries"].combine_chunks()
    feature_ids, densities = (field.to_numpy() for field in entries.flatten().flatten())
    rows = pc.list_parent_indices(entries).to_numpy()
    return (
        SparseRows(len(table), rows, feature_ids, densities),
        table["grade"].to_numpy(),
    )
