"""Word shingling and candidate selection for near-duplicate detection."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, struct, xxhash64

from viewtrail.llm.batches import make_scalar_udf
from viewtrail.llm.columns import text_or_empty
from viewtrail.llm.joins import lookup_by_row_count
from viewtrail.operators.joins import lookup_join
from viewtrail.sources.scratch import drop_materialized, materialize

# The prefilter samples this multiple of the maximum fraction of unshared shingles (1 - threshold).
SCREEN_MARGIN = 1.6

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are similar if their ``width``-word shingles reach this Jaccard ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "the width must be positive and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so comparisons can use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10_000)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit shingle hashes of a UTF-8 text, lowercasing ASCII only.

    A text shorter than ``width`` words yields one shingle, or none if it has no words.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    width = min(width, len(word_hashes))
    hashes = np.zeros(len(word_hashes) - width + 1 if width else 0, np.uint64)
    for offset in range(width):
        hashes = (hashes + word_hashes[offset : offset + len(hashes)]) * _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    hashes = np.sort(hashes.view(np.int64))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def row_key(text_col: str = "text") -> Column:
    """Return a hash key that distinguishes rows with the same ``doc_id`` but different text."""
    return xxhash64(col("doc_id").cast("long"), text_or_empty(text_col))


def classify_sets(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Group documents by shingle set and flag candidates for the similarity search.

    Returns ``n_rows``, ``row_key``, ``n_shingles``, ``class_id`` and ``is_contender`` per
    ``doc_id``. Documents with the same non-empty set form a class, represented by its lowest ID.
    The representative is a candidate (``is_contender``) unless it provably matches no other class.
    """
    width, threshold = config.width, config.ratio
    hash_cutoff = min(int(SCREEN_MARGIN * (1 - threshold) * 2**64), 2**64 - 1) - 2**63

    def summarize_shingles(text: bytes) -> tuple[int, bytes, np.ndarray]:
        shingles = shingle_set(text, width)
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            shingles[shingles < hash_cutoff],
        )

    summary_udf = make_scalar_udf(
        summarize_shingles,
        "struct<n_shingles: long, digest: binary, part: array<long>>",
    )
    summarized = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        row_key().alias("row_key"),
        summary_udf(text_or_empty().cast("binary")).alias("summary"),
    )
    summaries = materialize(
        summarized.select("doc_id", "row_key", "summary.*"), "shingle-parts"
    )
    canonical_row = F.min(struct("row_key", "n_shingles", "digest")).alias("chosen")
    deduplicated = summaries.groupBy("doc_id").agg(
        count("*").alias("n_rows"), canonical_row
    )
    flagged = deduplicated.join(
        _find_prunable_docs(summaries, threshold), "doc_id", "left"
    )
    doc_stats = materialize(
        flagged.select("doc_id", "n_rows", "chosen.*", "is_loner"), "sets"
    )
    drop_materialized(summaries)

    non_empty_docs = doc_stats.filter(col("n_shingles") > 0)
    classes = non_empty_docs.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    class_id = coalesce("first", "doc_id")
    may_match = (col("is_loner").isNull() | (col("n_rows") > 1)) & (
        col("n_shingles") > 0
    )
    doc_classes = lookup_join(doc_stats, classes.filter(col("n") > 1), "digest").select(
        "doc_id",
        "n_rows",
        "row_key",
        "n_shingles",
        class_id.alias("class_id"),
        (may_match & (class_id == col("doc_id"))).alias("is_contender"),
    )
    return materialize(doc_classes, "classes")


def get_candidate_sets(
    docs: DataFrame, classes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``doc_id`` and ``shingles`` of each candidate document."""
    width = config.width
    shingle_udf = make_scalar_udf(lambda text: shingle_set(text, width), "array<long>")
    texts = docs.select(col("doc_id").cast("long"), row_key().alias("row_key"), "text")
    candidate_keys = classes.filter("is_contender").select("row_key")
    candidates = lookup_by_row_count(
        texts, candidate_keys, "row_key", "semi", probe=classes
    )
    shingle_sets = candidates.select(
        "doc_id", shingle_udf(col("text").cast("binary")).alias("shingles")
    )
    has_duplicate_ids = not classes.filter(col("n_rows") > 1).isEmpty()
    return materialize(
        shingle_sets.dropDuplicates(["doc_id"]) if has_duplicate_ids else shingle_sets,
        "shingles",
    )


def _find_prunable_docs(summaries: DataFrame, threshold: Fraction) -> DataFrame:
    """Find documents with too many unshared shingles to reach the similarity threshold.

    A subset of the hash range is enough to prune most documents, so only those shingles are
    shuffled. Documents that cannot be pruned proceed to the exact search.
    """
    postings = summaries.select(
        "doc_id", "n_shingles", explode("part").alias("shingle")
    )
    doc_freqs = postings.groupBy("shingle").agg(
        count("*").alias("holders"),
        F.min("doc_id").alias("doc_id"),
        F.min("n_shingles").alias("n_shingles"),
    )
    unshared_counts = (
        doc_freqs.filter(col("holders") == 1)
        .groupBy("doc_id")
        .agg(count("*").alias("own"), F.min("n_shingles").alias("n_shingles"))
    )
    max_overlap = col("n_shingles") - col("own")
    is_prunable = threshold.denominator * max_overlap < threshold.numerator * col(
        "n_shingles"
    )
    return unshared_counts.filter(is_prunable).select(
        "doc_id", lit(True).alias("is_loner")
    )
