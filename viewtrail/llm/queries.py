"""Queries that run each operator with standard parameters on the tables in a corpus directory."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from viewtrail.llm import mixing, quality
from viewtrail.llm.bpe import round_trip
from viewtrail.llm.corpus import read_corpus_table
from viewtrail.llm.entities import PII_ENTITY_TYPES
from viewtrail.llm.extraction import extract_main_text
from viewtrail.llm.jaccard import jaccard_components
from viewtrail.llm.privacy import TERM_KIND, sanitize
from viewtrail.llm.shingles import SimilarityConfig
from viewtrail.llm.toxicity import fit_severity, score_severity
from viewtrail.llm.vocabulary import load_vocabulary
from viewtrail.sources.scratch import materialize

# Standard mix: weights cycle over the sources in order; the budget is MIX_EPOCHS * corpus size.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_EPOCHS = 1.5
MAX_COPIES = 2


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token IDs and decoded text."""
    tokenized = round_trip(_read_texts(spark, data_dir), load_vocabulary())
    serialized_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return tokenized.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by entity type and all spans that sanitizing would change."""

    def filter_spans(*kind_names: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kind_names))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    pii_kinds = [kind.name for kind in PII_ENTITY_TYPES]
    return sanitize(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in pii_kinds
        ),
        sha2(serialize_spans(filter_spans(*pii_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        size(filter_spans(TERM_KIND)).cast("long").alias("n_revealing_terms"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages.select("page_id", "url", "html"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its results under the base and standard policies."""
    ledger = materialize(
        quality.build_ledger(_read_texts(spark, data_dir)), "quality-ledger"
    )
    return quality.apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps(col("failures"))).alias("base_failed"),
        "kept",
        "failures",
        "policy_version",
    )


def toxicity_severities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity with a model trained on the ``labels`` table."""
    docs = _read_texts(spark, data_dir)
    model = fit_severity(docs, read_corpus_table(spark, data_dir, "labels"))
    return score_severity(docs, model).select("doc_id", "toxic", "p_toxic", "severity")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, with its source's target."""
    docs_with_sizes = mixing.measure_sizes(
        read_corpus_table(spark, data_dir, "documents"), "source"
    )
    source_sizes = mixing.group_sizes(docs_with_sizes, "source")
    mix_spec = standard_recipe(source_sizes)
    docs_with_copies = mixing.fit_mix(docs_with_sizes, mix_spec).with_copies(
        docs_with_sizes
    )
    source_stats = {"source_size": source_sizes, "target": mix_spec.targets["source"]}
    return mixing.with_group_values(docs_with_copies, "source", **source_stats).select(
        "doc_id",
        "size",
        col("source_size").cast("long"),
        "target",
        (col("size") * col("copies")).alias("taken"),
        "source",
        "rate",
        "copies",
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    return jaccard_components(
        _read_texts(spark, data_dir), SimilarityConfig(width=4, threshold=0.85)
    )


def standard_recipe(source_sizes: dict[str | None, int]) -> mixing.MixSpec:
    """Build the standard mix spec. ``source_sizes`` must be ordered by source name."""
    weights = dict(zip(source_sizes, cycle(SOURCE_WEIGHTS)))
    budget = MIX_EPOCHS * sum(source_sizes.values())
    targets = mixing.allocate_capped_budget(source_sizes, weights, budget, MAX_COPIES)
    return mixing.MixSpec({"source": targets}, MAX_COPIES)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
