"""Batch jobs that read Parquet tables, apply an operator and write the result.

Each job fails if its output already exists, and returns the data it wrote.
"""

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from viewtrail.llm import (
    bpe,
    chat,
    fingerprints,
    jaccard,
    licenses,
    mixing,
    quality,
    toxicity,
)
from viewtrail.llm.extraction import extract_main_text
from viewtrail.llm.privacy import sanitize
from viewtrail.llm.shingles import SimilarityConfig
from viewtrail.llm.vocabulary import load_vocabulary
from viewtrail.sources.files import join_path, exists, read_text, write_text


def run_extraction(spark: SparkSession, pages_path: str, output_path: str) -> DataFrame:
    """Replace each page's ``html`` with its extracted article ``text``."""
    return _write_and_reload(
        extract_main_text(spark.read.parquet(pages_path)), output_path
    )


def run_ledger_build(
    spark: SparkSession, docs_path: str, output_path: str
) -> DataFrame:
    """Compute quality metrics once per document and record which rules it fails."""
    return _write_and_reload(
        quality.build_ledger(spark.read.parquet(docs_path)), output_path
    )


def run_policy(
    spark: SparkSession,
    ledger_path: str,
    output_dir: str,
    *,
    version: int = quality.STANDARD_POLICY.version,
) -> DataFrame:
    """Apply a policy to a stored ledger; write ``verdicts`` per text and ``ablations`` per rule."""
    if version not in quality.POLICIES:
        raise ValueError(f"the policy versions are {sorted(quality.POLICIES)}")
    ledger = spark.read.parquet(ledger_path)
    policy = quality.POLICIES[version]
    _write_and_reload(
        quality.ablations(ledger, policy), join_path(output_dir, "ablations")
    )
    return _write_and_reload(
        quality.apply_policy(ledger, policy), join_path(output_dir, "verdicts")
    )


def run_toxicity_training(
    spark: SparkSession,
    docs_path: str,
    labels_path: str,
    model_path: str,
    *,
    grade: str = "toxic",
    training: toxicity.TrainingConfig = toxicity.TrainingConfig(),
) -> None:
    """Train a severity model on labelled texts and save it as a single JSON file."""
    if exists(spark, model_path):
        raise FileExistsError(model_path)
    docs = spark.read.parquet(docs_path)
    labels = spark.read.parquet(labels_path)
    model = toxicity.fit_severity(docs, labels, grade, training)
    write_text(spark, model_path, json.dumps(asdict(model)))


def run_toxicity_scoring(
    spark: SparkSession,
    docs_path: str,
    model_path: str,
    output_path: str,
    *,
    cutoff: float = 0.5,
) -> DataFrame:
    """Score each text with a saved model, adding its expected ``severity`` and a ``toxic`` flag."""
    model = toxicity.SeverityModel(**json.loads(read_text(spark, model_path)))
    return _write_and_reload(
        toxicity.score_severity(spark.read.parquet(docs_path), model, cutoff),
        output_path,
    )


def run_license_scan(
    spark: SparkSession,
    files_path: str,
    output_path: str,
    *,
    templates_path: str | None = None,
) -> DataFrame:
    """Detect the licence that applies to each file from its ``path`` and ``text``."""
    templates = spark.read.parquet(templates_path) if templates_path else None
    return _write_and_reload(
        licenses.scan_licenses(spark.read.parquet(files_path), templates), output_path
    )


def run_sanitizing(
    spark: SparkSession,
    docs_path: str,
    output_path: str,
    *,
    taxonomy_path: str | None = None,
) -> DataFrame:
    """Mask PII and the terms that reveal it, and add the modified ``spans``."""
    taxonomy = spark.read.parquet(taxonomy_path) if taxonomy_path else None
    return _write_and_reload(
        sanitize(spark.read.parquet(docs_path), taxonomy=taxonomy), output_path
    )


def run_fingerprinting(
    spark: SparkSession,
    docs_path: str,
    output_dir: str,
    *,
    lexicon_path: str | None = None,
    band: fingerprints.IdfBand = fingerprints.IdfBand(),
) -> DataFrame:
    """Write the ``fingerprints`` of all texts, and their ``lexicon`` unless one is provided.

    Fingerprints are only comparable under the same lexicon, so reuse the first for later batches.
    """
    docs = spark.read.parquet(docs_path)
    if lexicon_path:
        lexicon = spark.read.parquet(lexicon_path)
    else:
        lexicon = _write_and_reload(
            fingerprints.build_lexicon(docs, band), join_path(output_dir, "lexicon")
        )
    return _write_and_reload(
        fingerprints.fingerprint_texts(docs, lexicon),
        join_path(output_dir, "fingerprints"),
    )


def run_similarity_join(
    spark: SparkSession,
    docs_path: str,
    output_dir: str,
    *,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Write the ``classes`` of documents with identical shingles, and their similar ``pairs``."""
    classes, pairs = jaccard.jaccard_join(spark.read.parquet(docs_path), similarity)
    _write_and_reload(classes, join_path(output_dir, "classes"))
    return _write_and_reload(pairs, join_path(output_dir, "pairs"))


def run_deduplication(
    spark: SparkSession,
    docs_path: str,
    output_path: str,
    *,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Keep one document from each near-duplicate cluster."""
    return _write_and_reload(
        jaccard.drop_near_duplicates(spark.read.parquet(docs_path), similarity),
        output_path,
    )


def run_mixing(
    spark: SparkSession, docs_path: str, recipe_path: str, output_path: str
) -> DataFrame:
    """Upsample or downsample documents to meet the word count targets of a mix spec.

    The spec is a JSON file such as ``{"targets": {"source": {"web": 1e9}}, "max_copies": 3}``.
    """
    docs = spark.read.parquet(docs_path)
    spec = mixing.MixSpec(**json.loads(read_text(spark, recipe_path)))
    mix = mixing.fit_mix(mixing.measure_sizes(docs, *spec.columns), spec)
    return _write_and_reload(mix.resample(docs), output_path)


def run_encoding(
    spark: SparkSession,
    docs_path: str,
    output_path: str,
    *,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize each document, replacing ``text`` with ``token_ids``."""
    encoded = bpe.encode_texts(
        spark.read.parquet(docs_path), load_vocabulary(tokenizer)
    )
    return _write_and_reload(encoded.drop("text"), output_path)


def run_decoding(
    spark: SparkSession,
    tokens_path: str,
    output_path: str,
    *,
    tokenizer: str | None = None,
) -> DataFrame:
    """Replace each row's ``token_ids`` with the ``decoded`` text."""
    decoded = bpe.decode_tokens(
        spark.read.parquet(tokens_path), load_vocabulary(tokenizer)
    )
    return _write_and_reload(decoded.drop("token_ids"), output_path)


def run_chat_formatting(
    spark: SparkSession,
    turns_path: str,
    output_path: str,
    *,
    tokenizer: str | None = None,
    template: chat.ChatTemplate = chat.ChatTemplate(),
) -> DataFrame:
    """Encode conversations as ``input_ids`` with a ``loss_mask``."""
    codec = chat.ChatCodec(load_vocabulary(tokenizer), template)
    return _write_and_reload(
        chat.format_conversations(spark.read.parquet(turns_path), codec), output_path
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
