"""Convert raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input columns. Empty tables and null values pass through.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size

from viewtrail.llm import mixing
from viewtrail.llm.bpe import round_trip
from viewtrail.llm.columns import text_or_empty
from viewtrail.llm.corpus import read_corpus_table
from viewtrail.llm.jaccard import drop_near_duplicates
from viewtrail.llm.privacy import redact
from viewtrail.llm.queries import standard_recipe
from viewtrail.llm.shingles import SimilarityConfig
from viewtrail.llm.toxicity import drop_toxic, fit_severity
from viewtrail.llm.vocabulary import load_vocabulary
from viewtrail.sources.scratch import drop_materialized, materialize_scoped


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels``. Null and empty texts are kept."""
    return drop_toxic(
        docs, fit_severity(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (lowest ID) per near-duplicate cluster. Texts without words are all kept."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII from each text and recompute ``n_chars``. Null texts stay null."""
    return redact(docs).withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard source mix, emitting each row zero, one or two times."""
    sizes_df = mixing.measure_sizes(docs, "source")
    recipe = standard_recipe(mixing.group_sizes(sizes_df, "source"))
    return mixing.fit_mix(sizes_df, recipe).resample(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text and flag whether it round-trips. Null texts produce no tokens."""
    return round_trip(
        docs.select("doc_id", "lang", "source", "text"), load_vocabulary()
    ).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == text_or_empty()).alias("round_trips"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("personal_data", mask_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    materialized_dfs = []
    for name, stage in STAGES:
        docs = materialize_scoped(spark, partial(stage, spark, docs, sf_dir), name)
        drop_materialized(*materialized_dfs)
        materialized_dfs = [docs]
    return docs
