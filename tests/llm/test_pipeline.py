"""End-to-end tests of each stage's effect on the tokenized output. The email address is synthetic."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from viewtrail.llm.corpus import read_corpus_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SAMPLE_TEXT = " ".join(f"tale{i}" for i in range(200))


def test_injected_rows_are_filtered_redacted_and_upsampled(
    spark, table, medium_site, library, tmp_path
):
    injected_texts = {
        -1: f"{SAMPLE_TEXT} again",
        -2: SAMPLE_TEXT,
        -3: SAMPLE_TEXT,
        -4: "write to nobody@example.org soon",
        -5: "you stupid worthless idiot, you pathetic clown",
        -6: None,
        -7: "",
    }
    # Source "a" sorts first, so it has the highest weight, and it is small enough to be upsampled 2x.
    injected_df = table(
        [(i, text, None, "a", None) for i, text in injected_texts.items()],
        DOCUMENTS_SCHEMA,
    )
    docs_df = (
        read_corpus_table(spark, medium_site, "documents")
        .union(injected_df)
        .union(injected_df)
    )
    docs_df.withColumn("row", lit(1)).write.parquet(str(tmp_path / "documents.parquet"))
    read_corpus_table(spark, medium_site, "labels").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    actual = [
        (r.doc_id, library.decode(r.token_ids))
        for r in result_df.filter("doc_id < 0").collect()
    ]
    # "write" and "soon" occur only with the synthetic email address, so they disclose it and are redacted.
    expected = [(-3, SAMPLE_TEXT), (-4, " to [EMAIL] "), (-6, ""), (-7, "")]
    assert sorted(actual) == sorted(expected * 2)
    assert result_df.filter("not round_trips").isEmpty()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input(spark, table, small_site, name, stage):
    docs_df = table([], DOCUMENTS_SCHEMA)
    result_df = stage(spark, docs_df, small_site)
    assert result_df.collect() == []
    assert result_df.dtypes == docs_df.dtypes or name == corpus_pipeline.STAGES[-1][0]
