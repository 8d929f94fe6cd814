"""Shared fixtures for the text operator tests."""

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType
from tokenizers import Tokenizer

from viewtrail.llm import joins
from viewtrail.llm.vocabulary import DEFAULT_TOKENIZER_FILE, Vocabulary, load_vocabulary


@pytest.fixture(scope="session")
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory for DataFrames of tuples, with ``doc_id`` and ``text`` as default columns."""

    def create_df(
        rows: Iterable[tuple], schema: str = "doc_id long, text string"
    ) -> DataFrame:
        row_type = pa.struct(to_arrow_schema(DataType.fromDDL(schema)))
        return spark.createDataFrame(
            pa.Table.from_struct_array(pa.array(list(rows), row_type))
        )

    return create_df


@pytest.fixture
def large_corpus_plans(salted_joins, monkeypatch) -> None:
    """Disable all broadcast joins to simulate a large corpus."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary()


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )
