"""Column expressions shared by the text operators."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log2,
    lower,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
)

# Words are delimited by ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A term is a run of letters, combining marks and digits, excluding punctuation.
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def text_or_empty(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def word_count(text: Column) -> Column:
    """Count the words in ``text``."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def extract_terms(text: Column) -> Column:
    """Return the lowercased alphanumeric terms of ``text``, in order."""
    return regexp_extract_all(lower(text), lit(TERM_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` reads it."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def array_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute the inclusive prefix scan of an array, by default its cumulative sum.

    The stride doubles with each pass. This takes O(n log n) steps, versus O(n^2) for appending.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        max_exponent = floor(log2(greatest(size(array), lit(1))))
        return aggregate(sequence(lit(0), max_exponent), array, scan_step)

    return bind_once(values, scan)


def pack_row(df: DataFrame) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return df.select(struct("*").alias("row"))


def unpack_row(packed_df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, replacing columns of the same name."""
    replaced_names = {name.lower() for name in results}
    passthrough_names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    return packed_df.select(
        *(col("row")[name].alias(name) for name in passthrough_names),
        *(column.alias(name) for name, column in results.items()),
    )
