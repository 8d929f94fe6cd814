"""Strict parsers for raw text input. Malformed values become null and never raise an error.

Spark's casts alone are too lenient for validation: they trim whitespace and accept ``NaN``,
``1d`` or ``2020-1``. Each parser therefore validates the format before casting.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    get,
    isnotnull,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substring,
    substring_index,
    transform,
    when,
)

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
# A quoted or unquoted field. Possessive quantifiers avoid a stack overflow on long fields.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def _when_full_match(text: Column, pattern: str, value: Column) -> Column:
    """Return ``value`` if ``text`` fully matches ``pattern``, otherwise null."""
    return when(text.rlike(rf"(?s)\A(?:{pattern})\z"), value)


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer of ASCII digits that fits in ``data_type``."""
    return _when_full_match(text, _INTEGER_PATTERN, text.try_cast(data_type))


def parse_exported_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer with an optional ``.0`` suffix, common in exports of nullable columns."""
    return _when_full_match(
        text,
        rf"{_INTEGER_PATTERN}(?:\.0)?",
        substring_index(text, ".", 1).try_cast(data_type),
    )


def parse_decimal(text: Column) -> Column:
    """Parse a finite double with an optional sign, fraction and exponent."""
    number = text.try_cast("double")
    return _when_full_match(
        text, _DECIMAL_PATTERN, when(F.abs(number) < math.inf, number)
    )


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date."""
    return _when_full_match(text, _DATE_PATTERN, text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp."""
    return _when_full_match(
        text, f"{_DATE_PATTERN} {_TIME_PATTERN}", text.try_cast("timestamp_ntz")
    )


def parse_date_or_timestamp(text: Column) -> Column:
    """Parse a date (as midnight) or a timestamp with a space or ``T`` separator.

    Anything after the seconds is ignored.
    """
    truncated_text = substring(text, 1, len("yyyy-MM-dd HH:mm:ss"))
    return _when_full_match(
        text,
        f"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}.*)?",
        truncated_text.try_cast("timestamp_ntz"),
    )


def split_csv_lines(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add the CSV fields of ``line`` as string columns, with empty fields as null.

    ``well_shaped`` is true if the line has the expected number of fields and every quoted field
    closes just before a comma or the end of the line. All fields of a malformed line are null.
    """
    # A generator parses the line once; Spark would inline a plain projection into every filter.
    parsed_lines = lines.withColumn(
        "_values", explode(array(parse_csv_fields(col("line"), len(field_names))))
    )
    field_columns = {
        name: nullif(get("_values", i), lit("")) for i, name in enumerate(field_names)
    }
    return parsed_lines.withColumns(
        {**field_columns, "well_shaped": isnotnull("_values")}
    ).drop("_values")


def parse_csv_fields(line: Column, num_fields: int) -> Column:
    """Parse a CSV line of any length into exactly ``num_fields`` unquoted fields, else null."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    split_fields = when(
        (comma_count == num_fields - 1) & (line != ""), split(line, ",")
    )
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),")
    )
    line_pattern = f"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{num_fields - 1}}}"
    parsed_fields = _when_full_match(line, line_pattern, transform(raw_fields, unquote))
    return when(line.contains('"'), parsed_fields).otherwise(split_fields)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a CSV line ends with an unterminated quoted field."""
    return line.rlike(rf'\A(?:{_CSV_FIELD_PATTERN},)*+"(?:[^"]++|"")*+\z')
