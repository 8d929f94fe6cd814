"""Parse CSV records from raw lines so that a large file can be split across tasks.

In multiline mode, Spark's CSV reader uses one task per file. It also merges subsequent rows into a
row that is truncated inside quotes, and fails on rows with too many columns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    regexp_count,
    sort_array,
    split,
    struct,
    when,
)

from viewtrail.functions.parsing import parse_csv_fields, has_unclosed_quote

_ROW_INDEX_PATTERN = r'\A"?[0-9]+"?,'


def parse_csv_records(lines: DataFrame, num_fields: int) -> DataFrame:
    """Parse each record into ``fields``, with the ``line_id`` and ``loaded_at`` of its first line.

    ``lines`` must also have ``line`` and ``file`` columns. A valid record starts with a row index
    and has ``num_fields`` fields. Only lines that are not complete records are shuffled, to merge
    multiline quoted fields. Of those still unparsed, empty lines are dropped and the rest are
    split on commas, with at least the last field missing.
    """
    line = col("line")
    single_line_fields = when(line.rlike(_ROW_INDEX_PATTERN), _fields(line, num_fields))
    # Use explode so each line is parsed once; a plain projection would be inlined into the filter.
    parsed = lines.withColumn("fields", explode(array(single_line_fields)))
    complete = parsed.filter(isnotnull("fields")).select(
        "line_id", "loaded_at", "fields"
    )
    remaining = _merge_multiline_records(
        parsed.filter(isnull("fields")), num_fields
    ).filter(_strip_carriage_return(line) != "")
    fallback_fields = F.slice(
        split(_strip_carriage_return(line), ",", num_fields), 1, num_fields - 1
    )
    return complete.union(
        remaining.select(
            "line_id", "loaded_at", coalesce(_fields(line, num_fields), fallback_fields)
        )
    )


def _merge_multiline_records(lines: DataFrame, num_fields: int) -> DataFrame:
    """Merge the lines from an opening quote to its closing quote if they form a valid record."""
    line = col("line")
    line_id = col("line_id")
    opening_line_id = col("opener")
    file_window = Window.partitionBy("file").orderBy(line_id)
    opens_quote = line.rlike(_ROW_INDEX_PATTERN) & has_unclosed_quote(line)
    with_opener = lines.withColumn(
        "opener", F.max(when(opens_quote, line_id)).over(file_window)
    )

    record_window = Window.partitionBy("file", opening_line_id)
    quote_count = F.sum(when(line_id > opening_line_id, regexp_count(line, lit('"'))))
    closes_quote = quote_count.over(record_window.orderBy(line_id)) % 2 == 1
    with_closer = with_opener.withColumn("closer", when(closes_quote, line_id))
    first_line_id = when(
        line_id <= F.min("closer").over(record_window), opening_line_id
    ).otherwise(line_id)

    line_groups = with_closer.withColumn("first", first_line_id).groupBy(
        "file", "loaded_at", "first"
    )
    candidates = line_groups.agg(
        sort_array(collect_list(struct(line_id, line))).alias("parts")
    )
    merged_text = array_join("parts.line", "\n")
    merged_record = array(
        struct(col("first").alias("line_id"), merged_text.alias("line"))
    )
    output_lines = when(
        _fields(merged_text, num_fields).isNotNull(), merged_record
    ).otherwise(col("parts"))
    return candidates.select("loaded_at", inline(output_lines))


def _fields(record: Column, num_fields: int) -> Column:
    return parse_csv_fields(_strip_carriage_return(record), num_fields)


def _strip_carriage_return(record: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
