"""Load raw history CSV lines as typed views and quarantine malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, least, lit

from viewtrail.functions.parsing import (
    parse_date,
    parse_decimal,
    split_csv_lines,
    parse_integer,
)
from viewtrail.schemas import DELIVERED_LINE, VIEW
from viewtrail.session import run_concurrently
from viewtrail.sources.deliveries import read_lines
from viewtrail.sources.files import join_path
from viewtrail.sources.formats import write_by_month, write_parquet
from viewtrail.sources.scratch import materialize

HEADER_MARKER = "wh_user_id"


def validate_view_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-header line into typed fields and add a ``well_formed`` flag.

    A well-formed line has four fields, each either empty or parseable.
    """
    parsed_cols = {
        "wh_user_id": parse_integer(col("wh_user_id")),
        "wh_video_id": parse_integer(col("wh_video_id")),
        "view_date": parse_date(col("view_date")),
        "view_duration": parse_decimal(col("view_duration")),
    }
    parse_checks = (
        isnull(name) | value.isNotNull() for name, value in parsed_cols.items()
    )
    records = split_csv_lines(
        lines.filter(~col("line").contains(HEADER_MARKER)), VIEW.names
    )
    validated = records.withColumns(
        {**parsed_cols, "well_formed": least("well_shaped", *parse_checks)}
    )
    return validated.drop("well_shaped")


def get_valid_views(validated: DataFrame) -> DataFrame:
    """Return the typed views from well-formed lines, with ``line_id`` and ``loaded_at``."""
    return validated.filter("well_formed").select("line_id", *VIEW.names, "loaded_at")


def quarantine_view_lines(validated: DataFrame, output_dir: str) -> DataFrame:
    """Write the malformed lines, unchanged, to ``history_quarantine``."""
    malformed = validated.filter(~col("well_formed")).select(*DELIVERED_LINE.names)
    return write_parquet(malformed, join_path(output_dir, "history_quarantine"))


def run_history_load(
    spark: SparkSession, lines_path: str, output_dir: str
) -> DataFrame:
    """Load history lines into ``views``, partitioned by month, and quarantine malformed lines.

    Returns the written records: one row per line with a ``status`` of ``ok`` or ``malformed``.
    """
    validated = materialize(
        validate_view_lines(read_lines(spark, lines_path)), "view_lines"
    )
    views, malformed = run_concurrently(
        spark,
        lambda: write_by_month(
            get_valid_views(validated), join_path(output_dir, "views")
        ),
        lambda: quarantine_view_lines(validated, output_dir),
    )
    loaded = views.select("line_id", lit("ok").alias("status"), *VIEW.names)
    rejected = malformed.select("line_id", lit("malformed").alias("status"))
    return loaded.unionByName(rejected, allowMissingColumns=True)
