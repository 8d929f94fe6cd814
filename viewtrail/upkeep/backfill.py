"""Backfill the watch history with incoming views that it does not already contain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from viewtrail.cleaning.views import (
    get_valid_views,
    validate_view_lines,
    quarantine_view_lines,
)
from viewtrail.operators.joins import lookup_join
from viewtrail.operators.stacking import union_by_name, sum_by
from viewtrail.schemas import LOGGED_VIEW, VIEW
from viewtrail.session import run_concurrently
from viewtrail.sources.deliveries import read_lines
from viewtrail.sources.files import join_path
from viewtrail.sources.formats import read_table
from viewtrail.sources.scratch import materialize
from viewtrail.sources.versioned import VersionedTable


def history_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the append-only backfilled history table under ``output_dir``."""
    return VersionedTable(spark, join_path(output_dir, "history"), LOGGED_VIEW)


def find_missing_views(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return distinct incoming views not in ``existing``, each with its earliest ``loaded_at``.

    Views are compared as structs for null-safe equality. The history is first semi-joined to the
    incoming views, so a small batch scans the history once without shuffling it.
    """
    view_key = struct(*VIEW.names).alias("view")
    candidates = incoming.groupBy(view_key).agg(F.min("loaded_at").alias("loaded_at"))
    matched = lookup_join(
        existing.select(view_key), candidates, "view", "semi"
    ).distinct()
    return candidates.join(matched, "view", "anti").select("view.*", "loaded_at")


def run_backfill(
    spark: SparkSession, history_path: str, lines_path: str, output_dir: str
) -> DataFrame:
    """Append missing views to ``history``, which is initialized from ``history_path``.

    Malformed lines are quarantined. Returns daily counts of stored, added and skipped rows.
    """
    table = history_table(spark, output_dir)
    validated, _ = run_concurrently(
        spark,
        lambda: materialize(
            validate_view_lines(read_lines(spark, lines_path)), "view_lines"
        ),
        lambda: table.initialize(read_table(spark, history_path, LOGGED_VIEW)),
    )
    existing = table.read()
    incoming = get_valid_views(validated)
    inserted, _ = run_concurrently(
        spark,
        lambda: table.append(find_missing_views(incoming, existing)),
        lambda: quarantine_view_lines(validated, output_dir),
    )
    counts = _daily_counts(stored_rows=existing, added_rows=inserted, lines=incoming)
    return counts.select(
        "view_date",
        "stored_rows",
        "added_rows",
        (col("lines") - col("added_rows")).alias("skipped_lines"),
        (col("stored_rows") + col("added_rows")).alias("final_rows"),
    )


def _daily_counts(**tables: DataFrame) -> DataFrame:
    """Count each table's rows per ``view_date``, using its keyword as the column name."""
    indicator_dfs = [
        df.select("view_date", lit(1).alias(name)) for name, df in tables.items()
    ]
    return union_by_name(*indicator_dfs).transform(sum_by("view_date"))
