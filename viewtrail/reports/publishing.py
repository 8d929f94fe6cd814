"""Publish each standard report as a single CSV file under ``statistical``."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from viewtrail import schemas
from viewtrail.operators.joins import lookup_join
from viewtrail.operators.stacking import union_by_name
from viewtrail.reports import rankings
from viewtrail.reports.counts import ViewCounts
from viewtrail.session import run_concurrently
from viewtrail.sources.files import join_path
from viewtrail.sources.formats import read_csv, read_table, write_report


@dataclass(frozen=True)
class Report:
    """A report definition: its name, ranking function and output columns."""

    name: str
    ranking: Callable[[ViewCounts], DataFrame]
    labels: str
    measure: str = "view_count"

    def publish(self, counts: ViewCounts, output_dir: str) -> DataFrame:
        """Write the report, overwriting any previous version, and read it back."""
        write_report(self.ranking(counts), self._folder(output_dir))
        return self.read(counts.history.sparkSession, output_dir)

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the published report."""
        schema = StructType.fromDDL(f"position INT, {self.labels}, {self.measure} LONG")
        return read_csv(spark, self._folder(output_dir), schema)

    def _folder(self, output_dir: str) -> str:
        return join_path(output_dir, "statistical", self.name)


_USER_DDL = "user_id LONG, first STRING, last STRING, location STRING"
_CATEGORY_DDL = "category STRING"
_RESOLUTION_DDL = "resolution_preference STRING"

REPORTS = (
    BUSIEST_USERS := Report(
        "query_1", rankings.busiest_users, _USER_DDL, "number_of_videos_watched"
    ),
    LOCATIONS := Report(
        "query_2", rankings.locations, "location STRING", "number_of_users"
    ),
    LOCAL_CATEGORIES := Report(
        "query_3", rankings.favourite_local_categories, _CATEGORY_DDL
    ),
    LENGTHS := Report(
        "query_4", rankings.duration_buckets, "video_duration STRING", "user_count"
    ),
    RECENT_HITS := Report(
        "query_5", rankings.recent_hits, "video_id LONG, title STRING"
    ),
    RESOLUTIONS := Report(
        "query_6", rankings.resolutions, _RESOLUTION_DDL, "user_count"
    ),
    NEGLECTED_CATEGORIES := Report(
        "query_7", rankings.neglected_categories, _CATEGORY_DDL
    ),
    MONTHS := Report("query_8", rankings.months, "month STRING"),
    CATEGORIES := Report(
        "query_9", rankings.categories, _CATEGORY_DDL, "number_of_users"
    ),
    OCCUPATIONS := Report("query_10", rankings.occupations, "occupation STRING"),
)


def run_reports(
    spark: SparkSession,
    categories_path: str,
    users_path: str,
    videos_path: str,
    history_path: str,
    output_dir: str,
    *,
    year: int = ViewCounts.year,
) -> DataFrame:
    """Write all ten viewing reports to ``statistical/query_1`` through ``query_10``.

    Returns the union of their rows: ``report``, ``position``, ``label`` and ``view_count``.
    """
    categories = read_table(spark, categories_path, schemas.CATEGORY)
    counts = ViewCounts(
        read_table(spark, history_path, schemas.VIEW),
        read_table(spark, users_path, schemas.USER),
        lookup_join(
            read_table(spark, videos_path, schemas.VIDEO), categories, "category"
        ),
        year,
    )
    counts.store()
    report_dfs = run_concurrently(
        spark, *(partial(r.publish, counts, output_dir) for r in REPORTS)
    )
    return union_by_name(*map(_to_overview_rows, REPORTS, report_dfs))


def read_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all published reports in the format returned by ``run_reports``."""
    return union_by_name(
        *(
            _to_overview_rows(report, report.read(spark, output_dir))
            for report in REPORTS
        )
    )


def _to_overview_rows(report: Report, lines: DataFrame) -> DataFrame:
    """Project a report onto the overview schema, using its first label column as ``label``."""
    return lines.select(
        lit(report.name).alias("report"),
        "position",
        col(lines.columns[1]).cast("string").alias("label"),
        col(report.measure).alias("view_count"),
    )
