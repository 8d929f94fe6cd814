"""Parse and validate raw video rows, recording the reason for every rejected row.

Rows are rejected only for a missing field or invalid URL. Unparseable numbers and dates become null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lower, when

from viewtrail.functions.measures import null_as_false
from viewtrail.functions.parsing import (
    parse_date_or_timestamp,
    parse_decimal,
    parse_exported_integer,
)
from viewtrail.operators.rules import Rules, first_failed_rule
from viewtrail.schemas import VIDEO
from viewtrail.sources.deliveries import read_video_rows
from viewtrail.sources.files import join_path
from viewtrail.sources.folds import latest_record_spec
from viewtrail.sources.formats import is_parquet, write_csv_all, write_parquet
from viewtrail.sources.scratch import materialize

# A valid video URL must contain this substring.
VIDEO_URL_PREFIX = "http://video.example/videoId"


def build_video_rules(url_mark: str = VIDEO_URL_PREFIX) -> Rules:
    """Build the validation rules for a raw video row, in reporting order."""
    return {"missing": _missing_fields() == "", "url": col("url").contains(url_mark)}


def get_valid_videos(
    raw_videos: DataFrame, url_mark: str = VIDEO_URL_PREFIX
) -> DataFrame:
    """Return the valid rows as typed videos, with ``row_id`` and ``loaded_at``."""
    return raw_videos.filter(
        first_failed_rule(build_video_rules(url_mark)).isNull()
    ).withColumns(
        {
            "video_id": parse_exported_integer(col("video_id")),
            "lat": parse_decimal(col("lat")),
            "long": parse_decimal(col("long")),
            "duration_bucket": lower("duration_bucket"),
            "duration": parse_exported_integer(col("duration"), "int"),
            "posted_on": parse_date_or_timestamp(col("posted_on")),
        }
    )


def get_rejected_videos(
    raw_videos: DataFrame, url_mark: str = VIDEO_URL_PREFIX
) -> DataFrame:
    """Return the invalid raw rows with their first failed ``rule`` and ``missing_fields``."""
    reason_cols = {
        "rule": first_failed_rule(build_video_rules(url_mark)),
        "missing_fields": _missing_fields(),
    }
    return raw_videos.withColumns(reason_cols).filter(col("rule").isNotNull())


def run_video_cleaning(
    spark: SparkSession,
    rows_path: str,
    output_dir: str,
    *,
    url_mark: str = VIDEO_URL_PREFIX,
    latest_dir: str | None = None,
) -> DataFrame:
    """Validate raw video rows and write the valid videos as CSV to ``video``.

    The files omit the row index; the returned rows keep ``row_id`` to distinguish duplicates.
    If ``latest_dir`` is set, also write the latest record for each video there.
    """
    videos = materialize(
        get_valid_videos(read_video_rows(spark, rows_path), url_mark), "videos"
    )
    # Multiline records are read separately, so sort to restore the input order.
    ordered_videos = (
        videos if is_parquet(spark, rows_path) else videos.orderBy("row_id")
    )
    outputs = {join_path(output_dir, "video"): ordered_videos}
    if latest_dir:
        outputs[latest_dir] = latest_record_spec("video_id", "row_id")(
            videos.dropna(subset="video_id")
        )
    write_csv_all({path: df.select(*VIDEO.names) for path, df in outputs.items()})
    return videos.select("row_id", *VIDEO.names)


def run_video_quarantine(
    spark: SparkSession,
    rows_path: str,
    output_dir: str,
    *,
    url_mark: str = VIDEO_URL_PREFIX,
) -> DataFrame:
    """Write rejected video rows, with their first failed rule, to ``video_quarantine``."""
    rejected = get_rejected_videos(read_video_rows(spark, rows_path), url_mark)
    return write_parquet(rejected, join_path(output_dir, "video_quarantine"))


def _missing_fields() -> Column:
    """Return the comma-separated names of the null or empty fields."""
    return concat_ws(
        ",", *(when(~null_as_false(col(name) != ""), name) for name in VIDEO.names)
    )
