"""Parse and validate raw user CSV lines, recording the reason for every rejected line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, isnull, lit, when, year
from pyspark.sql.types import StructType

from viewtrail.functions.parsing import (
    parse_decimal,
    parse_timestamp,
    split_csv_lines,
    parse_integer,
)
from viewtrail.operators.rules import Rules, count_violations, first_failed_rule
from viewtrail.schemas import DELIVERED_LINE, USER
from viewtrail.sources.deliveries import read_lines
from viewtrail.sources.files import join_path
from viewtrail.sources.folds import latest_record_spec
from viewtrail.sources.formats import write_csv_all, write_parquet
from viewtrail.sources.scratch import materialize

# Field order of a raw line, after the leading row index.
USER_FIELDS = (
    "join_date",
    "first",
    "last",
    "age",
    "gender",
    "occupation",
    "location",
    "lat",
    "long",
    "user_id",
    "location_bias",
    "toleration_level",
    "resolution_preference",
    "interest",
    "url",
)
CLEAN_USER_SCHEMA = StructType(
    [DELIVERED_LINE["line_id"], *(USER[name] for name in USER_FIELDS)]
)

# Validation constraints, and the substring that identifies a header line.
USER_URL_PREFIX = "http://video.example/user="
LOCATIONS = ("Canada", "US", "UK")
GENDERS = ("M", "F", "O", "MALE", "Female", "f", "FEMALE")
AGE_RANGE = (5, 80)
JOINED_BEFORE_YEAR = 2020
HEADER_MARKER = "toleration_level"

STATUS_CLEAN = "clean"
STATUS_HEADER = "header"


def build_user_rules(url_mark: str = USER_URL_PREFIX) -> Rules:
    """Build the validation rules for a split user line, in reporting order.

    The fields of a malformed line are unreliable, so it fails only the ``shape`` rule.
    """
    bias, tolerance = (
        parse_decimal(col(c)) for c in ("location_bias", "toleration_level")
    )
    field_rules = {
        "empty": ~greatest(*(isnull(name) for name in USER_FIELDS)),
        "url": col("url").contains(url_mark),
        "bias": bias.between(0, 1) & tolerance.between(0, 1),
        "location": col("location").isin(*LOCATIONS),
        "age": parse_integer(col("age")).between(*AGE_RANGE),
        "join_date": year(parse_timestamp(col("join_date"))) < JOINED_BEFORE_YEAR,
        "gender": col("gender").isin(*GENDERS),
    }
    has_valid_shape = col("well_shaped")
    return {"shape": has_valid_shape} | {
        name: ~has_valid_shape | rule for name, rule in field_rules.items()
    }


def validate_user_lines(lines: DataFrame, url_mark: str = USER_URL_PREFIX) -> DataFrame:
    """Parse each line and add a ``status``: header, clean or the first failed rule."""
    status = coalesce(first_failed_rule(build_user_rules(url_mark)), lit(STATUS_CLEAN))
    decimal_cols = ("lat", "long", "location_bias", "toleration_level")
    parsed = _split_user_lines(lines).withColumns(
        {
            "status": when(_is_header(), STATUS_HEADER).otherwise(status),
            "join_date": parse_timestamp(col("join_date")),
            "age": parse_integer(col("age"), "int"),
            "user_id": parse_integer(col("user_id")),
            **{name: parse_decimal(col(name)) for name in decimal_cols},
        }
    )
    return parsed.select("line_id", "loaded_at", "line", "status", *USER_FIELDS)


def get_valid_users(validated: DataFrame) -> DataFrame:
    """Return the typed users that passed validation, with ``line_id`` and ``loaded_at``."""
    return validated.filter(col("status") == STATUS_CLEAN).drop("line", "status")


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, each with its first failed ``rule``."""
    rejected = validated.filter(~col("status").isin(STATUS_CLEAN, STATUS_HEADER))
    return rejected.select("line_id", "loaded_at", col("status").alias("rule"), "line")


def count_rule_violations(
    lines: DataFrame, url_mark: str = USER_URL_PREFIX
) -> DataFrame:
    """Count, per batch and rule, the lines that fail the rule and those that fail only it."""
    records = _split_user_lines(lines.filter(~_is_header()))
    counts = count_violations(records, build_user_rules(url_mark), "loaded_at")
    return counts.withColumnRenamed("row_count", "line_count")


def run_user_cleaning(
    spark: SparkSession,
    lines_path: str,
    output_dir: str,
    *,
    url_mark: str = USER_URL_PREFIX,
    latest_dir: str | None = None,
) -> DataFrame:
    """Validate raw user lines and write the valid users as CSV to ``user``.

    If ``latest_dir`` is set, also write the latest record for each user there.
    """
    users = get_valid_users(
        validate_user_lines(read_lines(spark, lines_path), url_mark)
    )
    latest_output = {}
    if latest_dir:
        users = materialize(users, "users")
        latest_users = latest_record_spec("user_id", "line_id")(
            users.dropna(subset="user_id")
        )
        latest_output[latest_dir] = latest_users.select(*USER.names)
    return write_csv_all(
        {
            join_path(output_dir, "user"): users.select(*CLEAN_USER_SCHEMA.names),
            **latest_output,
        }
    )[0]


def run_user_quarantine(
    spark: SparkSession,
    lines_path: str,
    output_dir: str,
    *,
    url_mark: str = USER_URL_PREFIX,
) -> DataFrame:
    """Write rejected user lines, with their first failed rule, to ``user_quarantine``."""
    rejected = get_rejected_lines(
        validate_user_lines(read_lines(spark, lines_path), url_mark)
    )
    return write_parquet(rejected, join_path(output_dir, "user_quarantine"))


def _split_user_lines(lines: DataFrame) -> DataFrame:
    return split_csv_lines(lines, ["index", *USER_FIELDS])


def _is_header() -> Column:
    return col("line").contains(HEADER_MARKER)
