"""Split each user's requested views across the low, mid and high affinity buckets."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit

from viewtrail import schemas
from viewtrail.functions.draws import standard_normal, uniform
from viewtrail.sources.files import check_input_outside_output, join_path
from viewtrail.sources.formats import read_table, write_csv

LOW_SHARE = 0.05
MID_SHARE = 0.35
DEFAULT_TOTAL = 100
# Standard deviation of the sampled totals, as a fraction of their mean.
TOTAL_SPREAD = 0.05

# Minimum and maximum percentage of a quota to allocate to the low and mid buckets.
LOW_PERCENT_RANGE = (0, 10)
MID_PERCENT_RANGE = (30, 40)


def get_requested_views(
    users: DataFrame, quotas: DataFrame, default: int = DEFAULT_TOTAL
) -> DataFrame:
    """Return each user's ``views_req_for_user``, or ``default`` if it is missing or negative."""
    if default < 0:
        raise ValueError(f"the default total must not be negative, got {default}")
    valid_quotas = quotas.filter(col("views_req_for_user") >= 0)
    requested_views = coalesce("views_req_for_user", lit(default)).alias(
        "views_req_for_user"
    )
    return (
        users.select("user_id")
        .join(valid_quotas, "user_id", "left")
        .select("user_id", requested_views)
    )


def split_by_shares(
    requested_views: DataFrame,
    low_share: float = LOW_SHARE,
    mid_share: float = MID_SHARE,
) -> DataFrame:
    """Split each total by fixed shares. Uses decimals so 35% of 180 is 63; floats would give 62."""
    low = Decimal(str(low_share))
    mid = Decimal(str(mid_share))
    if min(low, mid) < 0 or low + mid > 1:
        raise ValueError(
            f"the shares {low} and {mid} must not be negative or exceed 1 together"
        )
    return _split_into_buckets(requested_views, lit(low), lit(mid))


def split_at_random(requested_views: DataFrame, seed: int = 0) -> DataFrame:
    """Split each total by shares sampled per user from the allowed ranges."""

    def sample_share(bucket: str, min_pct: int, max_pct: int) -> Column:
        return (
            min_pct + (max_pct - min_pct) * uniform(seed, f"share/{bucket}", "user_id")
        ) / 100

    return _split_into_buckets(
        requested_views,
        sample_share("low", *LOW_PERCENT_RANGE),
        sample_share("mid", *MID_PERCENT_RANGE),
    )


def run_quota_build(
    spark: SparkSession,
    users_path: str,
    quotas_path: str,
    output_dir: str,
    *,
    low_share: float = LOW_SHARE,
    mid_share: float = MID_SHARE,
    default_total: int = DEFAULT_TOTAL,
) -> DataFrame:
    """Build a quota for every user and write the result as CSV to ``quotas``."""
    output_path = join_path(output_dir, "quotas")
    check_input_outside_output(spark, quotas_path, output_path)
    users = read_table(spark, users_path, schemas.USER)
    requested_views = get_requested_views(
        users, read_table(spark, quotas_path, schemas.QUOTA), default_total
    )
    return write_csv(
        split_by_shares(requested_views, low_share, mid_share), output_path
    )


def run_quota_draw(
    spark: SparkSession,
    users_path: str,
    output_dir: str,
    *,
    seed: int = 0,
    mean_total: int = DEFAULT_TOTAL,
) -> DataFrame:
    """Sample each user's total around the mean, split it randomly and write CSV to ``quotas``."""
    if mean_total < 0:
        raise ValueError(f"the mean total must not be negative, got {mean_total}")
    deviation = TOTAL_SPREAD * mean_total * standard_normal(seed, "total", "user_id")
    total = floor(F.abs(mean_total + deviation)).cast("int").alias("views_req_for_user")
    requested_views = read_table(spark, users_path, schemas.USER).select(
        "user_id", total
    )
    return write_csv(
        split_at_random(requested_views, seed), join_path(output_dir, "quotas")
    )


def _split_into_buckets(
    requested_views: DataFrame, low_share: Column, mid_share: Column
) -> DataFrame:
    total = col("views_req_for_user")
    low, mid = (floor(total * share).cast("int") for share in (low_share, mid_share))
    return requested_views.withColumns(
        {
            "views_from_low": low,
            "views_from_mid": mid,
            "views_from_high": total - low - mid,
        }
    )
