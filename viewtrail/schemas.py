"""Schemas of the tables shared between jobs. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by the nullable ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


USER = build_schema(
    user_id=LONG,
    join_date=TIME,
    first=TEXT,
    last=TEXT,
    age=INT,
    gender=TEXT,
    occupation=TEXT,
    location=TEXT,
    lat=DOUBLE,
    long=DOUBLE,
    location_bias=DOUBLE,
    toleration_level=DOUBLE,
    resolution_preference=TEXT,
    interest=TEXT,
    url=TEXT,
)

VIDEO = build_schema(
    video_id=LONG,
    title=TEXT,
    country=TEXT,
    lat=DOUBLE,
    long=DOUBLE,
    duration_bucket=TEXT,
    duration=INT,
    category=TEXT,
    max_available_resolution=TEXT,
    posted_on=TIME,
    url=TEXT,
)

CATEGORY = build_schema(category=TEXT, target_age=INT, sd=DOUBLE)

QUOTA = build_schema(
    user_id=LONG,
    views_req_for_user=INT,
    views_from_low=INT,
    views_from_mid=INT,
    views_from_high=INT,
)

VIEW = build_schema(
    wh_user_id=LONG, wh_video_id=LONG, view_date=DATE, view_duration=DOUBLE
)
LOGGED_VIEW = build_schema(VIEW, loaded_at=TIME)

DELIVERED_LINE = build_schema(line_id=LONG, loaded_at=TIME, line=TEXT)
DELIVERED_VIDEO = build_schema(
    row_id=LONG, loaded_at=TIME, **dict.fromkeys(VIDEO.names, TEXT)
)
DOCUMENT = build_schema(document_id=LONG, body=TEXT)
