"""Builders for small test tables. All users, videos and views in the tests are synthetic."""

import csv
import datetime
import io
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewtrail.cleaning.users import USER_FIELDS
from viewtrail.sources.site import Site

BASE_TIMESTAMP = datetime.datetime(2022, 3, 10, 12)
USER_HEADER = "," + ",".join(USER_FIELDS)


def day(offset: int) -> datetime.date:
    """Return the date ``offset`` days after Monday, 4 January 2021."""
    return datetime.date(2021, 1, 4) + datetime.timedelta(days=offset)


def hours_later(hours: int) -> datetime.datetime:
    return BASE_TIMESTAMP + datetime.timedelta(hours=hours)


def user(user_id, **changes) -> dict:
    return {
        "user_id": user_id,
        "join_date": datetime.datetime(2010, 3, 4, 5, 6, 7),
        "first": "Ann",
        "last": "Lee",
        "age": 30,
        "gender": "F",
        "occupation": "Nurse",
        "location": "US",
        "lat": 39.5,
        "long": -100.25,
        "location_bias": 0.25,
        "toleration_level": 0.5,
        "resolution_preference": "HD",
        "interest": "Music",
        "url": f"http://video.example/user={user_id}",
    } | changes


def video(video_id, **changes) -> dict:
    return {
        "video_id": video_id,
        "title": f"Episode {video_id}",
        "country": "US",
        "lat": 39.5,
        "long": -100.25,
        "duration_bucket": "short",
        "duration": 8,
        "category": "Music",
        "max_available_resolution": "720p",
        "posted_on": datetime.datetime(2019, 5, 6, 7, 8, 9),
        "url": f"http://video.example/videoId={video_id}",
    } | changes


def view(
    user_id, video_id, view_date=day(0), minutes=1.5, loaded_at=BASE_TIMESTAMP
) -> tuple:
    return user_id, video_id, view_date, minutes, loaded_at


def csv_line(fields: Iterable) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def user_line(user_id, **changes) -> str:
    fields = user(user_id, **changes)
    return csv_line([0, *(fields[name] for name in USER_FIELDS)])


def video_row(row_id, video_id, loaded_at=BASE_TIMESTAMP, **changes) -> dict:
    fields = {
        name: v if v is None else str(v)
        for name, v in video(video_id, **changes).items()
    }
    return {"row_id": row_id, "loaded_at": loaded_at, **fields}


def raw_line_rows(lines: Iterable[str]) -> list[tuple]:
    return [(line_id, BASE_TIMESTAMP, line) for line_id, line in enumerate(lines)]


def to_arrow_table(rows: Iterable, schema: StructType) -> pa.Table:
    """Build an Arrow table from rows given as dicts or tuples."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable, schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_table(path: Path | str, rows: Iterable, schema: StructType) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, schema), path)
    return str(path)


def write_dataset(data_dir: Path, **rows_by_table: Iterable) -> str:
    """Write all site tables to ``data_dir``. Tables that are not specified are written empty."""
    for name, table in vars(Site(None, str(data_dir))).items():
        write_table(table.path, rows_by_table.pop(name, []), table.schema)
    assert not rows_by_table, f"unknown tables {list(rows_by_table)}"
    return str(data_dir)


def read_csv_rows(csv_dir: Path) -> list[list[str]]:
    """Read the records of all CSV files in a directory, including each file's header."""
    records = []
    for path in sorted(Path(csv_dir).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.reader(csv_file)
    return records
