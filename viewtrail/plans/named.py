"""Discover the packages' predefined queries and run them by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from viewtrail.sources.files import join_path
from viewtrail.sources.formats import write_parquet

Query = Callable[[SparkSession, str], DataFrame]

SITE_PACKAGES = (
    "affinity",
    "audience",
    "cleaning",
    "dimensions",
    "estimates",
    "graph",
    "learning",
    "plans",
    "reports",
    "streaming",
    "upkeep",
    "watchmodel",
)


def named_queries() -> dict[str, Query]:
    """Return the public functions of each ``queries`` module in ``SITE_PACKAGES``, by name."""
    queries = {}
    for package in SITE_PACKAGES:
        name = f"viewtrail.{package}.queries"
        functions = inspect.getmembers(
            importlib.import_module(name), inspect.isfunction
        )
        queries |= {
            n: f for n, f in functions if f.__module__ == name and not n.startswith("_")
        }
    return queries


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Run a named query on a site's data and write the result as Parquet under that name."""
    queries = named_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name}; choose from {', '.join(sorted(queries))}"
        )
    return write_parquet(queries[name](spark, data_dir), join_path(output_dir, name))
