"""Helpers for building struct columns."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, struct


def struct_of(**fields: object) -> Column:
    """Build a struct from columns and literals, using the keywords as field names."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))
