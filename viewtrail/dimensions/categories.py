"""Build the category dimension from the nested JSON lists that the site publishes."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    format_string,
    from_json,
    inline,
    schema_of_variant,
    size,
    substring,
    upper,
)

from viewtrail import schemas
from viewtrail.operators.joins import lookup_join
from viewtrail.sources.deliveries import read_documents
from viewtrail.sources.files import check_input_outside_output, join_path
from viewtrail.sources.formats import read_table, write_csv
from viewtrail.sources.scratch import materialize

# Titles that are not categories: the empty string, and a video format included in the lists.
IGNORED_TITLES = ("", "Shorts")
CODE_LENGTH = 4

_LIST_SCHEMA = "kind STRING, etag STRING, items ARRAY<STRING>"
_ENVELOPE_SCHEMA = "list STRING, alone ARRAY<STRING>, complete BOOLEAN"
_ITEM_SCHEMA = "kind STRING, etag STRING, id STRING, snippet STRUCT<channelId: STRING, title: VARIANT>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

log = logging.getLogger(__name__)


def parse_category_titles(documents: DataFrame) -> DataFrame:
    """Extract the distinct ``category`` titles from documents that are complete, valid JSON.

    Spark's parser returns partial results on error and ignores trailing text. Each body is
    therefore wrapped in an envelope, as both a field and an array element, whose last field is
    parsed only if the body is a single complete value. Items are parsed individually, so a
    malformed item does not affect the others. A title must be a JSON string.
    """
    envelope = format_string('{"list":%1$s,"alone":[%1$s],"complete":true}', "body")
    parsed = documents.select(
        inline(array(from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)))
    )
    valid_docs = parsed.filter(col("complete") & (size("alone") == 1))
    items = valid_docs.select(
        explode(from_json("list", _LIST_SCHEMA)["items"]).alias("item")
    )
    title = from_json("item", _ITEM_SCHEMA)["snippet"]["title"]
    valid_items = items.filter(schema_of_variant(title) == "STRING")
    titles = valid_items.select(title.cast("string").alias("category"))
    return titles.filter(~col("category").isin(*IGNORED_TITLES)).distinct()


def create_category_dimension(documents: DataFrame, audiences: DataFrame) -> DataFrame:
    """Return each listed category with its short code, code collision flag and target audience."""
    code = upper(substring("category", 1, CODE_LENGTH))
    categories = materialize(
        parse_category_titles(documents).withColumn("cat_code", code), "categories"
    )
    collision_flags = categories.groupBy("cat_code").agg(
        (count("*") > 1).alias("code_clash")
    )
    enriched = lookup_join(categories, collision_flags, "cat_code").join(
        audiences, "category", "left"
    )
    return enriched.select("category", "cat_code", "code_clash", "target_age", "sd")


def run_category_build(
    spark: SparkSession, documents_path: str, categories_path: str, output_dir: str
) -> DataFrame:
    """Write the sorted category dimension as CSV to ``categories``.

    Categories with colliding codes are kept and also listed in ``category_code_clashes``.
    """
    output_path = join_path(output_dir, "categories")
    check_input_outside_output(spark, categories_path, output_path)
    dimension = create_category_dimension(
        read_documents(spark, documents_path),
        read_table(spark, categories_path, schemas.CATEGORY),
    )
    written = write_csv(dimension.orderBy("category"), output_path)
    collisions_path = join_path(output_dir, "category_code_clashes")
    collisions = write_csv(
        written.filter("code_clash").select("cat_code", "category"), collisions_path
    )
    if not collisions.isEmpty():
        log.warning(
            "some categories share a code; they are listed in %s", collisions_path
        )
    return written
