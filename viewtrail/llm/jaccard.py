"""Exact Jaccard self-join on word shingles, and clustering of the resulting near-duplicates.

1. Documents with identical shingle sets form one equivalence class, and a prefilter drops those
   that cannot have a match.
2. A match must appear in T of a document's posting lists, so it appears in at least one that is
   not among the T - 1 longest. These short lists assign documents to *cells* (candidate blocks);
   every similar pair shares a cell.
3. Each cell is searched with DivideSkip, split into tiles if it is too large for one task.

Shingles are compared by their 64-bit hashes. Throughout this module, null or blank text has no
shingles and matches nothing. Rows with the same ``doc_id`` count as one document, with one of their
texts chosen deterministically. Rows with a null id are not compared, and other columns are ignored.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from viewtrail.llm.columns import pack_row, unpack_row
from viewtrail.llm.divide_skip import find_similar_pairs
from viewtrail.llm.joins import lookup_by_row_count
from viewtrail.llm.shingles import (
    SimilarityConfig,
    classify_sets,
    get_candidate_sets,
    row_key,
)
from viewtrail.operators.components import connected_components
from viewtrail.operators.joins import lookup_join, repartition_for_compute
from viewtrail.operators.ranking import first_per_group
from viewtrail.sources.scratch import drop_materialized, materialize

# Approximate number of shingles per chunk of a cell. A tile holds at most two chunks.
CHUNK_SHINGLES = 250_000

_LINK_SCHEMA = pa.schema(
    dict.fromkeys(["left_id", "right_id", "overlap", "union"], pa.int64())
)
_TILE_KEYS = ("cell", "chunk", "other_chunk")


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return each document's equivalence class and all similar pairs of classes.

    The first DataFrame has ``doc_id``, ``n_shingles`` and ``class_id``, the lowest id with the same
    shingle set. The second has ``left_id`` < ``right_id`` and their ``overlap`` and ``union``
    sizes. It grows quadratically with the size of a near-duplicate cluster; use
    ``jaccard_components`` to avoid this.
    """
    classes = classify_sets(docs, similarity)
    shingle_sets = get_candidate_sets(docs, classes, similarity)
    members = _get_cell_members(shingle_sets, similarity.ratio).withColumn(
        "group", col("doc_id")
    )
    paired_chunk = explode(sequence(lit(0), col("chunks") - 1))
    chunk_pair = [_hash_chunk_id("chunks"), "partner"]
    tiles = members.withColumn("partner", paired_chunk).withColumns(
        {"chunk": least(*chunk_pair), "other_chunk": greatest(*chunk_pair)}
    )
    pairs = _find_links_in_tiles(
        tiles, shingle_sets, similarity.ratio, spanning=False
    ).distinct()
    return classes.select("doc_id", "n_shingles", "class_id"), pairs


def jaccard_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``class_id`` for each ``doc_id``.

    ``component_id`` is the lowest id in the document's connected component, including its own.
    Already connected pairs are skipped, so the cost per near-duplicate cluster is roughly linear.
    """
    return _compute_components(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", "class_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per component, with the lowest id. All rows with a null id are kept."""
    is_canonical = col("doc_id") == col("component_id")
    duplicates = _compute_components(docs, similarity).filter(
        ~is_canonical | (col("n_rows") > 1)
    )
    decisions = materialize(
        duplicates.select("doc_id", is_canonical.alias("is_first")), "verdicts"
    )
    keyed_docs = pack_row(docs).withColumn("doc_id", col("row.doc_id").cast("long"))
    deduplicated = lookup_by_row_count(
        keyed_docs, decisions.select("doc_id"), "doc_id", "anti"
    )
    repeated_ids = decisions.filter("is_first").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_rows = lookup_by_row_count(keyed_docs, repeated_ids, "doc_id", "semi")
        deduplicated = deduplicated.unionByName(
            first_per_group(repeated_rows, ["doc_id"], [row_key("row.text")])
        )
    return unpack_row(deduplicated)


def _compute_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    classes = classify_sets(docs, similarity)
    shingle_sets = get_candidate_sets(docs, classes, similarity)
    members = _get_cell_members(shingle_sets, similarity.ratio)

    def find_edges(tiles: DataFrame) -> DataFrame:
        return _find_links_in_tiles(
            tiles, shingle_sets, similarity.ratio, spanning=True
        ).select("left_id", "right_id")

    roots = connected_components(find_edges(_build_centre_tiles(members)))
    multi_chunk_members = members.filter(col("chunks") > 1)
    if not multi_chunk_members.isEmpty():
        roots = connected_components(
            roots.union(
                find_edges(_build_unconnected_tiles(multi_chunk_members, roots))
            )
        )
    drop_materialized(shingle_sets, members)
    with_roots = lookup_join(
        classes, roots.withColumnRenamed("node", "class_id"), "class_id"
    )
    return with_roots.withColumn("component_id", coalesce("root", "class_id"))


def _assign_candidate_cells(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each document to the cells of its short posting lists, with ``size`` and ``reach``.

    Posting lists are ordered by length and then by their lowest id, which is also their cell id.
    ``reach`` is an upper bound on the overlap with any document first encountered in this cell.
    """
    postings = shingle_sets.select(
        "doc_id", F.size("shingles").alias("size"), explode("shingles")
    )
    postings = postings.withColumnRenamed("col", "shingle")
    posting_stats = postings.groupBy("shingle").agg(
        count("*").alias("length"), F.min("doc_id").alias("cell")
    )
    shared_postings = lookup_join(
        postings, posting_stats.filter(col("length") > 1), "shingle", "inner"
    )
    shingle_counts = shared_postings.groupBy("doc_id", "size", "length", "cell").count()
    longest_first_window = Window.partitionBy("doc_id").orderBy(
        desc("length"), desc("cell")
    )
    overlap_bounds = shingle_counts.withColumn(
        "reach", F.sum("count").over(longest_first_window)
    )
    size = col("size").cast("long")
    candidates = overlap_bounds.filter(
        threshold.denominator * col("reach") >= threshold.numerator * size
    )
    return candidates.groupBy("doc_id", size.alias("size"), "cell").agg(
        F.max("reach").alias("reach")
    )


def _get_cell_members(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``doc_id``, ``chunks`` and ``centre`` for each ``cell`` that may hold a similar pair.

    The centre is the member that shares the largest fraction of its shingles. A cell is pruned if
    one with a lower id contains all its members. A member is pruned if it cannot meet the minimum
    overlap with any other member.
    """
    doc_window = Window.partitionBy("doc_id")
    min_cell = F.min("cell").over(doc_window)
    # A document's lowest cell may replace its other cells, so it takes their highest overlap bound.
    max_overlap = when(
        col("cell") == min_cell, F.max("reach").over(doc_window)
    ).otherwise(col("reach"))
    with_min_cell = _assign_candidate_cells(shingle_sets, threshold).withColumns(
        {"home": min_cell, "reach": max_overlap}
    )
    assignments = materialize(with_min_cell, "cells")
    centrality = struct(col("reach") / col("size"), "doc_id")
    cell_stats = assignments.groupBy("cell").agg(
        count("*").alias("members"),
        ((F.min("home") == F.max("home")) & (F.max("home") < col("cell"))).alias(
            "is_covered"
        ),
        F.min("size").alias("least_size"),
        ceil(F.sum("size") / CHUNK_SHINGLES).alias("chunks"),
        F.max(centrality)["doc_id"].alias("centre"),
    )
    candidate_cells = cell_stats.filter((col("members") > 1) & ~col("is_covered"))
    numerator, denominator = threshold.as_integer_ratio()
    can_match = (numerator + denominator) * col("reach") >= numerator * (
        col("size") + col("least_size")
    )
    members = lookup_join(assignments, candidate_cells, "cell", "inner").filter(
        can_match
    )
    n_chunks = least("chunks", "members").cast("int").alias("chunks")
    return materialize(members.select("cell", "doc_id", n_chunks, "centre"), "members")


def _hash_chunk_id(count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), col(count_col)).cast("int")


def _build_centre_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per chunk, replicating the centre so near-duplicates connect through it."""
    is_centre = col("doc_id") == col("centre")
    all_chunks = sequence(lit(0), col("chunks") - 1)
    chunk = explode(
        when(is_centre, all_chunks).otherwise(array(_hash_chunk_id("chunks")))
    )
    with_chunks = members.withColumn("chunk", chunk)
    return with_chunks.withColumns(
        {"other_chunk": col("chunk"), "group": col("doc_id")}
    )


def _build_unconnected_tiles(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Build tiles pairing members not yet connected to the centre with every chunk of the cell."""
    with_roots = lookup_join(members, roots.toDF("doc_id", "root"), "doc_id")
    with_roots = lookup_join(
        with_roots, roots.toDF("centre", "centre_root"), "centre", probe=members
    )
    component_id = coalesce("root", "doc_id")
    is_unconnected = component_id != coalesce("centre_root", "centre")
    flagged = materialize(
        with_roots.withColumns({"group": component_id, "is_stray": is_unconnected}),
        "strays",
    )
    unconnected_fraction = avg(col("is_stray").cast("int"))
    chunk_counts = flagged.groupBy("cell").agg(
        ceil(unconnected_fraction * F.max("chunks")).cast("int").alias("strays")
    )
    with_counts = lookup_join(
        flagged, chunk_counts.filter(col("strays") > 0), "cell", "inner"
    )

    def replicate_to_tiles(
        df: DataFrame,
        chunk_col: str,
        count_col: str,
        other_chunk_col: str,
        other_count_col: str,
    ) -> DataFrame:
        other_chunk = explode(sequence(lit(0), col(other_count_col) - 1))
        return df.withColumn(chunk_col, _hash_chunk_id(count_col)).withColumn(
            other_chunk_col, other_chunk
        )

    queries = replicate_to_tiles(
        with_counts.filter("is_stray"), "chunk", "strays", "other_chunk", "chunks"
    )
    return queries.unionByName(
        replicate_to_tiles(with_counts, "other_chunk", "chunks", "chunk", "strays")
    )


def _find_links_in_tiles(
    tiles: DataFrame, shingle_sets: DataFrame, threshold: Fraction, spanning: bool
) -> DataFrame:
    """Find similar pairs across different groups in each tile, starting from its centre."""

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_centre", "descending"), ("doc_id", "ascending")])
        doc_ids = tile["doc_id"].to_pylist()
        members = [shingles.values.to_numpy() for shingles in tile["shingles"]]
        pairs = [
            (
                *sorted([doc_ids[a], doc_ids[b]]),
                overlap,
                len(members[a]) + len(members[b]) - overlap,
            )
            for a, b, overlap in find_similar_pairs(
                members, tile["group"].to_pylist(), threshold, spanning
            )
        ]
        return pa.Table.from_struct_array(pa.array(pairs, pa.struct(_LINK_SCHEMA)))

    is_centre = (col("doc_id") == col("centre")).alias("is_centre")
    with_shingles = lookup_join(
        tiles.select(*_TILE_KEYS, "doc_id", "group", is_centre),
        shingle_sets,
        "doc_id",
        "inner",
    )
    output_schema = ", ".join(f"`{name}` long" for name in _LINK_SCHEMA.names)
    return (
        repartition_for_compute(with_shingles, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(search_tile, output_schema)
    )
