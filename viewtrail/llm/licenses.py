"""License detection by TF-IDF cosine similarity to templates, with directory-level inheritance.

Uses only built-in Spark functions. File contents are scanned once, and only the paths and the
candidate passages that could match a template are passed to the joins.
"""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    exists,
    explode,
    from_json,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from viewtrail.functions.measures import null_as_false, or_zero
from viewtrail.llm.columns import bind_once, text_or_empty
from viewtrail.llm.license_templates import ALL_RIGHTS_RESERVED, standard_templates
from viewtrail.operators.joins import lookup_join
from viewtrail.sources.scratch import materialize

MIN_COSINE = 0.6
# Maximum number of consecutive lines without a legal term that a header can span.
HEADER_GAP = 3
HEADER_MARGIN = 2
# Terms shared with a template needed to rule out chance matches like German "mit" or "x = [0, 1]".
DISTINCTIVE_TERMS = 3

# Maximum number of license families used to prefilter passages. Does not affect results.
_FAMILIES = 32
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_.](?!(py|js|ts|go|rs|c|h|java)$)[^/]*)?$"
)
# Used to merge scattered lines into a header and accept short statements. Not required for a match.
_LEGAL_STEMS = (
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "warrant",
    "liab",
    "damage",
    "public domain",
)
# Words, and version numbers without a trailing ".0".
_TOKEN_PATTERN = r"(\p{L}+|[0-9]+(?:\.[1-9][0-9]*)?)(?:\.0\b)?"


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Detect the license of each file, given rows with ``doc_id``, ``path`` and ``text``.

    Returns ``doc_id``, ``path`` and the match details. ``license`` is the best match in the file's
    own text, falling back to the license file (LICENSE, COPYING, etc.) in the nearest enclosing
    directory, then to null. ``origin`` records the source: ``header``, ``license_file``,
    ``inherited`` or ``none``. ``license_path`` is the matched file and ``cosine`` is its similarity
    score. An unmatched license file yields ``NOASSERTION``, which stops its directory from
    inheriting an ancestor's license.

    Any line can match. To avoid false positives from isolated words or numbers, a line without a
    legal term such as "license" must share three terms with the template, or half the terms of a
    short template.

    A license grant takes precedence over "all rights reserved" alone, and a match on a whole
    license file over a partial match. The highest cosine is preferred next, with ties broken by
    license and path in ascending order. Null text matches nothing, and null paths are excluded
    from inheritance. Duplicate rows are preserved, and other columns are ignored.
    """
    is_license_file = null_as_false(col("path").rlike(_LICENSE_FILE_PATTERN))
    templates = (
        standard_templates(files.sparkSession) if templates is None else templates
    )
    idf, vectors = _build_template_index(templates)
    passages = bind_once(
        _build_term_stats(idf, vectors),
        lambda term_stats: _extract_candidate_passages(
            text_or_empty(), is_license_file, term_stats, min_cosine
        ),
    )
    scanned = files.select(
        "doc_id",
        "path",
        monotonically_increasing_id().alias("file"),
        is_license_file.alias("is_license_file"),
        passages.alias("passages"),
    )
    listing = materialize(scanned, "legal-passages")
    matches = materialize(
        _best_matches(listing, idf, vectors, min_cosine), "license-matches"
    )

    has_own_license = col("license").isNotNull() | col("is_license_file")
    license_match = struct(
        coalesce("rank", lit(float("inf"))).alias("rank"),
        coalesce("license", lit("NOASSERTION")).alias("license"),
        col("path").alias("license_path"),
        "cosine",
    )
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    directory = bind_once(
        path_parts, lambda parts: F.slice(parts, 1, greatest(size(parts) - 1, lit(0)))
    )
    file_dirs = listing.drop("passages").withColumn("directory", directory)
    file_licenses = file_dirs.join(matches, "file", "left").withColumn(
        "own", when(has_own_license, license_match)
    )
    inherited = lookup_join(
        file_licenses,
        _resolve_inherited_licenses(file_dirs, file_licenses),
        "directory",
        probe=file_dirs,
    )
    origin = (
        when(col("is_license_file"), "license_file")
        .when(col("own").isNotNull(), "header")
        .when(col("nearest").isNotNull(), "inherited")
        .otherwise("none")
    )
    resolved = inherited.select(
        "doc_id",
        "path",
        coalesce("own", "nearest").alias("verdict"),
        origin.alias("origin"),
    )
    return resolved.select(
        "doc_id",
        "path",
        "verdict.license",
        "origin",
        "verdict.license_path",
        "verdict.cosine",
    )


def _has_legal_term(lowered: Column) -> Column:
    return exists(lit(list(_LEGAL_STEMS)), lambda stem: lowered.contains(stem))


def _build_term_stats(idf: DataFrame, vectors: DataFrame) -> Column:
    """Build a lookup of each template term's ``idf`` and ``peaks`` (maximum weight per family).

    A single maximum across all licenses would sum a passage's overlap with each of them, giving
    a bound so loose that most long lines of ordinary prose would pass the prefilter.
    """
    max_weights = (
        vectors.groupBy("term", "license")
        .agg(F.max("weight").alias("peak"))
        .join(idf, "term")
    )
    rows = max_weights.select(
        F.hash("term"), "term", "idf", "license", "peak"
    ).collect()
    family_ids = {
        name: i % _FAMILIES
        for i, name in enumerate(sorted({row.license for row in rows}))
    }
    num_families = min(len(family_ids), _FAMILIES)
    # Spark map lookups are linear scans, so hash the terms into many small maps.
    buckets: list[dict] = [{} for _ in range(len({row.term for row in rows}) + 1)]
    for term_hash, term, term_idf, name, max_weight in rows:
        entry = buckets[term_hash % len(buckets)].setdefault(
            term, {"idf": term_idf, "peaks": [0] * num_families}
        )
        entry["peaks"][family_ids[name]] = max(
            entry["peaks"][family_ids[name]], max_weight
        )
    schema = "array<map<string, struct<idf: double, peaks: array<double>>>>"
    return from_json(lit(json.dumps(buckets)), schema)


def _cosine_upper_bounds(passage: Column, term_stats: Column) -> Column:
    """Compute two upper bounds on a lowercase passage's cosine similarity to any template.

    ``share`` is the norm of its unit vector restricted to the template vocabulary, and ``ceiling``
    is its largest dot product with a family's maximum weights. Both are null if it has no terms.
    """

    def lookup(term: Column) -> Column:
        return get(term_stats, pmod(F.hash(term), size(term_stats)))[term]

    def make_accumulator(squared_norm: Column, products: Column) -> Column:
        return struct(squared_norm.alias("square"), products.alias("products"))

    def add_weight(acc: Column, weight: Column, max_weights: Column) -> Column:
        products = zip_with(
            acc.products,
            max_weights,
            lambda dot, max_weight: or_zero(dot) + weight * max_weight,
        )
        return make_accumulator(acc.square + weight * weight, products)

    def aggregate_bounds(terms: Column, known_terms: Column) -> Column:
        def add_term(acc: Column, term: Column) -> Column:
            tf = 1 + log(size(known_terms) - size(array_remove(known_terms, term)))
            return bind_once(
                tf * lookup(term).idf,
                lambda weight: add_weight(acc, weight, lookup(term).peaks),
            )

        def finalize(acc: Column) -> Column:
            # Each out-of-vocabulary term has a weight of at least 1.
            num_unknown = size(array_distinct(terms)) - size(
                array_distinct(known_terms)
            )
            return bind_once(
                sqrt(acc.square + num_unknown),
                lambda norm: struct(
                    try_divide(sqrt(acc.square), norm).alias("share"),
                    try_divide(or_zero(array_max(acc.products)), norm).alias("ceiling"),
                ),
            )

        initial = make_accumulator(lit(0.0), array().cast("array<double>"))
        return aggregate(array_distinct(known_terms), initial, add_term, finalize)

    def compute_bounds(terms: Column) -> Column:
        vocab_terms = F.filter(terms, lambda term: lookup(term).isNotNull())
        return bind_once(
            vocab_terms, lambda known_terms: aggregate_bounds(terms, known_terms)
        )

    return bind_once(
        regexp_extract_all(passage, lit(_TOKEN_PATTERN), 1), compute_bounds
    )


def _extract_candidate_passages(
    text: Column, is_license_file: Column, term_stats: Column, min_cosine: float
) -> Column:
    """Extract the headers and each line or run of lines that could reach ``min_cosine``.

    A run spans consecutive lines that are blank or mostly template terms, such as a line-wrapped
    notice. Only passages with an upper bound below ``min_cosine`` are pruned, so results are
    unaffected.
    """
    # Cosines are rounded to six decimal places before comparison.
    threshold = min_cosine - 1e-6

    def compute_bounds(passage: Column) -> Column:
        return _cosine_upper_bounds(passage, term_stats)

    def select_candidates(lines: Column, bounds: Column) -> Column:
        def mask_line(line: Column, bound: Column) -> Column:
            return when(bound.share < threshold, "\n").otherwise(line)

        runs = split(array_join(zip_with(lines, bounds, mask_line), " "), " ?\n[ \n]*")
        return concat(
            F.filter(lines, lambda _, i: bounds[i].ceiling >= threshold),
            F.filter(
                array_except(runs, lines),
                lambda run: compute_bounds(run).ceiling >= threshold,
            ),
        )

    def extract_from_lines(lowered: Column, lines: Column) -> Column:
        headers = when(
            is_license_file | _has_legal_term(lowered),
            _extract_headers(lines, is_license_file),
        )
        candidates = bind_once(
            transform(lines, compute_bounds),
            lambda bounds: select_candidates(lines, bounds),
        )
        return array_distinct(concat(headers.otherwise(array()), candidates))

    def extract_from_text(lowered: Column) -> Column:
        return bind_once(
            split(lowered, "\n"), lambda lines: extract_from_lines(lowered, lines)
        )

    return bind_once(lower(text), extract_from_text)


def _extract_headers(lines: Column, is_license_file: Column) -> Column:
    """Return the header with context lines (the full text for a license file), then without.

    The header consists of all lines with a legal term, anywhere in the file, and the short gaps
    between them. Context is included because a notice may start or end on a line without one.
    """

    def build_headers(legal_flags: Column) -> Column:
        def has_legal_line(
            index: Column, first_offset: int, last_offset: int
        ) -> Column:
            nearby_flags = [
                get(legal_flags, index + offset)
                for offset in range(first_offset, last_offset + 1)
            ]
            return array_contains(array(*nearby_flags), True)

        def in_header(_: Column, index: Column) -> Column:
            return has_legal_line(index, -HEADER_GAP, 0) & has_legal_line(
                index, 0, HEADER_GAP
            )

        def in_context(_: Column, index: Column) -> Column:
            return is_license_file | has_legal_line(
                index, -HEADER_MARGIN, HEADER_MARGIN
            )

        return array(
            *(array_join(F.filter(lines, f), "\n") for f in (in_context, in_header))
        )

    return bind_once(transform(lines, _has_legal_term), build_headers)


def _compute_term_frequencies(df: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear frequency ``tf`` of each ``term`` in the lowercase ``text``, by key."""
    term = explode(regexp_extract_all("text", lit(_TOKEN_PATTERN), 1)).alias("term")
    sublinear_tf = (1 + log(count("*"))).alias("tf")
    return df.select(*keys, term).groupBy(*keys, "term").agg(sublinear_tf)


def _build_template_index(templates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``idf`` of each ``term`` and each template's L2-normalized ``weight`` per term.

    Document frequency counts licenses, not files, so a match does not depend on which other files
    are scanned. Out-of-vocabulary terms get an ``idf`` of 1, the same as the most common terms.
    """
    unique_templates = (
        templates.select("license", lower("text").alias("text")).dropna().distinct()
    )
    with_ids = unique_templates.withColumn("template", xxhash64("text"))
    term_freqs = materialize(
        _compute_term_frequencies(with_ids, "license", "template"), "template-terms"
    )
    inverse_freq = term_freqs.select("license").distinct().count() / count_distinct(
        "license"
    )
    idf = materialize(
        term_freqs.groupBy("term").agg((1 + log(inverse_freq)).alias("idf")),
        "template-idf",
    )
    weight = col("tf") * col("idf")
    template_window = Window.partitionBy("license", "template")
    norm = sqrt(F.sum(weight * weight).over(template_window))
    num_terms = count("*").over(template_window).alias("size")
    vectors = term_freqs.join(idf, "term").select(
        "term", "license", "template", num_terms, (weight / norm).alias("weight")
    )
    return idf, materialize(vectors, "template-vectors")


def _best_matches(
    listing: DataFrame, idf: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Return each matched file's best ``license``, ``cosine`` and ``rank`` (lower is better)."""
    exploded = posexplode("passages").alias("passage", "text")
    is_whole_file = col("is_license_file") & (col("passage") == 0)
    flags = {"is_whole": is_whole_file, "is_legal": _has_legal_term(col("text"))}
    passages = listing.select("file", "is_license_file", exploded).withColumns(flags)
    term_freqs = materialize(
        _compute_term_frequencies(passages, "file", "passage", *flags), "passage-terms"
    )
    weight = col("tf") * coalesce("idf", lit(1.0))
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("file", "passage")))
    passage_vectors = lookup_join(term_freqs, idf, "term").withColumn(
        "own_weight", weight / norm
    )
    shared_terms = lookup_join(
        passage_vectors, vectors, "term", "inner", probe=term_freqs
    )
    similarities = shared_terms.groupBy(
        "file", "passage", *flags, "license", "template"
    ).agg(
        F.round(F.sum(col("own_weight") * col("weight")), 6).alias("cosine"),
        (count("*") >= least(lit(DISTINCTIVE_TERMS), F.max("size") / 2)).alias(
            "is_telling"
        ),
    )
    is_reserved = col("license") == ALL_RIGHTS_RESERVED
    rank = (is_reserved.cast("int") - col("cosine")).alias("rank")
    best = F.min(
        struct(is_reserved, ~col("is_whole"), rank, "license", "cosine")
    ).alias("best")
    candidates = similarities.filter(col("cosine") >= min_cosine)
    matches = candidates.filter(col("is_whole") | col("is_legal") | col("is_telling"))
    return (
        matches.groupBy("file")
        .agg(best)
        .select("file", "best.rank", "best.license", "best.cosine")
    )


def _resolve_inherited_licenses(
    file_dirs: DataFrame, file_licenses: DataFrame
) -> DataFrame:
    """Return the ``nearest`` license file's match for each ``directory`` covered by one.

    Directories are deduplicated first, so ancestors are looked up once per directory, not per file.
    """
    licenses_by_dir = file_licenses.filter("is_license_file").groupBy(
        col("directory").alias("ancestor")
    )
    licensed_dirs = materialize(
        licenses_by_dir.agg(F.min("own").alias("verdict")), "licensed-directories"
    )
    directories = materialize(
        file_dirs.select("directory").dropna().distinct(), "directories"
    )
    depths = directories.withColumn(
        "depth", explode(sequence(lit(0), size("directory")))
    )
    ancestors = depths.withColumn("ancestor", F.slice("directory", 1, col("depth")))
    matches_by_dir = lookup_join(ancestors, licensed_dirs, "ancestor", "inner").groupBy(
        "directory"
    )
    return materialize(
        matches_by_dir.agg(max_by("verdict", "depth").alias("nearest")), "inherited"
    )
