"""Sanitizing personal data and the words that give it away (after Sánchez and Batet, JASIST 2016).

Masking an address is of little use while its owner's name stands next to it. A term's
*disclosure* of an entity is their pointwise mutual information over the corpus, divided by the
entity's information content: 0 for an unrelated term, and 1 for one that never occurs without it.
Everything here runs on built-in functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    format_string,
    lit,
    log,
    lower,
    map_contains_key,
    map_from_entries,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from viewtrail.llm.columns import (
    TERM_PATTERN,
    pack_row,
    extract_terms,
    text_or_empty,
    unpack_row,
)
from viewtrail.llm.entities import (
    PII_ENTITY_TYPES,
    EntityType,
    find_match_spans,
    may_contain_entity,
    mentions,
    replace_spans,
)
from viewtrail.llm.joins import lookup_by_row_count, is_broadcastable
from viewtrail.operators.joins import tiled_join, lookup_join, repartition_for_compute
from viewtrail.sources.scratch import materialize

TERM_KIND = "term"

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, replacement: string>>"


@dataclass(frozen=True)
class RedactionConfig:
    """What to protect, and from how much disclosure.

    A term co-occurs with an entity if one text holds both, however far apart. A single text is
    enough, and copies of it add nothing. A term is generalized from one disclosure on and removed
    from a higher one.
    """

    kinds: Sequence[EntityType] = PII_ENTITY_TYPES
    generalize_from: float = 0.8
    remove_from: float = 1.0


def sanitize(
    docs: DataFrame,
    protection: RedactionConfig = RedactionConfig(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Replace ``text`` by its sanitized form, and add the ``spans`` of the original that changed.

    An entity becomes its kind, as in ``[EMAIL]``. In texts that mention one, each revealing term
    is removed or generalized: to the ``broader`` term that ``taxonomy`` lists for that ``term`` if
    this reveals nothing itself, else to ``[NAME]``, ``[NUMBER]`` or ``[WORD]``. Spans have
    ``kind``, ``start``, ``end`` and ``replacement``, and are ordered by kind, then start.

    Texts without a mention stay as they are, null ones too. Every row is kept, but equal texts
    count as one document. No id is needed, and a column named ``spans`` is replaced.
    """
    return unpack_row(
        _sanitize_rows(docs, protection, taxonomy), text=col("text"), spans=col("spans")
    )


def redact(
    docs: DataFrame, protection: RedactionConfig = RedactionConfig()
) -> DataFrame:
    """``docs`` with the same columns in the same order, and only ``text`` sanitized."""
    sanitized = _sanitize_rows(docs, protection, None)
    return unpack_row(
        sanitized.select(col("row").withField("text", col("text")).alias("row"))
    )


def term_disclosures(
    docs: DataFrame, protection: RedactionConfig = RedactionConfig()
) -> DataFrame:
    """Each ``term`` that co-occurs with an entity, and its highest ``disclosure`` of any."""
    return _compute_disclosures(docs, _materialize_candidates(docs, protection))


def _materialize_candidates(docs: DataFrame, protection: RedactionConfig) -> DataFrame:
    """Store the rows that may mention an entity, which also fixes a ``number`` for each."""
    found = mentions(text_or_empty("row.text"), protection.kinds)
    suspects = pack_row(
        docs.filter(may_contain_entity(text_or_empty(), protection.kinds))
    )
    numbered = suspects.withColumn("number", monotonically_increasing_id())
    return materialize(numbered.withColumn("mentions", found), "suspects")


def _compute_disclosures(
    docs: DataFrame, suspects: DataFrame, least: float = float("-inf")
) -> DataFrame:
    """Each ``term`` whose highest ``disclosure`` is at least ``least``.

    A pair is not counted if it would fall short even with the rarer of the two always beside the
    other. The pairs of a text with many entities and terms are shared among tasks.
    """
    text = text_or_empty("row.text")
    mentioning = suspects.filter(size("mentions") > 0).select(
        xxhash64(text).alias("wording"),
        text.alias("text"),
        array_distinct("mentions.entity").alias("entities"),
    )
    texts = materialize(mentioning.dropDuplicates(["wording"]), "wordings")
    term = explode(array_distinct(extract_terms(col("text")))).alias("term")
    keyed = texts.select("wording", term).withColumn("key", xxhash64("term"))
    wanted = materialize(keyed.select("key").distinct(), "paired-terms")

    weighted, total = _weight_duplicates(docs)
    keys = weighted.select("weight", term).select(
        "weight", xxhash64("term").alias("key")
    )
    counts = materialize(_count_matching_keys(keys, wanted), "term-counts")
    counted = lookup_by_row_count(keyed, counts, "key", "inner")
    terms = materialize(
        repartition_for_compute(counted, "wording", "key").drop("key"), "exposed-terms"
    )

    # PMI / IC = (log P(entity | term) - log P(entity)) / -log P(entity)
    information = log(total / col("with_entity"))

    def disclosure(together: Column) -> Column:
        return 1 + try_divide(log(together / col("with_term")), information)

    pairs = tiled_join(terms, _entity_classes(texts), "wording")
    possible = pairs.filter(disclosure(F.least("with_entity", "with_term")) >= least)
    rated = possible.groupBy("entity_class", "with_entity", "term", "with_term").agg(
        disclosure(count("*")).alias("disclosure")
    )
    highest = rated.groupBy("term").agg(F.max("disclosure").alias("disclosure"))
    return highest.filter(col("disclosure") >= least)


def _entity_classes(texts: DataFrame) -> DataFrame:
    """Per text, each ``entity_class`` in it and ``with_entity``, the number of texts that have it.

    Entities that occur in exactly the same texts are disclosed alike and form one class, so a
    list of thousands of addresses is paired with its terms only once.
    """
    mentioned = texts.select("wording", explode("entities").alias("entity"))
    classes = mentioned.groupBy("entity").agg(
        bit_xor("wording").alias("entity_class"), count("*").alias("with_entity")
    )
    classed = lookup_join(
        mentioned, materialize(classes, "entities"), "entity", "inner"
    )
    return materialize(classed.drop("entity").distinct(), "entity-classes")


def _weight_duplicates(docs: DataFrame) -> tuple[DataFrame, int]:
    """Each ``text`` with a ``weight`` that sums to 1 over its copies, and how many texts differ.

    Finding the copies shuffles only hashes, where dropping them would shuffle all the texts.
    """
    hashed = docs.select(text_or_empty().alias("text")).withColumn(
        "wording", xxhash64("text")
    )
    copies = materialize(hashed.groupBy("wording").count(), "copies")
    counted = lookup_by_row_count(hashed, copies.filter(col("count") > 1), "wording")
    weight = 1 / coalesce("count", lit(1))
    return counted.select("text", weight.alias("weight")), copies.count()


def _count_matching_keys(keys: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts ``with_term`` per wanted key. Rows are filtered first if that needs no shuffle."""
    if is_broadcastable(wanted):
        keys = keys.join(broadcast(wanted), "key", "semi")
    return keys.groupBy("key").agg(
        F.round(F.sum("weight")).cast("long").alias("with_term")
    )


def _build_replacements(
    disclosures: DataFrame, protection: RedactionConfig, taxonomy: DataFrame | None
) -> DataFrame:
    """Each revealing ``term`` and its ``replacement``, null where its class is to stand in."""
    revealing = materialize(disclosures, "revealing-terms")
    if taxonomy is None:
        options = revealing.withColumn("broader", lit(None).cast("string"))
    else:
        listed = taxonomy.select(lower("term").alias("term"), "broader")
        unsafe = revealing.select(col("term").alias("unsafe"))
        safe = listed.join(unsafe, lower("broader") == col("unsafe"), "anti")
        first = safe.groupBy("term").agg(F.min("broader").alias("broader"))
        options = revealing.join(first, "term", "left")
    removal = when(col("disclosure") >= protection.remove_from, lit(""))
    return options.select("term", coalesce(removal, "broader").alias("replacement"))


def _sanitize_rows(
    docs: DataFrame, protection: RedactionConfig, taxonomy: DataFrame | None
) -> DataFrame:
    """Each packed ``row`` with its new ``text`` and its ``spans``. Only suspects are shuffled."""
    suspects = _materialize_candidates(docs, protection)
    least = min(protection.generalize_from, protection.remove_from)
    disclosures = _compute_disclosures(docs, suspects, least)
    replacements = _build_replacements(disclosures, protection, taxonomy)
    text = text_or_empty("row.text")
    terms = explode(array_distinct(extract_terms(text))).alias("term")
    exposed = suspects.filter(size("mentions") > 0).select("number", terms)
    entries = collect_list(struct("term", "replacement"))
    hits = lookup_join(exposed, replacements, "term", "inner").groupBy("number")
    revealing = materialize(
        hits.agg(map_from_entries(entries).alias("revealing")), "hits"
    )
    spanned = suspects.join(revealing, "number", "left").select(
        "row", _build_spans(text).alias("spans")
    )
    changed = when(size("spans") > 0, replace_spans(text, col("spans")))
    rewritten = spanned.withColumn("text", changed.otherwise(col("row.text")))
    others = pack_row(
        docs.filter(~may_contain_entity(text_or_empty(), protection.kinds))
    )
    untouched = {"spans": array().cast(_SPANS_TYPE), "text": col("row.text")}
    return rewritten.unionByName(others.withColumns(untouched))


def _build_spans(text: Column) -> Column:
    def span(kind: Column, place: Column, replacement: Column) -> Column:
        return struct(kind, place.start, place.end, replacement)

    def of_entity(mention: Column) -> Column:
        return span(mention.kind, mention, format_string("[%s]", upper(mention.kind)))

    def of_term(term: Column) -> Column:
        by_shape = (
            when(term.value.rlike(r"^\p{N}"), "[NUMBER]")
            .when(term.value.rlike(r"^\p{Lu}"), "[NAME]")
            .otherwise("[WORD]")
        )
        chosen = try_element_at("revealing", lower(term.value))
        return span(lit(TERM_KIND), term, coalesce(chosen, by_shape))

    def reveals(term: Column) -> Column:
        return map_contains_key("revealing", lower(term.value))

    term_spans = transform(
        F.filter(find_match_spans(text, TERM_PATTERN), reveals), of_term
    ).cast(_SPANS_TYPE)
    added = when(col("revealing").isNotNull(), term_spans).otherwise(array())
    return concat(transform("mentions", of_entity).cast(_SPANS_TYPE), added)
