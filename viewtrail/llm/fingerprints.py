"""I-Match fingerprints with randomized lexicons (Chowdhury et al. 2002; Kołcz et al. 2004).

The lexicon holds the terms within a band of inverse document frequency, so neither stop words nor
typos change a fingerprint. A *signature* hashes the sorted distinct terms that a text has in one
subset of the lexicon:

- subset 0 is the whole lexicon;
- each *wide* subset lacks a random third, so near copies probably agree on one of them;
- the *narrow* subsets split the lexicon at random into ever smaller shares. At any length a text
  has some with only a term or two, which survive heavy edits and grade the likeness.

A fingerprint is ``subset:signature`` for the subsets in which the text has terms, joined by
commas. Everything here runs on built-in functions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    element_at,
    exp,
    explode,
    expm1,
    first,
    flatten,
    floor,
    get,
    lit,
    log,
    lower,
    posexplode_outer,
    reverse,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from viewtrail.llm.columns import bind_once, extract_terms, text_or_empty, unpack_row
from viewtrail.llm.joins import lookup_by_row_count
from viewtrail.sources.scratch import materialize

WIDE_SUBSETS = 3
# Narrow subsets shrink by a factor of e over this many.
NARROW_SUBSETS_PER_FOLD = 12


@dataclass(frozen=True)
class IdfBand:
    """Bounds on ln(documents / documents with the term).

    Being relative, they keep the lexicon from growing with the corpus: it has at most
    ``exp(max_idf)`` times as many terms as an average text.
    """

    min_idf: float = math.log(10)
    max_idf: float = math.log(10_000)


def build_lexicon(docs: DataFrame, band: IdfBand = IdfBand()) -> DataFrame:
    """The hash of each ``term`` in the band, counted over all rows of ``docs``.

    Both bounds are rounded up to whole documents, so that a tiny corpus has a lexicon too.
    """
    total = docs.count()
    bounds = (total / math.exp(idf) for idf in (band.max_idf, band.min_idf))
    least, most = (math.ceil(round(bound, 6)) for bound in bounds)
    counts = docs.select(explode(_term_hashes()).alias("term")).groupBy("term").count()
    return materialize(
        counts.filter(col("count").between(least, most)).select("term"), "lexicon"
    )


def fingerprint_texts(
    docs: DataFrame, lexicon: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Replace ``text`` by its ``fingerprint`` and ``n_terms``, the number of its lexicon terms.

    A text without lexicon terms is signed by all its terms, so that unrelated ones differ; null
    counts as empty. Rows that agree in ``keys`` and text come back as one. The results replace
    columns of the same name. Input that is partitioned by some of the keys is not shuffled.
    """
    text = text_or_empty()
    others = [docs[f"`{name}`"] for name in docs.columns if name.lower() != "text"]
    identity = [col(key).alias(f"key_{at}") for at, key in enumerate(keys)]
    prepared = docs.select(
        *identity,
        xxhash64(text).alias("text_hash"),
        struct(*others).alias("row"),
        _term_hashes().alias("all_terms"),
    )
    group = prepared.columns[:-2]
    once = struct("row", xxhash64(sort_array("all_terms")).alias("fallback"))
    exploded = prepared.withColumn("once", once).select(
        *group, "once", posexplode_outer("all_terms").alias("place", "term")
    )
    is_first = coalesce("place", lit(0)) == 0
    slim = exploded.select(*group, "term", when(is_first, col("once")).alias("once"))
    marked = lookup_by_row_count(
        slim, lexicon.withColumn("listed", col("term")), "term"
    )
    needed = marked.filter(col("listed").isNotNull() | col("once").isNotNull())
    gathered = needed.groupBy(*group).agg(
        sort_array(collect_set("listed")).alias("terms"),
        first("once", ignorenulls=True).alias("once"),
    )
    terms = col("terms")
    signatures = concat(_wide_signatures(terms), _narrow_signatures(terms))
    fingerprint = when(size(terms) > 0, array_join(signatures, ","))
    return unpack_row(
        gathered.select("terms", "once.*"),
        fingerprint=fingerprint.otherwise(_signature(lit(0), col("fallback"))),
        n_terms=size(terms).cast("long"),
    )


def match_keys(fingerprint: Column) -> Column:
    """The whole and wide signatures. Texts that share one are near copies: group or join on it."""
    signatures = split(fingerprint, ",")
    return F.filter(
        signatures, lambda signature: _parse_subset_id(signature) <= WIDE_SUBSETS
    )


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """From 0 to 1: the weighted share of equal signatures, in all subsets that either text uses.

    One edit changes a signature however many terms it covers, so a subset weighs the inverse of
    the terms that it is expected to hold. Only equal fingerprints score 1.
    """

    def weight(subset: Column, n_terms: Column) -> Column:
        narrow = (
            exp((WIDE_SUBSETS + 1 - subset) / NARROW_SUBSETS_PER_FOLD)
            / NARROW_SUBSETS_PER_FOLD
        )
        share = (
            when(subset > WIDE_SUBSETS, narrow).when(subset > 0, 2 / 3).otherwise(1.0)
        )
        return 1 / (1 + n_terms * share)

    def rate(used: Column, agreed: Column) -> Column:
        def total(subsets: Column, n_terms: Column) -> Column:
            return aggregate(
                subsets, lit(0.0), lambda rest, own: rest + weight(own, n_terms)
            )

        # The number of narrow subsets in use grows with the logarithm of the number of terms.
        folds = (
            size(F.filter(used, lambda subset: subset > WIDE_SUBSETS))
            / NARROW_SUBSETS_PER_FOLD
        )
        estimate = NARROW_SUBSETS_PER_FOLD * expm1(folds)
        return bind_once(
            estimate, lambda n_terms: total(agreed, n_terms) / total(used, n_terms)
        )

    def compare(both: Column) -> Column:
        subsets = array_distinct(transform(flatten(both), _parse_subset_id))
        agreed = transform(array_intersect(both[0], both[1]), _parse_subset_id)
        return bind_once(subsets, lambda used: rate(used, agreed))

    return bind_once(array(split(one, ","), split(other, ",")), compare)


def _term_hashes() -> Column:
    """The distinct terms of ``text`` as hashes from 0 to 2**63."""
    terms = extract_terms(text_or_empty())
    return array_distinct(
        transform(terms, lambda t: shiftrightunsigned(xxhash64(t), 1))
    )


def _signature(subset: Column, digest: Column) -> Column:
    return concat_ws(":", subset.cast("string"), lower(F.hex(digest)))


def _parse_subset_id(signature: Column) -> Column:
    return substring_index(signature, ":", 1).cast("int")


def _wide_signatures(terms: Column) -> Column:
    def signed(subset: int) -> Column:
        kept = F.filter(terms, lambda term: shiftright(term, 8 * subset) % 3 != 0)
        return bind_once(
            kept,
            lambda own: when(size(own) > 0, _signature(lit(subset), xxhash64(own))),
        )

    whole = _signature(lit(0), xxhash64(terms))
    return array(whole, *map(signed, range(1, WIDE_SUBSETS + 1)))


def _narrow_signatures(terms: Column) -> Column:
    """A narrow subset is a range of hashes, and so a run of the sorted terms."""

    def subset(term: Column) -> Column:
        return floor(-NARROW_SUBSETS_PER_FOLD * log((term + 0.5) / 2.0**63)) + (
            WIDE_SUBSETS + 1
        )

    def sign_runs(subsets: Column, starts: Column) -> Column:
        def sign(start: Column, at: Column) -> Column:
            stop = coalesce(get(starts, at + 1), size(terms) + 1)
            digest = shiftrightunsigned(
                xxhash64(F.slice(terms, start, stop - start)), 36
            )
            return _signature(element_at(subsets, start), digest)

        return reverse(transform(starts, sign))

    def with_subsets(subsets: Column) -> Column:
        used = array_distinct(subsets)
        starts = transform(used, lambda one: array_position(subsets, one).cast("int"))
        return bind_once(starts, lambda bound: sign_runs(subsets, bound))

    return bind_once(transform(terms, subset), with_subsets)
