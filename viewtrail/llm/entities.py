"""Finding protected entities in a text and replacing spans of it, with built-in functions only.

Offsets count code points from 0, and a span's end is exclusive.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    concat,
    decode,
    element_at,
    encode,
    forall,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from viewtrail.llm.columns import TERM_PATTERN, bind_once, array_scan

Slicer = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class EntityType:
    """A kind of entity: a Java pattern, a string that every match contains, and a check."""

    name: str
    pattern: str
    contains: str = ""
    is_valid: Callable[[Column], Column] = isnotnull

    def may_occur(self, text: Column) -> Column:
        """Whether the pattern matches anywhere, valid or not."""
        return text.contains(self.contains) & text.rlike(self.pattern)


def entity_type_from_phrases(name: str, phrases: Sequence[str]) -> EntityType:
    """A kind made of whole words or phrases in any case, such as diagnoses or names."""
    longest_first = "|".join(
        map(re.escape, sorted(filter(None, phrases), key=len, reverse=True))
    )
    letter = TERM_PATTERN.removesuffix("+")
    return EntityType(
        name, f"(?iu)(?<!{letter})(?:{longest_first or '(?!)'})(?!{letter})"
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, at: Column) -> Column:
        weighted = digit.cast("int") * (1 + at % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(regexp_extract_all(reverse(value), lit("[0-9]"), 0), luhn_term)
    checksum = aggregate(terms, lit(0), lambda total, term: total + term)
    return length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# Possessive loops and the guards in front find the same matches as the plain patterns would,
# but in linear time and constant stack on a very long run of letters or digits.
PII_ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        contains="@",
    ),
    EntityType(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", is_valid=_is_ip_address
    ),
    EntityType("card", r"[0-9](?:[\x20-]?[0-9]){12,}+", is_valid=_is_card_number),
    EntityType(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", contains="+", is_valid=_is_phone_number
    ),
)


def may_contain_entity(text: Column, kinds: Sequence[EntityType]) -> Column:
    """A quick test that is true of every text with a mention."""
    return reduce(or_, (kind.may_occur(text) for kind in kinds))


def find_match_spans(text: Column, pattern: str) -> Column:
    """The ``start``, ``end`` and ``value`` of the leftmost matches that do not overlap."""

    def locate(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = array_scan(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        )
        return zip_with(
            ends,
            values,
            lambda end, value: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), locate)


def mentions(text: Column, kinds: Sequence[EntityType]) -> Column:
    """The valid matches by kind, then by start: ``kind``, ``start``, ``end`` and ``entity``.

    The entity is a hash that ignores case, blanks, brackets and hyphens.
    """

    def of_kind(kind: EntityType) -> Column:
        def describe(match: Column) -> Column:
            name = lit(kind.name)
            entity = xxhash64(name, translate(lower(match.value), " ()-", ""))
            start = match.start.alias("start")
            end = match.end.alias("end")
            return struct(name.alias("kind"), start, end, entity.alias("entity"))

        valid = F.filter(
            find_match_spans(text, kind.pattern),
            lambda match: kind.is_valid(match.value),
        )
        return when(kind.may_occur(text), transform(valid, describe)).otherwise(array())

    return concat(*map(of_kind, kinds))


def with_slicer(text: Column, use: Callable[[Slicer], Column]) -> Column:
    """``use(cut)``, where ``cut(start, end)`` is a part of ``text`` at a cost of its own length.

    ``substring`` walks a string from its start, which is quadratic over many spans of a long
    text. In UTF-32 every offset is known. The mark in front keeps a leading U+FEFF in the part.
    """

    def with_bytes(wide: Column) -> Column:
        def cut(start: Column, end: Column) -> Column:
            part = substring(wide, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(b"\x00\x00\xfe\xff"), part), "UTF-32")

        return use(cut)

    return bind_once(encode(text, "UTF-32"), with_bytes)


def replace_spans(text: Column, spans: Column) -> Column:
    """``text`` with each span's ``replacement`` in its place. Spans inside others add nothing."""

    def rewrite(ordered: Column, covered: Column) -> Column:
        def piece(cut: Slicer, span: Column, at: Column) -> Column:
            before = cut(covered[at], greatest(span.start, covered[at]))
            return when(-span.rest > covered[at], concat(before, span.replacement))

        return with_slicer(
            text,
            lambda cut: concat(
                array_join(
                    transform(ordered, lambda span, at: piece(cut, span, at)), ""
                ),
                cut(element_at(covered, -1), length(text)),
            ),
        )

    def sort_key(span: Column, at: Column) -> Column:
        place = [span.start.alias("start"), (-span.end).alias("rest"), at.alias("rank")]
        return struct(*place, span.replacement.alias("replacement"))

    def with_order(ordered: Column) -> Column:
        ends = array_prepend(transform(ordered, lambda span: -span.rest), 0)
        return bind_once(
            array_scan(ends, greatest), lambda covered: rewrite(ordered, covered)
        )

    return bind_once(sort_array(transform(spans, sort_key)), with_order)
