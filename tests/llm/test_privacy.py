"""Check PII spans against reference regexes and disclosure scores against hand-computed values.

All names, addresses and numbers in these tests are synthetic.
"""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, concat_ws, transform

from tests.comparing import assert_same_rows
from viewtrail.llm import queries
from viewtrail.llm.corpus import read_corpus_table
from viewtrail.llm.entities import PII_ENTITY_TYPES, entity_type_from_phrases, mentions
from viewtrail.llm.privacy import RedactionConfig, redact, sanitize, term_disclosures


def expected_pii_spans(text: str) -> list[str]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        luhn_terms = [
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(value)[::-1])
        ]
        return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        f"{entity_type}:{match.start()}:{match.end()}"
        for entity_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def letters(table):
    """Build a corpus in which two documents share an email address.

    Of the terms in those two documents, "Marlow" and "is" each occur once without the address,
    "the" occurs in every document, and the rest occur only with the address.
    """
    texts = [
        "Ask the Quill of Marlow at q@x.org today",
        "q@x.org is how the people of Marlow reach Quill",
        "Marlow is on the river",
    ]
    return table(enumerate(texts + [f"the filler {i}" for i in range(97)]))


def test_mentions_match_reference_regexes(table):
    rng = random.Random(5)
    fragments = "a@b.c @ . _ - + ( ) 1 25 256 0000 1.2.3.4 é 🙂 x +1 555 4111111111111111 4222222222222"
    texts = [
        "".join(rng.choices([*fragments.split(), " "], k=12)) for _ in range(3_000)
    ]
    texts += ["99999999999.1.1.1", "1.1.1." + "0" * 30 + "7", "4111-1111 1111-1111"]
    spans = mentions(col("text"), PII_ENTITY_TYPES)
    formatted_spans = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    result_df = table(enumerate(texts)).select("text", formatted_spans)
    assert_same_rows(result_df, [(text, expected_pii_spans(text)) for text in texts])


def test_disclosure_is_mutual_information_over_information_content(letters):
    scores = dict(term_disclosures(letters).collect())
    assert scores["quill"] == 1.0 and scores["the"] == pytest.approx(0.0)
    assert scores["marlow"] == pytest.approx(math.log((2 / 3) / 0.02) / math.log(50))
    assert scores["today"] == 1.0 and "river" not in scores


@pytest.mark.parametrize("plans", [None, "large_corpus_plans"])
def test_disclosing_terms_are_removed_or_generalized_in_documents_with_pii(
    letters, request, plans
):
    if plans:
        request.getfixturevalue(plans)
    rows_by_id = {row.doc_id: row for row in sanitize(letters).collect()}
    assert rows_by_id[0].text == " the   [NAME]  [EMAIL] "
    assert rows_by_id[2].text == "Marlow is on the river" and rows_by_id[2].spans == []
    assert rows_by_id[0].spans[0] == ("email", 27, 34, "[EMAIL]")
    assert rows_by_id[0].spans[1:3] == [("term", 0, 3, ""), ("term", 8, 13, "")]


@pytest.mark.parametrize("broader, shown", [("a town", "a town"), ("Quill", "[NAME]")])
def test_generalizes_only_to_non_disclosing_terms(letters, table, broader, shown):
    taxonomy_df = table([("Marlow", broader)], "term string, broader string")
    row = sanitize(letters, taxonomy=taxonomy_df).filter("doc_id = 0").first()
    assert row.text == f" the   {shown}  [EMAIL] "


def test_name_is_redacted_regardless_of_distance_from_email(table):
    def make_text(i: int) -> str:
        return f"Dear Quill, {'so ' * (i if i < 2 else 100 + i)}q@x.org"

    docs_df = table(
        enumerate([*map(make_text, range(20)), *(f"Dear {i}, so" for i in range(200))])
    )
    assert dict(term_disclosures(docs_df).collect())["quill"] == 1.0
    expected = [
        make_text(i).replace("Quill", "").replace("q@x.org", "[EMAIL]")
        for i in range(20)
    ]
    assert_same_rows(redact(docs_df).filter("doc_id < 20"), enumerate(expected))


def test_duplicate_texts_count_once_toward_disclosure(table):
    docs_df = table(enumerate(["Quill has gout"] * 50 + ["other"] * 20 + ["who has"]))
    config = RedactionConfig(
        kinds=[entity_type_from_phrases("illness", ["Gout", "go"])]
    )
    result_df = redact(docs_df, config).select("text").distinct()
    assert_same_rows(result_df, [(" has [ILLNESS]",), ("other",), ("who has",)])


def test_disclosing_terms_match_brute_force_cooccurrence_counts(table):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=4)) for _ in range(300)]
    for i in range(60):
        texts[i] += f" u{rng.randrange(9)}@x.y u{rng.randrange(99)}@x.y"
    parsed_docs = [
        (set(re.findall(r"\S+@\S+", t)), set(re.findall(r"\w+", t))) for t in set(texts)
    ]
    doc_freq = Counter(
        item for entities, terms in parsed_docs for item in entities | terms
    )
    pair_counts = Counter(
        (e, term) for entities, terms in parsed_docs for e in entities for term in terms
    )
    expected = {
        term
        for (entity, term), pair_count in pair_counts.items()
        if 1
        + math.log(pair_count / doc_freq[term])
        / math.log(len(parsed_docs) / doc_freq[entity])
        >= 0.8
    }
    texts += rng.choices(texts, k=200)
    rows = sanitize(table(enumerate(texts))).collect()
    actual = {
        texts[r.doc_id][s.start : s.end]
        for r in rows
        for s in r.spans
        if s.kind == "term"
    }
    assert actual == expected


def test_edge_case_rows_are_sanitized_in_linear_time(table):
    bom = "\N{BYTE ORDER MARK}"
    long_text = "a" * 500_000 + " @ " + "1" * 500_000
    cases = {
        None: None,
        "": "",
        f"{bom}🙂 +4222222222222{bom} ok": f"{bom}🙂 [PHONE]{bom} ok",
        f"{long_text} 1.2.3.4": f"{long_text} [IP]",
        # These terms also occur without an entity, so they do not disclose one.
        f"{long_text} ok": f"{long_text} ok",
        "x@y" + ".z" * 100_000: "[EMAIL]",
        "; 9.9.9.9" * 20_000: "; [IP]" * 20_000,
    }
    schema = "spans int, text string, doc_id long, row int, number int"
    docs_df = table([(1, text, None, 2, 3) for text in cases] * 2, schema)
    assert_same_rows(
        redact(docs_df), [(1, text, None, 2, 3) for text in cases.values()] * 2
    )
    assert sanitize(docs_df.limit(0)).collect() == []


def test_sample_corpus_yields_all_reference_spans_without_python_udfs(
    spark, large_site
):
    result_df = queries.personal_data_spans(spark, large_site)
    assert not re.search("Python|Arrow", result_df._jdf.queryExecution().toString())
    docs_df = read_corpus_table(spark, large_site, "documents")
    texts = dict(docs_df.select("doc_id", "text").collect())
    rows = result_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = (
            expected_pii_spans(texts[row.doc_id])
            if re.search("[0-9@]", texts[row.doc_id])
            else []
        )
        assert row.spans.startswith(",".join(expected)) and bool(row.spans) == bool(
            expected
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected)
