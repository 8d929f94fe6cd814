"""Tests that streaming BPE encoding and decoding match the tokenizers library for any chunking."""

import hashlib
import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from viewtrail.llm import queries
from viewtrail.llm.bpe import decode_tokens, encode_texts, round_trip
from viewtrail.llm.corpus import read_corpus_table
from viewtrail.llm.transducer import StreamDecoder, StreamEncoder
from viewtrail.llm.vocabulary import load_vocabulary, sufficient_lookahead

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        "<|endoftext|>",
        "<|endof",
        "'",
        "'re",
        "l",
        "s",
        " ",
        " " * 30,
        "\n",
        "a" * 200,
        "-" * 150,
    ]
    + ["ÃÂ" * 40, "1234567890" * 15, "\xa0", "é", "🙂", "!?'" * 9, "\x1c", "\x85"]
)
TEXTS = st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=8), max_size=14).map("".join)


@pytest.fixture(scope="module")
def encoder(vocabulary) -> StreamEncoder:
    return StreamEncoder(vocabulary)


def test_encoder_matches_reference_for_any_chunk_size(encoder, library):
    @settings(max_examples=400, deadline=None, derandomize=True)
    @given(TEXTS, st.integers(1, 60))
    def check(text, chunk_size):
        chunks = [
            text[start : start + chunk_size]
            for start in range(0, len(text), chunk_size)
        ]
        ids = [token_id for chunk in chunks for token_id in encoder.feed(chunk)]
        assert (
            ids + encoder.finish() == library.encode(text, add_special_tokens=False).ids
        )

    check()


def test_decoder_matches_reference_for_arbitrary_ids(vocabulary, library):
    decoder = StreamDecoder(vocabulary)

    @settings(max_examples=400, deadline=None, derandomize=True)
    @given(st.lists(st.integers(90, 255) | st.integers(0, 50_300), max_size=20))
    def check(ids):
        text = "".join(decoder.feed([token_id]) for token_id in ids) + decoder.finish()
        assert text == library.decode(ids, skip_special_tokens=False)

    check()


def test_pretokenization_matches_reference_across_unicode_versions(encoder, library):
    code_points = [*range(0, 0xD800, 7), *range(0xE000, 0x40000, 23)]
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    assert encoder.encode(text) == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("alphabet", ["etaoinshr", "0123456789", "-=*", " \n", "a"])
def test_encoder_state_is_bounded_for_long_pretokens(
    encoder, vocabulary, library, alphabet
):
    text = "".join(random.Random(1).choices(alphabet, k=20_000))
    ids = []
    max_token_length = max(map(len, vocabulary.token_bytes.values()))
    for start in range(0, len(text), 37):
        ids += encoder.feed(text[start : start + 37])
        assert len(encoder.pending) < vocabulary.lookahead + max_token_length
        assert len(encoder.held) < 20
    assert ids + encoder.finish() == library.encode(text, add_special_tokens=False).ids


def test_lookahead_accounts_for_chained_merge_rules():
    assert sufficient_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3
    assert sufficient_lookahead([("a", "b"), ("b", "c"), ("c", "d")]) == 1
    with pytest.raises(ValueError, match="before making"):
        sufficient_lookahead([("ab", "c"), ("a", "b")])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_edge_case_rows_round_trip(table, vocabulary, library):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "a<|endoftext|>b",
        "long text " * 40_000 + "x" * 50_000,
    ]
    schema = "doc_id long, text string, token_ids string, trip int, row int, `a.b` int"
    docs = table([(None, text, "old", 1, 2, 3) for text in texts], schema)
    expected = [(None, t, 1, 2, 3, library.encode(t or "").ids, t or "") for t in texts]
    round_trip_df = round_trip(docs, vocabulary)
    assert_same_rows(round_trip_df, expected)
    two_step_df = decode_tokens(encode_texts(docs, vocabulary), vocabulary)
    assert_same_rows(
        two_step_df.select(*(f"`{name}`" for name in round_trip_df.columns)), expected
    )
    assert round_trip(docs.limit(0), vocabulary).collect() == []


def test_decode_skips_null_and_unknown_ids(table, vocabulary):
    tokens_df = table([(None,), ([64, None, -1, 99_999, 65],)], "token_ids array<int>")
    assert_same_rows(
        decode_tokens(tokens_df, vocabulary).select("decoded"), [("",), ("ab",)]
    )


def test_sample_corpus_encoding_matches_reference(spark, medium_site, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    docs = read_corpus_table(spark, medium_site, "documents").collect()
    encoded = [
        (doc, library.encode(doc.text, add_special_tokens=False).ids) for doc in docs
    ]
    expected = [
        (
            doc.doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(doc.text),
        )
        for doc, ids in encoded
    ]
    assert_same_rows(queries.bpe_round_trip(spark, medium_site), expected)
