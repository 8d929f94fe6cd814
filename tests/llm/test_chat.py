"""Tests that formatted conversations round-trip losslessly. All turns are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from viewtrail.llm.chat import (
    ChatCodec,
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "<",
    "\\",
    "|im_end|>",
    "|im_start|>",
    "<|endoftext|>",
    "<|im_end|>",
    "\n",
    " ",
    "é",
]


@pytest.fixture(scope="module")
def codec(vocabulary) -> ChatCodec:
    return ChatCodec(vocabulary)


def expected_digests(rows: list[tuple]) -> list[tuple]:
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    results = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (t is None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv_id
        )
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        results.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    return results


def test_uses_special_token_ids_and_limits_loss_to_assistant_text(codec, library):
    turns = [{"role": "user", "text": "Hi"}, {"role": "assistant", "text": "Yes"}]
    ids, mask = codec.assemble(turns)
    user, assistant, hi, yes = (
        library.encode(x).ids for x in ["user", "assistant", "Hi", "Yes"]
    )
    assert ids == [
        50257,
        *user,
        198,
        *hi,
        50258,
        198,
        50257,
        *assistant,
        198,
        *yes,
        50258,
        198,
    ]
    assert [token_id for token_id, in_loss in zip(ids, mask) if in_loss] == yes
    assert codec.decode(ids).startswith(
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\n"
    )


def test_loss_mask_can_include_end_token(vocabulary):
    codec = ChatCodec(vocabulary, ChatTemplate(loss_on_end=True))
    assert (
        codec.read_loss(*codec.assemble([{"role": "assistant", "text": "a"}]))
        == "a<|im_end|>"
    )


def test_text_and_role_cannot_inject_turns(codec):
    adversarial_text = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)

    @settings(max_examples=400, deadline=None, derandomize=True)
    @given(
        st.lists(
            st.tuples(st.just("assistant") | adversarial_text, adversarial_text),
            min_size=1,
            max_size=4,
        )
    )
    def check(turns):
        ids, mask = codec.assemble(
            [{"role": role, "text": text} for role, text in turns]
        )
        assert list(codec.read_turns(ids)) == turns
        assert codec.read_loss(ids, mask) == "".join(
            t for r, t in turns if r == "assistant"
        )
        assert sum(token_id >= 50256 for token_id in ids) == 2 * len(turns)
        assert codec.decode(ids).count("<|im_end|>") == len(turns)

    check()


def test_preserves_edge_case_turns_in_deterministic_order(table, codec):
    rows = [
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
        (1, None, "user", "last"),
        (1, 0, None, None),
        (None, 0, "assistant", ""),
        (2, 5, "assistant", "long " * 100_000),
    ]
    turns_df = table(
        [(*row, 7, 8) for row in rows], f"{TURNS_SCHEMA}, key int, part int"
    )
    digests_df = compute_conversation_digests(
        format_conversations(turns_df, codec), codec
    )
    assert_same_rows(
        digests_df.drop("formatted_chars", "n_tokens"), expected_digests(rows)
    )
    assert (
        compute_conversation_digests(
            format_conversations(turns_df.limit(0), codec), codec
        ).collect()
        == []
    )


@pytest.mark.parametrize("plans", [None, "large_corpus_plans"])
def test_splits_long_conversations_losslessly(table, codec, request, plans):
    if plans:
        request.getfixturevalue(plans)
    roles = ["user", "assistant"]
    turn_counts = {1: 25, 2: 4, None: 9}
    rows = [
        (c, i // 3, roles[i % 2], f"t{i}")
        for c, n in turn_counts.items()
        for i in range(n)
    ]
    parts_df = format_conversations(table(rows, TURNS_SCHEMA), codec, turns_per_part=4)
    assert_same_rows(parts_df.groupBy("conv_id").count(), [(1, 7), (2, 1), (None, 3)])
    digests_df = compute_conversation_digests(parts_df, codec).drop(
        "formatted_chars", "n_tokens"
    )
    assert_same_rows(digests_df, expected_digests(rows))
