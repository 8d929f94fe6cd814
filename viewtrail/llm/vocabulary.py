"""A byte-level BPE vocabulary loaded from a ``tokenizers`` JSON file."""

import json
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import groupby
from pathlib import Path

from tokenizers import Regex, normalizers

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Byte-level pre-tokenization regex. Tokens never span the pieces it splits text into.
_PIECE_TEMPLATE = (
    "'(?:s|t|re|ve|m|ll|d)| ?[{letter}]++| ?[{number}]++| ?[^{space}{letter}{number}]++"
    "|[{space}]+(?![^{space}])|[{space}]+"
)
_CHAR_CLASSES = {"letter": r"\p{L}", "number": r"\p{N}", "space": r"\s"}
# Unicode has letters, numbers and spaces in its first four planes only.
_UNICODE_PLANES = 4


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens and merge rules.

    ``ranks[left][right]`` is the rank of a merge and ``merged[rank]`` is the token it produces.
    ``basic_pattern`` is a faster ``piece_pattern`` for text in the Basic Multilingual Plane.
    """

    token_bytes: dict[int, bytes]
    byte_ids: list[int]
    ranks: list[dict[int, int]]
    merged: list[int]
    specials: dict[str, int]
    piece_pattern: str
    basic_pattern: str
    lookahead: int

    def reserving(self, *control_tokens: str) -> "Vocabulary":
        """Return a copy with any missing ``control_tokens`` added as special tokens."""
        new_tokens = [
            text for text in dict.fromkeys(control_tokens) if text not in self.specials
        ]
        ids = {
            text: idx for idx, text in enumerate(new_tokens, max(self.token_bytes) + 1)
        }
        encoded = {idx: text.encode() for text, idx in ids.items()}
        return replace(
            self, specials=self.specials | ids, token_bytes=self.token_bytes | encoded
        )


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a tokenizer file, defaulting to ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``."""
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    spec = json.loads(file.read_text(encoding="utf-8"))
    _check_supported(spec)
    ids = spec["model"]["vocab"]
    char_to_byte = _char_to_byte_map()
    specials = {token["content"]: token["id"] for token in spec["added_tokens"]}
    merges = [
        rule.split(" ") if isinstance(rule, str) else rule
        for rule in spec["model"]["merges"]
    ]
    regular_tokens = {
        ids[text]: bytes(map(char_to_byte.get, text))
        for text in ids
        if text not in specials
    }
    ranks: list[dict[int, int]] = [{} for _ in range(max(ids.values()) + 1)]
    for rank, (left, right) in enumerate(merges):
        ranks[ids[left]][ids[right]] = rank
    return Vocabulary(
        token_bytes=regular_tokens
        | {idx: text.encode() for text, idx in specials.items()},
        byte_ids=[ids[symbol] for symbol in sorted(char_to_byte, key=char_to_byte.get)],
        ranks=ranks,
        merged=[ids[left + right] for left, right in merges],
        specials=specials,
        piece_pattern=_piece_pattern(_UNICODE_PLANES),
        basic_pattern=_piece_pattern(1),
        lookahead=sufficient_lookahead(merges),
    )


def sufficient_lookahead(merges: Sequence[Sequence[str]]) -> int:
    """Return the number of bytes that must follow a token before further input cannot change it.

    When merges are applied in order to partial input, an unstable suffix grows from the end. It
    extends left over a token only if a merge could join that token to the first unstable one.
    ``max_distances`` holds how far from the end each token can be the first unstable one. The bound
    requires every token to be produced before it is used, which is true of a trained merge list.
    """
    max_distances: dict[str, int] = {}
    used: set[str] = set()
    for left, right in merges:
        if left + right in used:
            raise ValueError(f"the merge list uses {left + right!r} before making it")
        used.update((left, right))
        distance = max(
            max_distances.get(left, 0), max_distances.get(right, 0) + len(left)
        )
        max_distances[left] = distance
        max_distances[left + right] = max(max_distances.get(left + right, 0), distance)
    return max(max_distances.values(), default=0)


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ["dropout", "ignore_merges"]),
        *map(model.get, ["continuing_subword_prefix", "end_of_word_suffix"]),
        *(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _char_to_byte_map() -> dict[str, int]:
    """Map each character of the byte-level alphabet to the byte it represents."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


@cache
def _piece_pattern(planes: int) -> str:
    """Build the pre-tokenization regex from the character classes of ``tokenizers``.

    This keeps the pattern independent of Python's Unicode version.
    """
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, planes << 16)]))

    def to_ranges(char_class: str) -> str:
        matched = normalizers.Replace(Regex(f"[^{char_class}]+"), "").normalize_str(
            characters
        )
        runs = groupby(enumerate(matched), lambda pair: ord(pair[1]) - pair[0])
        escaped_runs = (
            [re.escape(character) for _, character in run] for _, run in runs
        )
        return "".join(f"{run[0]}-{run[-1]}" for run in escaped_runs)

    return _PIECE_TEMPLATE.format(
        **{name: to_ranges(char_class) for name, char_class in _CHAR_CLASSES.items()}
    )
