"""Streaming BPE encoder and decoder whose state is bounded regardless of input length."""

import codecs
import re
from collections.abc import Iterable, Sequence
from itertools import chain, pairwise, repeat

from viewtrail.llm.vocabulary import Vocabulary

CHUNK_SIZE = 16_384
MAX_CACHED_PIECES = 300_000
MAX_CACHED_PIECE_LENGTH = 32

# The pre-tokenization regex looks at most this many characters past the end of a piece.
_PIECE_LOOKAHEAD = 2
_NON_BMP_CHAR = re.compile("[\U00010000-\U0010ffff]")


class StreamEncoder:
    """Encode text in chunks of any size, emitting each token once later input cannot change it.

    Between chunks, it buffers the few characters whose piece boundary is unresolved and, for an
    incomplete piece, at most the vocabulary's lookahead plus one token.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.held = ""
        self.pending = b""
        special_tokens = sorted(vocabulary.specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._piece = re.compile(vocabulary.piece_pattern)
        self._basic_piece = re.compile(vocabulary.basic_pattern)
        self._margin = max(map(len, special_tokens), default=0) + _PIECE_LOOKAHEAD
        self._piece_ids = _PieceCache(vocabulary)

    def feed(self, chunk: str) -> list[int]:
        """Consume ``chunk`` and return the token IDs that are now stable."""
        ids: list[int] = []
        *segments, tail = self._special.split(self.held + chunk)
        for text, special_token in zip(segments[::2], segments[1::2]):
            ids += [
                *self._close(self._pieces(text)),
                self.vocabulary.specials[special_token],
            ]
        pieces, unresolved = self._pieces(tail), ""
        while pieces and len(unresolved) < self._margin:
            unresolved = pieces.pop() + unresolved
        ids += self._close(pieces)
        # Buffer enough of the incomplete piece for it to match the same regex branch next time.
        buffer_size = self._margin + _PIECE_LOOKAHEAD
        self.held = unresolved[-buffer_size:]
        stable_ids, self.pending = _encode_stable_prefix(
            self.vocabulary, self.pending + unresolved[:-buffer_size].encode()
        )
        return ids + stable_ids

    def finish(self) -> list[int]:
        """Flush the remaining token IDs and reset the encoder for the next text."""
        pieces, self.held = self._pieces(self.held), ""
        return self._close(pieces)

    def encode(self, text: str) -> list[int]:
        """Encode all of ``text`` into token IDs."""
        ids: list[int] = []
        for start in range(0, len(text), CHUNK_SIZE):
            ids += self.feed(text[start : start + CHUNK_SIZE])
        return ids + self.finish()

    def _pieces(self, text: str) -> list[str]:
        return (
            self._piece if _NON_BMP_CHAR.search(text) else self._basic_piece
        ).findall(text)

    def _close(self, pieces: list[str]) -> list[int]:
        """Encode complete pieces, prepending any pending bytes to the first."""
        ids: list[int] = []
        if pieces and self.pending:
            ids = _encode_piece(self.vocabulary, self.pending + pieces.pop(0).encode())
            self.pending = b""
        ids += chain.from_iterable(map(self._piece_ids.__getitem__, pieces))
        return ids


class StreamDecoder:
    """Decode token IDs in chunks of any size, buffering only an incomplete UTF-8 character.

    Unknown IDs are skipped, and invalid byte sequences are replaced with U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pending = b""

    def feed(self, ids: Iterable[int]) -> str:
        """Consume ``ids`` and return the characters that are now complete."""
        data = self.pending + b"".join(
            map(self.vocabulary.token_bytes.get, ids, repeat(b""))
        )
        text, n_consumed = codecs.utf_8_decode(data, "replace", False)
        self.pending = data[n_consumed:]
        return text

    def finish(self) -> str:
        """Flush any truncated character as U+FFFD and reset the decoder."""
        remainder, self.pending = self.pending, b""
        return remainder.decode(errors="replace")

    def decode(self, ids: Sequence[int]) -> str:
        """Decode all of ``ids`` into text."""
        parts = [
            self.feed(ids[start : start + CHUNK_SIZE])
            for start in range(0, len(ids), CHUNK_SIZE)
        ]
        return "".join(parts) + self.finish()


class _PieceCache(dict):
    """Bounded cache of token IDs for recently seen short pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(piece) > MAX_CACHED_PIECE_LENGTH:
            return tuple(_encode_piece(self.vocabulary, piece.encode()))
        if len(self) >= MAX_CACHED_PIECES:
            self.clear()
        ids = self[piece] = tuple(_apply_merges(self.vocabulary, piece.encode()))
        return ids


def _encode_piece(vocabulary: Vocabulary, data: bytes) -> list[int]:
    stable_ids, remainder = _encode_stable_prefix(vocabulary, data)
    return stable_ids + _apply_merges(vocabulary, remainder)


def _encode_stable_prefix(
    vocabulary: Vocabulary, data: bytes
) -> tuple[list[int], bytes]:
    """Return the stable leading token IDs of a possibly incomplete piece and the remaining bytes."""
    lookahead = vocabulary.lookahead
    if len(data) <= lookahead:
        return [], data
    stable_ids, window = [], b""
    for start in range(0, len(data), lookahead + 1):
        window += data[start : start + lookahead + 1]
        for token in _apply_merges(vocabulary, window):
            token_length = len(vocabulary.token_bytes[token])
            if len(window) - token_length < lookahead:
                break
            stable_ids.append(token)
            window = window[token_length:]
    return stable_ids, window


def _apply_merges(vocabulary: Vocabulary, window: bytes) -> list[int]:
    """Run standard BPE on a short window: merge the leftmost lowest-rank pair until none remain."""
    merge_ranks = vocabulary.ranks
    merged_ids = vocabulary.merged
    byte_ids = vocabulary.byte_ids
    no_merge_rank = len(merged_ids)
    ids = [byte_ids[byte] for byte in window]
    ranks = [
        merge_ranks[left].get(right, no_merge_rank) for left, right in pairwise(ids)
    ]
    while ranks and (min_rank := min(ranks)) < no_merge_rank:
        idx = ranks.index(min_rank)
        del ids[idx], ranks[idx]
        ids[idx] = token = merged_ids[min_rank]
        if idx:
            ranks[idx - 1] = merge_ranks[ids[idx - 1]].get(token, no_merge_rank)
        if idx < len(ranks):
            ranks[idx] = merge_ranks[token].get(ids[idx + 1], no_merge_rank)
    return ids
