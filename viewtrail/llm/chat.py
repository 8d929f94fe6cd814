"""Format conversations as token ids with a loss mask, assembled at the token level.

A turn is ``<|im_start|>role\\ntext<|im_end|>\\n``. Role and text are encoded separately and the
markers are inserted as reserved ids, so no token crosses a mask boundary and no text can
inject a turn.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, groupby
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor, lit, sort_array, struct
from pyspark.sql.pandas.types import from_arrow_schema

from viewtrail.llm.batches import make_scalar_udf, iter_slices
from viewtrail.llm.columns import text_or_empty
from viewtrail.llm.joins import lookup_by_row_count
from viewtrail.llm.transducer import StreamDecoder, StreamEncoder
from viewtrail.llm.vocabulary import Vocabulary
from viewtrail.operators.ranking import number_rows
from viewtrail.sources.scratch import materialize

TURNS_PER_PART = 256

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers, the roles included in the loss, and whether the loss covers their end marker."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_end: bool = False


class ChatCodec:
    """Encodes chat turns as token ids and a loss mask, and decodes them back.

    A special token string in the text is escaped with a backslash after its first character.
    Already escaped strings get another, which makes escaping reversible. Roles are percent-encoded.
    """

    def __init__(self, vocabulary: Vocabulary, template: ChatTemplate = ChatTemplate()):
        vocabulary = vocabulary.reserving(template.start, template.end)
        self.template = template
        self.encode = StreamEncoder(vocabulary).encode
        self.decode = StreamDecoder(vocabulary).decode
        self.start, self.end = map(
            vocabulary.specials.get, [template.start, template.end]
        )
        self.newline = vocabulary.byte_ids[ord("\n")]
        token_patterns = [
            (re.escape(token[0]), re.escape(token[1:])) for token in vocabulary.specials
        ]
        self._gap = re.compile(
            "|".join(rf"(?<={a})(?=\\*{b})" for a, b in token_patterns)
        )
        self._backslash = re.compile(
            "|".join(rf"\\(?<={a}\\)(?=\\*{b})" for a, b in token_patterns)
        )
        self._endings = [token[1:] for token in vocabulary.specials]

    def escape(self, text: str) -> str:
        """Escape all special token strings in ``text``."""
        return (
            self._gap.sub(r"\\", text)
            if any(suffix in text for suffix in self._endings)
            else text
        )

    def unescape(self, text: str) -> str:
        """Restore the original text by reversing ``escape``."""
        return self._backslash.sub("", text)

    def assemble(self, turns: Sequence[dict]) -> tuple[list[int], np.ndarray]:
        """Return the token ids and the loss mask, a prefix sum of deltas at segment offsets."""
        segments, loss_flags = [], []
        for turn in turns:
            header = [
                self.start,
                *self.encode(quote(turn["role"], safe=" ")),
                self.newline,
            ]
            segments += [
                header,
                self.encode(self.escape(turn["text"])),
                [self.end],
                [self.newline],
            ]
            has_loss = turn["role"] in self.template.loss_roles
            loss_flags += [
                False,
                has_loss,
                has_loss and self.template.loss_on_end,
                False,
            ]
        offsets = np.cumsum([0, *map(len, segments)])
        deltas = np.zeros(offsets[-1], np.int32)
        np.add.at(deltas, offsets[:-1][loss_flags], 1)
        np.add.at(deltas, offsets[1:][loss_flags], -1)
        return list(chain.from_iterable(segments)), np.cumsum(deltas) > 0

    def read_turns(self, ids: list[int]) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each turn, using only reserved ids to find turn boundaries."""
        start = 0
        while start < len(ids):
            body_start = ids.index(self.newline, start) + 1
            end = ids.index(self.end, body_start)
            role = self.decode(ids[start + 1 : body_start - 1])
            text = self.decode(ids[body_start:end])
            yield unquote(role), self.unescape(text)
            start = end + 2

    def read_loss(self, ids: list[int], mask: Sequence[bool]) -> str:
        """Return all text selected by the loss mask, unescaped."""
        spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        return "".join(
            self.unescape(self.decode(ids[start:end])) for start, end in spans
        )


def format_conversations(
    turns: DataFrame, codec: ChatCodec, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Convert ``turn, role, text`` rows to ``conv_id``, ``part``, ``input_ids`` and ``loss_mask``.

    Each conversation becomes one row (part 0), or is split into consecutive parts if it has more
    than ``turns_per_part`` turns. Every input row is a turn, including duplicates. Turns are sorted
    by ``turn`` (nulls last), then role, then text. A null role or text is treated as empty, rows
    with a null ``conv_id`` form one conversation, and other columns are ignored.
    """
    sort_cols = [col("turn").isNull().alias("is_unnumbered"), "turn"]
    content_cols = [text_or_empty(name).alias(name) for name in ("role", "text")]
    # Wrap the id in a struct to make the join key null-safe.
    keyed_turns = turns.select(
        struct("conv_id").alias("key"), struct(*sort_cols, *content_cols).alias("turn")
    )
    parts = _with_part_numbers(keyed_turns, turns_per_part).groupBy("key", "part")
    collected_turns = parts.agg(sort_array(collect_list("turn")).alias("turns"))
    assemble_udf = make_scalar_udf(
        codec.assemble, "struct<input_ids: array<int>, loss_mask: array<boolean>>"
    )
    tokenized_parts = collected_turns.withColumn("tokens", assemble_udf(col("turns")))
    return tokenized_parts.select("key.conv_id", "part", "tokens.*")


def compute_conversation_digests(parts: DataFrame, codec: ChatCodec) -> DataFrame:
    """Decode formatted conversations into counts and digests for auditing against the source.

    ``turns_sha256`` hashes each turn's role and text, both newline-terminated. ``loss_sha256``
    hashes the text selected by the loss mask. Digests are updated one part at a time.
    """

    def digest_conversation(conv_id: int | None, conv_parts: Iterator[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = n_tokens = 0
        for part in conv_parts:
            ids = part["input_ids"]
            for role, text in codec.read_turns(ids):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            loss_text = codec.read_loss(ids, part["loss_mask"])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
            formatted_chars += len(codec.decode(ids))
            n_tokens += len(ids)
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
            n_tokens,
        )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in iter_slices(batch)
            for row in chunk.to_pylist()
        )
        digests = (
            digest_conversation(*group)
            for group in groupby(rows, lambda row: row["conv_id"])
        )
        for chunk in batched(digests, 1024):
            yield pa.RecordBatch.from_struct_array(
                pa.array(chunk, pa.struct(_DIGEST_SCHEMA))
            )

    projected_parts = parts.select("conv_id", "part", "input_ids", "loss_mask")
    sorted_parts = projected_parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_parts.mapInArrow(digest_partition, from_arrow_schema(_DIGEST_SCHEMA))


def _with_part_numbers(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each turn a ``part``, range-sorting long conversations to avoid partition skew."""
    turn_counts = turns.groupBy("key").count()
    long_keys = materialize(
        turn_counts.where(col("count") > turns_per_part).select("key"), "long-chats"
    )
    if long_keys.isEmpty():
        return turns.withColumn("part", lit(0))
    single_part_turns = lookup_by_row_count(turns, long_keys, "key", "anti").withColumn(
        "part", lit(0)
    )
    numbered_turns = number_rows(
        lookup_by_row_count(turns, long_keys, "key", "semi"), ["key", "turn"], "number"
    )
    offsets = materialize(
        numbered_turns.groupBy("key").agg(F.min("number").alias("first")), "first-turns"
    )
    part = floor((col("number") - col("first")) / turns_per_part).cast("int")
    multi_part_turns = lookup_by_row_count(numbered_turns, offsets, "key").select(
        "key", "turn", part.alias("part")
    )
    return single_part_turns.unionByName(multi_part_turns)
