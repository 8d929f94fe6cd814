"""Rule-based quality filtering: compute text metrics once, then evaluate policies with bitmasks.

The ledger table stores each text's metrics and one failure bit per rule. Policies are masks over
these bits, so changing or auditing a policy does not rescan the texts.
"""

import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    inline,
    lit,
    struct,
    when,
)

from viewtrail.llm.batches import make_scalar_udf
from viewtrail.llm.columns import text_or_empty

_SYMBOLS = b"#*$%&|<>"
_BULLETS = tuple(mark.encode() for mark in "-*•‣◦·")
_ELLIPSES = (b"...", "…".encode())
_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()
_NON_LETTERS = (string.digits + string.punctuation).encode()


class TextMetrics(NamedTuple):
    """Per-text metrics used by the quality rules. Line counts exclude blank lines."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_bullet_lines: int
    n_ellipsis_lines: int
    n_lettered_words: int
    n_upper: int
    n_lower: int


def failure_conditions() -> dict[str, Column]:
    """Return the failure condition for each rule.

    Only append new rules: a rule's position determines its bit in persisted ledgers.
    """
    metrics = TextMetrics(*map(col, TextMetrics._fields))
    return {
        "too_short": metrics.n_words < 50,
        "repeated_windows": 100 * metrics.n_repeat_words > 50 * metrics.n_words,
        "many_symbols": 100 * metrics.n_symbols > 10 * metrics.n_words,
        "duplicate_lines": 100 * metrics.n_dup_lines > 30 * metrics.n_lines,
        "shouting": metrics.n_upper > metrics.n_lower,
        "few_letters": 100 * metrics.n_lettered_words < 70 * metrics.n_words,
        "odd_word_length": ~metrics.word_chars.between(
            2 * metrics.n_words, 15 * metrics.n_words
        ),
        "bullet_list": 100 * metrics.n_bullet_lines > 90 * metrics.n_lines,
        "trailing_off": 100 * metrics.n_ellipsis_lines > 30 * metrics.n_lines,
        "too_long": metrics.n_words > 100_000,
    }


def rule_bits() -> dict[str, int]:
    """Map each rule name to its bit flag."""
    return {name: 1 << position for position, name in enumerate(failure_conditions())}


@dataclass(frozen=True)
class Policy:
    """A versioned rule set that drops texts failing any ``hard`` or at least two ``soft`` rules."""

    version: int
    hard: Sequence[str]
    soft: Sequence[str] = ()

    def keeps(self, failures: Column) -> Column:
        """Return whether a text with the given failure bitmask passes this policy."""
        bits = rule_bits()
        hard_mask, soft_mask = (
            sum(bits[name] for name in set(names)) for names in (self.hard, self.soft)
        )
        return (failures.bitwiseAND(hard_mask) == 0) & (
            bit_count(failures.bitwiseAND(soft_mask)) < 2
        )


BASE_POLICY = Policy(1, hard=("too_short", "repeated_windows"))
STANDARD_POLICY = Policy(
    2,
    hard=(
        *BASE_POLICY.hard,
        "many_symbols",
        "shouting",
        "few_letters",
        "odd_word_length",
    ),
    soft=("duplicate_lines", "bullet_list", "trailing_off", "too_long"),
)
POLICIES = {policy.version: policy for policy in (BASE_POLICY, STANDARD_POLICY)}


def measure(text: bytes) -> TextMetrics:
    """Compute metrics for a UTF-8 text. A word counts as repeated if it is in a repeated trigram."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    repeated = {trigram for trigram, count in Counter(trigrams).items() if count > 1}
    repeat_starts = (
        [i for i, trigram in enumerate(trigrams) if trigram in repeated]
        if repeated
        else []
    )

    def count_chars(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    return TextMetrics(
        n_words=len(words),
        word_chars=len(text.decode()) - count_chars(string.whitespace.encode()),
        n_symbols=count_chars(_SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=len(
            {start + offset for start in repeat_starts for offset in range(3)}
        ),
        n_lines=len(lines),
        n_bullet_lines=sum(line.lstrip().startswith(_BULLETS) for line in lines),
        n_ellipsis_lines=sum(line.rstrip().endswith(_ELLIPSES) for line in lines),
        n_lettered_words=len(text.translate(None, _NON_LETTERS).split()),
        n_upper=count_chars(_UPPER),
        n_lower=count_chars(_LOWER),
    )


def build_ledger(docs: DataFrame) -> DataFrame:
    """Return the ``doc_id``, text metrics and ``failures`` bitmask for each row of ``docs``.

    Null text is treated as empty and fails only ``too_short``. Other columns are ignored.
    """
    fields = ", ".join(f"{name}: long" for name in TextMetrics._fields)
    metrics = make_scalar_udf(measure, f"struct<{fields}>")(
        text_or_empty().cast("binary")
    )
    bits = rule_bits()
    failure_bits = [
        bits[name] * condition.cast("long")
        for name, condition in failure_conditions().items()
    ]
    ledger = docs.select("doc_id", metrics.alias("measured")).select(
        "doc_id", "measured.*"
    )
    return ledger.withColumn("failures", sum(failure_bits))


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add a ``kept`` flag for each text and the ``policy_version`` that produced it."""
    result_cols = {
        "kept": policy.keeps(col("failures")),
        "policy_version": lit(policy.version),
    }
    return ledger.withColumns(result_cols)


def ablations(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Count the texts that fail each ``rule``, and the texts and words recovered by disabling it.

    ``fails_with`` is the bitmask of rules that ever fail together with it, and ``implies`` of those
    that always do. Both are null if the rule never fails. An empty ledger returns no rows.
    """
    counts_by_mask = ledger.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    bits = rule_bits()
    rules = [
        struct(lit(name).alias("rule"), lit(bits[name]).alias("bit")) for name in bits
    ]
    failures, bit = col("failures"), col("bit")
    fails_rule = failures.bitwiseAND(bit) != 0
    is_recovered = ~policy.keeps(failures) & policy.keeps(
        failures.bitwiseAND(bitwise_not(bit))
    )

    def sum_if(condition: Column, col_name: str) -> Column:
        return F.sum(when(condition, col(col_name)).otherwise(0))

    per_rule = counts_by_mask.select("*", inline(array(*rules))).groupBy("rule", "bit")
    return per_rule.agg(
        sum_if(fails_rule, "docs").alias("failing_docs"),
        sum_if(is_recovered, "docs").alias("saved_docs"),
        sum_if(is_recovered, "words").alias("saved_words"),
        bit_or(when(fails_rule, failures)).alias("fails_with"),
        bit_and(when(fails_rule, failures)).alias("implies"),
    )
