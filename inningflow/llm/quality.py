"""Quality rules kept as a ledger of bits.

`measure` reads each text once and records its measurements; `ledger` evaluates every rule
once and stores the failures as bits of one number. A policy is a versioned choice of rules:
applying it, or asking what another policy would have kept, is a bitwise test on stored
numbers and never reads the texts again.

Words are runs of characters other than ASCII white space. A null text has no words and an
empty line. All counts are exact over the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 8
_SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

#: Rules by bit position; a rule's condition says when a document fails it. Append new rules, never reorder.
RULES: tuple[tuple[str, str], ...] = (
    ("few_words", "n_words < 20"),
    ("repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    ("symbols", "n_symbols > n_words"),
    ("odd_word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
    ("repeated_lines", "n_lines >= 4 and 2 * n_dup_lines > n_lines"),
)


@dataclass(frozen=True)
class Policy:
    """A named version of the rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bits = {name: 1 << i for i, (name, _) in enumerate(RULES)}
        return sum(bits[r] for r in self.rules)


BASE = Policy("base-1", ("few_words", "repeated_windows"))
STANDARD = Policy("standard-1", tuple(name for name, _ in RULES))


def repeated_window_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """Words that lie in a window of `size` words which the text holds at least twice."""
    if len(words) <= size:
        return 0
    ids: dict[bytes, int] = {}
    code = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    if len(ids) == len(words):
        return 0
    span = 1
    while span < size:  # codes of twice the span from pairs of codes; exact, no hashes
        step = min(span, size - span)
        pair = code[: len(code) - step] * (int(code.max()) + 1) + code[step:]
        code = np.unique(pair, return_inverse=True)[1]
        span += step
    again = np.bincount(code)[code] > 1
    edge = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(again)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + size, -1)
    return int(np.count_nonzero(np.cumsum(edge)))


def measurements(text: bytes | None) -> tuple[int, ...]:
    """The values of MEASURES for one text."""
    text = text or b""
    words, lines = text.split(), text.split(b"\n")
    letters = np.frombuffer(b"".join(words), np.uint8)
    filled = [x for x in lines if x.strip()]
    return (
        len(words),
        int(np.count_nonzero((letters & 0xC0) != 0x80)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines),
        len(filled) - len(set(filled)),
        repeated_window_words(words),
    )


def measure(text: Column) -> Column:
    """Column of structs with MEASURES (longs) for a text column."""

    @F.arrow_udf(f"struct<{', '.join(f'{m}: bigint' for m in MEASURES)}>")
    def run(texts: pa.Array) -> pa.Array:
        found = np.array([measurements(t.as_py()) for t in texts], np.int64).reshape(-1, len(MEASURES))
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(x)) for x in found.T], names=list(MEASURES))

    return run(text.cast("binary"))


def failures(measures: str) -> Column:
    """The failed rules as bits, from a struct column of measurements."""
    bits = F.lit(0).cast("long")
    for i, (_, condition) in enumerate(RULES):
        words = [f"{measures}.{w}" if w in MEASURES else w for w in condition.split()]
        bits = bits + F.when(F.expr(" ".join(words)), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
    return bits


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, the measurements and `failed`, the bits of failed rules."""
    measured = docs.select("doc_id", measure(F.col("text")).alias("measured"))
    return measured.select("doc_id", "measured", failures("measured").alias("failed")).select("doc_id", "measured.*", "failed")


def passes(failed: Column, policy: Policy) -> Column:
    """Whether a document with these failure bits passes the policy."""
    return failed.bitwiseAND(F.lit(policy.mask)) == 0


def ablations(rows: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of the policy costs: documents failing it, and those only it rejects.

    Documents are first counted per pattern of failure bits, so this shuffles a few rows.
    """
    patterns = rows.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("failed")).agg(F.count("*").alias("n"))
    chosen = [F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit")) for i, (name, _) in enumerate(RULES) if name in policy.rules]
    return (
        patterns.select("failed", "n", F.explode(F.array(*chosen)).alias("r"))
        .groupBy(F.lit(policy.version).alias("policy"), F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_failed_alone"),
        )
    )


def keep_good(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The documents that pass the policy, with their columns unchanged."""
    measured = docs.select(F.struct("*").alias("doc"), measure(F.col("text")).alias("measured"))
    return measured.where(passes(failures("measured"), policy)).select("doc.*")
