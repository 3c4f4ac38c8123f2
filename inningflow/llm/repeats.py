"""Find stretches of a text that repeat themselves, and collapse them to one round.

A run is a stretch of words with smallest period q (words q apart are equal) that holds at least
four rounds and six words and can't be made longer. Texts are cut at ASCII white space.

Runs are found by seed and extend. One of period q overlaps itself, moved by q, over 3q words or
more. So for periods from w up to 2w, with w = 1, 2, 4 and so on, all 3w-grams of a text are
indexed, and an occurrence is paired with the next one in the same text if that lies w to 2w-1
words on. A 3w-gram is longer than its period, so inside a run its next occurrence is exactly one
period on: neighbours are enough, and the pairs never grow with the square of a gram's count. A
seed is extended along its lag in both directions. A table of how far each lag is covered skips
seeds inside a stretch already seen.

Grams are compared exactly, by ranks that double in length at each step; positions whose gram
doesn't come up again in the text drop out. Many texts are indexed together, which is what arrays
are good at. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_ROUNDS, MIN_WORDS = 4, 6
_WORDS_AT_ONCE = 1 << 20
_RUN = pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
_FOUND = pa.struct({"n_words": pa.int64(), "runs": pa.list_(_RUN), "collapsed": pa.binary()})


def _recurring(keys: np.ndarray) -> np.ndarray:
    """A number for each key that occurs more than once, equal for equal keys; -1 for the others."""
    ranks = np.full(len(keys), -1)
    if len(keys):
        order = np.argsort(keys, kind="stable")
        same = np.diff(keys[order]) == 0
        again = np.append(same, False) | np.append(False, same)
        ranks[order[again]] = np.cumsum(np.append(True, ~same))[again]
    return ranks


def _seeds(words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per scale w: w, and the positions and lags of 3w-grams that come again w to 2w-1 words on."""
    n, width = len(words), 1
    rank = np.append(_recurring(words), -1)
    while True:
        at = np.flatnonzero(rank[:-1] >= 0)
        if not len(at):
            return
        pair = lambda at, step: (at := at[rank[np.minimum(at + step, n)] >= 0], rank[at] * (n + 1) + rank[at + step])
        at, keys = pair(at, width)
        rank = np.full(n + 1, -1)
        rank[at] = _recurring(keys)
        at, keys = pair(at[rank[at] >= 0], width)
        order = np.argsort(keys, kind="stable")
        at, keys = at[order], keys[order]
        lag = np.diff(at)
        near = (np.diff(keys) == 0) & (lag >= width) & (lag < 2 * width)
        if near.any():
            yield width, at[:-1][near], lag[near]
        width *= 2


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs (start, length, period) of a sequence of word numbers, by start, then period."""
    found = []
    for width, at, lag in _seeds(words):
        order = np.lexsort((at, lag))
        at, lag = at[order], lag[order]
        first = np.flatnonzero(np.append(True, (np.diff(at) != 1) | (np.diff(lag) != 0)))
        last = np.append(first[1:], len(at)) - 1
        covered: dict[int, int] = {}
        for start, end, q in zip(at[first].tolist(), (at[last] + 3 * width).tolist(), lag[first].tolist()):
            if start < covered.get(q, 0):
                continue
            while start and words[start - 1] == words[start - 1 + q]:
                start -= 1
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            covered[q] = end
            if end + q - start >= max(MIN_WORDS, MIN_ROUNDS * q):
                found.append((start, end + q - start, q))
    return sorted(found, key=lambda r: (r[0], r[2]))


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    if not runs:
        return b" ".join(words)
    inside = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        inside[start + period] += 1
        inside[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(inside)[:-1] == 0)])


def _search(texts: list[list[bytes]]) -> Iterator[dict]:
    """Results for several texts at once; words of different texts get different numbers."""
    ends = np.cumsum([0, *map(len, texts)])
    kinds = pa.array(chain.from_iterable(texts), pa.binary()).dictionary_encode()
    words = kinds.indices.to_numpy().astype(np.int64) + np.repeat(np.arange(len(texts)) * len(kinds.dictionary), np.diff(ends))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    found = runs_of(words)
    for (start, length, period), i in zip(found, (np.searchsorted(ends, [r[0] for r in found], "right") - 1).tolist()):
        runs[i].append((start - int(ends[i]), length, period))
    for text, own in zip(texts, runs):
        yield {"n_words": len(text), "runs": [dict(zip(("start", "length", "period"), r)) for r in own], "collapsed": _collapsed(text, own)}


def _batches(texts: pa.Array) -> Iterator[dict]:
    held, size = [], 0
    for text in texts:
        held.append((text.as_py() or b"").split())
        size += len(held[-1])
        if size >= _WORDS_AT_ONCE:
            yield from _search(held)
            held, size = [], 0
    yield from _search(held)


def find_runs(text: Column) -> Column:
    """Struct column (n_words, runs, collapsed) of a text column.

    `runs` lists (start, length, period) in words, by start, then period. `collapsed` is the text
    with single spaces between the words and each run cut to its first round.
    """

    def run(texts: pa.Array) -> pa.Array:
        return pa.array(_batches(texts), _FOUND)

    schema = "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: binary>"
    found = F.arrow_udf(run, schema)(text.cast("binary"))
    return found.withField("collapsed", found["collapsed"].cast("string"))
