"""Keep token counts of documents up to date while their texts are edited.

Each document has a segment tree: its leaves are runs of whole pre-tokens, its inner nodes the
sums of their tokens. An edit re-encodes only the leaves it touches, starting far enough before
it for the split pattern's look-ahead, and going on until a pre-token ends where one ended
before the edit; then the sums above the changed leaves are updated. The root is the count.

Edits are given in characters of the old text, in order and without overlap. Null texts are
empty and null edits are none.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from inningflow.llm.bpe import SPLIT_PATTERN, Vocabulary, vocabulary

LEAF_PIECES = 32
#: Characters after its end that may decide where a pre-token ends.
LOOK_AHEAD = 2

Edit = tuple[int, int, str]
Region = tuple[int, int, list[str]]
_CHARS_AT_ONCE = 2 << 20


class TokenTree:
    """Token counts of one text. `starts` are the leaves' first characters, then the text's length."""

    def __init__(self, starts: list[int], sums: list[int]) -> None:
        self.starts, self.sums = starts, sums

    @classmethod
    def of(cls, text: str, known: Vocabulary) -> TokenTree:
        pieces = known.split(text)
        return cls.of_pieces(pieces, known.encode_pieces(pieces))

    @classmethod
    def of_pieces(cls, pieces: list[str], ids: list[bytes]) -> TokenTree:
        """The tree of a text from its pre-tokens and their ids, 4 bytes each."""
        ends = np.cumsum([0, *map(len, pieces)])
        counts = np.fromiter(map(len, ids), np.int64, len(pieces)) // 4
        cuts = np.arange(0, len(pieces), LEAF_PIECES)
        leaves = np.add.reduceat(counts, cuts) if len(cuts) else counts
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        level = np.concatenate((leaves, np.zeros(width - len(leaves), np.int64)))
        levels = [level]
        while len(level) > 1:
            level = level[::2] + level[1::2]
            levels.append(level)
        return cls([*ends[cuts].tolist(), int(ends[-1])], [0, *np.concatenate(levels[::-1]).tolist()])

    @property
    def total(self) -> int:
        return self.sums[1]

    def _set(self, leaf: int, tokens: int) -> None:
        node = len(self.sums) // 2 + leaf
        change = tokens - self.sums[node]
        while change and node:
            self.sums[node] += change
            node //= 2

    def touched(self, text: str, edits: list[Edit], known: Vocabulary) -> list[Region]:
        """What edits of `text` change: leaves from a first up to a last, and their new pre-tokens."""
        parts, at = [], 0
        for start, end, new in edits:
            parts += [text[at:start], new]
            at = end
        edited = "".join([*parts, text[at:]])
        starts, leaves = self.starts, len(self.starts) - 1
        regions, shift, i = [], 0, 0
        while i < len(edits):
            first = max(bisect_right(starts, edits[i][0] - LOOK_AHEAD, 0, max(leaves, 1)) - 1, 0)
            begin = starts[first] + shift
            pieces, last = [], leaves
            done = edits[i][1]
            shift += len(edits[i][2]) - (edits[i][1] - edits[i][0])
            i += 1
            for match in known.finditer(edited, begin):
                pieces.append(match.group())
                position = match.end()
                while i < len(edits) and edits[i][0] - LOOK_AHEAD < position - shift:
                    done = edits[i][1]
                    shift += len(edits[i][2]) - (edits[i][1] - edits[i][0])
                    i += 1
                if position - shift >= done:
                    leaf = bisect_left(starts, position - shift, first)
                    if leaf < leaves and starts[leaf] == position - shift and starts[leaf] > starts[first]:
                        last = leaf
                        break
            regions.append((first, last, pieces))
        return regions

    def update(self, regions: list[Region], known: Vocabulary) -> int:
        """Encode the touched regions and update the sums; returns how many characters were encoded."""
        for first, last, pieces in regions:
            self._set(first, sum(map(len, known.encode_pieces(pieces))) // 4)
            for leaf in range(first + 1, last):
                self._set(leaf, 0)
        return sum(len(piece) for _, _, pieces in regions for piece in pieces)

    def apply(self, text: str, edits: list[Edit], known: Vocabulary) -> int:
        """Update the counts for edits of `text`; returns how many characters were re-encoded."""
        return self.update(self.touched(text, edits, known), known)


def _count(texts: list[str], edits: list[list[Edit]], known: Vocabulary) -> Iterator[tuple[int, int, int]]:
    """Counts of some texts; new words of all of them are merged together."""
    split = [known.split(text) for text in texts]
    ids = iter(known.encode_pieces(list(chain.from_iterable(split))))
    trees = [TokenTree.of_pieces(pieces, list(islice(ids, len(pieces)))) for pieces in split]
    regions = [tree.touched(text, own, known) for tree, text, own in zip(trees, texts, edits)]
    known.encode_pieces([piece for own in regions for _, _, pieces in own for piece in pieces])
    for tree, own in zip(trees, regions):
        before = tree.total
        read = tree.update(own, known)
        yield before, tree.total, read


def count_edited(text: Column, edits: Column, rank_file: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Struct (before, after, reencoded): tokens of a text, tokens after its edits, characters re-encoded.

    `edits` is an array of structs of two ints and a string: start, end and the new text.
    """

    @F.arrow_udf("struct<before: bigint, after: bigint, reencoded: bigint>")
    def run(texts: pa.Array, changes: pa.Array) -> pa.Array:
        known = vocabulary(rank_file, pattern)
        rows, held, size = [], [], 0
        for text, change in zip(texts, changes):
            held.append((text.as_py() or "", [tuple(e.values()) for e in change.as_py() or []]))
            size += len(held[-1][0])
            if size >= _CHARS_AT_ONCE:
                rows += _count(*zip(*held), known)
                held, size = [], 0
        if held:
            rows += _count(*zip(*held), known)
        columns = np.array(rows, np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=["before", "after", "reencoded"])

    return run(text, edits)
