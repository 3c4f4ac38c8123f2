"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pre-tokens by the vocabulary's split pattern, and no merge crosses their
borders. Merging uses a queue over merge ranks: every rank has a bucket with the linked-list
positions whose pair has that rank, a two-level bitmap of non-empty buckets finds the lowest
rank by its first set bit, and entries that a neighbouring merge made stale are skipped when
they come up. One queue serves all new pre-tokens of a million characters, and a bucket is
merged in one go over arrays. A megabyte without a space is encoded as fast per byte as prose.

A null text has no tokens. Decoding returns the exact bytes that were encoded.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BEYOND_FFFF = re.compile("[\U00010000-\U0010ffff]")
_CACHE_BYTES = 32 << 20
_CHARS_AT_ONCE = 1 << 20
#: Stands between pre-tokens that are merged together; no UTF-8 text holds this byte.
_WALL = b"\xff"


@lru_cache
def _members(kind: str) -> str:
    """The characters up to U+FFFF of a class such as `\\s` or `\\p{L}`, as ranges for a set."""
    match = regex.compile(kind).match
    inside = np.array([0, *(match(chr(c)) is not None for c in range(1 << 16)), 0])
    edges = np.flatnonzero(np.diff(inside)).reshape(-1, 2)
    return "".join(f"\\u{first:04x}-\\u{end - 1:04x}" for first, end in edges.tolist())


def spelled_out(pattern: str) -> str:
    """A split pattern in the syntax of `re`, which is twice as fast; right for texts up to U+FFFF."""
    in_set, out = False, []
    for part in re.split(r"(\[\^?|\]|\\p\{\w+\}|\\[sS])", pattern):
        if part[:1] in ("[", "]"):
            in_set = part != "]"
        elif part == r"\S":
            part = f"[^{_members(part.lower())}]"
        elif part == r"\s" or part.startswith(r"\p"):
            part = _members(part) if in_set else f"[{_members(part)}]"
        out.append(part)
    return "".join(out)


class RankQueue:
    """Positions by rank, lowest rank first.

    `buckets` holds the positions of each rank, `words` a bit for each non-empty bucket among 256
    ranks and `top` a bit for each non-empty word.
    """

    def __init__(self, ranks: int) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.words = [0] * ((ranks >> 8) + 1)
        self.top = 0
        self._rank_type = np.min_scalar_type(ranks)  # 16 bits are sorted faster

    def __bool__(self) -> bool:
        return self.top != 0

    def put(self, places: np.ndarray, ranks: np.ndarray) -> None:
        """File each position under its rank; negative ranks are left out."""
        filed = ranks >= 0
        places, ranks = places[filed], ranks[filed].astype(self._rank_type)
        if not len(places):
            return
        order = np.argsort(ranks, kind="stable")
        places, ranks = places[order], ranks[order]
        starts = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1]))
        edges = [*starts.tolist(), len(ranks)]
        for rank, a, b in zip(ranks[starts].tolist(), edges, edges[1:]):
            if rank in self.buckets:
                self.buckets[rank].append(places[a:b])
            else:
                self.buckets[rank] = [places[a:b]]
                self.words[rank >> 8] |= 1 << (rank & 255)
                self.top |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its positions, ascending and without repeats."""
        high = (self.top & -self.top).bit_length() - 1
        word = self.words[high]
        rank = (high << 8) + (word & -word).bit_length() - 1
        self.words[high] = word & (word - 1)
        if not self.words[high]:
            self.top &= self.top - 1
        parts = self.buckets.pop(rank)
        if len(parts) == 1 and len(parts[0]) == 1:
            return rank, parts[0]
        places = np.sort(np.concatenate(parts), kind="stable")
        return rank, places[np.append(True, places[1:] != places[:-1])]


class Vocabulary:
    """A rank file with its split pattern.

    Merged pre-tokens are remembered in two generations of at most `_CACHE_BYTES` each, give or
    take one call's: when the younger is full it becomes the older, and the older one's words
    are forgotten unless they came up again.
    """

    def __init__(self, rank_file: str, pattern: str = SPLIT_PATTERN) -> None:
        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self._single = np.array([*(self.ranks[bytes([x])] for x in range(256))], np.int32)
        self._byte_pairs = np.array([[self.ranks.get(bytes((a, b)), -1) for b in range(256)] for a in range(256)], np.int32)
        self._byte_pairs[_WALL[0]] = self._byte_pairs[:, _WALL[0]] = -1
        halves = ((token[:i], token[i:], rank) for token, rank in self.ranks.items() if _WALL not in token for i in range(1, len(token)))
        pairs = np.array([(self.ranks[a], self.ranks[b], rank) for a, b, rank in halves if a in self.ranks and b in self.ranks], np.int32)
        self._followers = self._by_first(pairs)
        self._leaders = self._by_first(pairs[:, [1, 0, 2]])
        compiled = regex.compile(pattern)
        self.finditer, self._split_any, self._split_common = compiled.finditer, compiled.findall, re.compile(spelled_out(pattern)).findall
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._held = 0

    def split(self, text: str) -> list[str]:
        """The pre-tokens of a text."""
        return self._split_any(text) if _BEYOND_FFFF.search(text) else self._split_common(text)

    def _by_first(self, pairs: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Rows (token, partner, rank joined) as row starts per token, partners and ranks."""
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        starts = np.searchsorted(pairs[:, 0], np.arange(len(self.tokens) + 1)).tolist()
        return starts, pairs[:, 1].copy(), pairs[:, 2].copy()

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each pre-token, as 4 bytes each, from one queue over all of them."""
        data = np.frombuffer(_WALL + _WALL.join(pieces) + _WALL, np.uint8)
        wall, none = data == _WALL[0], len(self.tokens)
        word = np.cumsum(wall, dtype=np.int32)
        ids = np.where(wall, none, self._single[data]).astype(np.int32)
        # a part starts at i and the next one at after[i]; pair[i] is the rank of both joined, or -1
        after, before = np.arange(1, len(data) + 1, dtype=np.int32), np.arange(-1, len(data) - 1, dtype=np.int32)
        pair = np.full(len(data), -1, np.int32)
        row = np.full(none + 1, -1, np.int32)

        def joined(table: tuple[list[int], np.ndarray, np.ndarray], token: int, others: np.ndarray) -> np.ndarray:
            """Ranks of one token joined with each of the others."""
            starts, partners, ranks = table
            own = slice(starts[token], starts[token + 1])
            row[partners[own]] = ranks[own]
            found = row[others]
            row[partners[own]] = -1
            return found

        pair[:-1] = self._byte_pairs[data[:-1], data[1:]]
        queue = RankQueue(none)
        queue.put(np.arange(len(data), dtype=np.int32), pair)
        while queue:
            rank, waiting = queue.pop()
            waiting = waiting[pair[waiting] == rank]  # the others were merged or have new neighbours
            if not len(waiting):
                continue
            at = waiting
            overlap = after[at[:-1]] == at[1:]
            if overlap.any():  # of a run like aaaa, every second pair
                place = np.arange(len(at))
                run = np.maximum.accumulate(np.where(np.append(False, overlap), 0, place))
                at = at[(place - run) % 2 == 0]
            gone = after[at]
            end, left = after[gone], before[at]
            touching = np.flatnonzero(end[:-1] == at[1:])
            left[touching + 1] = at[touching]
            first = ids[at]
            with_next = joined(self._followers, rank, ids[end])
            ids[at] = rank
            with_left = joined(self._leaders, rank, ids[left])
            lower = ((with_next >= 0) & (with_next < rank)) | ((with_left >= 0) & (with_left < rank))
            if lower.any():  # a lower rank goes first; later pairs of that pre-token wait
                words, which = np.unique(word[at[lower]], return_index=True)
                last = np.full(word[-1] + 1, len(data))
                last[words] = at[lower][which]
                now = at <= last[word[at]]
                ids[at[~now]] = first[~now]
                rest = waiting[waiting > last[word[waiting]]]
                queue.put(rest, np.full(len(rest), rank))
                at, gone, end, left, with_left = (x[now] for x in (at, gone, end, left, with_left))
            with_next = joined(self._followers, rank, ids[end])
            after[at], before[end] = end, at
            pair[gone], ids[gone] = -1, none
            pair[at], pair[left] = with_next, with_left
            queue.put(np.concatenate((at, left)), np.concatenate((with_next, with_left)))

        live = ids < none
        ends = (4 * np.cumsum(live)[wall]).tolist()
        flat = ids[live].tobytes()
        return [flat[a:b] for a, b in zip(ends, ends[1:])]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each pre-token, as 4 bytes each."""
        if self._held > _CACHE_BYTES:
            self._older, self._known, self._held = self._known, {}, 0
        known = self._known
        found = list(map(known.get, pieces))
        gaps = [i for i, ids in enumerate(found) if ids is None]
        fresh = []
        for piece in {pieces[i] for i in gaps}:
            ids = self._older.get(piece)
            if ids is None:
                text = piece.encode()
                if text not in self.ranks:
                    fresh.append((piece, text))
                    continue
                ids = self.ranks[text].to_bytes(4, "little")
            known[piece] = ids
            self._held += 200 + 2 * len(piece) + len(ids)
        for (piece, _), ids in zip(fresh, self.merge([text for _, text in fresh]) if fresh else []):
            known[piece] = ids
            self._held += 200 + 2 * len(piece) + len(ids)
        for i in gaps:
            found[i] = known[pieces[i]]
        return found

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Token ids of each text. Texts are taken together up to `_CHARS_AT_ONCE` characters or so."""
        held, size = [], 0
        for text in texts:
            held.append(self.split(text))
            size += len(text)
            if size >= _CHARS_AT_ONCE:
                yield from self._encode_split(held)
                held, size = [], 0
        yield from self._encode_split(held)

    def _encode_split(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        ids = iter(self.encode_pieces(list(chain.from_iterable(texts))))
        for pieces in texts:
            yield np.frombuffer(b"".join(islice(ids, len(pieces))), np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def vocabulary(rank_file: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """The vocabulary of a rank file, read once per process."""
    return Vocabulary(rank_file, pattern)


def _id_lists(texts: Iterable[np.ndarray]) -> pa.ListArray:
    ids = list(texts)
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))


def _texts_of(rows: pa.ListArray, known: Vocabulary) -> pa.Array:
    flat, lengths = rows.flatten().to_numpy(), pc.fill_null(pc.list_value_length(rows), 0).to_numpy()
    ends = np.cumsum(lengths)
    return pa.array([known.decode(flat[end - n : end].tolist()) for end, n in zip(ends, lengths)], pa.binary())


def encode(text: Column, rank_file: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Column of token ids (array<int>) of a text column. Every executor must see `rank_file`."""

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        return _id_lists(vocabulary(rank_file, pattern).encode(t.as_py() or "" for t in texts))

    return run(text)


def decode(ids: Column, rank_file: str) -> Column:
    """Column of the bytes that token ids stand for."""

    @F.arrow_udf("binary")
    def run(rows: pa.Array) -> pa.Array:
        return _texts_of(rows, vocabulary(rank_file))

    return run(ids)


def round_trip(text: Column, rank_file: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Struct (ids, decoded): a text's token ids and the bytes that they decode to.

    Both steps share one Python process per task, so merged words are remembered in one place.
    """

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def run(texts: pa.Array) -> pa.Array:
        known = vocabulary(rank_file, pattern)
        ids = _id_lists(known.encode(t.as_py() or "" for t in texts))
        return pa.StructArray.from_arrays([ids, _texts_of(ids, known)], names=["ids", "decoded"])

    return run(text)
