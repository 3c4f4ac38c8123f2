"""Align the tokens of two tokenizers over the same texts, and count which tokens meet.

The first tokenizer is a byte-level rank file, the second a piece model with byte fallback. Both
read a text with one space before it, and both turn back into exactly those bytes (a text that the
second one changes has no tokens). Byte offsets where a token of each ends cut the text into groups;
two tokens are linked where their byte ranges overlap.

Shared ends come from a galloping intersection: each end of the shorter list is looked up in
the longer one, in steps that double until they pass it, then by binary search between the last
two. The places found also say which tokens overlap, so links need no second pass.

Neither tokenizer joins characters across the start of white space, which the piece model's
vocabulary is checked for. So each word of a few hundred texts is tokenized and aligned once, and
texts are put together from their words. All words' ends take their search steps together.

Links are counted over the corpus as documents that hold them, and looked up again in blocks of
documents. No document, token or link has to pass through a task with all others.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inningflow.llm.bpe import SPLIT_PATTERN
from inningflow.sources.store import work_root

#: A link is the first token's id, moved up by this many bits, plus the second one's.
LINK_BITS = 20
_CHARS_AT_ONCE, _WORDS_AT_ONCE = 2 << 20, 2000
_NAMES = ["n_a", "n_b", "n_groups", "n_links", "groups", "links", "times"]
#: White space as the rank file's split pattern sees it (Python's \s has four more characters).
_SPACE, _INK = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
#: Words start at each space or line break that follows another kind of character.
words_of = re.compile(rf"(?=[\s\S]){_SPACE}*+(?:{_INK}++(?:(?=[^ \n]){_SPACE}++)?+)*+").findall


def gallop(ends: np.ndarray, others: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each of the ascending `ends`, the first place from `start` on where `others` reach it.

    Every eighth end is looked up first; the others gallop on from the last of those.
    """
    if len(ends) > 8:
        start = np.maximum(start, np.repeat(gallop(ends[::8], others, start[::8]), 8)[: len(ends)])
    low, step = start.copy(), np.ones_like(start)
    active = np.flatnonzero(others[low] < ends)
    while len(active):
        reach = np.minimum(low[active] + step[active], len(others) - 1)
        short = others[reach] < ends[active]
        step[active[~short]] = (reach - low[active])[~short]
        active = active[short]
        low[active] = reach[short]
        step[active] *= 2
    high = np.where(others[low] < ends, low + step, low)
    while len(active := np.flatnonzero(high - low > 1)):
        middle = (low[active] + high[active]) // 2
        short = others[middle] < ends[active]
        low[active[short]], high[active[~short]] = middle[short], middle[~short]
    return high


def _joined(values: pa.Array, ends: np.ndarray, separator: str) -> pa.Array:
    """Texts joined group by group; a group ends before each of `ends`."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), values), separator)


class Aligner:
    def __init__(self, rank_file: str, piece_file: str) -> None:
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._a = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self._a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._a_sizes[list(ranks.values())] = list(map(len, ranks))
        pieces = [self._b.id_to_piece(i).replace("▁", " ") for i in range(self._b.get_piece_size())]
        if any(re.search("[^ ] ", p) or "\n" in p and len(p) > 1 for p in pieces):
            raise ValueError(f"pieces of {piece_file} join words")
        self._b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.encode() for i, p in enumerate(pieces)]
        self._b_sizes = np.array(list(map(len, self._b_bytes)))
        self._n_lead = len(self._b.encode("\n"))  # keeps the space that the model adds apart

    def tokens(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """Ids of the first tokenizer, how many each word has, and the same of the second.

        Words are tokenized together, so none but the last may end in white space, which would run
        into the next. A word that the second tokenizer changes has no ids: a list with such a word
        is halved until it is alone.
        """
        text = "".join(words)
        b = self._b.encode("\n" + text)[self._n_lead :]
        if b"".join([self._b_bytes[i] for i in b]) != text.encode():
            if len(words) == 1:
                return np.empty(0, np.int64), np.zeros(1, np.int64), np.empty(0, np.int64), np.zeros(1, np.int64)
            half = len(words) // 2
            return tuple(map(np.concatenate, zip(self.tokens(words[:half]), self.tokens(words[half:]))))
        found, ends = (), np.cumsum([len(w.encode()) for w in words])
        for ids, sizes in ((np.array(self._a.encode_ordinary(text)), self._a_sizes), (np.array(b), self._b_sizes)):
            found += ids, np.diff(np.searchsorted(np.cumsum(sizes[ids]), ends) + 1, prepend=0)
        return found

    def align(self, a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray) -> pa.StructArray:
        """Counts, groups and links of each word, from the ids of all words."""
        swap, word_of = len(b) < len(a), np.repeat(np.arange(len(n_a)), n_a)
        ends, others = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        if swap:
            ends, others, word_of = others, ends, np.repeat(np.arange(len(n_b)), n_b)
        at = gallop(ends, others, np.zeros(len(ends), np.int64)) if len(ends) else np.empty(0, np.int64)
        together = others[at] == ends
        first = np.append(0, at + together)[:-1]
        met = at + 1 - first  # each token of the shorter list overlaps so many of the other's, from `first` on
        mine = np.repeat(np.arange(len(ends)), met)
        theirs = np.arange(len(mine)) - np.repeat(np.cumsum(met) - met - first, met)
        links = (a[theirs] << LINK_BITS) + b[mine] if swap else (a[mine] << LINK_BITS) + b[theirs]

        cuts = (np.flatnonzero(together), at[together])
        sides = [_joined(pa.array(ids).cast(pa.string()), last + 1, ",") for ids, last in zip((a, b), cuts[::-1] if swap else cuts)]
        n_groups, n_links = np.bincount(word_of[together], minlength=len(n_a)), np.bincount(word_of, met, len(n_a)).astype(np.int64)
        groups = _joined(pc.binary_join_element_wise(*sides, "|"), np.cumsum(n_groups), ";")
        held = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_links)), pa.int32()), pa.array(links))
        return pa.StructArray.from_arrays([*map(pa.array, (n_a, n_b, n_groups, n_links)), groups, held], _NAMES[:-1])

    def read(self, texts: list[str | None]) -> pa.StructArray:
        """Align whole texts: each of their words once, then the texts from their words."""
        words = [words_of(" " + t) if t else [] for t in texts]
        kinds = sorted(dict.fromkeys(chain.from_iterable(words)), key=lambda w: w[-1].isspace())
        number = {w: i for i, w in enumerate(kinds)}
        inked = next((i for i, w in enumerate(kinds) if w[-1].isspace()), len(kinds))
        together = [kinds[i : min(i + _WORDS_AT_ONCE, inked)] for i in range(0, inked, _WORDS_AT_ONCE)]
        parts = [self.tokens(ws) for ws in (*together, *([w] for w in kinds[inked:]))]
        none = np.empty(0, np.int64)
        ids = [np.concatenate([none, *part]) for part in zip(*parts)] or [none] * 4
        known = self.align(*ids)
        changed = {kinds[i] for i in np.flatnonzero(ids[1] == 0)}
        if changed:
            words = [[] if changed.intersection(ws) else ws for ws in words]

        at = np.fromiter(map(number.__getitem__, chain.from_iterable(words)), np.int64)
        sizes = np.array(list(map(len, words)), np.int64)
        text_of = np.repeat(np.arange(len(texts)), sizes)
        total = lambda name: pa.array(np.bincount(text_of, known.field(name).to_numpy()[at], len(texts)).astype(np.int64))
        pairs, repeats = np.unique(text_of * len(kinds) + at, return_counts=True)
        owner, word = np.divmod(pairs, max(len(kinds), 1))
        lists = known.field("links").take(pa.array(word))
        met = lists.value_lengths().to_numpy()
        links, owner, times = lists.flatten().to_numpy(), np.repeat(owner, met), np.repeat(repeats, met)
        order = np.lexsort((links, owner))
        links, owner, times = links[order], owner[order], times[order]
        starts = np.flatnonzero(np.append(True, (np.diff(links) != 0) | (np.diff(owner) != 0))[: len(links)])
        bounds = pa.array(np.append(0, np.cumsum(np.bincount(owner[starts], minlength=len(texts)))), pa.int32())
        counts = np.diff(np.append(0, np.cumsum(times))[np.append(starts, len(times))])
        columns = [
            *map(total, _NAMES[:4]), _joined(known.field("groups").take(pa.array(at)), np.cumsum(sizes), ";"),
            pa.ListArray.from_arrays(bounds, pa.array(links[starts])), pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32())),
        ]
        return pa.StructArray.from_arrays(columns, _NAMES)

    def batches(self, texts: pa.Array) -> Iterator[pa.StructArray]:
        """`read` texts, as many together as have about `_CHARS_AT_ONCE` characters."""
        held, size = [], 0
        for text in texts:
            held.append(text.as_py())
            size += len(held[-1] or "")
            if size >= _CHARS_AT_ONCE:
                yield self.read(held)
                held, size = [], 0
        yield self.read(held)


@lru_cache(maxsize=1)
def aligner(rank_file: str, piece_file: str) -> Aligner:
    """The aligner of two vocabularies, built once per process."""
    return Aligner(rank_file, piece_file)


def align(text: Column, rank_file: str, piece_file: str) -> Column:
    """Struct column of a text column: numbers of tokens (n_a, n_b), groups and links, the groups as
    text (`a1,a2|b1;a3|b2,b3`), the distinct links and how often each occurs.

    Null and empty texts have no tokens. Every executor must see both files.
    """

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(aligner(rank_file, piece_file).batches(texts)))

    schema = "struct<n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups: string, links: array<bigint>, times: array<int>>"
    return F.arrow_udf(run, schema)(text)


def _look_up(rows: pa.Table, counts: pa.Table) -> pa.Table:
    """Add up what the corpus says about the links of each row of a block."""
    order = np.argsort(counts["link"].to_numpy())
    known, documents, best = (counts[c].to_numpy()[order] for c in ("link", "documents", "best"))
    links, times = (rows[c].combine_chunks() for c in ("links", "times"))
    ends = np.append(0, np.cumsum(links.value_lengths().to_numpy()))
    at, n = np.searchsorted(known, links.flatten().to_numpy()), times.flatten().to_numpy().astype(np.int64)
    totals = [np.append(0, np.cumsum(n * column[at])) for column in (best.astype(np.int64), documents)]
    return pa.table({"row": rows["row"]} | {name: total[ends[1:]] - total[ends[:-1]] for name, total in zip(("n_best", "count_sum"), totals)})


def count_links(rows: DataFrame, rows_per_block: int = 1024) -> DataFrame:
    """Weigh each row's `links` (with `times`) by the number of rows in the whole table that hold them.

    Returns (row, n_best, count_sum): the other columns, how many of the row's links have the highest
    count that their first token has anywhere (ties included), and the sum of its links' counts.

    Rows are written once, in blocks of neighbours. A block asks for each of its links once, so the
    most common link is as many rows as there are blocks. The highest counts are broadcast: they are
    one row per token of the vocabulary at most.
    """
    folder = os.path.join(work_root(rows.sparkSession), "corpus", uuid.uuid4().hex)
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("links", "times")])
    block = F.floor(F.monotonically_increasing_id() / rows_per_block)
    rows.select(row.alias("row"), "links", "times", block.alias("block")).write.option("compression", "zstd").parquet(folder)
    stored = rows.sparkSession.read.parquet(folder)
    asked = stored.select("block", F.explode("links").alias("link")).groupBy("block", "link").agg(F.count("*").alias("n"))
    first = F.shiftright("link", LINK_BITS)
    totals = asked.groupBy("link").agg(F.sum("n").alias("documents"))
    highest = totals.groupBy(first.alias("token")).agg(F.max("documents").alias("highest"))
    known = totals.withColumn("token", first).join(F.broadcast(highest), "token").select("link", "documents", (F.col("documents") == F.col("highest")).alias("best"))
    answers = asked.select(F.col("block").alias("asker"), "link").join(known, "link")
    schema = f"row {stored.schema['row'].dataType.simpleString()}, n_best bigint, count_sum bigint"
    return stored.groupBy("block").cogroup(answers.groupBy("asker")).applyInArrow(_look_up, schema)
