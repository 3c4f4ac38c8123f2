"""Score texts with a word bigram model learnt from the same table.

The model is a weighted automaton. A state stands for the last word; an arc for a word seen
after it carries the smoothed log-probability of the pair; a failure arc leads to the state
without context, whose arcs carry smoothed word probabilities. A text is scored in one walk
from left to right that carries the state along and adds up log10 probabilities.

    P(w)     = (count(w) + m / (V + 1)) / (N + m)        m: words seen once, at least (V + 1) / 10
    P(w | v) = share * count(v w) / count(v) + (1 - share) * P(w)

In a corpus of repeated texts hardly any word is seen once; the least m keeps new words as likely
there as adding 0.1 to every count would.

No process holds the whole model. Documents are dealt into blocks of a few megabytes; a block
packs the hashes and counts of its words and pairs by hash range, each range is summed over all
blocks in one task, and every block gets back the corpus counts of just what it contains, from
which it builds its part of the automaton. So counts cover every learnt text, a frequent word
costs one entry per block, and memory follows the block size, not the corpus.

Words are runs of characters other than ASCII white space, with A-Z in lower case; a text ends
with one more token. Words are identified by 64-bit hashes. A null text is empty: its end is
its only token. Texts without an id are learnt from.
"""

from __future__ import annotations

from collections import defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Weight of the pair counts against the words' own probabilities.
PAIR_SHARE = 0.1
_END, _START = b"\n", b" "
_PACKED = "piece int, block int, words binary, word_counts binary, pairs binary, pair_counts binary"
_REPLY = "piece int, block int, word_counts binary, pair_counts binary, n_tokens long, n_kinds long, n_once long"


def held_out(doc_id: Column) -> Column:
    """Whether a document is left out of what the model learns: a tenth, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def _packed(counts: np.ndarray) -> bytes:
    """Counts as bytes, all lowest bytes first: most counts are small, so the rest compresses away."""
    return counts.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: pa.BinaryScalar) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data.as_py(), np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    """Rising hashes as bytes of their steps, whose highest bytes are mostly 0."""
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: pa.BinaryScalar) -> np.ndarray:
    return np.cumsum(_unpacked(data).view(np.uint64), dtype=np.uint64)


class Block:
    """The words and word pairs of some documents, numbered from 0."""

    def __init__(self, texts: pa.ChunkedArray, pieces: int) -> None:
        known: defaultdict[bytes, int] = defaultdict()
        known.default_factory = known.__len__
        end, start = known[_END], known[_START]
        self.texts = []
        for text in texts:
            ids = list(map(known.__getitem__, (text.as_py() or b"").lower().split()))
            self.texts.append(np.array([start, *ids, end], np.int64))
        self.n_words = len(known)
        self.words = np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, self.n_words)
        codes = [t[:-1] * self.n_words + t[1:] for t in self.texts]
        self.pair_codes = np.unique(np.concatenate(codes)) if codes else np.empty(0, np.int64)
        before, after = np.divmod(self.pair_codes, self.n_words)
        self.pairs = self.words[before] * np.uint64(0x9E3779B97F4A7C15) + (self.words[after] ^ (self.words[before] >> np.uint64(29)))
        self._codes = codes
        self.word_order, self.word_cuts = self._dealt(self.words, pieces)
        self.pair_order, self.pair_cuts = self._dealt(self.pairs, pieces)

    @staticmethod
    def _dealt(keys: np.ndarray, pieces: int) -> tuple[np.ndarray, np.ndarray]:
        """Order of the keys by hash, and where each hash range starts.

        Counts come back in this order to a block built anew, whose texts may then arrive in
        another order: so it rests on the hashes alone.
        """
        order = np.argsort(keys)
        piece = (keys[order] >> np.uint64(32)) * np.uint64(pieces) >> np.uint64(32)
        return order, np.searchsorted(piece, np.arange(pieces + 1, dtype=np.uint64))

    def counts(self, learnt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often the learnt texts hold each word and each pair."""
        own = [i for i, use in enumerate(learnt) if use]
        if not own:
            return np.zeros(self.n_words, np.int64), np.zeros(len(self.pairs), np.int64)
        words = np.bincount(np.concatenate([self.texts[i][1:] for i in own]), minlength=self.n_words)
        codes = np.searchsorted(self.pair_codes, np.concatenate([self._codes[i] for i in own]))
        return words, np.bincount(codes, minlength=len(self.pairs))


def _pack(pieces: int):
    def pack(docs: pa.Table) -> pa.Table:
        block = Block(docs["text"], pieces)
        words, pairs = block.counts(~docs["held_out"].to_numpy(zero_copy_only=False))
        n = docs["block"][0].as_py()
        rows = []
        for p in range(pieces):
            w = block.word_order[block.word_cuts[p] : block.word_cuts[p + 1]]
            q = block.pair_order[block.pair_cuts[p] : block.pair_cuts[p + 1]]
            rows.append((p, n, _packed_keys(block.words[w]), _packed(words[w]), _packed_keys(block.pairs[q]), _packed(pairs[q])))
        names = ["piece", "block", "words", "word_counts", "pairs", "pair_counts"]
        kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 4]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    return pack


def _summed(keys: pa.ChunkedArray, counts: pa.ChunkedArray) -> tuple[np.ndarray, list[bytes]]:
    """Totals per distinct key, and for each row the totals of its keys."""
    parts = [_unpacked_keys(k) for k in keys]
    own = np.concatenate([_unpacked(c) for c in counts])
    _, at = np.unique(np.concatenate(parts), return_inverse=True)
    total = np.zeros(int(at.max()) + 1 if len(at) else 0, np.int64)
    np.add.at(total, at, own)
    ends = np.cumsum([len(p) for p in parts])
    return total, [_packed(total[at[end - len(p) : end]]) for p, end in zip(parts, ends)]


def _answer(packed: pa.Table) -> pa.Table:
    """Corpus counts of one hash range for every block that asked."""
    words, word_counts = _summed(packed["words"], packed["word_counts"])
    _, pair_counts = _summed(packed["pairs"], packed["pair_counts"])
    n = packed.num_rows
    stats = [int(words.sum()), int((words > 0).sum()), int((words == 1).sum())]
    columns = [packed["piece"], packed["block"], pa.array(word_counts, pa.binary()), pa.array(pair_counts, pa.binary()), *[pa.array([s] * n, pa.int64()) for s in stats]]
    return pa.table(columns, names=["piece", "block", "word_counts", "pair_counts", "n_tokens", "n_kinds", "n_once"])


class Automaton:
    """The part of the model that a block's texts can reach."""

    def __init__(self, block: Block, words: np.ndarray, pairs: np.ndarray, n_tokens: int, n_kinds: int, n_once: int, pair_share: float) -> None:
        spare = max(n_once, (n_kinds + 1) / 10)
        chance = (words + spare / (n_kinds + 1)) / (n_tokens + spare)
        self.root = np.log10(chance).tolist()
        seen_before = words.copy()
        seen_before[1] = words[0]  # a text starts as often as one ends
        before, after = np.divmod(block.pair_codes, block.n_words)
        seen = pairs > 0
        joint = pair_share * pairs[seen] / seen_before[before[seen]] + (1 - pair_share) * chance[after[seen]]
        self.arcs = dict(zip(block.pair_codes[seen].tolist(), np.log10(joint).tolist()))
        self.failure = np.where(seen_before > 0, log10(1 - pair_share), 0.0).tolist()
        self.n_words = block.n_words

    def log_probability(self, text: list[int]) -> float:
        """Walk over a text's words; the first is the start, the last the end."""
        arc, failure, root, n = self.arcs.get, self.failure, self.root, self.n_words
        total, state = 0.0, text[0]
        for word in text[1:]:
            weight = arc(state * n + word)
            total += failure[state] + root[word] if weight is None else weight
            state = word
        return total


def _score(pieces: int, pair_share: float):
    def score(docs: pa.Table, replies: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return pa.table({n: pa.array([], t) for n, t in _SCORED.items()})
        block = Block(docs["text"], pieces)
        words, pairs = np.zeros(block.n_words, np.int64), np.zeros(len(block.pairs), np.int64)
        for p, w, q in zip(replies["piece"].to_pylist(), replies["word_counts"], replies["pair_counts"]):
            words[block.word_order[block.word_cuts[p] : block.word_cuts[p + 1]]] = _unpacked(w)
            pairs[block.pair_order[block.pair_cuts[p] : block.pair_cuts[p + 1]]] = _unpacked(q)
        n_tokens, n_kinds, n_once = (sum(replies[c].to_pylist()) for c in ("n_tokens", "n_kinds", "n_once"))
        model = Automaton(block, words, pairs, n_tokens, n_kinds, n_once, pair_share)
        plain = np.log10((words + 0.1) / (n_tokens + 0.1 * (n_kinds + 1)))
        own = [t[1:] for t in block.texts]
        values = {
            "doc_id": docs["doc_id"],
            "held_out": docs["held_out"],
            "n_tokens": [len(t) for t in own],
            "n_known": [int(np.count_nonzero(words[t])) for t in own],
            "train_tokens": [n_tokens] * len(own),
            "base_score": [float(plain[t].sum()) for t in own],
            "score": [model.log_probability(t.tolist()) for t in block.texts],
        }
        return pa.table({n: v if isinstance(v, pa.ChunkedArray) else pa.array(v, _SCORED[n]) for n, v in values.items()})

    return score


_SCORED = {
    "doc_id": pa.int64(), "held_out": pa.bool_(), "n_tokens": pa.int64(), "n_known": pa.int64(),
    "train_tokens": pa.int64(), "base_score": pa.float64(), "score": pa.float64(),
}


def score_texts(docs: DataFrame, pair_share: float = PAIR_SHARE, block_bytes: int = 2 << 20) -> DataFrame:
    """One row per row of `docs`: the log10 probability of its text and what it rests on.

    Hash ranges are as many as the session's shuffle partitions, blocks as many as the table
    has `block_bytes` of text, and at least as many as the ranges.
    """
    pieces = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(pieces, size // block_bytes + 1)
    dealt = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), held_out(F.col("doc_id")).alias("held_out"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"),
    ).repartition("block")
    replies = dealt.groupBy("block").applyInArrow(_pack(pieces), _PACKED).groupBy("piece").applyInArrow(_answer, _REPLY)
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(_score(pieces, pair_share), schema)
