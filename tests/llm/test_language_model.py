import zlib
from collections import Counter
from math import isclose, log10

import numpy as np
import pyarrow as pa

from inningflow.llm.language_model import PAIR_SHARE, score_texts
from inningflow.llm.queries import documents as table


def brute(rows):
    split = lambda t: [*(t or "").encode().lower().split(), b"\n"]
    out = {i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in rows}
    words, pairs = Counter(), Counter()
    for i, t in rows:
        if not out[i]:
            words.update(split(t))
            pairs.update(zip([b" ", *split(t)], split(t)))
    before = {**words, b" ": words[b"\n"]}
    n, v, m = words.total(), len(words), max(sum(c == 1 for c in words.values()), (len(words) + 1) / 10)
    chance = lambda w: (words[w] + m / (v + 1)) / (n + m)

    def step(h, w):
        if not before.get(h):
            return log10(chance(w))
        return log10(PAIR_SHARE * pairs[h, w] / before[h] + (1 - PAIR_SHARE) * chance(w))

    for i, t in rows:
        own = split(t)
        base = sum(log10((words[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own)
        yield i, out[i], len(own), sum(words[w] > 0 for w in own), n, base, sum(map(step, [b" ", *own], own))


def check(found, rows):
    key = lambda r: (str(r[0]), r[2], r[3], round(r[5], 6), round(r[6], 6))
    found, expected = sorted(map(tuple, found), key=key), sorted(brute(rows), key=key)
    assert len(found) == len(expected)
    for a, b in zip(found, expected):
        assert a[:5] == b[:5] and isclose(a[5], b[5], rel_tol=1e-9) and isclose(a[6], b[6], rel_tol=1e-9)


def test_model_beats_plain_word_counts_on_held_out_texts(spark, odd):
    rows = [tuple(r) for r in table(spark, odd).select("doc_id", "text").collect()]
    found = score_texts(table(spark, odd)).collect()
    check(found, rows)
    assert sum(r.score for r in found if r.held_out) > sum(r.base_score for r in found if r.held_out)
