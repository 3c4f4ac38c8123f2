import random

import numpy as np
import pytest
import xxhash

from inningflow.llm import simhash
from inningflow.llm.components import connected_components


def brute_fingerprint(text, size=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def brute_groups(prints, max_bits):
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if bin((prints[i] ^ prints[j]) & (1 << 64) - 1).count("1") <= max_bits and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


def component_ids(rows, prints, max_bits=4):
    groups = brute_groups(prints, max_bits)
    ids = {}
    for (doc_id, _), g in zip(rows, groups):
        ids[g] = min([x for x in (ids.get(g), doc_id) if x is not None], default=None)
    return [ids[g] for g in groups]


@pytest.mark.parametrize("max_bits", [0, 2, 4])
def test_trie_join_finds_every_close_pair(spark, max_bits):
    rng = random.Random(max_bits)
    prints = [0, -1, 1 << 62]
    for _ in range(60):
        base = rng.getrandbits(64)
        for _ in range(rng.randint(1, 8)):
            near = base
            for b in rng.sample(range(64), rng.randint(0, 6)):
                near ^= 1 << b
            prints.append(near - (1 << 64) if near >> 63 else near)
    prints = sorted(set(prints))
    links = simhash.similar_links(spark.createDataFrame([(p,) for p in prints], "fp long"), max_bits)
    parts = {r.node: r.component for r in connected_components(links).collect()}
    found = {}
    for p in prints:
        found.setdefault(parts.get(p, p), set()).add(p)
    expected = {}
    for p, g in zip(prints, brute_groups(prints, max_bits)):
        expected.setdefault(g, set()).add(p)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, expected.values()))


def test_a_dense_bucket_is_split_into_chunks(monkeypatch):
    monkeypatch.setattr(simhash, "_NODE_PAIRS_AT_ONCE", 8)
    keys = np.array(sorted({1 << a | 1 << b for a in range(20) for b in range(20)}), np.uint64)
    label = simhash.trie_links(keys, np.array([0]), 12, 4)
    assert set(label) == {0}


def test_components_of_long_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(60)] + [(200, i) for i in range(201, 260)] + [(7, 7), (300, 299), (299, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 200 for i in range(200, 260)}, 299: 299, 300: 299}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0
