import hashlib
import random

import numpy as np

from inningflow.llm import mixing, queries, repeats


def brute_runs(words):
    """Every maximal stretch with smallest period q, at least four rounds and six words."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i + q - start
            part = words[start : start + length]
            if length >= max(6, 4 * q) and not any(part[d:] == part[:-d] for d in range(1, q)):
                found.append((start, length, q))
            i = max(i, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping_words(rng):
    words = [rng.choice("abcde"[: rng.randint(1, 5)]) for _ in range(rng.randrange(80))]
    if words and rng.random() < 0.7:
        a = rng.randrange(len(words))
        p = 1 + (len(words) - a) // rng.randint(3, 9)
        words[a:] = (words[a : a + p] * len(words))[: len(words) - a]
    return words


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(1500):
        words = looping_words(rng)
        assert repeats.runs_of(np.array([ord(w) for w in words], np.int64)) == brute_runs(words)


def test_the_most_common_gram_costs_no_pairs():
    assert repeats.runs_of(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]


def test_targets_share_by_weight_up_to_the_limit():
    aims = mixing.targets({"a": 10, "b": 1000, None: 90, "": 0}, (5, 2, 1), 3)  # order: "", a, b, null
    assert aims[""] == 0 and aims["a"] == 30 and aims[None] == 270 and aims["b"] == 800
    assert mixing.targets({}, (5, 2, 1), 3) == {} and mixing.targets({"a": 0}, (1,), 3) == {"a": 0}


def test_fit_takes_the_nearest_sum():
    rng = random.Random(3)
    for _ in range(300):
        counts = {rng.randint(1, 30): rng.randint(1, 4) for _ in range(rng.randint(1, 5))}
        total = sum(k * n for k, n in counts.items())
        budget = rng.randint(0, total)
        taken = mixing.fit(counts, counts.values(), budget)
        assert all(0 <= t <= n for t, n in zip(taken, counts.values()))
        assert 0 <= budget - sum(k * int(t) for k, t in zip(counts, taken)) < max(counts)
    sizes = list(range(3, 40_000, 7))
    assert sum(k * int(t) for k, t in zip(sizes, mixing.fit(sizes, [9] * len(sizes), 123_456_789))) == 123_456_789
