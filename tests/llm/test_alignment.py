import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from inningflow.llm import alignment, queries


@pytest.fixture(scope="module")
def known():
    return alignment.aligner(queries.rank_file(), queries.piece_file())


def brute(known, text):
    """Ids, groups and links from whole texts, by comparing every token with every other."""
    a = known._a.encode_ordinary(" " + text) if text else []
    b = known._b.encode(text) if text else []
    parts = [known._b_bytes[i] for i in b]
    if not text or b"".join(parts) != (" " + text).encode():
        return [], [], [], []
    a_ends = np.cumsum([0, *known._a_sizes[a]]).tolist()
    b_ends = np.cumsum([0, *map(len, parts)]).tolist()
    links = [(x, y) for i, x in enumerate(a) for j, y in enumerate(b) if a_ends[i] < b_ends[j + 1] and b_ends[j] < a_ends[i + 1]]
    cuts, groups = sorted({*a_ends} & {*b_ends}), []
    for start, end in zip(cuts, cuts[1:]):
        side = lambda ids, ends: ",".join(str(x) for x, at in zip(ids, ends) if start <= at < end)
        groups.append(side(a, a_ends) + "|" + side(b, b_ends))
    return a, b, groups, links


def test_gallop_finds_the_first_place_that_reaches_an_end():
    rng = random.Random(1)
    for _ in range(300):
        others = np.cumsum([rng.randint(1, 9) for _ in range(rng.randint(1, 200))])
        ends = np.array(sorted(rng.randint(1, int(others[-1])) for _ in range(rng.randint(1, 60))))
        assert (alignment.gallop(ends, others, np.zeros(len(ends), np.int64)) == np.searchsorted(others, ends)).all()


def test_small_blocks_clashing_names_and_empty_tables(spark):
    rows = spark.createDataFrame([(i, 7, [1, 2 + i % 2], [1, 3]) for i in range(9)], "block int, n_best int, links array<long>, times array<int>")
    counted = alignment.count_links(rows.repartition(2), rows_per_block=2).select("row.*", F.col("count_sum").alias("total"))
    assert {(r.block, r.n_best, r.total) for r in counted.collect()} == {(i, 7, 9 + 3 * (4 if i % 2 else 5)) for i in range(9)}
    assert alignment.count_links(rows.limit(0)).collect() == []
