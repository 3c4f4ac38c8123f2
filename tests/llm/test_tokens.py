import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from inningflow.llm import bpe, queries
from inningflow.llm.token_counts import TokenTree, count_edited


@pytest.fixture(scope="module")
def known():
    return bpe.vocabulary(queries.rank_file())


@pytest.fixture(scope="module")
def peer(known):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=known.ranks, special_tokens={})


def encoded(known, text):
    return next(known.encode([text])).tolist()


def test_merging_equals_the_public_tokenizer(known, peer):
    rng = random.Random(3)
    for alphabet in ("ab", "aeinrst", "xX-_=", "é東🙂a", " \n\t."):
        for size in (1, 2, 3, 7, 40, 900):
            text = "".join(rng.choices(alphabet, k=size))
            assert encoded(known, text) == peer.encode_ordinary(text)
            assert [len(x) // 4 for x in known.encode_pieces([text, "the", text])] == [len(peer._encode_single_piece(x.encode())) for x in (text, "the", text)]


def test_split_pattern_treats_every_character_alike(known, peer):
    for code in [*range(0x3000), *range(0xFE00, 0x10000), *range(0x1F300, 0x1F700)]:
        text = f"a {chr(code)}{chr(code)} 1"
        assert encoded(known, text) == peer.encode_ordinary(text), hex(code)


def test_forgotten_words_are_merged_again(peer, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHE_BYTES", 2_000)
    monkeypatch.setattr(bpe, "_CHARS_AT_ONCE", 100)
    small = bpe.Vocabulary(queries.rank_file())
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("aeinrst", k=rng.randrange(9))) for _ in range(rng.randrange(60))) for _ in range(200)]
    assert [ids.tolist() for ids in small.encode(texts + texts)] == [peer.encode_ordinary(t) for t in texts + texts]


def test_very_long_pre_tokens(known, peer):
    text = "".join(random.Random(1).choices("abcdefgh", k=200_000))
    assert encoded(known, text) == peer.encode_ordinary(text)


def test_edited_counts_equal_a_full_recount(known):
    rng = random.Random(8)
    snippets = ["", " ", "x", "'ll", "\n\n", " new words", "42", "é", "   "]
    for _ in range(400):
        text = "".join(rng.choice(["the ", "word", "'s", "  ", "\n", "7", "!?", "é"]) for _ in range(rng.choice([0, 3, 60, 700])))
        cuts = sorted(rng.randint(0, len(text)) for _ in range(2 * rng.randint(0, 5)))
        edits = [(a, b, rng.choice(snippets)) for a, b in zip(cuts[::2], cuts[1::2])]
        edited, at = "", 0
        for start, end, new in edits:
            edited += text[at:start] + new
            at = end
        edited += text[at:]
        tree = TokenTree.of(text, known)
        assert tree.total == len(encoded(known, text))
        tree.apply(text, edits, known)
        assert tree.total == len(encoded(known, edited))


def test_a_small_edit_reads_a_small_part(known):
    text = "some words in a row " * 5000
    assert 0 < TokenTree.of(text, known).apply(text, [(50_000, 50_003, "new")], known) < 1000


def test_edited_counts_in_a_table(spark):
    rows = [(1, "one two", [(0, 3, "three")]), (2, None, None), (3, "", [(0, 0, "a b")]), (3, "x", [])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,end:int,new:string>>")
    found = docs.select("doc_id", count_edited(F.col("text"), F.col("edits"), queries.rank_file()).alias("n")).select("doc_id", "n.before", "n.after")
    assert sorted(map(tuple, found.collect())) == [(1, 2, 2), (2, 0, 0), (3, 0, 2), (3, 1, 1)]
