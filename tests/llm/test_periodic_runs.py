"""Lyndon words and runs against plain versions."""

from __future__ import annotations

import random
import time

from orderlake.llm import periodic_runs
from orderlake.llm.periodic_runs import LEAST_TURNS, LEAST_WORDS, find_runs, lyndon_lengths


def _plain_runs(words):
    """Try every period; a stretch that also has a shorter period isn't a run of the longer one."""
    found = {}
    for q in range(1, len(words) // LEAST_TURNS + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(LEAST_WORDS, LEAST_TURNS * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_lyndon_lengths_reach_to_the_next_smaller_suffix():
    rng = random.Random(1)
    for _ in range(3000):
        size = rng.randint(1, 5)
        s = [rng.randrange(size) for _ in range(rng.randint(0, 30))]
        number = {c: i for i, c in enumerate(sorted(set(s)))}
        s = [number[c] for c in s]
        expected = [next((j for j in range(i + 1, len(s)) if s[j:] < s[i:]), len(s)) - i for i in range(len(s))]
        assert lyndon_lengths(s) == expected


def test_runs_equal_those_of_a_plain_search():
    rng = random.Random(2)
    for _ in range(1500):
        words = []
        while len(words) < rng.randint(0, 200):
            turn = [rng.choice([b"a", b"b", b"c", b"dd"]) for _ in range(rng.randint(1, 12))]
            words += turn * rng.randint(1, 9)
            words += turn[: rng.randint(0, len(turn))]
        assert find_runs(words) == _plain_runs(words)


def test_long_texts_take_time_in_proportion():
    began = time.time()
    assert find_runs([b"a"] * 200_000) == [(0, 200_000, 1)]
    assert len(find_runs([b"%d" % (i % 777) for i in range(200_000)])) == 1
    assert time.time() - began < 30


def test_digests_of_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " x " * 30), (4, "a b c d e f g h i j " * 5 + "end"), (None, "a b"), (3, " x " * 30)]
    found = periodic_runs.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [tuple(r)[:6] for r in found.collect()] == [
        (1, 0, None, None, None, None),
        (2, 0, None, None, None, None),
        (3, 1, 0, 30, 1, 30_000),
        (4, 1, 0, 50, 10, 5_000),
        (None, 0, None, None, None, None),
        (3, 1, 0, 30, 1, 30_000),
    ]
    texts = [r.text for r in periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert texts == [None, "", "x", "a b c d e f g h i j end", "a b", "x"]
