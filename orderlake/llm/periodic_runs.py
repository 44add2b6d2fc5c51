"""Runs of words that repeat with a fixed period, such as text that a crawler or a model wrote over and over.

A run is a longest stretch of words that are identical to those one period
before.  Every run has a Lyndon root: a turn of it that is the longest Lyndon
word at its place, for the order of the words or for the opposite one.  The
first phase of Baier's suffix sorter gives these lengths without sorting any
suffix: it refines groups of places, from the largest down, by the places before
them, and what a group has in common in the end is the longest Lyndon word
there.  Each root is then extended to both sides as far as the words go on
repeating, by longest common extensions.

In a run of three turns and 24 words every window of eight words comes again.
Only stretches made up of such windows are looked at; most texts have none.
"""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text import per_row, utf8

LEAST_WORDS, LEAST_TURNS = 24, 3
#: Words in a window that must come again within every run.
WINDOW = LEAST_WORDS // LEAST_TURNS
_WEIGHTS = np.array([0x9E3779B97F4A7C15 * (2 * i + 1) % (1 << 64) for i in range(WINDOW)], np.uint64)
RUN_COLUMNS = "n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string"

Run = tuple[int, int, int]


def repeating_stretches(words: list[bytes]) -> list[tuple[int, int]]:
    """First and last place (exclusive) of the stretches whose words all lie in windows that the text has twice or more."""
    n = len(words) - WINDOW + 1
    if n < LEAST_WORDS - WINDOW + 1:
        return []
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        keys += hashes[i : i + n] * _WEIGHTS[i]
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    if not same.any():
        return []
    starts = order[np.r_[same, False] | np.r_[False, same]]
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    covered = np.r_[False, np.cumsum(edges)[:-1] > 0, False]
    bounds = np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2)
    return [(a, b) for a, b in bounds.tolist() if b - a >= LEAST_WORDS]


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word at each place, by the first phase of Baier's suffix sorter.

    ``symbols`` are numbers from 0 on without gaps.  Places are counted from 1
    inside; 0 stands for the place before the first.
    """
    n, groups = len(symbols), max(symbols, default=-1) + 1
    members: list[list[int]] = [[] for _ in range(groups)]
    for i, s in enumerate(symbols, 1):
        members[s].append(i)
    group = [-1, *symbols]
    above, below = list(range(1, groups + 1)), list(range(-1, groups - 1))  # the top group never splits
    length = [1] * (n + 1)
    open_before = list(range(n + 1))  # the place itself, or where to look for the next one before it that isn't done
    g = groups - 1
    while g >= 0:
        places = [i for i in members[g] if group[i] == g]
        for i in places:
            open_before[i] = i - 1
        pointed: dict[int, int] = {}
        for i in places:
            p = i - 1
            while open_before[p] != p:
                open_before[p] = p = open_before[open_before[p]]
            if p:
                pointed[p] = pointed.get(p, 0) + 1
        if pointed:
            common = length[places[0]]
            moved: dict[tuple[int, int], list[int]] = defaultdict(list)
            for p, times in pointed.items():
                length[p] += times * common
                moved[-times, group[p]].append(p)
            for (_, old), found in sorted(moved.items()) if len(moved) > 1 else moved.items():
                new = len(members)
                members.append(found)
                for p in found:
                    group[p] = new
                after = above[old]
                above.append(after)
                below.append(old)
                above[old] = new
                below[after] = new
        g = below[g]
    return length[1:]


class CommonExtensions:
    """Numbers each block of 1, 2, 4 ... symbols by its content, to tell how far two places agree."""

    def __init__(self, symbols: np.ndarray):
        self.levels = [symbols.astype(np.int32)]
        size = 1
        while 2 * size <= len(symbols):
            last = self.levels[-1]
            pairs = last[:-size].astype(np.int64) * (int(last.max()) + 1) + last[size:]
            distinct, numbers = np.unique(pairs, return_inverse=True)
            if len(distinct) == len(pairs):
                break
            self.levels.append(numbers.astype(np.int32))
            size *= 2

    def forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a`` on equal those from ``b`` on."""
        total = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            numbers = self.levels[k]
            while True:
                x, y = a + total, b + total
                fits = np.maximum(x, y) < len(numbers)
                same = fits & (numbers[np.where(fits, x, 0)] == numbers[np.where(fits, y, 0)])
                if not same.any():
                    break
                total[same] += 1 << k
        return total

    def backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols before ``a`` equal those before ``b``."""
        total = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            numbers = self.levels[k]
            while True:
                x, y = a - total - (1 << k), b - total - (1 << k)
                fits = np.minimum(x, y) >= 0
                same = fits & (numbers[np.where(fits, x, 0)] == numbers[np.where(fits, y, 0)])
                if not same.any():
                    break
                total[same] += 1 << k
        return total


def find_runs(words: list[bytes]) -> list[Run]:
    """All runs of at least LEAST_WORDS words and LEAST_TURNS turns, as (start, length, period) by start, then period."""
    stretches = repeating_stretches(words)
    if not stretches:
        return []
    # One row of symbols for all stretches, each closed by a symbol of its own that is smaller than any word.
    numbers: dict[bytes, int] = {}
    symbols: list[int] = []
    origin: list[int] = []
    for k, (a, b) in enumerate(stretches):
        symbols += [numbers.setdefault(w, len(stretches) + len(numbers)) for w in words[a:b]]
        symbols.append(k)
        origin += range(a, b + 1)
    largest = len(stretches) + len(numbers) - 1
    opposite = [s if s < len(stretches) else largest + len(stretches) - s for s in symbols]
    periods = np.array([lyndon_lengths(symbols), lyndon_lengths(opposite)])
    row = np.array(symbols)
    order, places = np.nonzero(periods * 2 + np.arange(len(row)) <= len(row))
    roots = np.unique(np.c_[places, periods[order, places]], axis=0)
    places, periods = roots[row[roots[:, 0]] == row[roots[:, 0] + roots[:, 1]]].T
    if not len(places):
        return []
    extensions = CommonExtensions(row)
    starts = places - extensions.backward(places, places + periods)
    lengths = places + periods + extensions.forward(places, places + periods) - starts
    long_enough = (lengths >= LEAST_WORDS) & (lengths >= LEAST_TURNS * periods)
    found = {(origin[s], n, p) for s, n, p in np.c_[starts, lengths, periods][long_enough].tolist()}
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that a run only repeats: of each run its first turn stays."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0).tolist()]


def _digests(text: str) -> tuple:
    words = utf8(text).split()
    runs = find_runs(words)
    best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if runs else (None, None, None)
    listed = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    exponent = 1000 * best[1] // best[2] if runs else None
    return len(runs), *best, exponent, sha256(listed.encode()).hexdigest(), sha256(b" ".join(collapsed(words, runs))).hexdigest()


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs in the words of every whole text, one row per input row.

    Columns: doc_id, n_runs; start, length, period and exponent_milli (turns
    times 1000) of the run with the most turns, NULL without any; runs_sha256
    (of all runs) and collapsed_sha256 (of the words without repeated turns,
    joined by a space).  NULL texts have no words.  Among runs with equally many
    turns the first one counts, then the one with the shorter period.
    """
    row = per_row(_digests, RUN_COLUMNS, F.col(text_col))
    return docs.select(F.col(id_col).alias("doc_id"), row.alias("row")).select("doc_id", "row.*")


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows, with each text that has runs reduced to their first turns, its words joined by a space."""

    def collapse(text: str) -> tuple[str | None]:
        words = utf8(text).split()
        runs = find_runs(words)
        return (b" ".join(collapsed(words, runs)).decode("utf-8", "surrogatepass") if runs else None,)

    shorter = per_row(collapse, "text string", F.col(text_col))["text"]
    return docs.withColumn(text_col, F.coalesce(shorter, F.col(text_col)))
