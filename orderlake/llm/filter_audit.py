"""What each filter of a chain does, in every order, and how much of its work others would do as well.

Each document fails some of the filters.  Counting documents by the set of
filters they fail gives the number that any coalition of filters removes
together.  From these 32 numbers follows everything else: what a step removes in
some order is the difference between two coalitions, and a filter's fair share of
all removals is its Shapley value.  The values are the solution of a least-squares
problem over the coalitions, weighted by the Shapley kernel, whose shares must
add up to all removals; it is solved in fractions, so the result is exact.
"""

from __future__ import annotations

from fractions import Fraction
from functools import lru_cache
from itertools import permutations
from math import comb, factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text import per_row, stored, utf8

#: Few words, few different words, many capitals, symbols, copy of an earlier text.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOLS = "#$%&*|"
_CAPITALS = bytes(range(65, 91))
COUNTS = ["n", "good", "toxic"]
STEPS = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def text_failures(text: str) -> tuple[int]:
    """The filters that a text fails by itself, one bit each."""
    data = utf8(text)
    words = data.split()
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    failed = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * capitals > MAX_CAPITALS_PERCENT * len(text),
        any(s in text for s in SYMBOLS),
    )
    return (sum(1 << i for i, f in enumerate(failed) if f),)


def _solve(rows: list[list[Fraction]]) -> list[list[Fraction]]:
    """Gauss-Jordan elimination; each row has the square matrix first, then the right-hand sides."""
    n = len(rows)
    for i in range(n):
        pivot = next(r for r in range(i, n) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i], strict=True)]
    return [row[n:] for row in rows]


@lru_cache(maxsize=8)
def _kernel_solution(filters: int) -> list[list[Fraction]]:
    """How each filter's share follows from the removals of the coalitions, from the normal equations with the sum constraint."""
    everything = (1 << filters) - 1
    weight = {s: Fraction(filters - 1, comb(filters, k) * k * (filters - k)) for s in range(1, everything) if (k := s.bit_count())}
    rows = []
    for i in range(filters):
        together = [sum((w for s, w in weight.items() if s >> i & s >> j & 1), Fraction(0)) for j in range(filters)]
        rows.append([*together, Fraction(1), *(weight.get(s, Fraction(0)) * (s >> i & 1) for s in range(everything + 1))])
    rows.append([*[Fraction(1)] * filters, Fraction(0), *(Fraction(int(s == everything)) for s in range(everything + 1))])
    return _solve(rows)[:filters]


def shapley_values(removed: list[int], filters: int) -> list[Fraction]:
    """Each filter's Shapley value, given what every coalition (one bit a filter) removes; none removes nothing."""
    return [sum((c * n for c, n in zip(row, removed, strict=True)), Fraction(0)) for row in _kernel_solution(filters)]


def coalition_removals(failing: dict[int, int], filters: int) -> list[int]:
    """Documents that each coalition removes, given how many fail exactly each set of filters."""
    return [sum(n for failed, n in failing.items() if failed & s) for s in range(1 << filters)]


def _steps(rows: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps of one part, from its counts by failed filters."""
    filters, everything = len(FILTERS), (1 << len(FILTERS)) - 1
    all_docs, good, toxic = (coalition_removals(dict(zip(rows["failed"], map(int, rows[c]), strict=True)), filters) for c in COUNTS)
    total, orders = int(rows["n"].sum()), factorial(filters)
    shares = [int(orders * value) for value in shapley_values(all_docs, filters)]
    found = []
    for order in permutations(range(filters)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            removed = all_docs[after] - all_docs[before]
            unique = all_docs[everything] - all_docs[everything ^ 1 << i]
            found.append((step, total - all_docs[after], removed, all_docs[1 << i] - removed, unique, good[after] - good[before], toxic[after] - toxic[before], shares[i]))
            before = after
    steps = pd.DataFrame(found, columns=[c.split()[0] for c in STEPS.split(", ")][2:])
    steps.insert(0, "filter_order", np.repeat(["".join(FILTERS[i] for i in order) for order in permutations(range(filters))], filters))
    steps.insert(0, "part", rows["part"].iloc[0])
    return steps


def failure_counts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Documents of each ``part`` by the set of filters they ``failed``: n, and how many of them are good and toxic.

    Copies need no join back to the documents: all rows are counted as copies,
    and the first row of each text is then moved to those that aren't.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        per_row(text_failures, "failed int", F.col(text_col))["failed"].alias("failed"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    flags = {c: F.coalesce(F.col(c), F.lit(False)).cast("long") for c in ("good", "toxic")}
    rows = stored(rows.join(known, "doc_id", "left").withColumns(flags), "filter-failures")
    same = rows.groupBy("digest", "doc_id", "part", "failed", "good", "toxic").agg(F.count(F.lit(1)).alias("n"))
    values = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "part", "failed", "good", "toxic", "n")
    first = same.groupBy("digest").agg(F.min(values).alias("first")).select("first.*")
    sums = lambda frame, sign: frame.groupBy("part", "failed").agg(
        *((sign * F.sum(F.col(c) * F.col("n") if c != "n" else F.col("n"))).alias(c) for c in COUNTS)
    )
    copies = rows.withColumns({"n": F.lit(1), "failed": F.col("failed") + COPY})
    moved = sums(first, 1).union(sums(first.withColumn("failed", F.col("failed") + COPY), -1)).union(sums(copies, 1))
    return moved.groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in COUNTS))


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Apply the filters to every whole text in all orders, per language, one row per order and step.

    Columns: part, filter_order, step, and counts of documents: kept after the
    step, removed by it, redundant (removed before, though its filter fails
    them), unique_fails (failing no other filter), good_lost and toxic_lost
    (removed by it and labelled so), and shapley, the filter's removals summed
    over all orders.  ``labels`` has doc_id, quality and toxic.

    NULL texts count as empty, a NULL language as the part "".  The row with the
    smallest id of equal texts is no copy; NULL ids come last, and rows that
    repeat an id together with its text, language and labels count as one
    original.  An empty table gives no rows.
    """
    return failure_counts(docs, labels, id_col, text_col, part_col).groupBy("part").applyInPandas(_steps, STEPS)
