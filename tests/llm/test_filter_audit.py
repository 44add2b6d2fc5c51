"""The filter audit against applying every order step by step."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction
from itertools import permutations

from orderlake.llm.filter_audit import FILTERS, audit_filters, shapley_values


def _fails(rows):
    first = {}
    for doc_id, text, _ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    failed = {}
    for doc_id, text, _ in rows:
        text = text or ""
        words = text.split()
        failed[doc_id] = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": doc_id > first[text],
        }
    return failed


def _plain(rows, quality, toxic):
    failed, expected, removals = _fails(rows), {}, defaultdict(int)
    parts = defaultdict(list)
    for doc_id, _, lang in rows:
        parts[lang or ""].append(doc_id)
    for part, ids in parts.items():
        for order in permutations(FILTERS):
            left = ids
            for step, f in enumerate(order, 1):
                gone = [i for i in left if failed[i][f]]
                left = [i for i in left if not failed[i][f]]
                removals[part, f] += len(gone)
                redundant = sum(failed[i][f] for i in ids) - len(gone)
                unique = sum(failed[i][f] and sum(failed[i].values()) == 1 for i in ids)
                expected[part, "".join(order), step] = [len(left), len(gone), redundant, unique, sum(quality.get(i) == 1 for i in gone), sum(toxic.get(i) == 1 for i in gone)]
    for (part, order, step), values in expected.items():
        values.append(removals[part, order[step - 1]])
    return expected


def test_every_order_equals_filtering_step_by_step(spark):
    rng = random.Random(4)
    vocabulary = [f"word{i}" for i in range(400)] + ["UPPER", "Some", "é", "a|b", "$5"]
    texts = [None, "", " ", "ABC"]
    for _ in range(60):
        words = rng.sample(vocabulary[:400], rng.choice([5, 20, 250])) * rng.choice([1, 1, 3])
        texts.append(" ".join(words + rng.choices(vocabulary[400:], k=rng.choice([0, 0, 3, 40]))))
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""])) for i in range(300)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 400, 2)]
    docs = spark.createDataFrame([(*r, 1, "x", "y") for r in rows], "doc_id long, text string, lang string, n int, part string, digest string")
    found = audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    expected = _plain(rows, {i: q for i, q, _ in labels}, {i: t for i, _, t in labels})
    assert {tuple(r)[:3]: list(r)[3:] for r in found} == expected
    assert len(found) == len(expected) == 3 * 120 * 5


def test_shares_are_exact_and_fair():
    weights = [3, 5, 7]
    additive = [sum(w for i, w in enumerate(weights) if s >> i & 1) for s in range(8)]
    assert shapley_values(additive, 3) == weights
    assert shapley_values([0, 1, 1, 1], 2) == [Fraction(1, 2), Fraction(1, 2)]


def test_odd_tables(spark):
    schema = "doc_id long, text string, lang string"
    labels = spark.createDataFrame([(None, 1, 1), (1, 1, None), (1, 0, 1)], "doc_id long, quality int, toxic int")
    assert audit_filters(spark.createDataFrame([], schema), labels).collect() == []
    rows = [(1, "same", None), (1, "same", None), (None, "same", None), (2, "same", "en")]
    steps = {r.part: r for r in audit_filters(spark.createDataFrame(rows, schema), labels).where("filter_order = 'EABCD' AND step = 1").collect()}
    assert (steps[""].removed, steps[""].kept, steps["en"].removed) == (1, 2, 1)
