"""Exact duplicates against a plain grouping of the texts."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256
from pathlib import Path

import pytest

from orderlake.llm.exact_copies import exact_copies

ASCII_LOWER = {c: c + 32 for c in range(65, 91)}
TEXTS = ["One text", "one TEXT", "ONE TEXT ", "É a", "é a", "É A", None, "", "long word " * 30_000, "Long word " * 30_000, "İI", "x\x00Y", "x\x00y", "\U0001f600 A", "\U0001f600 a"]


def _write(spark, rows, path, mode="errorifexists"):
    schema = "doc_id long, text string, file string, row long, digest string, `key` int, keeper string, group_size int"
    spark.createDataFrame([(*r, None, 1, "x", 2, "y", 3) for r in rows], schema).coalesce(2).write.mode(mode).parquet(path)


def _check(found, rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(ASCII_LOWER)].append(doc_id)
    expected = sorted((i, max(ids), len(ids), i == max(ids), sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)
    assert sorted(tuple(r)[:5] for r in found) == expected


@pytest.mark.parametrize("key_bytes", [32, 0])
def test_groups_are_those_of_the_texts(spark, scratch, key_bytes):
    """Without any bytes of the digest as key, all texts collide and only the full comparison tells them apart."""
    rows = [(i * 7 % 101, t) for i, t in enumerate(TEXTS * 3)]
    _write(spark, rows, f"{scratch}/docs")
    _check(exact_copies(spark, f"{scratch}/docs", key_bytes=key_bytes).collect(), rows)


def test_later_files_meet_the_state_of_earlier_ones(spark, scratch):
    first, second = [(i, t) for i, t in enumerate(TEXTS)], [(100 + i, t) for i, t in enumerate(TEXTS[::2])]
    _write(spark, first, f"{scratch}/docs")
    _check(exact_copies(spark, f"{scratch}/docs", f"{scratch}/state").collect(), first)
    _write(spark, second, f"{scratch}/docs", "append")
    _check(exact_copies(spark, f"{scratch}/docs", f"{scratch}/state").collect(), first + second)


def test_one_of_repeated_rows_stays(spark, scratch):
    _write(spark, [(5, "a"), (5, "A"), (5, "a"), (None, "a"), (None, "b")], f"{scratch}/docs")
    rows = exact_copies(spark, f"{scratch}/docs").collect()
    assert [r.keep_id for r in rows if r.group_size == 4] == [5] * 4
    assert sum(r.kept for r in rows) == 2


def test_an_empty_table_gives_no_rows(spark, scratch):
    _write(spark, [], f"{scratch}/docs")
    assert exact_copies(spark, f"{scratch}/docs").collect() == []


def test_finished_state_leaves_no_open_stores(spark, scratch):
    """Each open store reserves disk space, which adds up with many partitions."""
    local = spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark.sparkContext._jsc.sc().conf())
    before = set(Path(local).rglob("StateStoreId*"))
    _write(spark, [(1, "a"), (2, "A")], f"{scratch}/docs")
    exact_copies(spark, f"{scratch}/docs", f"{scratch}/state")
    left = {p for p in set(Path(local).rglob("StateStoreId*")) - before if any(p.rglob("MANIFEST*"))}
    assert not left
