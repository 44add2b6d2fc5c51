"""Near-duplicate documents by SimHash: fingerprints that differ in a few bits belong together.

Candidates come from a grid over segment bit counts.  A 64-bit fingerprint is
cut into 32 segments of two bits, and the number of set bits of each segment is
one coordinate.  The Manhattan distance of two such vectors is never more than
the number of differing bits, so fingerprints within ``MAX_BITS`` bits differ
in at most as many coordinates.  With the coordinates dealt to ``MAX_BITS + 3``
groups, such a pair has the same counts in at least three groups, hence meets in
one of the grid cells built from three groups.  Every pair in a cell is then
verified on the fingerprints themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderlake.llm.components import connected_components
from orderlake.llm.text import fresh_name, per_row, stored, utf8

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Groups of coordinates and how many of them make a cell.
GROUPS, SHARED = MAX_BITS + 3, 3
LOW_BITS = 0x5555555555555555
#: Fingerprints of one cell that one task compares; larger cells are split into pairs of blocks.
BLOCK = 8192
#: One fingerprint in so many is looked at to find large cells.
PROBE = 16


def fingerprint(text: str, words_in_shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles as an unsigned number; 0 if there is no word."""
    words = utf8(text).lower().split()
    if not words:
        return 0
    size = min(words_in_shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(words) - size + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * counts > len(hashes)).tolist())


def _signed(text: str) -> tuple[int]:
    value = fingerprint(text)
    return (value - (1 << 64) if value >> 63 else value,)


def fingerprint_column(text: Column) -> Column:
    """The fingerprint as a signed long, Spark's 64-bit type."""
    return per_row(_signed, "fingerprint long", text)["fingerprint"]


def segment_counts(fp: Column) -> Column:
    """Set bits of each two-bit segment, kept in the segment's own two bits."""
    low, half = F.lit(LOW_BITS), F.shiftrightunsigned(fp, 1)
    return F.shiftleft(fp.bitwiseAND(half).bitwiseAND(low), 1).bitwiseOR(fp.bitwiseXOR(half).bitwiseAND(low))


def _cell_masks() -> list[int]:
    groups = [sum(3 << (2 * s) for s in range(g, 32, GROUPS)) for g in range(GROUPS)]
    masks = [sum(c) for c in combinations(groups, SHARED)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _cells(fingerprints: DataFrame) -> DataFrame:
    """One row per fingerprint and grid cell: cell_set, cell, fp."""
    counts = segment_counts(F.col("fp"))
    cells = F.array(*(counts.bitwiseAND(F.lit(mask)) for mask in _cell_masks()))
    return fingerprints.select("fp", F.posexplode(cells).alias("cell_set", "cell"))


def _split_large(cells: DataFrame) -> DataFrame:
    """Deal large cells to several tasks: each pair of a cell's blocks meets in one of them."""
    probe = cells.where(F.pmod(F.xxhash64("fp"), F.lit(PROBE)) == 0)
    large = probe.groupBy("cell_set", "cell").count().where(F.col("count") * PROBE > BLOCK)
    large = large.select("cell_set", "cell", F.ceil(F.col("count") * PROBE / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("cell_set", "fp"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != own)
    pairs = F.transform(others, lambda b: F.least(b, own) * F.col("blocks") + F.greatest(b, own))
    pairs = F.when(F.col("blocks") > 1, pairs).otherwise(F.array(F.lit(0)))
    return cells.join(large, ["cell_set", "cell"], "left").select("cell_set", "cell", "fp", F.explode(pairs).alias("pair"))


def _linked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all values within MAX_BITS of each other, directly or through others; one per value at most."""
    left, right = [], []
    rest = values
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        frontier = np.array([root], np.uint64)
        while len(frontier) and len(rest):
            near = np.zeros(len(rest), bool)
            step = max(1, (1 << 22) // len(rest))
            for at in range(0, len(frontier), step):
                near |= (np.bitwise_count(frontier[at : at + step, None] ^ rest[None, :]) <= MAX_BITS).any(axis=0)
            frontier, rest = rest[near], rest[~near]
            left.append(np.full(len(frontier), root))
            right.append(frontier)
    return (np.concatenate(left), np.concatenate(right)) if left else (values[:0], values[:0])


def _links_in_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Verify the pairs of each cell; rows come sorted by cell, and a cell may span batches."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        keys, fps = rows[["cell_set", "cell", "pair"]].to_numpy(), rows["fp"].to_numpy().astype(np.int64).view(np.uint64)
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        sizes = np.diff(np.r_[starts, len(fps)])
        twos = starts[sizes == 2]
        twos = twos[np.bitwise_count(fps[twos] ^ fps[twos + 1]) <= MAX_BITS]
        found = [(fps[twos], fps[twos + 1])]
        found += [_linked(fps[s : s + n]) for s, n in zip(starts[sizes > 2], sizes[sizes > 2], strict=True)]
        a, b = (np.concatenate(side).view(np.int64) for side in zip(*found, strict=True))
        return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates()

    kept: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = batch.iloc[-1]
        open_rows = (batch["cell_set"] == last["cell_set"]) & (batch["cell"] == last["cell"]) & (batch["pair"] == last["pair"])
        if open_rows.all() and kept and tuple(kept[0].iloc[-1][["cell_set", "cell", "pair"]]) == tuple(last[["cell_set", "cell", "pair"]]):
            kept.append(batch)
            continue
        ended = pd.concat([*kept, batch[~open_rows]])
        if len(ended):
            yield links(ended)
        kept = [batch[open_rows]]
    if kept:
        yield links(pd.concat(kept))


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links (a < b) that join all fingerprints within MAX_BITS bits of each other.

    ``fingerprints`` has one distinct, non-NULL ``fp`` per row.  Not every close
    pair is returned, but any two that are close are connected by links.
    """
    keys = ["cell_set", "cell", "pair"]
    cells = _split_large(_cells(fingerprints)).repartition(*keys).sortWithinPartitions(*keys, "fp")
    return cells.mapInPandas(_links_in_cells, "a long, b long").distinct()


def fingerprint_groups(signatures: DataFrame) -> DataFrame:
    """For each distinct ``fp``, the ``grp`` of fingerprints it is connected to (its smallest member)."""
    distinct = signatures.select("fp").distinct()
    groups = connected_components(fingerprint_links(distinct))
    return distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select("fp", F.coalesce("root", "fp").alias("grp"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and name the group of near copies it belongs to, one row per input row.

    Columns: doc_id, fingerprint (16 hex digits) and component_id, the smallest
    id in the group.  NULL texts count as empty; texts without a word have
    fingerprint zero and are linked like any other.  Repeated rows stay.  A NULL
    id is never the smallest unless the group has no other.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), fingerprint_column(F.col(text_col)).alias("fp"))
    rows = stored(rows, "simhash")
    lowest = rows.groupBy("fp").agg(F.min("doc_id").alias("doc_id"))
    groups = stored(fingerprint_groups(lowest).join(lowest, "fp"), "simhash-groups")
    smallest = groups.groupBy("grp").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(smallest, "grp").select("fp", "component_id")
    shown = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return rows.join(named, "fp", "left").select("doc_id", shown.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one row of each group of near copies, with all its columns: the row with the smallest id.

    Among repeated rows with that id one is kept; NULL ids come last.
    """
    fp, row = fresh_name(docs, "fp"), fresh_name(docs, "row_number")
    rows = stored(docs.withColumns({fp: fingerprint_column(F.col(text_col)), row: F.monotonically_increasing_id()}), "simhash-rows")
    order = F.struct(F.col(id_col).isNull().alias("last"), F.col(id_col).alias("id"), F.col(row).alias("row"))
    lowest = rows.groupBy(F.col(fp).alias("fp")).agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n"))
    groups = stored(fingerprint_groups(lowest).join(lowest, "fp"), "simhash-groups")
    several_fp, kept_row = fresh_name(rows, "several_fp"), fresh_name(rows, "kept_row")
    kept = groups.groupBy("grp").agg(F.min("first")["row"].alias(kept_row), F.sum("n").alias("members")).where("members > 1")
    several = groups.join(kept, "grp").select(F.col("fp").alias(several_fp), kept_row)
    joined = rows.join(several, F.col(fp) == F.col(several_fp), "left")
    return joined.where(F.col(kept_row).isNull() | (F.col(kept_row) == F.col(row))).select(*(F.col(f"`{c}`") for c in docs.columns))
