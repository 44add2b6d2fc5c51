"""Pack tokenized documents into as few sequences of fixed length as can be shown necessary.

Pieces are dealt to groups of bounded size, and each group packs its own by
best-fit decreasing.  A dual-feasible-function bound says how many sequences a
group needs at least.  Groups that use no more are certified and give up only
the sequences that are less full than most of theirs; groups with a gap give up
some of their full ones as well.  What is given up is exchanged: dealt to fewer
groups and packed again, until one group is left.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.encoding import encoder
from orderlake.llm.text import fresh_name, per_row, stored

SEQUENCE_TOKENS = 2048
#: Pieces that one group packs on average.
GROUP_PIECES = 40_000
#: A sequence at least this full is not reopened in a certified group.
FULL_ENOUGH = 0.995
#: Equal parts up to which the rounding bounds go.
ROUNDED_PARTS = 24
PIECE = "piece int, start long, length long, ids_crc32 long"


def cut_pieces(ids: bytes, capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int]]:
    """Cut ids (4 bytes each) into pieces of ``capacity``, the first one shorter if need be: piece, start, length, crc32."""
    n = len(ids) // 4
    first = (n - 1) % capacity + 1
    starts = [0, *range(first, n, capacity)]
    ends = [*starts[1:], n]
    return [(i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(starts, ends, strict=True))]


def document_pieces(docs: DataFrame, tokenizer_file: str, separator: int = 0, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token pieces of every whole text followed by the separator id; NULL texts count as empty."""
    end = int(separator).to_bytes(4, "little")
    row = per_row(lambda text: (cut_pieces(encoder(tokenizer_file).id_bytes(text) + end, capacity),), "pieces array<struct<piece:int,start:long,length:long,ids_crc32:long>>", F.col(text_col))
    return docs.select(F.col(id_col).alias("doc_id"), row["pieces"].alias("pieces")).select("doc_id", F.inline_outer("pieces"))


def sequences_needed(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> int:
    """A lower bound on the sequences that can hold the lengths.

    For each k up to half the capacity, the dual feasible function counts
    lengths above capacity - k as whole sequences, those from k on by their
    size, and smaller ones as nothing.  For each number of parts, another one
    rounds lengths down to what that many equal parts leave room for, such as
    half a sequence for anything over a third.  The best of all gives the bound.
    """
    held = np.bincount(lengths, minlength=capacity + 1)
    upto, size_upto = np.cumsum(held), np.cumsum(held * np.arange(capacity + 1))
    k = np.arange(1, capacity // 2 + 1)
    whole = upto[capacity] - upto[capacity - k]
    sized = size_upto[capacity - k] - size_upto[k - 1]
    bounds = [-(-(whole * capacity + sized) // capacity)]
    sizes = np.arange(capacity + 1)
    for parts in range(1, ROUNDED_PARTS + 1):
        scaled = (parts + 1) * sizes
        value = np.where(scaled % capacity == 0, sizes * parts, scaled // capacity * capacity)
        bounds.append([-(-int((held * value).sum()) // (capacity * parts))])
    return int(np.concatenate(bounds).max())


def best_fit_decreasing(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put each length, longest first, where it leaves the least room: sequence and offset of each, tokens in each sequence."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, []  # bit r of rooms: some sequence has room for r tokens
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        if fitting := rooms >> n:
            room = n + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(used)
            used.append(0)
        sequence[i], offset[i] = at, used[at]
        used[at] += n
        if left := room - n:
            with_room[left].append(at)
            rooms |= 1 << left
    return sequence, offset, np.array(used, np.int64)


def _pack_group(capacity: int, numbered_from: int, last: bool, given_up: str):
    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        sequence, offset, used = best_fit_decreasing(lengths, capacity)
        gap = len(used) - sequences_needed(lengths, capacity)
        # Less full than the median: at most half of the sequences, so the exchange comes to an end.
        given = used < min(FULL_ENOUGH * capacity, float(np.median(used)))
        if gap > 0 and not last:
            full = np.flatnonzero(~given & (used < capacity))
            given[full[: min(4 * gap, len(used) // 4)]] = True
        if last:
            given[:] = False
        ids = numbered_from + (int(key[0]) << 24) + sequence
        return rows.assign(**{"sequence_id": ids, "offset": offset, given_up: given[sequence]})

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Assign each piece (column ``length``, at most ``capacity``) a sequence_id and its offset there.

    Other columns are kept, but for earlier ones named sequence_id and offset.
    Repeated rows are separate pieces.
    """
    pieces = pieces.drop("sequence_id", "offset")
    names = [F.col(f"`{c}`") for c in pieces.columns]
    item, deal, given_up = (fresh_name(pieces, c) for c in ("item", "deal", "given_up"))
    rest = stored(pieces.withColumn(item, F.monotonically_increasing_id()), "pieces")
    packed, turn = [], 0
    left = rest.count()
    while True:
        groups = -(-left // group_pieces)
        last = groups <= 1
        dealt = rest.withColumn(deal, F.pmod(F.xxhash64(item, F.lit(turn)), F.lit(max(1, groups))))
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema) + f", sequence_id long, offset long, {given_up} boolean"
        done = stored(dealt.groupBy(deal).applyInPandas(_pack_group(capacity, turn << 50, last, given_up), schema), "packed")
        packed.append(done.where(~F.col(given_up)).select(*names, "sequence_id", "offset"))
        if last:
            break
        rest = done.where(given_up).select(*names, item)
        left, turn = rest.count(), turn + 1
    result = packed[0]
    for part in packed[1:]:
        result = result.union(part)
    return result


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize every whole text and pack all of them into sequences of at most ``capacity`` tokens.

    Each text is followed by id 0.  Only longer ones are cut.  One row per
    piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    NULL and empty texts are pieces of one token; an empty table gives no rows.
    """
    return pack_pieces(document_pieces(docs, tokenizer_file, capacity=capacity, id_col=id_col, text_col=text_col), capacity)
