"""Document fingerprints as Merkle trees over sections and paragraphs.

A paragraph is a line, and a section a run of paragraphs that ends where the
paragraph's own hash says so; an edit therefore moves no boundary but its own.
The root is the hash of the section hashes, and those are hashes of paragraph
hashes.  Equal roots mean equal texts.  Between two trees only branches that
differ are followed, down to the phrases of differing paragraphs.  That locates
an edit and tells how much of both texts is alike.

A fingerprint is the whole tree in writing, about a fifth as long as its text.
Two fingerprints can be compared without their texts.
"""

from __future__ import annotations

import re
from base64 import urlsafe_b64encode
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b, sha256
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text import as_text, utf8

#: One paragraph in so many ends a section.
SECTION_PARAGRAPHS = 8
#: Phrases end at punctuation and have at most this many bytes.
PHRASE = re.compile(rb"[^.,;:!?]{1,24}[.,;:!?]?|[.,;:!?]")
#: Letters that stand for the hash of a section or paragraph, and for that of a phrase.
HASH_LETTERS, PHRASE_LETTERS = 12, 4
VERSION = "fingerprint string, likeness double, edit_start long"


@dataclass(frozen=True)
class Tree:
    """The root, and for each section its hash and its paragraphs, each written as its hash and its phrases' hashes."""

    root: str
    sections: tuple[tuple[str, tuple[str, ...]], ...]

    def __str__(self) -> str:
        return "|".join([self.root, *(f"{section}:{','.join(paragraphs)}" for section, paragraphs in self.sections)])

    @classmethod
    def read(cls, fingerprint: str) -> Tree:
        root, *sections = fingerprint.split("|")
        return cls(root, tuple((s[:HASH_LETTERS], tuple(s[HASH_LETTERS + 1 :].split(","))) for s in sections))


def _letters(data: bytes) -> str:
    return urlsafe_b64encode(data).decode()


# Neighbouring rows often hold the same text, once as their own and once to compare with.
@lru_cache(maxsize=4)
def merkle_tree(text: str) -> Tree:
    lines = utf8(text).split(b"\n")
    phrases = [PHRASE.findall(line) for line in lines]
    hashes = np.fromiter((crc32(p) for line in phrases for p in line), "<u4", sum(map(len, phrases)))
    written = _letters(hashes.view(np.uint8).reshape(-1, 4)[:, :3].tobytes())
    sections, paragraphs, digests, at = [], [], [], 0
    for i, (line, found) in enumerate(zip(lines, phrases, strict=True), 1):
        digest = blake2b(line, digest_size=9).digest()
        end = at + PHRASE_LETTERS * len(found)
        paragraphs.append(_letters(digest) + written[at:end])
        digests.append(digest)
        at = end
        if digest[0] % SECTION_PARAGRAPHS == 0 or i == len(lines):
            sections.append((_letters(blake2b(b"".join(digests), digest_size=9).digest()), tuple(paragraphs)))
            paragraphs, digests = [], []
    return Tree(sha256("".join(s[0] for s in sections).encode()).hexdigest(), tuple(sections))


def differing_paragraphs(tree: Tree, other: Tree) -> dict[int, str]:
    """Paragraphs of ``tree`` without a counterpart in ``other``, by their places, found by following branches that differ."""
    same, mine = Counter(s for s, _ in other.sections), Counter(s for s, _ in tree.sections)
    rest: Counter[str] = Counter()
    for section, paragraphs in other.sections:
        if mine[section] > 0:
            mine[section] -= 1
        else:
            rest.update(paragraphs)
    found, place = {}, 0
    for section, paragraphs in tree.sections:
        if same[section] > 0:
            same[section] -= 1
        else:
            for i, paragraph in enumerate(paragraphs, place):
                if rest[paragraph] > 0:
                    rest[paragraph] -= 1
                else:
                    found[i] = paragraph
        place += len(paragraphs)
    return found


def _phrases(paragraph: str) -> int:
    """Phrases of a paragraph; its end counts as one."""
    return 1 + (len(paragraph) - HASH_LETTERS) // PHRASE_LETTERS


def likeness(tree: Tree, other: Tree) -> float:
    """Share of both trees' phrases that they have in common, from 0 to 1; 1 only for equal texts."""
    if tree.root == other.root:
        return 1.0
    total, alike, counts = 0, 0, []
    for a, b in ((tree, other), (other, tree)):
        size = sum(_phrases(p) for _, paragraphs in a.sections for p in paragraphs)
        apart = differing_paragraphs(a, b).values()
        total += size
        alike += size - sum(map(_phrases, apart))
        counts.append(Counter(p[i : i + PHRASE_LETTERS] for p in apart for i in range(HASH_LETTERS, len(p), PHRASE_LETTERS)))
        counts[-1]["end"] = len(apart)
    small, large = sorted(counts, key=len)
    alike += 2 * sum(min(n, large[p]) for p, n in small.items() if p in large)
    return min(alike / total, 1 - 1e-9)


def edit_start(text: str, tree: Tree, other: Tree) -> int | None:
    """Where the first paragraph begins that ``other`` doesn't have, in characters; None if it has them all."""
    first = min(differing_paragraphs(tree, other), default=None) if tree.root != other.root else None
    return None if first is None else sum(len(line) + 1 for line in text.split("\n", first)[:first])


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text; NULL counts as empty."""

    @F.pandas_udf("string")
    def written(texts: pd.Series) -> pd.Series:
        return pd.Series([str(merkle_tree(as_text(t))) for t in texts], dtype=object)

    return written(text)


def compare_versions(docs: DataFrame, versions: dict[str, str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and compare it with other versions of it, one row per input row.

    ``versions`` names the columns that hold them.  Columns: doc_id, n_chars,
    fingerprint, and for each version a struct with its own fingerprint, the
    likeness of both, and edit_start, where the first paragraph begins that the
    version lacks (NULL if none does).  NULL texts count as empty.
    """
    names = list(versions)
    schema = "fingerprint string, " + ", ".join(f"`{name}` struct<{VERSION.replace(' ', ':').replace(',:', ',')}>" for name in names)

    @F.pandas_udf(schema)
    def compare(texts: pd.Series, *others: pd.Series) -> pd.DataFrame:
        rows = []
        for text, *version in zip(map(as_text, texts), *(map(as_text, o) for o in others), strict=True):
            tree = merkle_tree(text)
            trees = [merkle_tree(v) for v in version]
            rows.append((str(tree), *({"fingerprint": str(t), "likeness": likeness(tree, t), "edit_start": edit_start(text, tree, t)} for t in trees)))
        return pd.DataFrame(rows, columns=["fingerprint", *names])

    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.col(id_col).alias("doc_id"), F.length(text).cast("long").alias("n_chars"), compare(text, *(F.col(c) for c in versions.values())).alias("found"))
    return found.select("doc_id", "n_chars", "found.*")
