r"""BPE encoding by certain cuts: fragments between them are encoded once and reused.

Where two neighbouring bytes never stand side by side inside a vocabulary token,
no token can span the place, and cutting the text there changes nothing.  In
word vocabularies no token holds a space next to another byte, so every space is
such a cut; inside words there are more of them.  The fragments between all cuts
are encoded on their own and their ids are joined.  Most come again and again,
so each process keeps those it has met, and the words that they make up.

Vocabularies that keep white space in their tokens encode each text whole.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from hashlib import sha256
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text import per_row, utf8

#: Runs of characters without the Unicode property White_Space.
FRAGMENT = re.compile("[^\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")
#: How byte-level vocabularies of this kind split a text before merging.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A run of white space that the faster encoder's pattern may not get through.
LONG_BLANK = re.compile(r"\s{20000}")
#: Fragments that a process remembers before it starts afresh; bounds memory, not results.
REMEMBERED = 500_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


def neighbours_in_tokens(vocabulary: dict[str, int], suffix: str | None = None) -> set[str]:
    """All pairs of letters, each standing for a byte, that are side by side in some token."""
    plain = (token.removesuffix(suffix) if suffix else token for token in vocabulary)
    return {pair for token in plain for pair in map(add, token, token[1:])}


def spaces_are_cuts(joined: set[str]) -> bool:
    """True if no token has a space next to another byte, given the pairs that tokens have."""
    space = next(letter for letter, byte in _byte_letters().items() if byte == 32)
    return not any(space in pair for pair in joined)


def cut_certainly(word: str, joined: set[str]) -> list[str]:
    """Cut a word between letters that are never side by side in a token."""
    if joined.issuperset(map(add, word, word[1:])):
        return [word]
    cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in joined]
    return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)], strict=True)]


class FragmentEncoder:
    """Encodes texts as the tokenizer file's own library does, without added special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.models import BPE

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        parts = json.loads(self.tokenizer.to_str())
        model = parts["model"]
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = {t: i for t, i in model["vocab"].items() if t not in self.special}
        drops_space = not self.tokenizer.encode(" ", add_special_tokens=False).ids
        suffix = model.get("end_of_word_suffix")
        self.joined = neighbours_in_tokens(vocabulary, suffix)
        self.cuttable = drops_space and not self.tokenizer.decoder and spaces_are_cuts(self.joined)
        # Fragments before the last one of a word don't end it, so they get no suffix.
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.inner = BPE(model["vocab"], merges) if self.cuttable and suffix else self.tokenizer.model
        self.fragments: dict[tuple[str, bool], tuple[str, str]] = {}
        self.ranked = self._ranked(parts, vocabulary)
        self.spelled: dict[str, str] = {}
        self.decoded: dict[str, str] = {}

    @staticmethod
    def _ranked(parts: dict, vocabulary: dict[str, int]):
        """A faster encoder of the same vocabulary, if its ids are in merge order and nothing else changes the text."""
        before = parts["pre_tokenizer"] or {}
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in parts["model"]["merges"]]
        in_order = [vocabulary.get(t, -1) for t in merged] == list(range(256, 256 + len(merged)))
        if parts["normalizer"] or before.get("type") != "ByteLevel" or before["add_prefix_space"] or not before["use_regex"] or not in_order:
            return None
        import tiktoken

        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}
        return tiktoken.Encoding("ranked", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def _fragment(self, fragment: str, ends_word: bool) -> tuple[str, str]:
        """Ids, as decimals, and tokens of a fragment, each joined by spaces."""
        known = self.fragments.get((fragment, ends_word))
        if known is None:
            found = (self.tokenizer.model if ends_word else self.inner).tokenize(fragment)
            known = self.fragments[fragment, ends_word] = " ".join(str(t.id) for t in found), " ".join(t.value for t in found)
        return known

    def _learn(self, words: list[str]) -> None:
        """Encode new words between white space: cut each at every impossible pair and join the fragments' ids."""
        special = [w for w in words if any(s in w for s in self.special)]
        for word in special:
            found = self.tokenizer.encode(word, add_special_tokens=False)
            self.spelled[word], self.decoded[word] = " ".join(map(str, found.ids)), " ".join(found.tokens)
        words = [w for w in words if w not in self.spelled] if special else words
        plain = " ".join(words)
        plain = self.tokenizer.normalizer.normalize_str(plain) if self.tokenizer.normalizer else plain
        found: list[list[tuple[str, str]]] = [[] for _ in words]
        ends = np.cumsum([len(w) + 1 for w in plain.split(" ")]).tolist()
        at = 0
        for piece, (start, _) in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain):
            while start >= ends[at]:
                at += 1
            *inner, last = cut_certainly(piece, self.joined)
            found[at] += [self._fragment(f, False) for f in inner]
            found[at].append(self._fragment(last, True))
        for word, parts in zip(words, found, strict=True):
            self.spelled[word], self.decoded[word] = " ".join([p[0] for p in parts]), " ".join([p[1] for p in parts])

    def encode(self, text: str) -> list[int]:
        if self.ranked and not any(s in text for s in self.special) and not LONG_BLANK.search(text):
            return self.ranked.encode_ordinary(text)
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def id_bytes(self, text: str) -> bytes:
        """All ids of the text as little-endian unsigned 32-bit numbers."""
        return np.array(self.encode(text), "<u4").tobytes()

    def decode(self, ids: list[int]) -> str:
        return self.tokenizer.decode(ids, skip_special_tokens=False)

    def round_trip(self, text: str) -> tuple[int, str, str]:
        """Number of tokens, ids as decimals joined by a space, and the text decoded from the ids."""
        if not self.cuttable:
            found = self.encode(text)
            return len(found), " ".join(map(str, found)), self.decode(found)
        if len(self.spelled) > REMEMBERED:
            for memo in (self.spelled, self.decoded, self.fragments):
                memo.clear()
        fragments = FRAGMENT.findall(text)
        if new := list(set(fragments).difference(self.spelled)):
            self._learn(new)
        ids = " ".join(filter(None, map(self.spelled.__getitem__, fragments)))
        return ids.count(" ") + 1 if ids else 0, ids, " ".join(filter(None, map(self.decoded.__getitem__, fragments)))


@lru_cache(maxsize=4)
def encoder(path: str) -> FragmentEncoder:
    """One encoder per process and file."""
    return FragmentEncoder(path)


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text as a list, one row per input row; none for NULL and empty texts."""
    row = per_row(lambda text: (encoder(tokenizer_file).encode(text),), "ids array<long>", F.col(text_col))
    return docs.select(F.col(id_col).alias("doc_id"), row["ids"].alias("ids"))


def decode_documents(encoded: DataFrame, tokenizer_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The text that each list of token ids stands for; NULL lists give the empty text."""

    @F.pandas_udf("string")
    def decode(lists: pd.Series) -> pd.Series:
        return lists.map(lambda ids: "" if ids is None else encoder(tokenizer_file).decode(list(ids)))

    return encoded.select(F.col(id_col).alias("doc_id"), decode(F.col(ids_col)).alias("text"))


def round_trip_digests(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text and return digests of both results, one row per input row.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one
    space) and decoded_sha256.  A NULL text counts as empty: no tokens, digests
    of the empty text.  Ids may repeat or be NULL; rows are handled one by one.
    """

    def digests(text: str) -> tuple[int, str, str]:
        n, ids, decoded = encoder(tokenizer_file).round_trip(text)
        return n, sha256(ids.encode()).hexdigest(), sha256(utf8(decoded)).hexdigest()

    row = per_row(digests, "n_tokens long, ids_sha256 string, decoded_sha256 string", F.col(text_col))
    return docs.select(F.col(id_col).alias("doc_id"), row.alias("row")).select("doc_id", "row.*")
