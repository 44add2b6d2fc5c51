"""What the text classifiers share: labelled samples, word scores kept per process, and hashing of words."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text import as_text, is_held_out

#: Characters that are hashed together, with a space on both sides of a word; longer words are cut into pieces that overlap.
WIDTH = 32
PIECE = WIDTH - 2
OVERLAP = 6
#: Word scores that a process remembers before it starts afresh; bounds memory, not results.
REMEMBERED = 1_000_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, parts: Column, id_col: str = "doc_id") -> tuple[list, np.ndarray]:
    """What training needs of at most about ``per_class`` whole texts of each label value, without those held out, in a fixed order.

    Which documents are taken depends on a hash of their ids alone.  Only ids
    are sampled; the texts are then picked by a join with that bounded list.
    ``parts`` turns a text into what is learned from, on the executors, so that
    no whole text reaches the driver.  Of rows that repeat an id one counts.
    """
    known = labels.where(~is_held_out("doc_id") & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    shares = {r.label: min(1.0, per_class / r["count"]) for r in known.groupBy("label").count().collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    taken = known.where(F.greatest(F.lit(0.0), *(F.when((F.col("label") == k) & (place < share), 1.0).otherwise(0.0) for k, share in shares.items()), F.lit(0.0)) > 0)
    texts = docs.withColumn("sampled_id", F.col(id_col)).join(F.broadcast(taken.toDF("sampled_id", "sampled_label")), "sampled_id")
    rows = texts.select("sampled_id", "sampled_label", parts.alias("parts")).groupBy("sampled_id", "sampled_label").agg(F.min("parts").alias("parts")).collect()
    rows.sort(key=lambda r: r.sampled_id)
    return [r.parts for r in rows], np.array([r.sampled_label for r in rows], np.int64)


def character_codes(words: list[str]) -> np.ndarray:
    """Code points of each word, one row per word, zero after its end.  Words must not exceed WIDTH."""
    return np.array(words, f"<U{WIDTH}").view("<u4").reshape(len(words), WIDTH).astype(np.uint64)


def pieces_of(word: str) -> list[str]:
    """The word itself, or overlapping pieces if it is longer than PIECE."""
    return [word] if len(word) <= PIECE else [word[i : i + PIECE] for i in range(0, len(word) - OVERLAP, PIECE - OVERLAP)]


def mixed(keys: np.ndarray, bits: int) -> np.ndarray:
    """Spread 64-bit keys over ``bits`` bits."""
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (keys >> np.uint64(64 - bits)).astype(np.int64)


def score_column(model: object, words_of: Callable[[str], Iterable[str]], values_of: Callable, combine: Callable, text: Column) -> Column:
    """A score for each text from values of its words.

    ``values_of(model, words)`` gives one value per word, in one call for all
    new words of a batch; ``combine(model, values)`` makes them a score.
    """
    memo: dict[str, object] = {}

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if len(memo) > REMEMBERED:
            memo.clear()
        scores = []
        for at in range(0, len(texts), 200):
            split = [words_of(as_text(t)) for t in texts.iloc[at : at + 200]]
            new = list(set().union(*split).difference(memo))
            memo.update(zip(new, values_of(model, new), strict=True) if new else ())
            scores += [combine(model, list(map(memo.__getitem__, words))) for words in split]
        return pd.Series(scores, dtype=float)

    return score(text)


def scored(docs: DataFrame, score: Column, threshold: float, id_col: str) -> DataFrame:
    """The columns that both classifiers return."""
    rows = docs.select(F.col(id_col).alias("doc_id"), is_held_out(id_col).alias("held_out"), score.alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
