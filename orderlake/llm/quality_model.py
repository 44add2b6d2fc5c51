"""Text quality by learned subword vectors.

Every word stands for itself and for its character n-grams.  Each of these is
hashed to a row of a table of vectors, a document is the average of its rows,
and a softmax layer turns the average into class probabilities.  Table and layer
are learned together by stochastic gradient descent in numpy.

Once trained, table and layer combine to one number per row.  A word's numbers
are summed once, and a text's score follows from sums over its words.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text import per_row
from orderlake.llm.training import WIDTH, character_codes, labelled_sample, mixed, pieces_of, score_column, scored

BUCKET_BITS = 17
DIMENSION = 8
NGRAMS = (2, 3, 4)
EPOCHS = 12
LEARNING_RATE = 4.0
#: Labelled documents of each class that training reads at most.
TRAINING_DOCUMENTS = 3000
THRESHOLD = 0.3


#: Stands for a word that repeats the one before it, whatever the word.
REPEATED = "\x01again"


def _words(text: str) -> list[str]:
    words = text.split()
    return [*words[:1], *(w if w != before else REPEATED for before, w in zip(words, words[1:], strict=False))]


@dataclass
class QualityModel:
    """Log-odds of good quality: ``bias`` plus the average of ``weights`` over a text's rows."""

    weights: np.ndarray
    bias: float


def _rows(words: list[str]) -> np.ndarray:
    """Table rows of each word and its n-grams, -1 where a word has fewer."""
    codes = character_codes([f" {w} "[:WIDTH] for w in words])
    length = (codes > 0).sum(axis=1)
    place = np.arange(WIDTH, dtype=np.uint64)
    whole = np.zeros(len(words), np.uint64)
    for i in range(WIDTH):
        whole = whole * np.uint64(1_000_003) + codes[:, i]
    found = [mixed(whole, BUCKET_BITS)[:, None]]
    for n in NGRAMS:
        keys = np.full((len(words), WIDTH - n + 1), n, np.uint64)
        for i in range(n):
            keys = keys * np.uint64(1_000_003) + codes[:, i : WIDTH - n + 1 + i]
        found.append(np.where(place[: WIDTH - n + 1] + n <= length[:, None], mixed(keys, BUCKET_BITS), -1))
    return np.concatenate(found, axis=1)


def _document(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct table rows of a text and their shares."""
    words, counts = np.unique(np.array([p for w in _words(text) for p in pieces_of(w)] or [""]), return_counts=True)
    rows = _rows(words.tolist())
    weights = np.broadcast_to(counts[:, None], rows.shape)[rows >= 0]
    rows, at = np.unique(rows[rows >= 0], return_inverse=True)
    share = np.bincount(at, weights)
    return rows, share / share.sum()


def document_rows(text: Column) -> Column:
    """Table rows of each text and their shares, as training takes them: packed numbers, at most one of each row of the table."""

    def packed(text: str) -> tuple[bytes, bytes]:
        rows, shares = _document(text)
        return rows.astype("<i4").tobytes(), shares.astype("<f4").tobytes()

    return per_row(packed, "rows binary, shares binary", text)


def train_quality_model(documents: list[tuple[bytes, bytes]], labels: np.ndarray, seed: int = 7) -> QualityModel:
    """Learn from documents labelled 0 or 1; without both labels the model gives their share everywhere."""
    share = float(np.mean(labels)) if len(labels) else 0.5
    if share in (0.0, 1.0) or not len(labels):
        return QualityModel(np.zeros(1 << BUCKET_BITS, np.float32), math.log((share + 0.01) / (1.01 - share)))
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSION))
    layer, bias = rng.normal(0, 0.5, (DIMENSION, 2)), np.zeros(2)
    documents = [(np.frombuffer(rows, "<i4"), np.frombuffer(shares, "<f4")) for rows, shares in documents]
    for epoch in range(EPOCHS):
        rate = LEARNING_RATE * (1 - epoch / EPOCHS)
        for i in rng.permutation(len(documents)).tolist():
            rows, shares = documents[i]
            mean = shares @ table[rows]
            odds = mean @ layer + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[labels[i]] -= 1
            table[rows] -= rate * np.sqrt(shares)[:, None] * (layer @ error) * 0.1
            layer -= 0.05 * rate * np.outer(mean, error)
            bias -= 0.01 * rate * error
    return QualityModel((table @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def _values(model: QualityModel, words: list[str]) -> list[tuple[float, int]]:
    """Sum and number of the weights of each word."""
    pieces = [pieces_of(w) for w in words]
    rows = _rows([p for ps in pieces for p in ps])
    sums = np.where(rows >= 0, model.weights[rows], 0).sum(axis=1, dtype=float)
    numbers = (rows >= 0).sum(axis=1)
    starts = np.cumsum([0, *map(len, pieces)])[:-1]
    return list(zip(np.add.reduceat(sums, starts).tolist(), np.add.reduceat(numbers, starts).tolist(), strict=True))


def _score(model: QualityModel, values: list[tuple[float, int]]) -> float:
    sums, numbers = zip(*values, strict=True) if values else ((0.0,), (1,))
    odds = model.bias + math.fsum(sums) / sum(numbers)
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability that a text is of good quality; empty texts get the model's base rate."""
    return score_column(model, _words, _values, _score, text)


def classify_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from ``labels`` (doc_id, quality) and score every whole text, one row per input row.

    Columns: doc_id, held_out (never learned from), score and predicted.  NULL
    texts count as empty.  Only words and their n-grams enter a score.
    """
    model = train_quality_model(*labelled_sample(docs, labels, "quality", TRAINING_DOCUMENTS, document_rows(F.col(text_col)), id_col))
    return scored(docs, quality_score(model, F.col(text_col)), THRESHOLD, id_col)
