"""Toxic texts by a subsequence string kernel.

The kernel compares two words by the subsequences of four characters that they
share.  Between any two of the four one character may be skipped, and each gap
costs half.  Inserted or missing characters therefore leave much of an insult's
likeness intact, even one after every letter.  A support vector machine works on
the Nystroem map of this kernel, the kernel values against landmark words.

Labels are known for whole documents, while a single word makes a sentence
toxic.  Training alternates: the most suspicious sentence part of each toxic
document is its example, the most suspicious ones of clean documents are
counter-examples, and the machine is fitted again.  The last fit also sees each
frequent example with letters put in, so that it learns how far likeness falls.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.text import fresh_name, per_row
from orderlake.llm.training import PIECE, WIDTH, character_codes, labelled_sample, mixed, pieces_of, score_column, scored

#: Places of the four characters, with or without a gap before each, and the weight of a gap.
SUBSEQUENCES = tuple((0, a, a + b, a + b + c) for a, b, c in product((1, 2), repeat=3))
GAP_WEIGHT = 0.5
FEATURE_BITS = 20
LANDMARKS = 400
ROUNDS = 4
#: Words of clean documents that each round adds as plain counter-examples.
OTHER_WORDS = 6000
#: Labelled documents of each class that training reads at most.
TRAINING_DOCUMENTS = 1500
THRESHOLD = 0.5
PART = re.compile(r"\w+")
#: Single letters with up to three marks or spaces between them, as in a spelled-out insult.
SPELLED = re.compile(r"(?<![^\W_])[^\W_](?:[\W_]{1,3}+[^\W_](?![^\W_])){2,}+")
#: A word with up to three marks in places inside it.
BROKEN = re.compile(r"(?<![^\W_])[^\W_]++(?:(?:_|[^\w\s]){1,3}+[^\W_]++)++")


def sentence_parts(text: str) -> set[str]:
    """Distinct words of all sentences in lower case; broken and spelled-out words also count without their breaks."""
    text = text.lower()
    words = set(PART.findall(text))
    for pattern in (SPELLED, BROKEN):
        words.update(re.sub(r"[\W_]", "", m) for m in pattern.findall(text))
    return words


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed subsequences of each word with their weights, normalised; weight 0 where a word has fewer."""
    codes = character_codes([f" {w} "[:WIDTH] for w in words])
    length = (codes > 0).sum(axis=1)[:, None]
    keys, weights = [], []
    for places in SUBSEQUENCES:
        span = places[-1] + 1
        key = np.zeros((len(words), WIDTH - span + 1), np.uint64)
        for p in places:
            key = key * np.uint64(1_000_003) + codes[:, p : WIDTH - span + 1 + p]
        keys.append(mixed(key, FEATURE_BITS))
        weights.append(np.where(np.arange(WIDTH - span + 1) + span <= length, GAP_WEIGHT ** (span - 4), 0.0))
    weight = np.concatenate(weights, axis=1)
    return np.concatenate(keys, axis=1), weight / np.sqrt(np.maximum(1.0, np.square(weight).sum(axis=1, keepdims=True)))


def disguises(word: str, rng: np.random.Generator) -> list[str]:
    """The word with a letter put in near its beginning, in its middle and near its end."""
    places = {2, len(word) // 2, len(word) - 2} if len(word) > 3 else ()
    return [word[:i] + "abcdefghijklmnopqrstuvwxyz*"[rng.integers(27)] + word[i:] for i in sorted(places)]


@dataclass
class ToxicityModel:
    """Weights of the subsequences that landmarks have, and the line from the largest margin to log-odds."""

    keys: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float


def _margins(model: ToxicityModel, words: list[str]) -> list[float]:
    """The machine's output for each word: the largest of its pieces, also without a letter put in after each."""
    pieces = [[*pieces_of(w), *(pieces_of(w[::2]) if len(w) > 6 and len(set(w[1::2])) == 1 else ())] for w in words]
    found = []
    flat = [p for ps in pieces for p in ps]
    for at in range(0, len(flat), 4_000):
        keys, weights = _features(flat[at : at + 4_000])
        place = np.minimum(np.searchsorted(model.keys, keys), len(model.keys) - 1)
        found.append((np.where(model.keys[place] == keys, model.weights[place], 0.0) * weights).sum(axis=1))
    return np.maximum.reduceat(np.concatenate(found), np.cumsum([0, *map(len, pieces)])[:-1]).tolist()


def _fit(landmarks: list[str], words: list[str], toxic: np.ndarray, importance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A linear machine with squared hinge loss on the Nystroem map; returned as weights of the landmarks' subsequences."""
    keys, weights = _features(landmarks)
    columns = np.unique(keys[weights > 0])
    basis = np.zeros((len(landmarks), len(columns)))
    np.add.at(basis, (np.repeat(np.arange(len(landmarks)), keys.shape[1]), np.minimum(np.searchsorted(columns, keys), len(columns) - 1).ravel()), weights.ravel())
    values, vectors = np.linalg.eigh(basis @ basis.T)
    good = values > 1e-6 * values[-1]
    to_map = vectors[:, good] / np.sqrt(values[good])
    keys, weights = _features(words)
    place = np.minimum(np.searchsorted(columns, keys), len(columns) - 1)
    weights = np.where(columns[place] == keys, weights, 0.0)
    mapped = np.zeros((len(words), to_map.shape[1]))
    projected = basis.T @ to_map
    for i in range(keys.shape[1]):
        hit = np.flatnonzero(weights[:, i])
        mapped[hit] += weights[hit, i, None] * projected[place[hit, i]]
    x, sign = np.c_[mapped, np.ones(len(words))], np.where(toxic, 1.0, -1.0)
    solution = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1]) * 0.02 * importance.sum() / len(words)
    for _ in range(15):  # Newton steps on the examples inside the margin
        inside = sign * (x @ solution) < 1
        a = x[inside] * importance[inside, None]
        solution = np.linalg.solve(a.T @ x[inside] + ridge, a.T @ sign[inside])
    return columns, projected @ solution[:-1]


def document_parts(text: Column) -> Column:
    """The distinct parts of each text, as training takes them: joined by spaces."""
    return per_row(lambda t: (" ".join(sorted(sentence_parts(t))),), "parts string", text)["parts"]


def train_toxicity_model(documents: list[str], labels: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Learn from the parts of texts labelled 0 or 1; without both labels nothing is toxic."""
    nothing = ToxicityModel(np.zeros(1, np.int64), np.zeros(1), 1.0, -3.0)
    same: dict[str, str] = {}  # one string per word, not one per document
    documents = [{same.setdefault(w, w) for w in parts.split()} for parts in documents]
    toxic_docs = [d for d, y in zip(documents, labels, strict=True) if y == 1 and d]
    clean_docs = [d for d, y in zip(documents, labels, strict=True) if y != 1 and d]
    if not toxic_docs or not clean_docs:
        return nothing
    rng = np.random.default_rng(seed)
    # Suspicion to begin with: how much more often toxic documents have the word's beginnings than clean ones.
    starts = lambda w: {w[:n] for n in range(4, 9)} | {w}
    in_toxic = Counter(s for d in toxic_docs for s in {s for w in d for s in starts(w)})
    in_toxic = Counter({s: n for s, n in in_toxic.items() if n > 1})
    in_clean = Counter(s for d in clean_docs for s in {s for w in d for s in starts(w) if s in in_toxic})
    ratio = len(clean_docs) / len(toxic_docs)

    def first_guess(word: str) -> float:
        return max(((in_toxic[s] - 1) * ratio / (in_clean[s] + ratio) * math.log1p(in_toxic[s]) for s in starts(word) if s in in_toxic), default=0.0)

    vocabulary = sorted(set().union(*toxic_docs, *clean_docs))
    number = {w: i for i, w in enumerate(vocabulary)}
    numbered = lambda docs: [np.sort(np.fromiter(map(number.__getitem__, d), np.int64, len(d))) for d in docs]
    toxic_docs, clean_docs = numbered(toxic_docs), numbered(clean_docs)
    in_clean_docs = np.unique(np.concatenate(clean_docs))
    suspicion = np.fromiter(map(first_guess, vocabulary), float, len(vocabulary))
    counted = lambda found: sorted(Counter(found).items(), key=lambda x: (-x[1], x[0]))
    for turn in range(1, ROUNDS + 1):
        tops = counted(int(d[np.argmax(suspicion[d])]) for d in toxic_docs)
        hard = counted(i for d in clean_docs for i in d[np.argsort(-suspicion[d], kind="stable")[:3]].tolist())
        others = rng.permutation(np.setdiff1d(in_clean_docs, [i for i, _ in tops]))[:OTHER_WORDS].tolist()
        hidden = [(w, n / 3) for i, n in tops if n > 2 and turn == ROUNDS for w in disguises(vocabulary[i], rng)]
        words = [*(vocabulary[i] for i, _ in tops), *(w for w, _ in hidden), *(vocabulary[i] for i, _ in hard), *(vocabulary[i] for i in others)]
        words = [w[:PIECE] for w in words]
        importance = np.r_[[n for _, n in tops], [n for _, n in hidden], [2 * n / ratio for _, n in hard], np.full(len(others), 0.2)]
        landmarks = [i for i, _ in tops[: LANDMARKS // 2]] + [i for i, _ in hard[: LANDMARKS // 4]] + others
        landmarks = [vocabulary[i][:PIECE] for i in dict.fromkeys(landmarks)][:LANDMARKS]
        keys, weights = _fit(landmarks, words, np.arange(len(words)) < len(tops) + len(hidden), importance)
        suspicion = np.array(_margins(ToxicityModel(keys, weights, 1.0, 0.0), vocabulary))
    top = np.array([suspicion[d].max() for d in (*toxic_docs, *clean_docs)])
    order = np.argsort(-top, kind="stable")
    cut = int(np.argmax(np.cumsum(np.where(order < len(toxic_docs), 1, -1))))
    border = (top[order[cut]] + top[order[min(cut + 1, len(order) - 1)]]) / 2
    slope = 4 / max(1e-6, float(np.std(top)))
    return ToxicityModel(keys, weights, slope, -slope * float(border))


def _score(model: ToxicityModel, margins: list[float]) -> float:
    odds = model.slope * max(margins) + model.offset if margins else -30.0
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Likelihood from 0 to 1 that a text is toxic, by its most suspicious word; near 0 for texts without words."""
    return score_column(model, sentence_parts, _margins, _score, text)


def classify_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from ``labels`` (doc_id, toxic) and score every whole text, one row per input row.

    Columns: doc_id, held_out (never learned from), score and predicted.  NULL
    texts count as empty and are not toxic.
    """
    model = train_toxicity_model(*labelled_sample(docs, labels, "toxic", TRAINING_DOCUMENTS, document_parts(F.col(text_col)), id_col))
    return scored(docs, toxicity_score(model, F.col(text_col)), THRESHOLD, id_col)


def drop_toxic(docs: DataFrame, training_docs: DataFrame, labels: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that aren't predicted toxic, with all their columns; learns from ``training_docs``.

    Rows with a NULL text stay.
    """
    model = train_toxicity_model(*labelled_sample(training_docs, labels, "toxic", TRAINING_DOCUMENTS, document_parts(F.col("text"))))
    score = fresh_name(docs, "toxicity")
    return docs.withColumn(score, toxicity_score(model, F.col(text_col))).where(F.col(score) < THRESHOLD).drop(score)
