"""Held-out accuracy of the classifiers."""

from __future__ import annotations

import random

import numpy as np
import pytest

from orderlake.llm import jobs, toxicity


def _accuracy(spark, root, scores, label):
    labels = spark.read.parquet(f"{root}/labels.parquet")
    rows = scores.where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    return sum(r[0] == r[1] for r in rows) / len(rows)


@pytest.mark.parametrize(("job", "label"), [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")])
def test_held_out_accuracy(spark, sf01, job, label):
    assert _accuracy(spark, sf01, job(spark, sf01), label) >= 0.97


def test_disguised_insults_are_found():
    """Invented insults, learned as they are, are found with letters or marks put in."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghiklmnoprstuw", k=rng.randint(3, 9))) for _ in range(500)]
    insults = ["grumblefisk", "snorkwad", "plonkert"]
    text = lambda *more: " ".join([*rng.choices(vocabulary, k=40), *more, *rng.choices(vocabulary, k=40)])
    texts = [text(rng.choice(insults)) if i % 2 else text() for i in range(400)]
    model = toxicity.train_toxicity_model([" ".join(sorted(toxicity.sentence_parts(t))) for t in texts], np.arange(400) % 2)
    score = lambda t: toxicity._score(model, toxicity._margins(model, sorted(toxicity.sentence_parts(t))))
    for w in insults:
        for disguised in (w, w.upper(), w[:3] + "z" + w[3:], w[:5] + w[6:], "x".join(w), "--".join(w), " ".join(w), " * ".join(w), w[:4] + "..." + w[4:]):
            assert score(text(disguised)) >= toxicity.THRESHOLD, disguised
    assert sum(score(text()) >= toxicity.THRESHOLD for _ in range(100)) <= 2
