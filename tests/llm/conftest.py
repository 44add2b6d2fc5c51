"""Odd rows that every text operator must take."""

from __future__ import annotations

import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, fp string, grp int, score string, maybe string, row_number string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """NULLs in every column, empty, blank, very long and repeated texts, and columns with names that operators use."""
    long_text = "Many words follow here, again and again. " * 4000
    texts = [None, "", " \n\t ", "One", "a b", long_text, "x" * 50_000, "Same text twice.\nSecond line.", "Same text twice.\nSecond line.", "Ünïcödé \U0001f600 word"]
    rows = [(i, t, "en" if i % 2 else None, "s" if i % 3 else None, None, "x", 1, None, "y", "z") for i, t in enumerate(texts)]
    rows += [rows[7], (None, "no id", None, None, 5, None, None, None, None, None), (None, None, None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def sf01(sf001):
    """The largest data folder, with enough labels to learn from."""
    return sf001.removesuffix("sf0.01") + "sf0.1"
