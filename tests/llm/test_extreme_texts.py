"""Texts that once stopped an operator or took it hours: very long runs of one kind, and columns with the operators' own names."""

from __future__ import annotations

import time

import pytest

from orderlake.llm import encoding, html_text, packing, personal_data, quality_model, secrets, simhash, toxicity, training


@pytest.fixture()
def promptly():
    """The test must end in a minute; work that grows with the square of the length takes far longer."""
    began = time.time()
    yield
    assert time.time() - began < 60


def _documents(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_long_white_space_is_encoded(spark, tokenizer_dir, promptly):
    encoder = encoding.encoder(f"{tokenizer_dir}/byte_bpe_50k.json")
    for text in (" " * 1_200_000, "x" + " \n" * 600_000 + "x"):
        assert encoder.encode(text) == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    rows = packing.pack_documents(_documents(spark, " " * 1_200_000), f"{tokenizer_dir}/byte_bpe_50k.json")
    assert rows.groupBy().sum("length").first()[0] == 1_200_001


def test_many_addresses_and_numbers(promptly):
    # Invented addresses.
    assert len(personal_data.candidate_spans("10.0.0.1 (030) 123 4567, " * 100_000)) == 200_000
    assert personal_data.base_spans("0" * 5000 + "1.1.1.1 " + "0" * 9 + "256.1.1.1") == [("ip", 0, 5007)]


def test_many_secrets(spark, promptly):
    # Invented digests.
    text = "".join(f"{i:032x} Ü " for i in range(100_000))
    row = secrets.find_secrets(_documents(spark, text)).first()
    assert row.n_hex == 100_000
    spans = row.spans.split(",")
    assert (spans[0], spans[777], spans[-1]) == ("hex:0:32", f"hex:{777 * 35}:{777 * 35 + 32}", f"hex:{99_999 * 35}:{99_999 * 35 + 32}")


def test_columns_with_the_operators_own_names(spark):
    rows = spark.createDataFrame([(1, "same words here", 7, 8), (2, "same words here", 9, 10)], "doc_id long, text string, kept_row int, several_fp int")
    assert [tuple(r) for r in simhash.drop_near_duplicates(rows).collect()] == [(1, "same words here", 7, 8)]
    pieces = spark.createDataFrame([(5, "a", True, 100), (6, "b", False, 200)], "item int, deal string, given_up boolean, length long")
    assert sorted(tuple(r)[:4] for r in packing.pack_pieces(pieces).collect()) == [(5, "a", True, 100), (6, "b", False, 200)]


def test_groups_exchange_what_they_cannot_pair(spark):
    """Sequences of 1,400 and 600 tokens are 98 % full; groups keep those and exchange what is left over."""
    pieces = spark.createDataFrame([(1400,)] * 3000 + [(600,)] * 3000, "length long")
    packed = packing.pack_pieces(pieces, group_pieces=300)
    assert packed.select("sequence_id").distinct().count() <= 3003


def test_broken_markup_takes_time_in_proportion(promptly):
    assert len(html_text.text_blocks("".join(f"<div class='c{i % 7}'>text {i}" for i in range(5_000)))) == 5_000
    assert len(html_text.text_blocks("<a href=x " * 100_000 + "<p>end</p>")) >= 1
    html_text.text_blocks("<select>" * 20_000 + "</object>" * 20_000)


def test_long_unbroken_words(promptly):
    for text in ("a" * 1_000_000, "0f" * 500_000, "_ " * 300_000, "a.b" * 300_000):
        assert toxicity.sentence_parts(text)
    first, second = ("x" * 31 + c for c in "ab")
    assert training.pieces_of(first) != training.pieces_of(second)
    rows = [quality_model._document(w)[0].tolist() for w in ("x" * 30 + "a", "x" * 30 + "b")]
    assert rows[0] != rows[1]
