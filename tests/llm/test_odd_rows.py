"""Every operator takes odd rows and empty tables, and returns one row per input row where it says so."""

from __future__ import annotations

import pytest

from orderlake.llm import encoding, fingerprints, html_text, packing, personal_data, quality_model, quality_rules, secrets, simhash, toxicity


def _operators(spark, tokenizer_dir):
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(10)] + [(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    pages = lambda docs: docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html", "score AS host")
    return {
        "fingerprints": lambda docs: fingerprints.compare_versions(docs, {"other": "source"}),
        "html": lambda docs: html_text.extract_main_text(pages(docs)),
        "secrets": secrets.find_secrets,
        "personal data": personal_data.find_personal_data,
        "mask": personal_data.mask_personal_data,
        "quality rules": quality_rules.judge_quality,
        "quality model": lambda docs: quality_model.classify_quality(docs, labels),
        "toxicity": lambda docs: toxicity.classify_toxicity(docs, labels),
        "encoding": lambda docs: encoding.round_trip_digests(docs, f"{tokenizer_dir}/word_bpe_49k.json"),
        "near duplicates": simhash.near_duplicates,
    }


NAMES = ["fingerprints", "html", "secrets", "personal data", "mask", "quality rules", "quality model", "toxicity", "encoding", "near duplicates"]


@pytest.mark.parametrize("name", NAMES)
def test_one_row_per_input_row(spark, tokenizer_dir, odd_documents, no_documents, name):
    operator = _operators(spark, tokenizer_dir)[name]
    assert len(operator(odd_documents).collect()) == 13
    assert operator(no_documents).collect() == []


def test_filters_keep_the_columns(odd_documents, no_documents):
    for keep in (quality_rules.drop_low_quality, simhash.drop_near_duplicates):
        assert keep(odd_documents).columns == odd_documents.columns
        assert keep(no_documents).collect() == []
    kept = simhash.drop_near_duplicates(odd_documents)
    assert kept.where("text = 'Same text twice.\nSecond line.'").count() == 1


def test_packing_takes_odd_rows(odd_documents, no_documents, tokenizer_dir):
    pack = lambda docs: packing.pack_documents(docs, f"{tokenizer_dir}/byte_bpe_50k.json")
    assert pack(no_documents).collect() == []
    rows = pack(odd_documents).collect()
    assert sum(r.piece == 0 for r in rows) == 13
