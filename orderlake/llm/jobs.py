"""Ready-to-run jobs on a folder of corpus tables: each takes a session and the folder and returns a DataFrame.

The folder holds ``documents.parquet``, ``pages.parquet`` and ``labels.parquet``.
Tokenizer files are read from the folder that the environment variable
TOKENIZER_DIR names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm import encoding, exact_copies, filter_audit, html_text, packing, personal_data, quality_model, quality_rules, secrets, simhash, toxicity
from orderlake.sources.tables import read_table, table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def _tokenizer(name: str, path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_text(spark: SparkSession, root: str) -> DataFrame:
    return html_text.extract_main_text(read_table(spark, root, "pages"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    return secrets.find_secrets(read_table(spark, root, "documents"))


def personal_data_scan(spark: SparkSession, root: str) -> DataFrame:
    return personal_data.find_personal_data(read_table(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return quality_rules.judge_quality(read_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    return quality_model.classify_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def token_round_trip(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    return encoding.round_trip_digests(read_table(spark, root, "documents"), _tokenizer(WORD_TOKENIZER, tokenizer_file))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    return toxicity.classify_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    return packing.pack_documents(read_table(spark, root, "documents"), _tokenizer(BYTE_TOKENIZER, tokenizer_file))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return exact_copies.exact_copies(spark, table_path(root, "documents"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    return filter_audit.audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
