"""Prepare a text corpus for training: filter, deduplicate, mask personal data and pack into sequences.

Every stage takes (spark, docs, root) and returns a DataFrame; :func:`run`
writes each result and reads it back as the next stage's documents.  All but the
last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.jobs import BYTE_TOKENIZER
from orderlake.llm.packing import pack_documents
from orderlake.llm.personal_data import mask_personal_data
from orderlake.llm.quality_rules import drop_low_quality
from orderlake.llm.simhash import drop_near_duplicates
from orderlake.llm.text import stored
from orderlake.llm.toxicity import drop_toxic
from orderlake.sources.tables import read_table


def quality_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules or are outliers for their language and source."""
    return drop_low_quality(docs)


def toxicity_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop toxic documents; the classifier learns from the labelled documents of ``root``."""
    return drop_toxic(docs, read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def personal_data_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by labels."""
    return mask_personal_data(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER))


STAGES = [
    ("quality rules", quality_stage),
    ("toxicity", toxicity_stage),
    ("near duplicates", near_duplicate_stage),
    ("personal data", personal_data_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
