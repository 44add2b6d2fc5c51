"""Readers for landing files in a folder: CSV with a header, and JSON lines.

The typed readers apply the same rules as the landing-line parser: fields by
position, RFC 4180 quoting, a plain-number check for typed fields, and the
raw record kept in ``_corrupt_record`` when a line is malformed.  Spark's
file readers split large files and read many files in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.landing import split_fields, type_fields
from orderlake.sources.schemas import CORRUPT_COLUMN, DATASETS, bronze_schema


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Header names, every value as text; nothing is rejected."""
    return spark.read.option("header", True).option("escape", '"').csv(path)


def read_csv_inferred(spark: SparkSession, path: str, sample_fraction: float = 1.0) -> DataFrame:
    """Column types inferred from the file contents (one extra pass over the sample)."""
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", True)
        .option("samplingRatio", sample_fraction)
        .csv(path)
    )


def data_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of text files with their ``file_name``, without the first line of each file, whatever it says.

    Lines are numbered as they are read, so a file's first line is the one with
    the smallest number in the part that begins the file.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_line"),
        F.col("value").alias("line"),
    )
    first = lines.where(F.col("_start") == 0).groupBy("file_name").agg(F.min("_line").alias("_line"))
    return lines.join(first, ["file_name", "_line"], "left_anti").select("file_name", "line")


def read_csv_permissive(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """A dataset's CSV files typed by its fixed schema, malformed lines kept and marked.

    Files are read as lines (split and read in parallel by Spark) and each
    line goes through the same parser as the landing lines, so the raw line
    is kept exactly.  The first line of each file is its header; records span
    one line each.  Adds ``file_name`` for lineage.
    """
    fields = DATASETS[dataset]
    parsed = data_lines(spark, path).select("file_name", "line", split_fields(F.col("line"), len(fields)).alias("_p"))
    cols, corrupt = type_fields(
        fields, [F.col(f"_p.f{i}") for i in range(len(fields))], F.col(f"_p.{CORRUPT_COLUMN}").isNotNull()
    )
    return parsed.select(
        "file_name", *cols, F.when(corrupt | (F.col("line") == ""), F.col("line")).alias(CORRUPT_COLUMN)
    )


def write_landing_files(lines: DataFrame, folder: str) -> None:
    """Write landing lines back out as CSV text files, one folder per landing file, lines in order."""
    (
        lines.repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("dataset", "file_name", "line")
        .write.partitionBy("dataset", "file_name")
        .text(folder)
    )


def read_json_permissive(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """JSON-lines files of a dataset with its fixed schema; malformed records kept and marked."""
    return (
        spark.read.schema(bronze_schema(dataset))
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .json(path)
    )
