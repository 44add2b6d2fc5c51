"""Raw JSON landing files, delivered as one row per line.

``landing_json`` holds ``(file_name, line_no, line)``.  Each line should be one
JSON object, strictly.  Spark's variant parser reads it in the JVM and keeps the
kind of every value, so a number given as text is told from a number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import session_settings
from orderlake.sources.schemas import CORRUPT_COLUMN, DATASETS

LINEAGE_COLUMNS = ["file_name", "line_no"]
#: Kinds of JSON values that each field type takes; a decimal kind has its precision behind it.
KINDS = {"string": r"^STRING$", "int": r"^BIGINT$", "double": r"^(BIGINT|DECIMAL.*|DOUBLE|FLOAT)$"}


def last_of_repeated_keys(spark: SparkSession):
    """Inside this block, lines that repeat a key are parsed, and the last value counts."""
    return session_settings(spark, {"spark.sql.variant.allowDuplicateKeys": "true"})


def strict_value(text: Column) -> Column:
    """The one JSON value that makes up the text, as a variant; NULL if there is none or anything else around it.

    The parser ignores what follows a value.  It therefore gets an array of the
    text and the text's own digest, which the text can't contain.
    """
    digest = F.md5(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    whole = F.try_variant_get(pair, "$[1]", "string") == digest
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def _field(value: Column, name: str, dtype: str) -> tuple[Column, Column]:
    """Typed value of a key and whether it has another kind than its type takes."""
    kind = F.schema_of_variant(F.try_variant_get(value, f"$.{name}", "variant"))
    typed = F.when(kind.rlike(KINDS[dtype]), F.try_variant_get(value, f"$.{name}", dtype))
    return typed, F.coalesce(kind != "VOID", F.lit(False)) & typed.isNull()


def parse_json_lines(lines: DataFrame, dataset: str = "orders") -> DataFrame:
    """Bronze rows of JSON lines: lineage, the dataset's fields by exact key, and ``_corrupt_record``.

    Missing keys and null give NULL.  A value of another kind, or a number that
    is too large, gives NULL and makes the line corrupt.  A line that isn't one
    object has no fields at all.  Run it inside :func:`last_of_repeated_keys`.
    """
    value = strict_value(F.col("line"))
    parsed = lines.select(*LINEAGE_COLUMNS, "line", value.alias("_v"))
    is_object = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    parsed = parsed.withColumn("_v", F.when(is_object, F.col("_v")))
    fields = {name: _field(F.col("_v"), name, dtype) for name, dtype in DATASETS[dataset]}
    corrupt = F.col("_v").isNull()
    for _, broken in fields.values():
        corrupt = corrupt | broken
    return parsed.select(
        *LINEAGE_COLUMNS,
        *(typed.alias(name) for name, (typed, _) in fields.items()),
        F.when(corrupt, F.col("line")).alias(CORRUPT_COLUMN),
    )
