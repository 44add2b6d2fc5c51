"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.session import new_work_dir

#: ASCII white space, which separates words here: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\v\f\r"


def as_text(value: object) -> str:
    """The value if it is a string, else the empty text (NULL arrives as None or NaN)."""
    return value if isinstance(value, str) else ""


def utf8(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def per_row(function: Callable[[str], tuple], schema: str, text: Column | str) -> Column:
    """Apply ``function`` to each text in Arrow batches; it returns one value per field of ``schema``."""
    names = StructType.fromDDL(schema).names

    @F.pandas_udf(schema)
    def apply(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([function(as_text(t)) for t in texts], columns=names)

    return apply(text)


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` doesn't have yet, whatever its case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def is_held_out(doc_id: Column | str, folds: int = 5) -> Column:
    """True for the fold of documents that classifiers never learn from: crc32 of the id's digits divides evenly."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then don't repeat the work above, and lost executors cost only
    the tasks they ran.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
