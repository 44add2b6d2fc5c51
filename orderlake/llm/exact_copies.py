"""Exact duplicates by a stream with keyed state: new files are compared with everything that came before.

Texts are equal if they are identical after A-Z are lower-cased.  One stream
notes the digest of every new text and where the text lies.  A second one keeps,
for each digest, how many rows had it, and the id and place of the row that
stays.  Its state lies in RocksDB on disk and in the checkpoint, and never
expires, so a copy is found however late it comes.

A digest met more than once is only a hint.  The texts behind it are fetched by
their places and compared in full; should two different texts share a digest,
they are grouped by the texts themselves.

All of it is DataFrame functions, with no Python on the executors.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import new_work_dir, session_settings

#: The state lies on disk.  A task closes its part when done, as each open part reserves several MB there.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
#: Bytes of a SHA-256 digest that form the key of the state.
KEY_BYTES = 32
PLACE = ["file", "row"]


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and all else unchanged."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, compared text and place (file and row number there) of each row read from files."""
    place = docs.metadataColumn("_metadata")
    text = lower_ascii(F.coalesce(docs[text_col], F.lit("")))
    return docs.select(docs[id_col].alias("doc_id"), text.alias("text"), place["file_path"].alias("file"), place["row_index"].alias("row"))


def _run(query, checkpoint: str) -> None:
    """Process everything that is there and not yet covered by the checkpoint."""
    query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def remember(spark: SparkSession, table: str, folder: str, id_col: str = "doc_id", text_col: str = "text", key_bytes: int = KEY_BYTES) -> tuple[DataFrame, DataFrame]:
    """Bring the state in ``folder`` up to date with the Parquet files of ``table``, each read once, also across runs.

    Returns the digest and place of every row so far, and the state: how often
    each key was met and the row that stays, the one with the largest id.
    """
    # A pattern that only this name fits: a stream takes a table of a single file only as a pattern.
    pattern = f"{table[:-1]}[{table[-1]}]"
    arriving = _texts(spark.readStream.schema(spark.read.parquet(table).schema).parquet(pattern), id_col, text_col)
    digests = arriving.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), *PLACE)
    _run(digests.writeStream.format("parquet").option("path", f"{folder}/digests"), f"{folder}/digests-progress")

    keys = spark.readStream.schema(digests.schema).parquet(f"{folder}/digests").withColumn("key", F.substring("digest", 1, key_bytes))
    state = keys.groupBy("key").agg(F.count(F.lit(1)), F.max(F.struct("doc_id", *PLACE)))
    with session_settings(spark, STATE_SETTINGS):
        _run(state.writeStream.format("noop").outputMode("update"), f"{folder}/state")
    seen = spark.read.schema(digests.schema).parquet(f"{folder}/digests").withColumn("key", F.substring("digest", 1, key_bytes))
    kept = spark.read.format("statestore").load(f"{folder}/state").select("key.key", "value.*").toDF("key", "group_size", "keeper")
    return seen, kept


def _groups_by_text(texts: DataFrame, hits: DataFrame) -> DataFrame | None:
    """Compare the texts behind each key in full; where they differ, the group of each row by its text, else None."""
    behind = texts.select("text", *PLACE).join(hits.select("key", *PLACE), PLACE)
    shared = behind.select("key", "text").distinct().groupBy("key").count().where("count > 1").select("key")
    if shared.isEmpty():
        return None
    rows = texts.join(hits.join(shared, "key").select(*PLACE), PLACE)
    groups = rows.groupBy("text").agg(F.count(F.lit(1)).alias("text_size"), F.max(F.struct("doc_id", *PLACE)).alias("text_keeper"))
    return rows.join(groups, "text").select(*PLACE, "text_size", "text_keeper")


def exact_copies(spark: SparkSession, table: str, folder: str | None = None, id_col: str = "doc_id", text_col: str = "text", key_bytes: int = KEY_BYTES) -> DataFrame:
    """For every row of a Parquet table, which row with the same text stays.

    Columns: doc_id, keep_id, group_size, kept, text_sha256 (of the text as
    compared), and keep_file and keep_row, where the kept text lies.  NULL texts
    count as empty.  The row with the largest id stays; among rows that share it,
    the last by file and row number.  A NULL id is the smallest.  An empty table
    gives no rows.  Give the same ``folder`` again after new files have come, and
    only those are digested.
    """
    folder = folder or new_work_dir(spark, "exact-copies")
    seen, kept = remember(spark, table, folder, id_col, text_col, key_bytes)
    several = kept.where("group_size > 1")
    rows = seen.join(several, "key", "left")
    by_text = _groups_by_text(_texts(spark.read.parquet(table), id_col, text_col), rows.where("group_size > 1"))
    if by_text is not None:
        rows = rows.join(by_text, PLACE, "left")
        rows = rows.withColumns({"group_size": F.coalesce("text_size", "group_size"), "keeper": F.coalesce("text_keeper", "keeper")})
    keeper = F.coalesce("keeper", F.struct("doc_id", *PLACE))
    return rows.withColumn("keeper", keeper).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        ((F.col("keeper.file") == F.col("file")) & (F.col("keeper.row") == F.col("row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        F.col("keeper.file").alias("keep_file"),
        F.col("keeper.row").alias("keep_row"),
    )
