"""The whole preparation of a corpus, on a small folder of documents."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm.packing import SEQUENCE_TOKENS
from orderlake.sources.tables import read_table


def test_stages_drop_mask_and_pack(spark, sf0001, scratch, tokenizer_dir):
    docs, labels = (read_table(spark, sf0001, t) for t in ("documents", "labels"))
    good = labels.where("quality = 1 AND toxic = 0").join(docs, "doc_id").where("n_chars BETWEEN 500 AND 5000").select(docs.columns)
    mail = "someone@example.test"  # an invented address
    copies = good.orderBy("doc_id").limit(1).withColumn("text", F.concat("text", F.lit(f" Write to {mail}")))
    odd = copies.withColumns({"doc_id": F.lit(900_001).cast("long")}).union(copies.withColumns({"doc_id": F.lit(900_002).cast("long"), "text": F.lit(None)}))
    rows = docs.union(odd).withColumn("kept_row", F.lit("a column of the caller"))
    rows.write.parquet(f"{scratch}/documents.parquet")
    labels.write.parquet(f"{scratch}/labels.parquet")

    left, counts = read_table(spark, scratch, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = corpus_pipeline.stored(stage(spark, left, scratch), "stage-test")
        assert found.columns == rows.columns, name
        assert found.join(left, "doc_id", "left_anti").count() == 0
        counts.append(found.count())
        left = found
    assert rows.count() > counts[0] > counts[1] > counts[2] == counts[3] > 0
    texts = {r.doc_id: r.text for r in left.collect()}
    assert 900_002 not in texts and not any(mail in t for t in texts.values())
    toxic = labels.where("toxic = 1").select("doc_id").collect()
    assert sum(r.doc_id in texts for r in toxic) <= 0.1 * len(toxic)

    pieces = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == set(texts)
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where(f"n > {SEQUENCE_TOKENS}").count() == 0


def test_an_empty_corpus_gives_no_sequences(spark, sf0001, scratch, tokenizer_dir):
    for table in ("documents", "labels"):
        read_table(spark, sf0001, table).limit(0).write.parquet(f"{scratch}/{table}.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
