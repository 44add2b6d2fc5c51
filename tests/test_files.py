"""Landing files on disk read back with the file readers equal the line parser's result."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from orderlake.sources.files import (
    read_csv_permissive,
    read_json_permissive,
)


def test_json_permissive(spark, scratch):
    # Records made up for the test; the last line is deliberately broken.
    path = f"{scratch}/returns.json"
    with open(path, "w") as f:
        f.write(json.dumps({"return_id": "r1", "order_id": "o1", "refund_amount": 2.5}) + "\n")
        f.write('{"return_id": "r2", "refund_amount": \n')
    rows = read_json_permissive(spark, path, "returns").orderBy(F.col("return_id").asc_nulls_last()).collect()
    assert rows[0].return_id == "r1" and rows[0].refund_amount == 2.5 and rows[0]._corrupt_record is None
    assert rows[1]._corrupt_record is not None


def test_header_is_the_first_line_whatever_it_says(spark, scratch):
    # Files made up for the test: swapped header columns, a header line amid the data, and a header alone.
    header = "return_id,order_id,return_date,reason_code,refund_amount"
    contents = ["order_id,return_id,return_date,reason_code,refund_amount\nr1,o1,,x,1.5\n", f"{header}\nr2,o2,,x,2\n{header}\n", f"{header}\n"]
    for i, text in enumerate(contents):
        with open(f"{scratch}/{i}.csv", "w") as f:
            f.write(text)
    rows = read_csv_permissive(spark, scratch, "returns").collect()
    assert sorted((r.return_id, r._corrupt_record is None) for r in rows) == [("r1", True), ("r2", True), ("return_id", False)]
