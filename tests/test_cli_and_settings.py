"""The command line and the scale settings."""

from __future__ import annotations

from orderlake.__main__ import job_names, main
from orderlake.session import scale_settings


def test_scale_settings_grow_with_input():
    small = scale_settings(10 * 1024**3)
    big = scale_settings(100 * 1024**4)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(big["spark.sql.shuffle.partitions"]) > 100_000 // 2
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_cli_writes_a_job_result(spark, sf0001, scratch):
    assert "daily_sales" in job_names() and "medallion_refresh" in job_names()
    out = f"{scratch}/daily"
    main(["daily_sales", sf0001, out])
    assert spark.read.parquet(out).count() > 0
