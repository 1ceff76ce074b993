"""Where jobs put their intermediate output."""

from __future__ import annotations

from ordersight.session import run_dir, shared_root, table_path


def test_shared_root_comes_from_the_session(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert shared_root(spark) == configured.rstrip("/")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(configured.rstrip("/") + "/job-")


def test_table_path_accepts_uris():
    assert table_path("s3a://bucket/tables/", "order_lines") == "s3a://bucket/tables/order_lines.parquet"
    assert table_path("/data", "order_messages") == "/data/order_messages.parquet"
