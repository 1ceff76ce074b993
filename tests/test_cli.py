"""The command line drives the same jobs."""

from __future__ import annotations

import glob
import os
import shutil

from ordersight.__main__ import main


def test_publish_and_run(spark, tables_small, scratch_dir, capsys):
    out = os.path.join(scratch_dir, "exports")
    assert main(["publish", "--tables", tables_small, "--out", out, "--report", "sales_by_country",
                 "--report", "top_countries_by_sales"], spark) == 0
    assert sorted(os.listdir(out)) == ["sales_by_country", "top_countries_by_sales"]
    stored = os.path.join(scratch_dir, "result")
    assert main(["run", "website_successes", "--tables", tables_small, "--out", stored], spark) == 0
    assert spark.read.parquet(stored).count() == 15


def test_land_once_from_a_folder(spark, tables_small, scratch_dir):
    topic = os.path.join(scratch_dir, "topic")
    os.makedirs(topic)
    shutil.copy(os.path.join(tables_small, "order_messages.parquet"), os.path.join(topic, "part-0.parquet"))
    out, ckpt = os.path.join(scratch_dir, "landed"), os.path.join(scratch_dir, "ckpt")
    assert main(["land", "--folder", topic, "--out", out, "--checkpoint", ckpt, "--once", "--files-per-batch", "1"], spark) == 0
    assert len(glob.glob(os.path.join(out, "part-*.csv"))) == 1
    assert glob.glob(os.path.join(out, "part-*"))
    assert spark.read.csv(out).count() == spark.read.parquet(topic).count()
