"""Command line: publish reports, run one job, or land and clean the order topic.

    python -m ordersight publish --tables DIR --out DIR [--report NAME ...]
    python -m ordersight run NAME --tables DIR [--out DIR]
    python -m ordersight land  --out DIR --checkpoint DIR (--kafka HOSTS --topic T | --folder DIR) [--once]
    python -m ordersight clean --out DIR --checkpoint DIR (--kafka HOSTS --topic T | --folder DIR) [--once]

Run it with ``python -m ordersight`` wherever ``pyspark`` can start a session,
or pass ``ordersight/__main__.py`` to ``spark-submit``; cluster settings come
from the usual Spark configuration.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from ordersight import jobs
from ordersight.plans.publish import publish_sales_reports
from ordersight.plans.reports import REPORTS
from ordersight.sources.messages import file_message_stream, message_stream
from ordersight.sources.tables import read_order_lines, read_yearly_order_lines
from ordersight.streaming import landing, sales_stream
from ordersight.streaming.common import BACKFILL_TRIGGER, run_to_completion


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ordersight", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    pub = sub.add_parser("publish", help="export sales reports as single-file CSV folders")
    pub.add_argument("--tables", required=True, help="folder holding order_lines.parquet and order_lines_yearly.parquet")
    pub.add_argument("--out", required=True, help="root folder; one sub-folder per report")
    pub.add_argument("--report", action="append", choices=sorted(REPORTS), help="report to export (repeatable; default all)")

    run = sub.add_parser("run", help="run one job and show or store its result")
    run.add_argument("name", help="job name, as in ordersight.jobs")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", help="write the result as Parquet here instead of showing it")
    run.add_argument("--rows", type=int, default=20, help="rows to show")

    for name, text in (("land", "land the topic as raw CSV text"), ("clean", "clean the topic into the sales table")):
        s = sub.add_parser(name, help=text)
        s.add_argument("--out", required=True)
        s.add_argument("--checkpoint", required=True)
        s.add_argument("--kafka", help="bootstrap servers of the broker")
        s.add_argument("--topic", help="topic to subscribe to")
        s.add_argument("--folder", help="folder of Parquet broker records, instead of a broker")
        s.add_argument("--max-offsets", type=int, help="most broker records per micro-batch")
        if name == "land":
            s.add_argument("--files-per-batch", type=int, help="gather each micro-batch into this many files")
        s.add_argument("--once", action="store_true", help="consume what is available and stop")
    return p


def _topic(spark: SparkSession, args) -> DataFrame:
    if args.folder:
        return file_message_stream(spark, args.folder)
    if not (args.kafka and args.topic):
        raise SystemExit("give --kafka and --topic, or --folder")
    return message_stream(spark, args.kafka, args.topic, max_offsets_per_trigger=args.max_offsets)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"ordersight-{args.command}").getOrCreate()
    if args.command == "publish":
        sales = read_order_lines(spark, args.tables)
        yearly = read_yearly_order_lines(spark, args.tables)
        for folder in publish_sales_reports(sales, yearly, args.out, args.report):
            print(folder)
        return 0
    if args.command == "run":
        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_"):
            raise SystemExit(f"unknown job: {args.name}")
        result = job(spark, args.tables)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.rows, truncate=False)
        return 0
    trigger = BACKFILL_TRIGGER if args.once else None
    if args.command == "land":
        query = landing.land_order_stream(
            _topic(spark, args), args.out, args.checkpoint, trigger=trigger, output_partitions=args.files_per_batch
        )
    else:
        query = sales_stream.stream_orders_to_sales(_topic(spark, args), args.out, args.checkpoint, trigger=trigger)
    if args.once:
        run_to_completion(query)
    else:
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
