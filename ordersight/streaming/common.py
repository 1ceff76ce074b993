"""Shared pieces of the streaming jobs: triggers and running a query to its end."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

LANDING_TRIGGER = {"processingTime": "1800 seconds"}
BACKFILL_TRIGGER = {"availableNow": True}


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> DataStreamWriter:
    return writer.trigger(**(trigger or LANDING_TRIGGER))


def run_to_completion(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for an available-now query to finish, failing on error.

    Without a timeout it waits as long as the backfill takes; with one it stops
    the query and raises ``TimeoutError`` when the time is up.
    """
    if timeout_seconds is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_seconds):
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_seconds}s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def newest_batch(spark: SparkSession, folder: str) -> int | None:
    """The largest N whose ``batch=N`` folder holds rows; None before the first. Spark moves finished
    files there, so a small single-file table written last marks a batch as complete."""
    try:
        return spark.read.schema("batch long").parquet(folder).agg(F.max("batch")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
