"""Structured Streaming jobs over the order message topic.

Every job takes a streaming DataFrame of broker records (Kafka, or Parquet
files standing in for it), a sink path and a checkpoint path, and returns the
started ``StreamingQuery``. Progress lives in the checkpoint, so a stop and
restart on the same checkpoint neither repeats nor skips a message. The
default trigger is a processing-time trigger; backfills and tests pass
``{"availableNow": True}`` to consume what is there and stop.
"""

from ordersight.streaming.common import run_to_completion

__all__ = ["run_to_completion"]
