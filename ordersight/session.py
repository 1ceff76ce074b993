"""Session-level helpers: where jobs keep their checkpoints and intermediate tables.

Streaming checkpoints, landed files and lineage-cutting tables must live in a
folder every executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; jobs read it from the session and never pick a
machine-local temporary folder there. Only a local-mode session without that
setting gets a fresh temporary folder, so tests and laptop runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _context(spark: SparkSession):
    """The SparkContext, or None for sessions without one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = _context(spark)
    if sc is not None:
        value = sc.getConf().get(CHECKPOINT_CONF, None)
        if value:
            return value
    try:
        value = spark.conf.get(CHECKPOINT_CONF)
    except Exception:
        value = None
    if value:
        return value
    return sc.getCheckpointDir() if sc is not None else None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` when set (and registers it as the context's
    checkpoint folder if only the session conf names it). A local-mode session
    without it gets a new temporary folder, also registered as the checkpoint
    folder. Any other session without it is a configuration error.
    """
    sc = _context(spark)
    configured = _configured_checkpoint_dir(spark)
    if configured:
        if sc is not None and not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; set it to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="ordersight-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a tables folder (local path or URI)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
