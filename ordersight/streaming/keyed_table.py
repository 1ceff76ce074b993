"""A keyed table that is current after every micro-batch and writes only what changes.

Each batch adds one run: its rows, reduced to one per key. Older runs stay as they are until
several of similar size have gathered, which are then merged into one. A row is thus rewritten only
a logarithmic number of times, whatever the number of batches. A list written last names the runs
that make up the table; readers merge the runs of the newest list, so they never see half a batch.

``merge`` reduces rows to one per key and must give the same whether it sees them at once or in any
steps, so neither the split into batches nor the choice of runs to merge changes the table. A replayed
batch starts from the list before its own and writes the same again. A table belongs to one
checkpoint, whose batch ids count from 0.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ordersight.streaming.common import newest_batch

RUNS_OF_A_SIZE = 4
KEPT_LISTS = 2
LIST_SCHEMA = "run string, rows long"


def remove_folder(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


class KeyedTable:
    """The table at ``path`` with rows of ``schema``.

    Runs that this object wrote are removed once merged into others, after the next batches: a reader has
    until then to finish. Merged runs of earlier processes stay until someone removes them.
    """

    def __init__(self, path: str, merge: Callable[[DataFrame], DataFrame], schema: T.StructType):
        self.path, self.merge, self.schema = path, merge, schema
        self._written: set[str] = set()
        self._merged_away: list[tuple[int, str]] = []

    def _listed(self, spark: SparkSession, batch_id: int | None) -> dict[str, int]:
        """Rows of each run, as of a batch."""
        if batch_id is None or batch_id < 0:
            return {}
        return dict(map(tuple, spark.read.schema(LIST_SCHEMA).parquet(f"{self.path}/lists/batch={batch_id}").collect()))

    def _runs(self, spark: SparkSession, names: list[str]) -> DataFrame:
        if not names:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[f"{self.path}/runs/{n}" for n in sorted(names)])

    def _write(self, rows: DataFrame, name: str) -> dict[str, int]:
        """A new run, merged from ``rows``; empty if there are none."""
        self.merge(rows).select(self.schema.names).write.mode("overwrite").parquet(f"{self.path}/runs/{name}")
        self._written.add(name)
        count = self._runs(rows.sparkSession, [name]).count()
        return {name: count} if count else {}

    def merge_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Merge the rows of one micro-batch into the table. The batch is read once."""
        spark = rows.sparkSession
        runs = self._listed(spark, batch_id - 1) | self._write(rows, f"batch={batch_id}")
        step = 0
        while True:
            sizes: dict[int, list[str]] = {}
            for name, count in runs.items():
                sizes.setdefault(int(math.log(count, RUNS_OF_A_SIZE)), []).append(name)
            similar = next((names for _, names in sorted(sizes.items()) if len(names) >= RUNS_OF_A_SIZE), None)
            if similar is None:
                break
            step += 1
            merged = self._write(self._runs(spark, similar), f"batch={batch_id}-merged={step}")
            runs = {n: c for n, c in runs.items() if n not in similar} | merged
            self._merged_away += [(batch_id, n) for n in similar if n in self._written]
        spark.createDataFrame(list(runs.items()), LIST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/lists/batch={batch_id}")
        for at, name in [m for m in self._merged_away if m[0] <= batch_id - KEPT_LISTS]:
            remove_folder(spark, f"{self.path}/runs/{name}")
            self._merged_away.remove((at, name))

    def batch_rows(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What a batch brought, one row per key, until its run is merged and removed."""
        return self._runs(spark, [f"batch={batch_id}"])

    def rows_before(self, spark: SparkSession, batch_id: int, like: DataFrame, key: str) -> DataFrame:
        """The table's rows before a batch, for the keys in ``like``."""
        earlier = self._runs(spark, list(self._listed(spark, batch_id - 1)))
        return self.merge(earlier.join(like.select(key), key, "left_semi").select(self.schema.names))

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as of the newest complete batch; empty before the first one."""
        runs = list(self._listed(spark, newest_batch(spark, f"{self.path}/lists")))
        rows = self._runs(spark, runs)
        return self.merge(rows) if len(runs) > 1 else rows
