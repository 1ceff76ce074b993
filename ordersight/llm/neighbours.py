"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (sign flips and Hadamard transforms) turns a unit vector, and its nearest
signed axis is its hash. Every table has rotations of its own; queries also look at their next
nearest axes. Vectors of any length reach the unit sphere by one more coordinate, which keeps the
order of inner products; it would drown the direction of short vectors, so vectors are hashed by
ranges of similar length, each scaled by its own longest. Candidates are ranked by exact inner products of the original vectors.

How finely space can be divided depends on how near the neighbours are, so some queries are first
compared with all vectors: cells are made larger until the tables find nearly all their neighbours.

Equal vectors are searched once: no answer holds more of them than it has places.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.llm.tables import read_corpus, stored

BUCKET_POINTS = 400
PART_POINTS = 5_000
QUERY_BLOCK = 2_000
HASHED_AT_ONCE = 1_000
TRIED_QUERIES = 100
MIN_FOUND = 0.98
LENGTH_RATIO = 1.2
FOUND = "query bigint, vec_id bigint, score double"
FOUND_IN_ARROW = pa.schema({"query": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()})


def hadamard(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of every row; the length is a power of two."""
    rows, size = x.shape
    half = 1
    while half < size:
        pairs = x.reshape(rows, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, size)
        half *= 2
    return x / math.sqrt(size)


def hash_widths(cells: int, axes: int) -> list[int]:
    """How many signed axes each rotation chooses from to make ``cells`` cells; both are powers of two."""
    widths = []
    while cells > 1:
        widths.append(min(cells, axes))
        cells //= widths[-1]
    return widths


def axis_codes(unit: np.ndarray, table: int, widths: list[int], probes: int) -> np.ndarray:
    """The ``probes`` likeliest codes of every row: nearest signed axes under one rotation per width."""
    size = 1 << (unit.shape[1] - 1).bit_length()
    padded = np.zeros((len(unit), size))
    padded[:, : unit.shape[1]] = unit
    codes, costs = np.zeros((len(unit), 1), dtype=np.int64), np.zeros((len(unit), 1))
    for k, width in enumerate(widths):
        signs = np.random.default_rng([table, k]).choice([-1.0, 1.0], (3, size))
        turned = padded
        for s in signs:
            turned = hadamard(turned * s)
        both = np.concatenate([turned[:, : width // 2], -turned[:, : width // 2]], axis=1)
        near = np.argsort(-both, axis=1)[:, :probes]
        gaps = both.max(axis=1, keepdims=True) - np.take_along_axis(both, near, 1)
        joined = (codes[:, :, None] * width + near[:, None, :]).reshape(len(unit), -1)
        total = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(len(unit), -1)
        best = np.argsort(total, axis=1, kind="stable")[:, :probes]
        codes, costs = np.take_along_axis(joined, best, 1), np.take_along_axis(total, best, 1)
    return codes


def on_sphere(x: np.ndarray, longest: np.ndarray, is_query: bool) -> np.ndarray:
    """Unit vectors with one more coordinate: 0 for queries, what is missing to ``longest`` for points."""
    x = x.astype(float)
    x = x / (np.linalg.norm(x, axis=1, keepdims=True) if is_query else longest[:, None])
    rest = np.sqrt(np.maximum(0.0, 1 - (x**2).sum(axis=1, keepdims=True)))
    return np.concatenate([x, rest * (not is_query)], axis=1)


def share_found(queries: np.ndarray, near: np.ndarray, tables: int, widths: list[int], probes: int) -> float:
    """Share of rows whose query and near point, both on the sphere, meet in at least one table."""
    met = np.zeros(len(queries), dtype=bool)
    for table in range(tables):
        met |= (axis_codes(queries, table, widths, probes) == axis_codes(near, table, widths, 1)).any(axis=1)
    return float(met.mean())


def _coded(vectors: DataFrame, tables: int, widths: list[int], probes: int, is_query: bool) -> DataFrame:
    """(id, vector, longest) with ``codes``: the likeliest code in every table, then the next likeliest, up to ``probes`` of each."""

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), HASHED_AT_ONCE):
                some = batch[at : at + HASHED_AT_ONCE]
                unit = on_sphere(np.stack(some["vector"].to_numpy()), some["longest"].to_numpy(), is_query)
                codes = np.stack([axis_codes(unit, table, widths, probes) for table in range(tables)], axis=2)
                yield some.assign(codes=list(codes.reshape(len(some), -1)))

    rows = vectors.select("id", "vector", "longest")
    return rows.mapInPandas(code, T.StructType([*rows.schema.fields, T.StructField("codes", T.ArrayType(T.LongType()))]))


def _places(coded: DataFrame, tables: int, *columns: str) -> DataFrame:
    """The columns, tab and bucket: a row for every code."""
    places = coded.select(*columns, F.posexplode("codes").alias("at", "bucket"))
    return places.select(*columns, (F.col("at") % tables).alias("tab"), "bucket")


def best_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, points: np.ndarray, k: int) -> dict[str, np.ndarray]:
    """Columns query, vec_id and score: each query's ``k`` largest inner products among the points, ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, points, queries = ids[order], points[order].astype(float), queries.astype(float)
    near, values = [], []
    for at in range(0, len(queries), 500):
        scores = np.einsum("qd,pd->qp", queries[at : at + 500], points)
        best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        near.append(ids[best])
        values.append(np.take_along_axis(scores, best, 1))
    return {"query": np.repeat(query_ids, near[0].shape[1]), "vec_id": np.concatenate(near).ravel(), "score": np.concatenate(values).ravel()}


def _ids_and_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return rows["id"].to_numpy(), rows["vector"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)


def _usable(vector: Column) -> Column:
    """Vectors without missing or non-finite parts that aren't all zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & fine & F.exists(vector, lambda x: x != 0)


def _compared(points: DataFrame, some: pd.DataFrame, k: int) -> DataFrame:
    """The best ``k`` points of each batch, at least, for every query in ``some``."""
    query_ids, wanted = some["id"].to_numpy(), np.stack(some["vector"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame(best_products(query_ids, wanted, batch["id"].to_numpy(), np.stack(batch["vector"]), k))

    return points.mapInPandas(compare, FOUND)


def _fitting_widths(points: DataFrame, asking: DataFrame, count: int, length: int, k: int, tables: int, probes: int) -> list[int]:
    """The finest cells, of ``BUCKET_POINTS`` points or more, in which tried queries find their nearest."""
    axes = 2 * (1 << length.bit_length())
    cells = max(axes, 1 << round(math.log2(max(count / BUCKET_POINTS, 1))))
    tried = asking.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(TRIED_QUERIES).toPandas()
    if not len(tried):
        return hash_widths(cells, axes)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    best = _compared(points, tried, k + 1).where("query != vec_id").withColumn("place", place).where(F.col("place") <= k)
    near = points.join(F.broadcast(stored(best.select("query", F.col("vec_id").alias("id")), "tried-neighbours")), "id").toPandas()
    if not len(near):
        return hash_widths(cells, axes)
    pairs = near.merge(tried.rename(columns={"id": "query", "vector": "asked"}), on="query")
    queries, found = on_sphere(np.stack(pairs["asked"]), pairs["longest"].to_numpy(), True), on_sphere(np.stack(pairs["vector"]), pairs["longest"].to_numpy(), False)
    while cells > 1 and share_found(queries, found, tables, hash_widths(cells, axes), probes) < MIN_FOUND:
        cells //= 2
    return hash_widths(cells, axes)


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, tables: int = 24, probes: int = 10, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found for each row that ``is_query`` marks.

    Nearest means the largest inner product in double precision, ties to the smaller id; the query's own
    id is left out. Rows whose vector is NULL, all zero, or holds a NULL or non-finite part take no part,
    nor do rows without an id or with another length than the longest vector's. A query for which the
    tables yield too few candidates is compared with all vectors. Other columns are ignored.
    """
    vector = F.col(vector_col)
    if vectors.schema[vector_col].dataType != T.ArrayType(T.FloatType()):  # single precision is kept, as it takes half the room
        vector = vector.cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("id"), vector.alias("vector"), is_query.alias("asks"))
    rows = stored(rows.where(F.col("id").isNotNull() & _usable(F.col("vector"))), "vectors")
    length, count = rows.agg(F.max(F.size("vector")), F.count(F.lit(1))).first()
    spark = vectors.sparkSession
    if not count:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.where(F.size("vector") == length)
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    kept = rows.withColumn("copy", copy).where(F.col("copy") <= k + 1)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    sized = stored(kept.select("id", "vector", F.greatest(F.least(norm, F.lit(1e150)), F.lit(1e-150)).alias("norm")), "lengths")
    top = sized.agg(F.max("norm")).first()[0]
    sized = sized.withColumn("span", F.floor((math.log(top) - F.log("norm")) / math.log(LENGTH_RATIO)).cast("int"))
    longest = F.broadcast(sized.groupBy("span").agg(F.max("norm").alias("longest")))
    points = stored(sized.join(longest, "span").select("id", "vector", "longest"), "points")
    asking = stored(rows.where("asks").groupBy("vector").agg(F.min("id").alias("id")).withColumn("longest", F.lit(1.0)), "queries")

    widths = _fitting_widths(points, asking, count, int(length), k, tables, probes)
    coded = stored(_coded(points, tables, widths, 1, False), "point-codes")
    sizes = stored(_places(coded, tables, "longest").groupBy("tab", "bucket", "longest").agg(F.ceil(F.count(F.lit(1)) / PART_POINTS).cast("int").alias("parts")), "bucket-sizes")
    dealt = _places(coded, tables, "id", "longest", "vector").join(sizes, ["tab", "bucket", "longest"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    asked = _places(_coded(asking, tables, widths, probes, True), tables, "id", "vector").join(sizes, ["tab", "bucket"])
    asked = stored(asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))), "query-codes")

    def rank(own: pa.Table, near: pa.Table) -> pa.Table:
        if not own.num_rows or not near.num_rows:
            return FOUND_IN_ARROW.empty_table()
        return pa.table(best_products(*_ids_and_vectors(own), *_ids_and_vectors(near), k + 1), FOUND_IN_ARROW)

    keys = ["tab", "bucket", "longest", "part"]
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    met = asked.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInArrow(rank, FOUND)
    # Tables find the same points again. A dense rank counts them once, so each task drops what can't be among the best before the shuffle.
    best = met.withColumn("place", F.dense_rank().over(nearest)).where(F.col("place") <= k + 1).drop("place")
    found = stored(best.distinct(), "candidates")

    enough = found.groupBy("query").count().where(F.col("count") >= min(k + 1, count)).select(F.col("query").alias("id"))
    short = stored(asking.join(enough, "id", "left_anti").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(1 + count // (20 * QUERY_BLOCK)))), "short-queries")
    for (block,) in short.select("block").distinct().collect():
        some = short.where(F.col("block") == block).toPandas()
        found = found.union(stored(_compared(points, some, k + 1), "compared")).distinct()

    answers = found.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= k + 1)
    names = asking.select(F.col("id").alias("query"), "vector")
    every = rows.where("asks").select(F.col("id").alias("query_id"), "vector").join(names, "vector").select("query_id", "query")
    ranked = every.join(answers, "query").where("query_id != vec_id")
    position = F.row_number().over(Window.partitionBy("query_id").orderBy("place"))
    return ranked.select("query_id", position.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_corpus(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
