"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame, types as T

TABLES = ("order_lines", "order_lines_yearly", "order_messages")


def duck_connection(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral() else v.quantize(Decimal("0.01"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def duck_types(con, sql: str) -> list[str]:
    return [str(t) for t in con.sql(sql).types]


SPARK_TO_DUCK = {
    T.LongType: "BIGINT",
    T.IntegerType: "INTEGER",
    T.StringType: "VARCHAR",
    T.DateType: "DATE",
    T.DoubleType: "DOUBLE",
    T.BooleanType: "BOOLEAN",
}


def duck_type_of(t: T.DataType) -> str:
    if isinstance(t, T.DecimalType):
        return f"DECIMAL({t.precision},{t.scale})"
    if isinstance(t, T.TimestampType):
        return "TIMESTAMP"
    if isinstance(t, T.ArrayType):
        return duck_type_of(t.elementType) + "[]"
    return SPARK_TO_DUCK[type(t)]


def assert_same_rows(df: DataFrame, con, sql: str, ordered: bool = False) -> None:
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols, (df.columns, cols)
    got_types = [duck_type_of(f.dataType) for f in df.schema.fields]
    want_types = [t.replace("TIMESTAMP WITH TIME ZONE", "TIMESTAMP") for t in duck_types(con, sql)]
    assert got_types == want_types, (got_types, want_types)
    actual = spark_rows(df)
    assert len(actual) == len(expected), (len(actual), len(expected))
    if ordered:
        assert actual == expected
    else:
        missing = Counter(expected) - Counter(actual)
        extra = Counter(actual) - Counter(expected)
        assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5])
