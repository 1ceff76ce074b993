"""CSV scans and sinks for order-line files and report exports.

Files use a comma separator and double quotes around fields that need them,
with a doubled quote for a quote inside (RFC 4180), so charting tools read
them unchanged. Writing keeps leading and trailing spaces (Spark's CSV writer
would trim them by default) and NULL is an empty unquoted field. Fields may
hold line breaks, so a file is read by one task, unless the caller says that
none do: large files are then split over many tasks. Written files are kept to
a million lines each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from ordersight.functions.text import lenient_int, lenient_long, lenient_price
from ordersight.schema import EXPORT_HEADER_NAMES, ORDER_SCHEMA

LINES_PER_FILE = 1_000_000

CSV_READ_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_WRITE_OPTIONS = {
    "maxRecordsPerFile": str(LINES_PER_FILE),
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def _reader(spark: SparkSession, line_breaks: bool) -> DataFrameReader:
    return spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(line_breaks).lower())


def csv_scan_inferred(spark: SparkSession, path: str, header: bool = True, line_breaks: bool = True) -> DataFrame:
    """Read CSV with a header, inferring every column's type from the data.

    Inference scans the input once more and reads bare clock times as
    timestamps and prices as doubles; prefer ``csv_scan_typed`` for order files.
    ``line_breaks=False`` promises fields without line breaks, so that files can be split.
    """
    return (
        _reader(spark, line_breaks)
        .option("header", str(header).lower())
        .option("inferSchema", "true")
        .csv(path)
    )


def _cast_text(text: Column, kind: str) -> Column:
    if kind == "bigint":
        return lenient_long(text)
    if kind == "int":
        return lenient_int(text)
    if kind.startswith("decimal"):
        return lenient_price(text)
    if kind == "date":
        return F.try_to_date(text, "yyyy-MM-dd")
    return text


def csv_scan_typed(spark: SparkSession, path: str, schema=ORDER_SCHEMA, line_breaks: bool = True) -> DataFrame:
    """Read order-line CSV with a header into the declared schema.

    Header names are matched to the schema case-insensitively (the original
    export headers such as ``Ecomerence_website_name`` are understood too), so
    column order in the file does not matter. Values are read as text and cast
    leniently: unparseable numbers or dates become NULL instead of failing.
    A missing column is NULL. ``line_breaks=False`` promises fields without line
    breaks, so that files can be split.
    """
    raw = _reader(spark, line_breaks).option("header", "true").csv(path)
    by_name: dict[str, str] = {}
    for c in raw.columns:
        by_name.setdefault(c.strip().lower(), c)
        mapped = EXPORT_HEADER_NAMES.get(c.strip())
        if mapped:
            by_name.setdefault(mapped, c)
    out = []
    for field in schema.fields:
        source = by_name.get(field.name.lower())
        kind = field.dataType.simpleString()
        if source is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            out.append(_cast_text(F.col(f"`{source}`"), kind).cast(field.dataType).alias(field.name))
    return raw.select(*out)


def read_headerless(spark: SparkSession, path: str, schema=ORDER_SCHEMA, line_breaks: bool = True) -> DataFrame:
    """Read a headerless CSV folder written by ``csv_overwrite_sink`` with a schema."""
    return _reader(spark, line_breaks).schema(schema).option("header", "false").csv(path)


def csv_overwrite_sink(df: DataFrame, path: str, header: bool = False, lines_per_file: int = LINES_PER_FILE) -> None:
    """Write ``df`` as CSV into ``path``, replacing whatever an earlier run left there.

    ``lines_per_file`` bounds the files' length; 0 sets no bound.
    """
    writer = df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", str(lines_per_file))
    writer.option("header", str(header).lower()).csv(path)


def single_file_export(df: DataFrame, path: str, order_by: list | tuple = (), columns: tuple[str, ...] = ()) -> None:
    """Export a small report as exactly one headerless CSV part file.

    The rows are gathered into one partition first and sorted there, so the
    file's lines keep the report's order (sorting before gathering would not
    guarantee it). Only for reports whose size does not grow with the input,
    such as top-k lists and per-country summaries.
    """
    out = df.select(*columns) if columns else df
    out = out.repartition(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    csv_overwrite_sink(out, path, lines_per_file=0)
