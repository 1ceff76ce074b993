"""Mix sources to target weights by hash thresholds, without sorting the documents.

Every document has a fixed hash. For each source, the words of its documents are summed
by the leading bits of that hash; the bucket in which the running sum passes the source's
budget is the only one looked at again, by its next bits, until it holds one hash. All
documents with a smaller hash are in. A larger budget only raises the threshold, so the
smaller mix is always contained in the larger one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersight.llm.tables import WORD, read_corpus, stored

LEVEL_BITS = 15
LEVELS = 4


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most_repeats: int) -> DataFrame:
    """Each source's words and its target, from rows of (source, size).

    Sources in code point order, NULL last, take the weights in turn. Together they get
    ``share`` of all words; a source stops at ``most_repeats`` times its own words and the
    excess goes to the others by weight. That ends with every source at the smaller of its
    limit and one common rate times its weight. The rate is the largest of those found by
    filling the sources in order of limit per weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("nth") - 1, F.lit(len(weights))) + 1)
    limits = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("nth", F.row_number().over(by_name))
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size").cast("double") * most_repeats)
    )
    everything = Window.partitionBy()
    filled = Window.orderBy(F.col("limit") / F.col("weight"), "nth").rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    left = budget - F.coalesce(F.sum("limit").over(filled), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))
    rates = limits.withColumn("rate", left / open_weight)
    target = F.least("limit", F.max("rate").over(everything) * F.col("weight"))
    return rates.select("source", "source_size", target.alias("target"))


def _thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole copies of every document, and the hash below which one more is taken."""
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    found = stored(
        targets.withColumn("copies", copies.cast("int")).select(
            "source", "source_size", "target", "copies",
            (F.col("target") - F.col("copies") * F.col("source_size")).alias("left"),
            F.lit(0).cast("long").alias("threshold"),
        ),
        "mix-targets",
    )
    for level in range(1, LEVELS + 1):
        low = (LEVELS - level) * LEVEL_BITS
        prefix = F.shiftright(F.col("hash"), low)
        known = found.select(F.col("source").alias("of"), "left", "threshold")
        at_boundary = F.col("source").eqNullSafe(F.col("of"))
        if level > 1:
            at_boundary &= F.shiftright(F.col("hash"), low + LEVEL_BITS) == F.col("threshold")
        sums = (
            rows.join(known, at_boundary)
            .groupBy("source", "left", prefix.alias("bucket"))
            .agg(F.sum("size").alias("words"))
        )
        through = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        boundary = (
            sums.withColumn("before", through - F.col("words"))
            .where((F.col("before") <= F.col("left")) & (F.col("before") + F.col("words") > F.col("left")))
            .select(F.col("source").alias("of"), "bucket", "before", "words")
        )
        rest = F.col("left") - F.col("before")
        step = F.when(2 * rest >= F.col("words"), 1).otherwise(0) if level == LEVELS else F.lit(0)
        found = stored(
            found.join(boundary, F.col("source").eqNullSafe(F.col("of")), "left").select(
                "source", "source_size", "target", "copies",
                F.coalesce(rest, F.lit(0.0)).alias("left"),
                F.coalesce(F.col("bucket") + step, F.lit(0)).cast("long").alias("threshold"),
            ),
            f"mix-level-{level}",
        )
    return found


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most_repeats: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    whole_rows: bool = False,
) -> DataFrame:
    """One row per document with ``size`` in words and ``copies``, how often the mix takes it.

    Also ``source_size`` and ``target``, the words its source has and should give. Each
    source comes within half of one document of its target. The choice depends on ids
    alone, so reruns agree; rows that repeat an id are taken or left together. NULL and
    empty texts have size 0; documents without a source form one source. Other columns
    are ignored, unless ``whole_rows`` asks for each document's row as the struct ``row``, which
    needs no shuffle of the texts; an empty table gives an empty result.
    """
    measured = [
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 64 - LEVELS * LEVEL_BITS).alias("hash"),
    ]
    rows = stored(docs.select(*measured), "mix-sizes")
    found = _thresholds(rows, source_targets(rows, weights, share, most_repeats)).withColumnRenamed("source", "of")
    extra = (F.col("hash") < F.col("threshold")).cast("int")
    if whole_rows:
        rows = docs.select(*measured, F.struct(*docs.columns).alias("row"))
    return rows.join(found, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("copies") + extra).alias("copies"), *["row"] * whole_rows
    )


def weighted_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of 150% of the corpus, weighted 3:1:2 by source, takes from each document."""
    mixed = mix_sources(read_corpus(spark, tables_dir))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken")
    )
