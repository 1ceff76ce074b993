"""Quality by perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model predicts each UTF-16 unit from the three before it, so a gram of four fits a 64-bit
number and its suffixes and contexts are bit operations. Counts of trusted text are summed over
all tasks and turned into probabilities by joins between the orders.

The log-probability of a text is a sum over its grams of all orders: a gram that the model knows
adds what it changes against backing off. Any share of the model therefore gives its part of the
sum, and the model is split by hash into shards of bounded size that are joined one after the
other to every document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.shingles import mixed
from ordersight.llm.tables import read_corpus, rows_with_ids, stored
from ordersight.llm.workers import gives_memory_back

ORDER = 4
START = "\n" * (ORDER - 1)
SHARD_GRAMS = 1_000_000
CHUNK_UNITS = 200_000
STARTS = tuple(1 << k for k in range(7))


def _keys(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the grams that end at each unit of ``texts``, joined, and the number of each text's units."""
    data = [np.frombuffer((START + t).encode("utf-16-le", "surrogatepass"), dtype="<u2") for t in texts]
    units = np.concatenate(data).astype(np.uint64)
    keys = units.copy()
    for back in range(1, ORDER):
        keys[back:] |= units[:-back] << np.uint64(16 * back)
    lengths = np.array([len(d) for d in data])
    real = np.ones(len(units), dtype=bool)
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    for k in range(ORDER - 1):
        real[starts + k] = False
    return keys[real], lengths - (ORDER - 1)


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """(position, texts) in lots of bounded length, apart from single longer texts."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size > CHUNK_UNITS:
            yield first, [t or "" for t in texts[first : i + 1]]
            first, size = i + 1, 0
    if first < len(texts):
        yield first, [t or "" for t in texts[first:]]


def gram_counts(texts: DataFrame) -> DataFrame:
    """(gram, c): how often each gram of four units occurs in the ``text`` column."""

    @gives_memory_back
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.unique(_keys(texts)[0], return_counts=True) for _, texts in _chunks(batch.column(0).to_pylist())]
            if parts:
                grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                counts = np.bincount(at, weights=np.concatenate([c for _, c in parts])).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "c"])

    return texts.select("text").mapInArrow(count, "gram bigint, c bigint").groupBy("gram").agg(F.sum("c").alias("c"))


def _suffix(gram: str, units: int) -> Column:
    return F.col(gram).bitwiseAND((1 << (16 * units)) - 1)


def kneser_ney_terms(counts: DataFrame) -> DataFrame:
    """(n, gram, seen, context): what a gram of ``n`` units adds to a text's log-probability.

    ``seen`` is added where the gram ends, ``context`` where another unit follows it. Orders below
    the highest count the different units before a gram instead of its occurrences.
    """
    orders = {ORDER: stored(counts, "grams")}
    for n in range(ORDER - 1, 0, -1):
        orders[n] = stored(orders[n + 1].groupBy(_suffix("gram", n).alias("gram")).agg(F.count(F.lit(1)).alias("c")), f"grams-{n}")

    units = max(orders[1].count(), 1) + 1
    lower = None
    terms = None
    for n in range(1, ORDER + 1):
        grams = orders[n]
        n1, n2, n3, n4 = (x or 0 for x in grams.agg(*[F.count_if(F.col("c") == k) for k in (1, 2, 3, 4)]).first())
        y = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
        discounts = [min(max(k - (k + 1) * y * b / a, 0.1), k - 0.1) if a else 0.5 for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        discount = F.when(F.col("c") == 1, discounts[0]).when(F.col("c") == 2, discounts[1]).otherwise(discounts[2])
        with_context = grams.withColumn("h", F.shiftrightunsigned("gram", 16)).withColumn("d", discount)
        contexts = stored(
            with_context.groupBy("h").agg(F.sum("c").alias("total"), (F.sum("d") / F.sum("c")).alias("gamma")), f"contexts-{n}"
        )
        joined = with_context.join(contexts, "h")
        if lower is None:
            joined = joined.withColumn("below", F.lit(1.0 / units))
        else:
            joined = joined.withColumn("g", _suffix("gram", n - 1)).join(lower.select(F.col("gram").alias("g"), F.col("p").alias("below")), "g")
        p = (F.col("c") - F.col("d")) / F.col("total") + F.col("gamma") * F.col("below")
        found = stored(
            joined.select("gram", p.alias("p"), (F.log(p) - F.log("gamma") - F.log("below")).alias("seen")), f"probabilities-{n}"
        )
        own = found.select(F.lit(n).alias("n"), "gram", "seen", F.lit(0.0).alias("context"))
        backing = contexts.select(F.lit(n - 1).alias("n"), F.col("h").alias("gram"), F.lit(0.0).alias("seen"), F.log("gamma").alias("context"))
        terms = own.union(backing) if terms is None else terms.union(own).union(backing)
        lower = found
    base = counts.sparkSession.range(1).select(F.lit(0).alias("n"), F.lit(0).cast("long").alias("gram"), F.lit(-math.log(units)).alias("seen"), F.lit(0.0).alias("context"))
    return terms.union(base).groupBy("n", "gram").agg(F.sum("seen").alias("seen"), F.sum("context").alias("context"))


class TermTable:
    """Terms of one order's grams by open addressing; unknown grams add nothing."""

    def __init__(self, grams: np.ndarray, seen: np.ndarray, context: np.ndarray):
        self.mask = np.uint64((1 << max(4, int(2 * len(grams)).bit_length())) - 1)
        size = int(self.mask) + 1
        self.keys, self.full = np.zeros(size, dtype=np.uint64), np.zeros(size, dtype=bool)
        self.terms = np.zeros((size, 2), dtype=np.float32)
        left = np.arange(len(grams))
        slots = mixed(grams) & self.mask
        while len(left):
            free = ~self.full[slots[left]]
            _, first = np.unique(slots[left[free]], return_index=True)
            placed = left[free][first]
            at = slots[placed]
            self.full[at], self.keys[at] = True, grams[placed]
            self.terms[at, 0], self.terms[at, 1] = seen[placed], context[placed]
            left = np.setdiff1d(left, placed, assume_unique=True)
            slots[left] = (slots[left] + np.uint64(1)) & self.mask

    def find(self, grams: np.ndarray) -> np.ndarray:
        slots = mixed(grams) & self.mask
        wrong = np.flatnonzero((self.keys[slots] != grams) & self.full[slots])
        while len(wrong):
            slots[wrong] = (slots[wrong] + np.uint64(1)) & self.mask
            at = slots[wrong]
            wrong = wrong[(self.keys[at] != grams[wrong]) & self.full[at]]
        terms = self.terms[slots]
        terms[(self.keys[slots] != grams) | ~self.full[slots]] = 0
        return terms


def _joined_shard(docs: DataFrame, shard: pd.DataFrame) -> DataFrame:
    """(id, lang, text_key, units, log_p, starts) with the terms of one shard of the model."""
    sent = docs.sparkSession.sparkContext.broadcast({
        int(n): (g["gram"].to_numpy().view(np.uint64), g["seen"].to_numpy(), g["context"].to_numpy()) for n, g in shard.groupby("n")
    })

    @gives_memory_back
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {n: TermTable(*columns) for n, columns in sent.value.items()}
        for batch in batches:
            sums, units, starts = np.zeros(len(batch)), np.zeros(len(batch), dtype=np.int64), np.zeros((len(batch), len(STARTS)))
            for first, texts in _chunks(batch.column(3).to_pylist()):
                keys, lengths = _keys(texts)
                terms = np.zeros(len(keys))
                ends = np.cumsum(lengths)
                last = ends[lengths > 0] - 1
                for n, table in tables.items():
                    found = table.find(keys & np.uint64((1 << (16 * n)) - 1))
                    terms += found[:, 0]
                    if n < ORDER:  # a context counts at the unit after it, the start's at the first
                        terms += found[:, 1]
                        terms[last] -= found[last, 1]
                running = np.concatenate(([0.0], np.cumsum(terms)))
                sums[first : first + len(texts)] = running[ends] - running[ends - lengths]
                units[first : first + len(texts)] = lengths
                begun = ends - lengths
                starts[first : first + len(texts)] = running[begun[:, None] + np.minimum(lengths[:, None], STARTS)] - running[begun, None]
            lists = pa.ListArray.from_arrays(pa.array(range(0, starts.size + 1, len(STARTS)), pa.int32()), pa.array(starts.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(units), pa.array(sums), lists], ["id", "lang", "text_key", "units", "log_p", "starts"])

    schema = f"id {docs.schema['id'].dataType.simpleString()}, lang string, text_key bigint, units bigint, log_p double, starts array<double>"
    return docs.select("id", "lang", F.xxhash64("text").alias("text_key"), "text").mapInArrow(score, schema)


def text_log_probabilities(docs: DataFrame, terms: DataFrame, shard_grams: int = SHARD_GRAMS) -> DataFrame:
    """(id, lang, text_key, units, log_p, starts) of every row of (id, lang, text), joined shard by shard.

    ``starts`` has the log-probabilities of the text's first units, as many as ``STARTS`` says, or all.
    """
    terms = stored(terms, "model-terms")
    shards = max(1, math.ceil(terms.count() / shard_grams))
    scored = None
    for k in range(shards):
        shard = terms.where(F.pmod(F.xxhash64("gram"), F.lit(shards)) == k).toPandas()
        part = stored(_joined_shard(docs, shard), "text-scores")
        if scored is None:
            scored = part
            continue
        more = part.groupBy(F.col("id").alias("i"), F.col("text_key").alias("t")).agg(F.avg("log_p").alias("more"), F.first("starts").alias("more_starts"))
        scored = scored.join(more, F.col("id").eqNullSafe(F.col("i")) & (F.col("text_key") == F.col("t"))).select(
            "id", "lang", "text_key", "units", (F.col("log_p") + F.col("more")).alias("log_p"),
            F.zip_with("starts", "more_starts", lambda a, b: a + b).alias("starts"),
        )
    return scored


def judge_perplexity(
    docs: DataFrame, labels: DataFrame, quantile: float = 0.999, margin: float = 1.1,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", shard_grams: int = SHARD_GRAMS,
) -> DataFrame:
    """One row per document with ``units``, ``perplexity``, its ``limit`` and ``kept``.

    Documents labelled ``quality`` 1 are the trusted text. A language's limit is ``margin`` times the
    ``quantile`` of its trusted documents' perplexities; languages without any use that of all trusted
    documents. Perplexity varies more in short texts, so those of under 128 units have limits of their own,
    learned in the same way from the beginnings of trusted documents: a text of 50 units is held against their
    first 32. Documents over the limit are rejected. Empty and NULL texts have no perplexity and are rejected. Without
    trusted text everything else is kept. Each input row gives one output row, also if it repeats another one or
    is very long, and an empty table gives none; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    trusted = stored(labels.where("quality = 1").select(F.col("doc_id").alias("id")).distinct(), "trusted-ids")
    terms = kneser_ney_terms(gram_counts(rows_with_ids(docs, trusted)))
    whole = F.when(F.col("units") > 0, F.exp(-F.col("log_p") / F.col("units")))
    scored = stored(text_log_probabilities(docs, terms, shard_grams).withColumn("perplexity", whole), "perplexities")

    judged = scored.where("units > 0").join(trusted, "id", "left_semi")
    beginnings = [F.when(F.col("units") >= n, F.exp(-F.get("starts", F.lit(k)) / n)) for k, n in enumerate(STARTS)]
    limits = [F.percentile_approx(p, quantile, 10_000) * margin for p in (*beginnings, F.when(F.col("units") >= 2 * STARTS[-1], F.col("perplexity")))]
    own = stored(judged.groupBy(F.col("lang").alias("of")).agg(F.array(*limits).alias("own")), "perplexity-limits")
    general = F.array(*[F.lit(x).cast("double") for x in judged.agg(*limits).first()])
    size = F.least(F.floor(F.log2(F.greatest("units", F.lit(1)))), F.lit(len(STARTS))).cast("int")
    limit = F.coalesce(F.get("own", size), F.get(general, size))
    return scored.join(own, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        F.col("id").alias(id_col), "units", "perplexity", limit.alias("limit"),
        ((F.col("units") > 0) & ~F.coalesce(F.col("perplexity") > limit, F.lit(False))).alias("kept"),
    )


def perplexity_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's perplexity under a model of the documents labelled as good, and the verdict."""
    return judge_perplexity(read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "labels"))
