"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on everything the one before it kept. All
but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.mixture import mix_sources
from ordersight.llm.near_duplicates import near_duplicate_components
from ordersight.llm.packing import default_tokenizer_file, pack_documents
from ordersight.llm.perplexity import judge_perplexity
from ordersight.llm.secrets import default_ranks_file, redact_secrets
from ordersight.llm.tables import read_corpus, stored


def _without(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``docs`` without those that ``verdicts`` doesn't keep; rows without an id stay."""
    return docs.join(stored(verdicts.where("NOT kept").select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(docs.columns)


def drop_odd_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a language model of trusted text finds likely; empty ones go."""
    return _without(docs, judge_perplexity(docs, read_corpus(spark, tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return _without(docs, near_duplicate_components(docs))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and ``n_chars`` counted anew."""
    return redact_secrets(docs, default_ranks_file()).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    taken = mix_sources(docs, whole_rows=True).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of at most 4096 tokens, with their ids."""
    return pack_documents(docs, default_tokenizer_file(), with_ids=True)


STAGES = [
    ("quality", drop_odd_text),
    ("near duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixture", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each written as Parquet and read by the next."""
    docs = read_corpus(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
