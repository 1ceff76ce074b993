"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard similarity.

1. Every document's distinct shingles give a digest, a signature and its band keys.
2. Documents with equal shingle sets form a class; only one of each class goes on.
3. Classes that share a band key are candidates. Linked by bucket, they fall into families.
4. A family's texts meet in one task, which confirms links on the full sets. Families too
   large for that are checked bucket by bucket, and too large buckets in parts that all hold
   the bucket's first document; whatever isn't linked to it then meets every other part.
5. Confirmed links give the components.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.components import connected_components
from ordersight.llm.shingles import Shingler, band_keys, circulant_minhash
from ordersight.llm.tables import likely_rows, read_corpus, rows_with_ids, stored
from ordersight.llm.workers import gives_memory_back

BAND_ROWS = 6
MISSED = 1e-6
DOCUMENT_WEIGHT = 400
GROUP_WEIGHT = 4_000_000


def bands_for(percent: int) -> int:
    """Bands that miss a pair of ``percent`` similarity with a chance of at most ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))


def shingle_features(docs: DataFrame, words: int, bands: int) -> DataFrame:
    """(id, n_shingles, set_id, bands) of (id, text); without words, set_id and bands are NULL."""

    @gives_memory_back
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            counts, digests, keys = [], [], []
            for text in batch.column(1):
                shingles = shingler.shingles(text.as_py())
                counts.append(len(shingles))
                if not len(shingles):
                    digests.append(None)
                    keys.append(None)
                    continue
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                keys.append(band_keys(circulant_minhash(shingles, bands * BAND_ROWS), BAND_ROWS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n_shingles", "set_id", "bands"],
            )

    return docs.mapInArrow(features, "id bigint, n_shingles bigint, set_id binary, bands array<bigint>")


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all sets connected by a Jaccard similarity of ``percent`` or more.

    Each set found is compared with those that nothing has reached yet, so a tight group costs
    little more than one pass over its sets.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    tokens, flat = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    marked = np.zeros(len(tokens), dtype=bool)
    left = np.arange(len(sets))
    rest, offsets = flat, bounds[:-1]
    queue: list[int] = []
    while len(left):
        if queue:
            at = queue.pop()
            own = flat[bounds[at] : bounds[at + 1]]
            marked[own] = True
            shared = np.add.reduceat(marked[rest], offsets, dtype=np.int64)
            marked[own] = False
            near = 100 * shared >= percent * (sizes[at] + sizes[left] - shared)
        else:
            near = np.zeros(len(left), dtype=bool)
            near[0], at = True, left[0]
        if near.any():
            found = left[near]
            queue += found.tolist()
            yield from ((int(ids[at]), int(ids[x])) for x in found if ids[at] != ids[x])
            rest = rest[np.repeat(~near, sizes[left])]
            left = left[~near]
            offsets = np.concatenate(([0], np.cumsum(sizes[left])))[:-1]


def _confirmed_links(docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between the documents of each group; ``groups`` has (id, kind, name, part, block)."""

    def confirm(group: pd.DataFrame) -> pd.DataFrame:
        shingler = Shingler(words)
        group = group.drop_duplicates(["id", "text"])
        sets = [shingler.shingles(t) for t in group["text"]]
        filled = [i for i, s in enumerate(sets) if len(s)]
        links = list(link_sets(group["id"].to_numpy()[filled], [sets[i] for i in filled], percent)) if filled else []
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    groups = stored(groups, "near-groups")
    texts = rows_with_ids(docs, groups.select("id").distinct()).join(groups, "id")
    return stored(texts.groupBy("kind", "name", "part", "block").applyInPandas(confirm, "a bigint, b bigint"), "near-links")


def near_duplicate_components(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text",
    group_weight: int = GROUP_WEIGHT,
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of ``words``-word shingles have a Jaccard similarity of
    ``percent`` or more. ``component_id`` is the smallest id that links reach, and the document
    with that id is ``kept``. Empty and NULL texts are linked with nothing. Ids are integers;
    rows that repeat an id count as one document with several texts, and rows without an id are
    kept and linked with nothing. Other columns are ignored; an empty table gives an empty result.
    ``group_weight`` bounds the shingles, plus ``DOCUMENT_WEIGHT`` for each document, that one
    task compares.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    features = stored(shingle_features(docs, words, bands_for(percent)), "shingle-features")
    classes = stored(
        features.where(F.col("set_id").isNotNull() & F.col("id").isNotNull())
        .groupBy("set_id")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("n_shingles").alias("n"), F.any_value("bands").alias("bands")),
        "shingle-classes",
    )

    placed = classes.select("id", (F.col("n") + DOCUMENT_WEIGHT).alias("weight"), F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").count().where("count > 1").select(F.col("bucket").alias("id"))
    sharing = likely_rows(placed.select(F.col("bucket").alias("id"), F.col("id").alias("member"), "weight"), shared)
    sharing = stored(sharing.select(F.col("member").alias("id"), "weight", F.col("id").alias("bucket")), "near-sharing")
    buckets = (
        sharing.groupBy("bucket")
        .agg(
            F.min("id").alias("lead"), F.count(F.lit(1)).alias("members"), F.sum("weight").alias("total"),
            F.bit_xor(F.xxhash64("id")).alias("same_a"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("same_b"),
        )
        .where("members > 1")
        .groupBy("lead", "members", "total", "same_a", "same_b")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "lead", "total")
    )
    members = stored(sharing.join(stored(buckets, "near-buckets"), "bucket"), "near-members")
    families = connected_components(members.select(F.col("lead").alias("a"), F.col("id").alias("b")))
    weighed = members.select("id", "weight").distinct().join(families, "id")
    totals = weighed.groupBy("component").agg(F.sum("weight").alias("family_weight"))
    families = stored(weighed.join(totals, "component").select("id", "component", "family_weight"), "near-families")

    whole = families.where(F.col("family_weight") <= group_weight)
    large = families.where(F.col("family_weight") > group_weight).select("id")
    in_large = members.join(large, "id").withColumn("parts", F.ceil(F.col("total") / group_weight).cast("int"))
    own_part = F.pmod(F.xxhash64("id"), "parts").cast("int")
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    groups = (
        whole.select("id", F.lit("family").alias("kind"), F.col("component").alias("name"), F.lit(0).alias("part"))
        .union(in_large.where("id != lead").select("id", F.lit("bucket"), "bucket", own_part))
        .union(in_large.where("id = lead").select("id", F.lit("bucket"), "bucket", every_part))
        .withColumn("block", F.lit(0))
    )
    components = connected_components(_confirmed_links(docs, groups, words, percent))

    split = stored(in_large.where("parts > 1"), "near-large-buckets")
    if not split.isEmpty():
        components = stored(components, "near-components")
        named = split.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
        leads = named.where("id = lead").select("bucket", F.col("component").alias("lead_component"))
        apart = named.join(leads, "bucket").where("component != lead_component")
        blocks = apart.groupBy("bucket").agg(F.ceil(F.sum("weight") / group_weight).cast("int").alias("blocks"))
        every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
        again = (
            split.join(blocks, "bucket").select("id", F.lit("bucket").alias("kind"), F.col("bucket").alias("name"), own_part.alias("part"), every_block)
            .union(
                apart.join(blocks, "bucket").select(
                    "id", F.lit("bucket"), "bucket", every_part.alias("part"), F.pmod(F.xxhash64("id", F.lit(2)), "blocks").cast("int")
                )
            )
            .distinct()
        )
        more = _confirmed_links(docs, again, words, percent)
        components = connected_components(more.union(components.select("id", "component")))

    named = classes.select("set_id", "id", "copies").join(components, "id", "left")
    linked = stored(
        named.where("copies > 1 OR component IS NOT NULL").select("set_id", F.coalesce("component", "id").alias("component")), "near-classes"
    )
    component = F.coalesce("component", "id")
    return features.select("id", "n_shingles", "set_id").join(linked, "set_id", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by three-word shingles at 85% similarity."""
    return near_duplicate_components(read_corpus(spark, tables_dir), words=3, percent=85)
