"""Alignment of the tokens that two tokenizers make of the same texts.

Both tokenizers cut the same bytes, so their tokens are compared by where they end. Inside a
task everything is Arrow: token lists are flattened, running sums of the tokens' byte lengths
give their ends, and a hash join on the ends of both sides puts every cut in one table. A cut
that both share closes a group; every row of the table is one link, a pair of tokens that
overlap. How many documents hold a pair linked is counted in each task by ``Table.group_by`` and
merged by Spark.

To look the counts up again, the most frequent pairs, up to a fixed number, are sent to all tasks.
They cover nearly all links, and all that could skew a join. Links of rarer pairs are joined by Spark.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.llm.secrets import default_ranks_file, ranks_encoding
from ordersight.llm.tables import read_corpus, stored

LOT_CHARS = 500_000
SENT_PAIRS = 1_000_000
COUNTED_PAIRS = 2_000_000
ROWS_PER_PARTITION = 1 << 33
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class TokenAligner:
    """Aligns the tokens of a byte-level vocabulary (A) with those of a piece model (B)."""

    def __init__(self, ranks: bytes, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor

        pa.set_cpu_count(1)
        self.bytewise = ranks_encoding(ranks)
        self.piecewise = SentencePieceProcessor(model_proto=piece_model)
        pieces = range(self.piecewise.get_piece_size())
        names = [self.piecewise.id_to_piece(i) for i in pieces]
        self.bytes_a = pa.array([self.bytewise.decode_single_token_bytes(i) for i in range(self.bytewise.n_vocab)], pa.binary())
        self.bytes_b = pa.array(
            [bytes([int(n[3:5], 16)]) if self.piecewise.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(pieces, names, strict=True)],
            pa.binary(),
        )
        ids = [str(i) for i in range(max(len(self.bytes_a), len(self.bytes_b)))]
        self.written = pa.array([i + mark for i in ids for mark in (",", "|", ";", "")])

    def _tokens(self, lists: list[list[int]], texts: list[bytes], vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The token lists, and whether each list's bytes are its text's."""
        tokens = pa.array(lists, pa.list_(pa.int32()))
        joined = pc.take(vocabulary, tokens.flatten())
        ends = np.frombuffer(joined.buffers()[1], dtype=np.int32)[tokens.offsets.to_numpy()] if len(joined) else np.zeros(len(lists) + 1, dtype=int)
        data = memoryview(joined.buffers()[2] or b"").cast("B")
        return tokens, np.array([data[a:b] == t for a, b, t in zip(ends, ends[1:], texts, strict=False)], dtype=bool)

    def align(self, texts: list[str]) -> pa.Table:
        """One row per text: the counts, ``groups`` as text, and each linked ``pairs`` with its ``times``."""
        spaced = [" " + t for t in texts]
        data = [s.encode() if t else b"" for s, t in zip(spaced, texts, strict=True)]
        a, same_a = self._tokens([self.bytewise.encode_ordinary(s) if t else [] for s, t in zip(spaced, texts, strict=True)], data, self.bytes_a)
        b, same_b = self._tokens(self.piecewise.encode(texts, num_threads=1), data, self.bytes_b)
        alike = pa.array(same_a & same_b)
        if not alike.true_count == len(texts):
            nothing = pa.scalar([], a.type)
            a, b = pc.if_else(alike, a, nothing), pc.if_else(alike, b, nothing)

        ends_a = pc.cumulative_sum(pc.take(pc.binary_length(self.bytes_a), a.flatten()).cast(pa.int64()))
        ends_b = pc.cumulative_sum(pc.take(pc.binary_length(self.bytes_b), b.flatten()).cast(pa.int64()))
        left = pa.table({"end": ends_a, "a": a.flatten(), "text": pc.list_parent_indices(a).cast(pa.int64())})
        cuts = left.join(pa.table({"end": ends_b, "b": b.flatten()}), "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
        cuts_a, cuts_b = cuts["a"].is_valid().to_numpy(), cuts["b"].is_valid().to_numpy()
        shared = cuts_a & cuts_b

        starts_a, starts_b = a.offsets.to_numpy() - a.offsets[0].as_py(), b.offsets.to_numpy() - b.offsets[0].as_py()
        text_of = pc.fill_null_backward(cuts["text"])  # a text's last cut is shared, so nothing reaches into the next
        bounds = np.searchsorted(text_of.to_numpy(), np.arange(len(texts) + 1))
        groups_before = np.concatenate(([0], np.cumsum(shared)))[bounds]
        links = self._links(text_of, cuts, len(texts))
        counts = [np.diff(x).astype(np.int64) for x in (starts_a, starts_b, groups_before, bounds)]
        return pa.table({
            **dict(zip(COUNTS, counts, strict=True)),
            "groups": self._groups(a.flatten(), b.flatten(), starts_a, starts_b, cuts_a, cuts_b, shared), "pairs": links[0], "times": links[1],
        })

    def _links(self, text_of: pa.ChunkedArray, cuts: pa.Table, texts: int) -> tuple[pa.Array, pa.Array]:
        """Distinct linked pairs of every text, and how often each is linked there."""
        width = len(self.bytes_b)
        pairs = pc.add(pc.multiply(pc.fill_null_backward(cuts["a"]).cast(pa.int64()), width), pc.fill_null_backward(cuts["b"]).cast(pa.int64()))
        counted = pa.table({"text": text_of, "pair": pairs}).group_by(["text", "pair"], use_threads=False).aggregate([([], "count_all")])
        counted = counted.sort_by([("text", "ascending"), ("pair", "ascending")]).combine_chunks()
        offsets = pa.array(np.searchsorted(counted["text"].to_numpy(), np.arange(texts + 1)), pa.int32())

        def lists(column: str, kind: pa.DataType) -> pa.Array:
            return pa.ListArray.from_arrays(offsets, pa.concat_arrays(counted[column].cast(kind).chunks or [pa.array([], kind)]))

        return lists("pair", pa.int64()), lists("count_all", pa.int32())

    def _groups(
        self, a: pa.Array, b: pa.Array, starts_a: np.ndarray, starts_b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, shared: np.ndarray
    ) -> pa.Array:
        """Every text's groups, as ``1,2|3;4|5,6``: written tokens taken in order are the text itself."""
        group = np.cumsum(shared) - shared
        a_through, b_through = np.cumsum(cuts_a)[shared], np.concatenate(([0], np.cumsum(cuts_b)[shared]))
        marks_a, marks_b = np.where(shared[cuts_a], 1, 0), np.where(shared[cuts_b], 2, 0)
        marks_b[starts_b[1:][np.diff(starts_b) > 0] - 1] = 3
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + b_through[group[cuts_a]]] = 4 * a.to_numpy() + marks_a
        order[np.arange(len(b)) + a_through[group[cuts_b]]] = 4 * b.to_numpy() + marks_b
        joined = pc.take(self.written, pa.array(order))
        ends = np.frombuffer(joined.buffers()[1], dtype=np.int32)[starts_a + starts_b] if len(joined) else np.zeros(len(starts_a), dtype=np.int32)
        return pa.StringArray.from_buffers(len(starts_a) - 1, pa.py_buffer(ends.astype(np.int32)), joined.buffers()[2] or pa.py_buffer(b""))


def _lots(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """(position, texts) of bounded length, apart from single longer texts."""
    first, lot, size = 0, [], 0
    for i, text in enumerate(texts):
        lot.append(text.as_py() or "")
        size += len(lot[-1])
        if size >= LOT_CHARS or i + 1 == len(texts):
            yield first, lot
            first, lot, size = i + 1, [], 0


def align_tokens(docs: DataFrame, ranks_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups``, ``pairs``, ``times``, ``row``.

    A space and the text are cut by the byte-level vocabulary in ``ranks_file`` and by the piece model in
    ``piece_file``; special tokens' names in texts are plain text. ``groups`` lists the shortest runs of
    tokens with common bounds, as ``a1,a2|b1;a3|b2,b3``. ``pairs`` numbers the linked pairs (A's id times
    the size of B's vocabulary plus B's id) and ``times`` counts each one's links. ``row`` numbers the rows.
    NULL and empty texts, and those that a tokenizer changes, have no tokens: counts of 0 and
    empty lists. Every row counts by itself, also if it repeats another one; other columns are ignored.
    Long texts are aligned whole. Both files are read where this function runs and sent to the tasks.
    """
    files = []
    for path in (ranks_file, piece_file):
        with open(path, "rb") as f:
            files.append(f.read())
    sent = docs.sparkSession.sparkContext.broadcast(tuple(files))
    fields = [
        T.StructField("row", T.LongType()), T.StructField(id_col, docs.schema[id_col].dataType), *[T.StructField(c, T.LongType()) for c in COUNTS],
        T.StructField("groups", T.StringType()), T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.IntegerType())),
    ]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = TokenAligner(*sent.value), TaskContext.get().partitionId() * ROWS_PER_PARTITION
        for batch in batches:
            for first, texts in _lots(batch.column(1)):
                found = aligner.align(texts)
                found = found.add_column(0, id_col, batch.column(0).slice(first, len(texts))).add_column(0, "row", pa.array(range(row, row + len(texts))))
                row += len(texts)
                yield from found.combine_chunks().to_batches()

    return docs.select(id_col, text_col).mapInArrow(align, T.StructType(fields))


def pair_documents(aligned: DataFrame) -> DataFrame:
    """(pair, documents): how many rows of ``align_tokens`` hold each pair linked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.set_cpu_count(1)
        counted = pa.table({"pair": pa.array([], pa.int64()), "documents": pa.array([], pa.int64())})
        for batch in batches:
            pairs = batch.column(0).flatten()
            more = pa.table({"pair": pairs, "documents": pa.repeat(pa.scalar(1, pa.int64()), len(pairs))})
            counted = pa.concat_tables([counted, more]).group_by("pair", use_threads=False).aggregate([("documents", "sum")]).rename_columns(["pair", "documents"])
            if len(counted) > COUNTED_PAIRS:
                yield from counted.to_batches()
                counted = counted.slice(0, 0)
        yield from counted.to_batches()

    return aligned.select("pairs").mapInArrow(count, "pair bigint, documents bigint").groupBy("pair").agg(F.sum("documents").alias("documents"))


def score_links(aligned: DataFrame, counts: DataFrame, vocabulary_b: int, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` instead of the pairs.

    ``count_sum`` adds the pair's count for every link; ``n_best`` counts the links whose pair no other
    pair of the same A token exceeds. At most ``sent_pairs`` of the most frequent pairs are sent to the tasks.
    """
    token = F.floor(F.col("pair") / vocabulary_b)
    most = counts.groupBy(token.alias("token")).agg(F.max("documents").alias("most"))
    counts = stored(
        counts.withColumn("token", token).join(most, "token").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")), "pair-counts"
    )
    step = F.floor(8 * F.log2("documents")).cast("int")  # at most a few hundred steps, whatever the counts
    least, total = 10_000, 0
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        total += row["count"]
        if total > sent_pairs:
            break
        least = row["step"]
    frequent = counts.where(step >= least).orderBy("pair").toArrow()
    sent = aligned.sparkSession.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("pair", "documents", "best")))
    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    schema = T.StructType([*[aligned.schema[c] for c in kept], *T.StructType.fromDDL("n_best bigint, count_sum bigint, rare array<struct<pair:bigint,times:int>>")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, documents, best = sent.value
        for batch in batches:
            lists, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
            wanted, bounds = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            at = np.minimum(np.searchsorted(pairs, wanted), max(len(pairs) - 1, 0))
            known = pairs[at] == wanted if len(pairs) else np.zeros(len(wanted), dtype=bool)

            def per_row(values: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate(([0], np.cumsum(values)))[bounds])

            weights = np.zeros((2, len(wanted)), dtype=np.int64)
            weights[0, known], weights[1, known] = (times[known] * best[at[known]], times[known] * documents[at[known]])
            rare = pa.StructArray.from_arrays([pa.array(wanted[~known]), pa.array(times[~known], pa.int32())], ["pair", "times"])
            offsets = pa.array(np.concatenate(([0], np.cumsum(~known)))[bounds], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(per_row(weights[0])), pa.array(per_row(weights[1])), pa.ListArray.from_arrays(offsets, rare)],
                schema.names,
            )

    scored = stored(aligned.mapInArrow(look_up, schema), "link-scores")
    rare = scored.where(F.size("rare") > 0).select(F.col("row").alias("of"), F.inline("rare")).join(counts.where(step < least), "pair")
    more = rare.groupBy("of").agg(F.sum(F.col("times") * F.col("best").cast("int")).alias("best_too"), F.sum(F.col("times") * F.col("documents")).alias("sum_too"))
    return scored.join(stored(more, "rare-links"), F.col("row") == F.col("of"), "left").select(
        *kept, (F.col("n_best") + F.coalesce("best_too", F.lit(0))).alias("n_best"), (F.col("count_sum") + F.coalesce("sum_too", F.lit(0))).alias("count_sum"),
    )


def default_piece_file() -> str:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    from sentencepiece import SentencePieceProcessor

    aligned = align_tokens(read_corpus(spark, tables_dir), default_ranks_file(), default_piece_file())
    aligned = stored(aligned.withColumn("groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups"), "alignment")
    vocabulary = SentencePieceProcessor(model_file=default_piece_file()).get_piece_size()
    return score_links(aligned, pair_documents(aligned), vocabulary).select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256")
