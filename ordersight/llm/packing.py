"""Vector bin packing of token sequences for training.

A sequence has limits on tokens, on segments (examples or parts of them) and on tokens that
bear loss. Each input partition packs its own documents as they stream by: from a small pool
of waiting examples, the open sequence takes the one whose needs, as a vector, have the
largest dot product with the room that is left. Where examples may be cut, the last gap is
filled with a part of the next one, and a sequence that still can't be filled is cut back to
a power of two, a length that needs no padding.

There is no shuffle, no task holds more than the pool and one batch, and a repeated task
gives the same sequences.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.llm.tables import read_corpus
from ordersight.llm.workers import gives_memory_back

POOL = 256
ROWS_OUT = 1000
IDS_OUT = 1_000_000
TEXT_AT_ONCE = 4_000_000
SEQUENCES_PER_PARTITION = 1 << 32


class WordTokenizer:
    """Ids of texts under a byte-level BPE whose words end in a marker and never hold white space.

    Words repeat, so each distinct one of the texts at hand is encoded once. That goes through the
    same merges in tiktoken, whose encoder is about ten times faster here; the marker becomes a
    zero byte. Words that hold one, or a special token, are left to tokenizers.
    """

    def __init__(self, definition: str):
        import regex
        import tiktoken
        from tokenizers import pre_tokenizers

        self.definition = definition
        parts = json.loads(definition)
        marker = parts["model"]["end_of_word_suffix"]
        self.special = [t["content"] for t in parts["added_tokens"]] + ["\0"]
        alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())  # printable bytes stand for themselves, then come the rest
        printable = {ord(c) for c in alphabet if ord(c) < 256}
        byte_of = dict(zip(alphabet, [*sorted(printable), *(b for b in range(256) if b not in printable)], strict=True))
        special_ids = {t["id"] for t in parts["added_tokens"]}
        ranks = {}
        for token, number in parts["model"]["vocab"].items():
            if number not in special_ids:
                whole = token.endswith(marker)
                ranks[bytes(byte_of[c] for c in token.removesuffix(marker)) + b"\0" * whole] = number
        self.line_end = ranks[b"\n\0"]
        self.encoder = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        pattern = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")
        self.pieces = regex.compile(pattern + r"|\n")

    @functools.cached_property
    def tokenizer(self):
        """The tokenizer itself, which only few words need."""
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.definition)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word, all encoded as lines of one text."""
        lines = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "\n")[0].as_py()
        left: dict[int, list[int]] = {}
        if any(s in lines for s in self.special):
            plain = words.to_pylist()
            for i, word in enumerate(plain):
                if any(s in word for s in self.special):
                    left[i] = self.tokenizer.encode(word, add_special_tokens=False).ids
                    plain[i] = ""
            lines = "\n".join(plain)
        text = unicodedata.normalize("NFC", lines).replace("Σ", "σ").lower()
        ids = self.encoder.encode_to_numpy("\0".join([*self.pieces.findall(text), "\n"]) + "\0")
        ends = np.flatnonzero(ids == self.line_end)[: len(words)]
        offsets = np.concatenate(([0], ends - np.arange(len(ends)))).astype(np.int32)
        encoded = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids[ids != self.line_end]))
        if left:
            order = np.arange(len(words))
            order[list(left)] = len(words) + np.arange(len(left))
            encoded = pa.concat_arrays([encoded, pa.array(left.values(), encoded.type)]).take(pa.array(order))
        return encoded

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; NULL has none."""
        words = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        distinct = words.flatten().dictionary_encode()
        encoded = self._encode_words(distinct.dictionary).take(distinct.indices)
        ids = encoded.flatten().to_numpy()
        ends = encoded.offsets.to_numpy()[words.offsets.to_numpy()].tolist()
        return [ids[i:j] for i, j in itertools.pairwise(ends)]


def text_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of about ``TEXT_AT_ONCE`` bytes of text; the first column holds none."""
    sizes = sum(pc.binary_length(c.fill_null("")).to_numpy().astype(np.int64) for c in batch.columns[1:])
    ends = np.flatnonzero(np.diff(np.cumsum(sizes) // TEXT_AT_ONCE, append=-1)) + 1
    for start, end in itertools.pairwise([0, *ends.tolist()]):
        yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


class Packer:
    """Packs (key, tokens, loss-bearing tokens) examples; yields (key, start, length, sequence, offset).

    Loss-bearing tokens are the last ones of an example, as a response follows its prompt.
    """

    def __init__(self, limits: tuple[int, int, int], cut: bool, first_sequence: int = 0):
        self.limits, self.cut, self.sequence = np.array(limits, dtype=float), cut, first_sequence
        self.keys: list = []
        self.parts: list[list[int]] = []  # start, end, first loss-bearing token

    def add(self, key: object, tokens: int, loss: int) -> Iterator[tuple]:
        """Take an example in; whole sequences that one long example fills leave at once."""
        start, most = 0, int(min(self.limits[0], self.limits[2] if loss else self.limits[0]))
        if tokens > self.limits[0] or loss > self.limits[2]:
            if not self.cut:
                raise ValueError(f"example {key!r} with {tokens} tokens, {loss} bearing loss, exceeds the limits")
            while most == self.limits[0] and tokens - start >= most:
                yield key, start, most, self._next(), 0
                start += most
        if tokens > start:
            self.keys.append(key)
            self.parts.append([start, tokens, tokens - loss])

    def _next(self) -> int:
        self.sequence += 1
        return self.sequence - 1

    def fill(self) -> Iterator[tuple]:
        """Close one sequence made from the waiting examples."""
        start, end, loss_from = np.array(self.parts, dtype=float).T
        needs = np.column_stack([end - start, np.ones(len(start)), end - np.clip(loss_from, start, end)])
        scaled = needs / self.limits**2
        room, taken = self.limits.copy(), []
        while room[0] > 0 and room[1] > 0 and len(taken) < len(start):
            fits = (needs <= room).all(axis=1)
            if fits.any():
                best = int(np.argmax(np.where(fits, scaled @ room, -1.0)))
                length = needs[best, 0]
            elif self.cut:
                possible = np.minimum(np.minimum(room[0], np.maximum(loss_from - start, 0) + room[2]), needs[:, 0])
                best = int(np.argmax(np.where(np.isfinite(needs[:, 0]), possible, -1.0)))
                length = possible[best]
            else:
                break
            if length <= 0:
                break
            taken.append((best, int(length)))
            room -= (length, 1, max(0.0, start[best] + length - max(loss_from[best], start[best])))
            needs[best] = np.inf
            scaled[best] = 0
        total = sum(length for _, length in taken)
        if self.cut and total < self.limits[0]:
            total = 1 << (total.bit_length() - 1)
        sequence, offset = self._next(), 0
        for best, length in taken:
            length = min(length, total - offset)
            if length <= 0:
                break
            yield self.keys[best], self.parts[best][0], length, sequence, offset
            offset += length
            self.parts[best][0] += length
        for best in sorted((b for b, _ in taken), reverse=True):
            if self.parts[best][0] == self.parts[best][1]:
                del self.keys[best], self.parts[best]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 4096,
    max_segments: int = 256,
    max_loss_tokens: int = 4096,
    end_id: int = 2,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
) -> DataFrame:
    """Tokenize documents and pack them into sequences; one row per piece of a document.

    A piece has its document's id, ``start`` and ``length`` in the document's ids, their
    checksum ``ids_crc32``, the document's ``doc_tokens``, the ``sequence_id`` and the
    ``offset`` there, and with ``with_ids`` the ids themselves. Every document ends with
    ``end_id``, so NULL and empty texts still give one token. All tokens of a document bear
    loss, except those of ``prompt_col``, which come before the text's; pieces then also tell their
    ``loss_tokens``, which are always their last ones. Rows that repeat an id are packed as documents of their own. Other columns are
    ignored; an empty table gives an empty result. The tokenizer file, whose tokens must not
    cross white space, is read where this function runs and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    limits = (max_tokens, max_segments, max_loss_tokens)
    fields = [
        T.StructField(id_col, docs.schema[id_col].dataType),
        *[T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")],
        *([T.StructField("loss_tokens", T.LongType())] if prompt_col else []),
        *([T.StructField("ids", T.ArrayType(T.IntegerType()))] if with_ids else []),
    ]

    @gives_memory_back
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, end = WordTokenizer(definition.value), np.array([end_id], dtype="<u4")
        packer = Packer(limits, True, TaskContext.get().partitionId() * SEQUENCES_PER_PARTITION)
        waiting: dict[int, tuple] = {}
        made: list[tuple] = []
        number, kind = 0, None

        def place(pieces: Iterator[tuple]) -> None:
            for key, start, length, sequence, offset in pieces:
                doc_id, ids, left, loss = waiting[key]
                part = ids[start : start + length]
                bears = min(length, max(0, start + length - len(ids) + loss))
                made.append((doc_id, start, length, zlib.crc32(part), len(ids), sequence, offset, bears, part if with_ids else None))
                if left == length:
                    del waiting[key]
                else:
                    waiting[key] = (doc_id, ids, left - length, loss)

        def rows() -> pa.RecordBatch:
            columns = list(zip(*made, strict=True))
            arrays = [pa.array(columns[0], kind), *[pa.array(c, pa.int64()) for c in columns[1 : 8 if prompt_col else 7]]]
            if with_ids:
                ends = np.concatenate(([0], np.cumsum(columns[2]))).astype(np.int32)
                arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(columns[8]).view(np.int32))))
            made.clear()
            return pa.RecordBatch.from_arrays(arrays, [f.name for f in fields])

        for part in itertools.chain.from_iterable(map(text_parts, batches)):
            kind = part.schema.field(0).type
            for doc_id, text, *prompt in zip(part.column(0).to_pylist(), *map(tokenizer.encode, part.columns[1:]), strict=True):
                ids = np.concatenate([*prompt, text, end])
                loss = len(text) + 1
                del prompt, text  # they would keep the ids of the whole part
                waiting[number] = (doc_id, ids, len(ids), loss)
                place(packer.add(number, len(ids), loss))
                number += 1
                while len(packer.keys) >= POOL:
                    place(packer.fill())
                if len(made) >= ROWS_OUT or with_ids and sum(m[2] for m in made) >= IDS_OUT:
                    yield rows()
        while packer.keys:
            place(packer.fill())
        if made:
            yield rows()

    return docs.select(id_col, text_col, *[prompt_col] * bool(prompt_col)).mapInArrow(pack, T.StructType(fields))


def replies(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, prompt, response): every assistant turn that directly follows a user's.

    Turns meet by conversation and number, so a long conversation is spread over tasks. Of turns that share
    a number and role, the one with the smallest text counts; those without a number or text are left out.
    """
    turns = conversations.where("turn IS NOT NULL AND text IS NOT NULL").groupBy("conv_id", "turn", "role").agg(F.min("text").alias("text"))
    asked = turns.where("role = 'user'").select("conv_id", (F.col("turn") + 1).alias("turn"), F.col("text").alias("prompt"))
    answers = turns.where("role = 'assistant'").select("conv_id", "turn", F.col("text").alias("response"))
    return asked.join(answers, ["conv_id", "turn"])


def default_tokenizer_file() -> str:
    """The word-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(read_corpus(spark, tables_dir), default_tokenizer_file())
