"""Packing prompts with their responses: loss on responses only, and all three limits at work."""

from __future__ import annotations

import os
from collections import defaultdict

from tokenizers import Tokenizer

from ordersight.llm import packing
from ordersight.llm.tables import read_corpus


def encode(text):
    return Tokenizer.from_file(packing.default_tokenizer_file()).encode(text or "", add_special_tokens=False).ids


def by_sequence(rows):
    found = defaultdict(list)
    for r in rows:
        found[r.sequence_id].append(r)
    return found.values()


def test_pieces_hold_prompts_and_responses_whole(spark):
    """Made-up exchanges."""
    rows = [(1, "how are you", "fine thanks"), (2, None, "hello"), (3, "say nothing", None), (4, "many words " * 40, "short"), (5, "go on", "and on " * 90)]
    examples = spark.createDataFrame(rows, "id long, prompt string, text string").coalesce(1)
    packed = packing.pack_documents(
        examples, packing.default_tokenizer_file(), max_tokens=64, max_segments=3, max_loss_tokens=32, with_ids=True, id_col="id", prompt_col="prompt"
    ).collect()
    for number, prompt, text in rows:
        pieces = sorted((r for r in packed if r.id == number), key=lambda r: r.start)
        asked, answer = encode(prompt), [*encode(text), 2]
        assert [i for r in pieces for i in r.ids] == asked + answer
        assert sum(r.loss_tokens for r in pieces) == len(answer)
        for r in pieces:
            assert r.loss_tokens == sum(at >= len(asked) for at in range(r.start, r.start + r.length))
    for pieces in by_sequence(packed):
        assert sum(r.length for r in pieces) <= 64 and len(pieces) <= 3 and sum(r.loss_tokens for r in pieces) <= 32


def test_each_limit_binds_on_conversations(spark, data_root):
    exchanges = packing.replies(read_corpus(spark, os.path.join(data_root, "sf0.01"), "conversations")).coalesce(2).cache()
    assert exchanges.count() > 100
    for binding, limits in enumerate([(256, 100, 250), (4096, 5, 4000), (4096, 100, 128)]):
        packed = packing.pack_documents(
            exchanges, packing.default_tokenizer_file(), *limits, id_col="conv_id", text_col="response", prompt_col="prompt"
        ).collect()
        used = [(sum(r.length for r in s), len(s), sum(r.loss_tokens for r in s)) for s in by_sequence(packed)]
        assert all(u <= limit for row in used for u, limit in zip(row, limits, strict=True))
        reached = [max(row[k] for row in used) / limits[k] for k in range(3)]
        assert reached[binding] == max(reached) > 0.9


def test_replies_pair_direct_answers(spark):
    """Made-up turns with repeated, missing and unanswered ones."""
    turns = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 1, "assistant", "b"), (1, 2, "user", "c"), (1, 4, "assistant", "d"), (2, None, "user", "e"), (2, 0, "user", None), (2, 1, "assistant", "f")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    assert packing.replies(table).collect() == [(1, 1, "a", "b")]
    assert packing.replies(table.limit(0)).count() == 0
