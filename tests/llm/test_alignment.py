"""Token alignment against a plain comparison of all tokens; the texts are made up for these tests."""

from __future__ import annotations

import collections
import os

from ordersight.llm import alignment, secrets

TEXTS = [
    None, "", " ", "one", "Naïve café, naïve CAFÉ!", "\tlines\n\n  and   spaces ", "<|endoftext|> </s> <s> plain", "▁ is changed by one tokenizer",
    "日本語 and 🎉🎉 emoji", "the cat and the dog and the cat", "the cat and the dog and the cat", "x9Kq2LmZ7v " * 500, " ﬁ ½",
]


def encoded(text):
    """(id, start, end) of both tokenizers' tokens, or none."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    if not text:
        return [], []
    bytewise = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    bytewise.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=alignment.default_piece_file())
    with open(secrets.default_ranks_file(), "rb") as f:
        names = secrets.ranks_encoding(f.read())
    sides, wanted = [], (" " + text).encode()
    for ids, name in (
        (bytewise.encode(" " + text, add_special_tokens=False).ids, names.decode_single_token_bytes),
        (pieces.encode(text), lambda i: bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()),
    ):
        side, data = [], b""
        for i in ids:
            side.append((i, len(data), len(data) + len(name(i))))
            data += name(i)
        if data != wanted:
            return [], []
        sides.append(side)
    return tuple(sides)


def by_brute_force(texts):
    found, documents = [], collections.Counter()
    for text in texts:
        a, b = encoded(text)
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        documents.update(set(links))
        cuts = [0, *sorted({e for _, _, e in a} & {e for _, _, e in b})]
        groups = [
            "|".join(",".join(str(i) for i, s, e in side if lo <= s and e <= hi) for side in (a, b)) for lo, hi in zip(cuts, cuts[1:], strict=False)
        ]
        found.append((a, b, links, groups))
    most = collections.defaultdict(int)
    for (i, _), n in documents.items():
        most[i] = max(most[i], n)
    return [
        (len(a), len(b), len(groups), len(links), ";".join(groups), sum(documents[p] == most[p[0]] for p in links), sum(documents[p] for p in links))
        for a, b, links, groups in found
    ]


def test_alignment_matches_brute_force(spark):
    rows = [(i, t, "x", 3) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, groups string, row int")
    want = by_brute_force(TEXTS)
    assert want[4][0] and not want[7][0]
    aligned = alignment.align_tokens(docs, secrets.default_ranks_file(), alignment.default_piece_file()).cache()
    counts = alignment.pair_documents(aligned)
    for sent_pairs in (alignment.SENT_PAIRS, 40, 0):
        scored = alignment.score_links(aligned, counts, 32_000, sent_pairs).orderBy("doc_id").collect()
        assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in scored] == want
    assert alignment.align_tokens(docs.limit(0), secrets.default_ranks_file(), alignment.default_piece_file()).count() == 0
