"""Find secrets in texts: known forms, and strings that a tokenizer cannot compress.

A vocabulary learned on ordinary text has long tokens for words and only short ones for
random characters. A long string with few characters per token is therefore likely a key or
a password. Digests of the usual lengths, UUIDs and plain numbers look random too, but are
identifiers, so they don't count. Words joined to a key must not hide it, so the parts between
separators are tested as well as the whole. Compounds and rare words can have short tokens, so
letters without digits or inner capitals count only from 20 on, other strings from 12 on.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.tables import read_corpus
from ordersight.llm.workers import gives_memory_back

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
PART = re.compile(r"[A-Za-z0-9+]+")
INNER_CAPITAL = re.compile(r"[a-z][A-Z]")
MIXED = re.compile(r"(?=.*[A-Za-z])(?=.*[0-9])", re.DOTALL)
KNOWN_IDENTIFIER = re.compile(
    r"(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128}"
    r"|[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12})"
)
JOINED_IDENTIFIER = re.compile(rf"(?<![A-Za-z0-9+]){KNOWN_IDENTIFIER.pattern}(?![A-Za-z0-9+])")
MAX_CHARS_PER_TOKEN = 2.2
KINDS = ("assign", "access", "hex", "random")

#: How the vocabulary's texts were cut into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def ranks_encoding(ranks: bytes):
    """The vocabulary of a rank file."""
    import tiktoken

    pairs = [line.split() for line in ranks.splitlines() if line]
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
    )


def _is_random(string: str, encoding, max_chars_per_token: float, is_part: bool) -> bool:
    """Whether a string is long and irregular enough for a key and has few characters per token."""
    if string.isdigit() or KNOWN_IDENTIFIER.fullmatch(string):
        return False
    joined = not PART.fullmatch(string)
    if not MIXED.match(string) and not INNER_CAPITAL.search(string):
        if joined or len(string) < 20:
            return False
    elif len(string) < 20 and (joined or len(string) < 12):
        return False
    elif (is_part or len(string) < 20) and 4 * sum(c.isalpha() for c in string) < len(string):
        return False  # dates and times
    return len(string) < max_chars_per_token * len(encoding.encode_ordinary(string))


def random_spans(string: str, encoding, max_chars_per_token: float) -> list[tuple[int, int]]:
    """(start, end) of the whole string if it is random, else of its random parts."""
    if _is_random(string, encoding, max_chars_per_token, False):
        return [(0, len(string))]
    parts = [m.span() for m in PART.finditer(string)]
    if KNOWN_IDENTIFIER.fullmatch(string) or parts == [(0, len(string))] or not any(b - a >= 12 for a, b in parts) and len(string) < 20:
        return []
    runs: list[list[tuple[int, int]]] = [[]]
    for a, b in parts:
        if b - a < max_chars_per_token * len(encoding.encode_ordinary(string[a:b])) and not KNOWN_IDENTIFIER.fullmatch(string[a:b]):
            runs[-1].append((a, b))
        else:
            runs.append([])
    found = []
    for run in filter(None, runs):
        whole = (run[0][0], run[-1][1])
        tries = [whole] if _is_random(string[slice(*whole)], encoding, max_chars_per_token, True) else run
        found += [(a, b) for a, b in tries if _is_random(string[a:b], encoding, max_chars_per_token, True)]
    return found


def _pieces(text: str, start: int, end: int, known: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """What ``known`` spans leave of text[start:end], without the separators next to them."""
    at = start
    for a, b in [*sorted(k for k in known if k[0] < end and start < k[1]), (end, end)]:
        left = at if at == start else at + len(text[at:a]) - len(text[at:a].lstrip("/_=-"))
        right = a if a == end else at + len(text[at:a].rstrip("/_=-"))
        if left < right:
            yield left, right
        at = max(at, b)


def secret_spans(text: str, encoding, max_chars_per_token: float) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret, by start and then kind; overlaps of kinds stay."""
    found = []
    lowered = text.lower()
    if any(name in lowered for name in ASSIGN_NAMES):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    known = [(start, end) for start, end, _ in found]
    for m in CANDIDATE.finditer(text):
        identifiers = [i.span() for i in JOINED_IDENTIFIER.finditer(text, *m.span())] if len(m[0]) >= 32 else []
        for start, end in _pieces(text, *m.span(), known + identifiers):
            found += [(start + a, start + b, "random") for a, b in random_spans(text[start:end], encoding, max_chars_per_token)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _shared_ranks(docs: DataFrame, ranks_file: str):
    with open(ranks_file, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def find_secrets(docs: DataFrame, ranks_file: str, max_chars_per_token: float = MAX_CHARS_PER_TOKEN, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``secrets``: an array of (start, end, kind), in code points.

    NULL and empty texts have none. Every row is scanned as a whole and by itself, so repeated
    rows and ids don't matter; an existing column ``secrets`` is replaced. The vocabulary file
    is read where this function runs and sent to the tasks.
    """
    ranks = _shared_ranks(docs, ranks_file)

    @F.pandas_udf("array<struct<start:bigint,end:bigint,kind:string>>")
    @gives_memory_back
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = ranks_encoding(ranks.value)
        for texts in batches:
            yield pd.Series([
                [{"start": a, "end": b, "kind": k} for a, b, k in secret_spans(t or "", encoding, max_chars_per_token)]
                for t in texts
            ])

    return docs.withColumn("secrets", spans(text_col))


def redact_secrets(
    docs: DataFrame, ranks_file: str, mask: str = "[secret]", max_chars_per_token: float = MAX_CHARS_PER_TOKEN, text_col: str = "text"
) -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; all rows and other text stay.

    Overlapping secrets are replaced as one. NULL stays NULL.
    """
    ranks = _shared_ranks(docs, ranks_file)

    @F.pandas_udf("string")
    @gives_memory_back
    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = ranks_encoding(ranks.value)

        def one(text: str | None) -> str | None:
            if text is None:
                return None
            parts, at, hidden_to = [], 0, -1
            for start, end, _ in secret_spans(text, encoding, max_chars_per_token):
                if start >= hidden_to:
                    parts += [text[at:start], mask]
                hidden_to = at = max(hidden_to, end)
            return "".join([*parts, text[at:]])

        for texts in batches:
            yield pd.Series([one(t) for t in texts], dtype=object)

    return docs.withColumn(text_col, masked(text_col))


def default_ranks_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of all documents: counts by known form, a digest of those spans, and all spans."""
    ranks = _shared_ranks(docs := read_corpus(spark, tables_dir), default_ranks_file())

    @F.pandas_udf("n_assign bigint, n_access bigint, n_hex bigint, n_random bigint, base_sha256 string, spans string")
    @gives_memory_back
    def summary(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoding = ranks_encoding(ranks.value)
        for texts in batches:
            rows = []
            for text in texts:
                named = [(k, f"{k}:{a}:{b}") for a, b, k in secret_spans(text or "", encoding, MAX_CHARS_PER_TOKEN)]
                base = ",".join(s for k, s in named if k != "random")
                counts = [sum(k == kind for k, _ in named) for kind in KINDS]
                rows.append((*counts, hashlib.sha256(base.encode()).hexdigest(), ",".join(s for _, s in named)))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"])

    return docs.select("doc_id", summary("text").alias("found")).select("doc_id", "found.*")
