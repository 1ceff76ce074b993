"""Context-triggered piecewise fingerprints of texts, and how alike two of them are.

A hash of the last eight bytes runs over the text and cuts it wherever its lowest bits are zero.
Cuts follow from the text around them, so an edit changes only the chunks that it touches. Every
chunk gives one letter of the signature. The number of bits, the block size as a power of two,
is the least that leaves at most 64 chunks, and the fingerprint also holds the signatures for the
next two block sizes: texts of different lengths still have one in common. Signatures of a
common block size are compared by their edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordersight.llm.shingles import mixed

MAX_CHUNKS = 64
COMMON_RUN = 7
BLOCK_SIZES = 3
LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)


def piecewise_fingerprint(text: str) -> str:
    """``bits:signature``, then the signatures for one and two more bits; equal texts have equal fingerprints."""
    data = bytes(7) + text.encode("utf-8", "surrogatepass")
    length = len(data) - 7
    if not length:
        return "0" + BLOCK_SIZES * ":"
    windows = mixed(np.ndarray(length, dtype="<u8", buffer=data, strides=(1,)) + np.uint64(1))
    bits = max(0, (length // MAX_CHUNKS).bit_length() - 2)

    def cuts(among: np.ndarray | None, bits: int) -> np.ndarray:
        mask = np.uint64((1 << bits) - 1)
        return np.flatnonzero((windows & mask) == 0) if among is None else among[(windows[among] & mask) == 0]

    ends = cuts(None, bits)
    while np.count_nonzero(ends < length - 1) >= MAX_CHUNKS:
        bits += 1
        ends = cuts(ends, bits)

    def signature(ends: np.ndarray) -> str:
        starts = np.concatenate(([0], ends[ends < length - 1] + 1))
        return LETTERS[(mixed(np.add.reduceat(windows, starts)) >> np.uint64(58)).astype(np.intp)].tobytes().decode()

    return ":".join([str(bits), *(signature(cuts(ends, bits + more)) for more in range(BLOCK_SIZES))])


@F.pandas_udf(T.StringType())
def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The fingerprint of a text column. NULL counts as empty; texts of any length are read whole."""
    for texts in batches:
        yield pd.Series([piecewise_fingerprint(t or "") for t in texts], dtype=object)


def _signature_likeness(a: Column, b: Column) -> Column:
    """1 less the edit distance by the longer length; 0 without a common run, as chance explains it."""
    run = F.greatest(F.lit(1), F.least(F.lit(COMMON_RUN), F.ceil(F.least(F.length(a), F.length(b)) / 2))).cast("int")
    starts = F.sequence(F.lit(1), F.greatest(F.length(a) - run + 1, F.lit(1)))
    common = F.exists(starts, lambda i: F.contains(b, F.substr(a, i, run)))
    return F.when(common, 1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b))).otherwise(0.0)


def likeness(one: str | Column, other: str | Column) -> Column:
    """How alike two columns of fingerprints are, from 0 to 1; 0 if no block size is common, NULL if either is NULL."""
    one, other = (F.col(c) if isinstance(c, str) else c for c in (one, other))
    a, b = F.split(one, ":"), F.split(other, ":")
    apart = a[0].cast("int") - b[0].cast("int")
    places = F.filter(F.sequence(F.lit(1), F.lit(BLOCK_SIZES)), lambda i: (i + apart).between(1, BLOCK_SIZES))
    best = F.array_max(F.transform(places, lambda i: _signature_likeness(F.get(a, i), F.get(b, i + apart))))
    return F.when(one == other, 1.0).when(apart.isNotNull(), F.coalesce(best, F.lit(0.0)))
