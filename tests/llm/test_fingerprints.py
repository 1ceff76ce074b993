"""Piecewise fingerprints of edited, equal and unrelated texts, all made up for these tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ordersight.llm.fingerprints import fingerprint, likeness, piecewise_fingerprint


def prose(seed, words):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("etaoinshrdlu"), rng.integers(2, 9))) for _ in range(words))


def test_likeness_follows_the_edit(spark):
    long = prose(1, 3000)
    cases = {
        "equal": (long, long, 1, 1),
        "one word changed": (long, long.replace(long.split()[1500], "changed", 1), 0.8, 0.999),
        "a passage put in": (long, long[:5000] + prose(2, 150) + long[5000:], 0.7, 0.999),
        "last quarter replaced": (long, long[: 3 * len(long) // 4] + prose(3, 800), 0.5, 0.95),
        "half of it": (long, long[: len(long) // 2], 0.3, 0.95),
        "unrelated": (long, prose(4, 3000), 0, 0),
        "unrelated, short": ("a few words", "other letters", 0, 0),
        "short": ("a few short words", "a few short birds", 0.5, 0.999),
        "empty": ("", "", 1, 1),
        "empty and not": ("", "x", 0, 0),
        "null counts as empty": (None, "", 1, 1),
        "one letter again and again": ("a" * 200_000, "a" * 200_000, 1, 1),
        "accents and emoji": ("naïve 🎉 café " * 30, "naïve 🎉 café " * 30 + "x", 0.5, 0.999),
    }
    rows = spark.createDataFrame([(name, a, b) for name, (a, b, *_) in cases.items()], "name string, a string, b string")
    got = {r.name: r.like for r in rows.select("name", fingerprint("a").alias("a"), fingerprint("b").alias("b")).select("name", likeness("a", "b").alias("like")).collect()}
    for name, (_, _, least, most) in cases.items():
        assert least <= got[name] <= most, (name, got[name])


def test_signatures_are_short_and_local():
    for length in (1, 5, 63, 64, 65, 1000, 50_000):
        text = prose(length, length)[:length]
        bits, *signatures = piecewise_fingerprint(text).split(":")
        assert len(signatures) == 3 and 1 <= len(signatures[0]) <= 64 and 2 ** int(bits) <= max(1, length)
    a, b = (piecewise_fingerprint(start + prose(7, 2000)).split(":")[1] for start in ("x", "another start "))
    assert a[-40:] == b[-40:]


def test_missing_fingerprints_have_no_likeness(spark):
    row = spark.range(1).select(likeness(F.lit(None).cast("string"), F.lit("0:::")).alias("a"), fingerprint(F.lit(None).cast("string")).alias("b")).first()
    assert row.a is None and row.b == "0:::"
    assert spark.createDataFrame([], "text string").select(fingerprint("text")).count() == 0
