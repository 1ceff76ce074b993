"""Toxicity by weak supervision.

Words and word beginnings that labelled toxic texts hold and others don't make up several
lexicons and patterns. Each is a voter: it marks a text or abstains. A generative model of the
votes over the corpus estimates how accurate the voters are and which of them agree beyond that,
without labels, and gives each text a probability. A linear classifier learns these probabilities
from all words of a bounded sample of texts, and scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.shingles import Shingler
from ordersight.llm.tables import read_corpus, stored

FEATURE_BITS = 20
BEGINNINGS = (4, 5, 6)
LEXICONS = 3
PATTERNS = 2
VOTERS = LEXICONS + PATTERNS * len(BEGINNINGS)
CORRELATED_PAIRS = 6


class WordFeatures(Shingler):
    """Distinct words of a text and their first 4, 5 and 6 bytes, as numbers below 2**FEATURE_BITS."""

    def __init__(self) -> None:
        super().__init__(1)
        self.space[[b for b in range(0x80) if not chr(b).isalpha()]] = True

    def of(self, text: str | None) -> np.ndarray:
        whole = self.word_hashes(text or "")
        kinds = [whole] + [self.beginnings(k) for k in BEGINNINGS]
        top = np.uint64(64 - FEATURE_BITS + 2)
        return np.unique(np.concatenate([((h >> top) << np.uint64(2)) | np.uint64(k) for k, h in enumerate(kinds)])).astype(np.int64)


def voters_of(features: np.ndarray) -> np.ndarray:
    """The voter that a feature belongs to, as one bit: a third of the words, or half of one length's beginnings."""
    kind, part = features & 3, features >> 2
    return 1 << np.where(kind == 0, part % LEXICONS, LEXICONS + PATTERNS * (kind - 1) + part % PATTERNS)


def choose_lexicon(toxic: np.ndarray, other: np.ndarray, toxic_texts: int, other_texts: int) -> np.ndarray:
    """Voter bits of every feature, from the labelled texts of each kind that have it."""
    enough = toxic >= max(3, 0.01 * toxic_texts)
    telling = (toxic / max(toxic_texts, 1)) > 20 * (other + 0.1) / max(other_texts, 1)
    chosen = np.flatnonzero(enough & telling)
    bits = np.zeros(len(toxic), dtype=np.int64)
    bits[chosen] = voters_of(chosen)
    return bits


class LabelModel:
    """p(y, votes) with an accuracy for each voter and terms for pairs that agree beyond it.

    All combinations of votes are enumerated, so the likelihood of the observed counts is exact.
    """

    def __init__(self, counts: np.ndarray, prior: float, steps: int = 600):
        codes = np.arange(len(counts))
        votes = ((codes[:, None] >> np.arange(VOTERS)) & 1).astype(float)
        observed = counts / max(counts.sum(), 1)
        pairs: list[tuple[int, int]] = []
        for _ in range(2):
            joint = np.column_stack([votes[:, j] * votes[:, k] for j, k in pairs]) if pairs else np.zeros((len(codes), 0))
            never = np.column_stack([np.zeros(len(codes)), votes, 0 * votes, joint])
            toxic = np.column_stack([np.ones(len(codes)), votes, votes, joint])
            weights = np.concatenate([[np.log(prior / (1 - prior)) - 2], np.full(VOTERS, -3.0), np.full(VOTERS, 4.0), np.zeros(len(pairs))])
            first, second = np.zeros_like(weights), np.zeros_like(weights)
            for step in range(1, steps + 1):
                scores = np.column_stack([never @ weights, toxic @ weights])
                p = np.exp(scores - scores.max())
                p /= p.sum()
                self.posterior = p[:, 1] / np.maximum(p.sum(axis=1), 1e-300)
                gap0, gap1 = observed * (1 - self.posterior) - p[:, 0], observed * self.posterior - p[:, 1]
                slope = gap0 @ never + gap1 @ toxic - 1e-4 * weights
                first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
                weights += 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
            fitted = p.sum(axis=1)
            excess = {(j, k): abs((observed - fitted) @ (votes[:, j] * votes[:, k])) for j, k in combinations(range(VOTERS), 2)}
            pairs = sorted(excess, key=excess.get, reverse=True)[:CORRELATED_PAIRS]
        self.accuracies, self.pairs = weights[1 + VOTERS : 1 + 2 * VOTERS], pairs


def train_linear(flat: np.ndarray, starts: np.ndarray, targets: np.ndarray, prior: float, steps: int = 400) -> np.ndarray:
    """Weights of all features and, last, the intercept, by logistic regression on soft labels.

    Steps are scaled by how much a feature's frequency differs between the labels, so that the many
    words that say nothing stay near zero. The intercept is moved from the share of toxic texts in
    the sample to ``prior``.
    """
    size, texts = 1 << FEATURE_BITS, len(targets)
    rows = np.repeat(np.arange(texts), np.diff(np.append(starts, len(flat))))
    toxic = np.bincount(flat, targets[rows], size)
    other = np.bincount(flat, minlength=size) - toxic
    share = np.clip(targets.mean(), 1e-3, 1 - 1e-3)
    scale = np.log((toxic + 5 * share) / (other + 5 * (1 - share)) * (1 - share) / share) ** 2
    says = scale[flat] > 0.3
    flat, rows = flat[says], rows[says]
    weights, speed, bias = np.zeros(size), np.zeros(size), 0.0
    for _ in range(steps):
        margins = np.bincount(rows, weights[flat], texts) + bias
        errors = targets - 1 / (1 + np.exp(-np.clip(margins, -30, 30)))
        speed = 0.9 * speed + 0.03 * scale * np.bincount(flat, errors[rows], size) / texts
        weights += speed
        bias += 0.2 * errors.mean()
    return np.append(weights, bias + np.log(prior / (1 - prior)) - np.log(share / (1 - share)))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, chosen by their id, from which no label is learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def _features(docs: DataFrame) -> DataFrame:
    """(toxic, features) of (toxic, text)."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordFeatures()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = [words.of(t.as_py()).astype(np.int32) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.list_(pa.int32()))], ["toxic", "features"])

    return docs.select("toxic", "text").mapInArrow(extract, "toxic int, features array<int>")


def _vote_counts(docs: DataFrame, lexicon: object) -> np.ndarray:
    """How many texts get each combination of votes."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, bits = WordFeatures(), lexicon.value
        counts = np.zeros(1 << VOTERS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts[np.bitwise_or.reduce(bits[words.of(text.as_py())], initial=0)] += 1
        codes = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts[codes])], ["code", "n"])

    counts = np.zeros(1 << VOTERS)
    for code, n in docs.select("text").mapInArrow(vote, "code bigint, n bigint").groupBy("code").agg(F.sum("n")).collect():
        counts[code] = n
    return counts


def score_toxicity(
    docs: DataFrame, labels: DataFrame, labelled_texts: int = 5_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``held_out``, ``score`` from 0 to 1, and ``predicted``.

    Lexicons and classifier learn from at most ``labelled_texts`` toxic and as many other texts,
    chosen by a hash of the id among the labelled documents that aren't held out; the label model
    counts the votes on all documents that aren't. Only the text enters a score. NULL and empty
    texts get the score of a text without words. Without toxic labels every score is 0. Each input
    row gives one output row, also where ids repeat; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
    rates = usable.agg(F.avg("toxic")).first()[0]
    result = docs.select("id", F.coalesce(held_out(F.col("id")), F.lit(False)).alias("held_out"), "text")
    if not rates:
        return result.select(F.col("id").alias(id_col), "held_out", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))

    chosen = [usable.where(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(labelled_texts) for k in (0, 1)]
    sample = stored(_features(docs.join(stored(chosen[0].union(chosen[1]), "labelled"), "id")), "labelled-features").toArrow()
    toxic = sample.column("toxic").to_numpy()
    lists = sample.column("features").combine_chunks()
    flat, lengths = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    size, prior = 1 << FEATURE_BITS, float(np.clip(rates, 0.001, 0.5))
    by_label = [np.bincount(flat[np.repeat(toxic == k, lengths)], minlength=size) for k in (0, 1)]
    bits = choose_lexicon(by_label[1], by_label[0], int((toxic == 1).sum()), int((toxic == 0).sum()))

    model = LabelModel(_vote_counts(result.where("NOT held_out"), spark.sparkContext.broadcast(bits)), prior)
    some = lengths > 0
    starts = np.concatenate(([0], np.cumsum(lengths[some])))[:-1]
    known = (by_label[0] + by_label[1]) >= 3
    votes = np.bitwise_or.reduceat(bits[flat], starts) if len(starts) else np.zeros(0, dtype=np.int64)
    flat = np.where(known[flat], flat, 0)
    weights = train_linear(flat, starts, model.posterior[votes], prior)
    weights[:-1][~known] = 0
    weights[0] = 0
    sent = spark.sparkContext.broadcast(weights.astype(np.float32))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words, values = WordFeatures(), sent.value
        for texts in batches:
            margins = np.array([values[words.of(t)].sum(dtype=np.float64) for t in texts]) + float(values[-1])
            yield pd.Series(1 / (1 + np.exp(-np.clip(margins, -30, 30))))

    scored = result.select("id", "held_out", score("text").alias("score"))
    return scored.select(F.col("id").alias(id_col), "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return score_toxicity(read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "labels"))
