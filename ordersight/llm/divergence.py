"""Quality rules: compare each document with its language by Jensen-Shannon distance.

Two histograms describe a document: its characters by class, and how often it uses its
language's most common words. The reference of a language is made of medians, first over the
documents of each source that pass the base rules and then over the sources, so neither one
large source nor junk within the sources shifts it. A document far from its reference in either histogram
is rejected; short documents, whose histograms say little, are not judged.

Everything runs as built-in expressions on one row per document, so neither long texts
nor frequent words gather anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm.tables import SPACES, WORD, read_corpus, stored

#: The most common words of running text by language.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "nicht", "ein"],
    "en": ["the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "on", "was", "with", "as", "be", "by", "this", "are"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no", "una", "para", "su"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "a", "par", "au"],
}

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5


def _add(total: Column, x: Column) -> Column:
    return total + x


def _joined_hashes(left: str, right: str, ahead: int) -> Column:
    """Hash of every element of ``left`` with the element ``ahead`` places on in ``right``, if any."""
    return F.zip_with(left, F.slice(right, ahead + 1, F.size(right)), lambda a, b: F.xxhash64(a, b))


def repeats_by_hash(hashes: Column) -> Column:
    """(hash, place) of every window, sorted; empty where no hash occurs twice."""
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), ordered)


def words_in_repeats(ordered: str) -> Column:
    """Words covered by windows whose hash occurs twice or more; ``ordered`` names the column of sorted windows."""

    def same(x: Column, j: Column) -> Column:
        return F.coalesce(x["h"] == F.get(ordered, j)["h"], F.lit(False))

    again = F.filter(ordered, lambda x, j: same(x, j - 1) | same(x, j + 1))
    starts = F.transform(again, lambda x: x["i"])

    def cover(state: Column, start: Column) -> Column:
        new = F.least(F.lit(WINDOW), start + WINDOW - state["end"])
        return F.struct((state["words"] + new).alias("words"), (start + WINDOW).alias("end"))

    nothing = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(F.sort_array(starts), nothing, cover, lambda state: state["words"])


def document_measures(docs: DataFrame, id_col: str, text_col: str, lang_col: str, source_col: str, common_words: dict[str, list[str]]) -> DataFrame:
    """Counts of each document: the base rules' and both histograms'."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    common = F.coalesce(
        *[F.when(F.col("lang") == lang, F.array(*[F.lit(w) for w in words])) for lang, words in common_words.items()],
        F.array().cast("array<string>"),
    )
    most = max((len(words) for words in common_words.values()), default=0)
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))

    split = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), text.alias("text")).select(
        "id", "lang", "source", "text", F.array_remove(F.split("text", SPACES), "").alias("words")
    )
    listed = sorted({word for words in common_words.values() for word in words})
    split = (
        split.withColumn("twos", _joined_hashes("words", "words", 1))
        .withColumn("fours", _joined_hashes("twos", "twos", 2))
        .withColumn("fives", _joined_hashes("fours", "words", WINDOW - 1))
        .withColumn("windows", F.slice("fives", 1, F.greatest(F.size("words") - WINDOW + 1, F.lit(0))))
        .withColumn("ordered", repeats_by_hash(F.col("windows")))
        .withColumn("listed", F.filter("words", lambda w: w.isin(listed)))
    )
    counted = split.select(
        "id", "lang", "source",
        F.size("words").cast("long").alias("n_words"),
        F.length("text").cast("long").alias("n_chars"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        F.regexp_count("text", F.lit(r"\p{Nd}")).cast("long").alias("n_digits"),
        F.regexp_count("text", F.lit(r"[.,;:!?'\"()\[\]{}/\\_=+@~^`-]")).cast("long").alias("n_punctuation"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.coalesce(words_in_repeats("ordered"), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.transform("listed", lambda w: F.array_position(common, w)).alias("common"),
    )
    return counted.select(
        "id", "lang", "source", "n_words", "n_chars", "word_chars", "n_symbols", "n_upper", "n_digits", "n_punctuation", "n_dup_lines",
        "n_repeat_words",
        F.array(*[(F.size("common") - F.size(F.array_remove("common", k))).cast("long") for k in range(1, most + 1)]).alias("common_counts"),
    )


def _shares(counts: Column, total: Column) -> Column:
    """Counts, and what is left of ``total``, as parts of ``total``."""
    all_counts = F.concat(counts, F.array(total - F.aggregate(counts, F.lit(0).cast("long"), _add)))
    return F.transform(all_counts, lambda x: x / F.greatest(total, F.lit(1)))


def _as_shares(bins: list[str]) -> Column:
    """Columns as parts of their sum; NULL where nothing is known."""
    total = sum((F.col(b) for b in bins[1:]), F.col(bins[0]))
    return F.when(total > 0, F.array(*[F.col(b) / F.when(total > 0, total) for b in bins]))


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Square root of the Jensen-Shannon divergence in bits, between 0 and 1."""

    def part(x: Column, middle: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: (part(x, (x + y) / 2) + part(y, (x + y) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), _add), F.lit(0.0)))


def judge_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    common_words: dict[str, list[str]] | None = None,
    max_class_distance: float = 0.33,
    max_word_distance: float = 0.27,
    min_chars: int = 200,
    min_words: int = 100,
) -> DataFrame:
    """One row per document with its base counts, both distances and ``kept``.

    ``base_failed`` marks documents under ten words or with over a fifth of their words in
    repeated five-word windows. The others are kept unless they have at least ``min_chars``
    characters and lie over ``max_class_distance`` from their language's character classes,
    or at least ``min_words`` words and over ``max_word_distance`` from its common words. A
    distance that isn't judged is NULL: short documents, languages without a word list, and
    languages in which no document long enough passes the base rules. NULL and empty texts have no words
    and fail. Documents without a language form a language of their own. Each input row gives
    one output row, also where ids repeat; other columns are ignored.
    """
    measured = stored(document_measures(docs, id_col, text_col, lang_col, source_col, common_words or COMMON_WORDS), "text-measures")
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    classes = F.array("n_upper", "n_digits", "n_punctuation", "n_symbols", F.col("n_chars") - F.col("word_chars"))
    shares = measured.withColumns({
        "base_failed": base_failed,
        "classes": _shares(classes, F.col("n_chars")),
        "used": _shares(F.col("common_counts"), F.col("n_words")),
    })
    class_count, word_count = 6, 1 + max((len(w) for w in (common_words or COMMON_WORDS).values()), default=0)
    judgeable = {"classes": F.col("n_chars") >= min_chars, "used": F.col("n_words") >= min_words}
    bins = {f"{name}_{k}": (name, k) for name, count in (("classes", class_count), ("used", word_count)) for k in range(count)}
    by_source = shares.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        *[F.percentile_approx(F.when(judgeable[name], F.col(name)[k]), 0.5, 1000).alias(b) for b, (name, k) in bins.items()]
    )
    medians = by_source.groupBy(F.col("lang").alias("of")).agg(*[F.median(b).alias(b) for b in bins])
    usual = {name: _as_shares([b for b, (of, _) in bins.items() if of == name]) for name in judgeable}
    references = stored(medians.select("of", usual["classes"].alias("usual_classes"), usual["used"].alias("usual_words")), "language-references")
    listed = F.col("lang").isin(list(common_words or COMMON_WORDS))
    judged = shares.join(references, F.col("lang").eqNullSafe(F.col("of")), "left").withColumns({
        "class_distance": F.when(F.col("n_chars") >= min_chars, jensen_shannon_distance(F.col("classes"), F.col("usual_classes"))),
        "word_distance": F.when((F.col("n_words") >= min_words) & listed, jensen_shannon_distance(F.col("used"), F.col("usual_words"))),
    })
    far = (F.coalesce("class_distance", F.lit(0.0)) > max_class_distance) | (F.coalesce("word_distance", F.lit(0.0)) > max_word_distance)
    return judged.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & ~far).alias("kept"), "class_distance", "word_distance",
    )


def distribution_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base rules and distribution checks over all documents."""
    return judge_documents(read_corpus(spark, tables_dir))
