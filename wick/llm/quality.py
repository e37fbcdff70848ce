"""Rule-based quality filter: a threshold table compiled into one projection.

Every rule bounds one ratio of a document: word length, symbols per word,
stop words per word, repeated lines per line. The table compiles to plain Spark
expressions, so the filter is one scan without a shuffle or a user function.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wick.llm.text import WORD, words
from wick.sources.tables import read_table

#: Characters that markup, tables and code leave in prose.
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French, Spanish, Italian, Portuguese,
#: Dutch, Swedish and Polish. Pass others to :func:`judge` for more languages.
STOP_WORDS = (
    "a", "al", "als", "an", "and", "are", "as", "at", "au", "auf", "aus", "avec", "be", "by",
    "con", "dans", "das", "de", "del", "dem", "den", "der", "des", "die", "du", "ein", "eine",
    "el", "en", "es", "est", "et", "for", "from", "für", "im", "in", "is", "ist", "it", "la",
    "las", "le", "les", "los", "mit", "nicht", "no", "of", "on", "or", "par", "para", "pas",
    "por", "pour", "que", "qui", "se", "sich", "sur", "that", "the", "this", "to", "un", "una",
    "und", "une", "von", "was", "with", "y", "zu",
    "che", "da", "dei", "della", "di", "gli", "i", "il", "lo", "nel", "non", "per", "più", "si", "sono",
    "ao", "com", "do", "dos", "e", "em", "na", "não", "o", "os", "um", "uma",
    "dat", "een", "het", "met", "niet", "op", "te", "van", "voor", "zijn",
    "att", "av", "det", "ett", "för", "inte", "med", "och", "på", "som", "till", "är",
    "jest", "nie", "od", "się", "w", "z", "że",
)


@dataclass(frozen=True)
class Rule:
    """Keep a document while ``low <= numerator / denominator <= high``.

    With ``only``, the name of a true-or-false measure, other documents pass.
    """

    name: str
    numerator: str
    denominator: str
    low: float = 0.0
    high: float = float("inf")
    only: str | None = None


#: The default thresholds. Natural prose lies well inside every range.
RULES = (
    Rule("word_length", "word_chars", "n_words", low=2.5, high=12.0),
    Rule("symbols", "n_symbols", "n_words", high=0.2),
    Rule("exclamations", "n_exclamations", "n_words", high=0.3),
    Rule("stop_words", "n_stop_words", "n_words", low=0.05, only="latin"),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compile_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """One boolean expression over the measures: all rules hold.

    A zero denominator gives a ratio of zero.
    """
    passed = F.lit(True)
    for rule in rules:
        ratio = F.coalesce(F.try_divide(F.col(rule.numerator), F.col(rule.denominator)), F.lit(0.0))
        holds = ratio.between(F.lit(rule.low), F.lit(rule.high))
        passed = passed & (holds if rule.only is None else ~F.col(rule.only) | holds)
    return passed


def _count(text: Column, chars: str) -> Column:
    """How many code points of ``text`` are among ``chars``."""
    left = text
    for char in chars:
        left = F.replace(left, F.lit(char), F.lit(""))
    return (F.length(text) - F.length(left)).cast("long")


def _window_hash(hashes: Column):
    """Hash of the 3-word window that starts at a position."""
    return lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2))


def _repeated_words(ordered: Column) -> Column:
    """Words inside a 3-word window that occurs more than once.

    ``ordered`` holds (window hash, position), sorted: equal windows are
    neighbours there, so one pass marks them.
    """
    last = F.size(ordered) - 1

    def position_if_repeated(window: Column, i: Column) -> Column:
        before = F.get(ordered, i - 1)["hash"] == window["hash"]
        after = F.get(ordered, i + 1)["hash"] == window["hash"]
        return F.when((i > 0) & before | (i < last) & after, window["position"])

    starts = F.filter(F.transform(ordered, position_if_repeated), lambda p: p.isNotNull())
    covered = F.flatten(F.transform(starts, lambda p: F.array(p, p + 1, p + 2)))
    return F.size(F.array_distinct(covered)).cast("long")


def measure(docs: DataFrame, text_col: str = "text",
            stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """Struct columns ``doc``, the input row, and ``measures``.

    A null text counts as empty. Windows are compared by a 64-bit hash inside
    one document. Measures: ``n_words``; ``word_chars``, code points in words;
    ``n_symbols``; ``n_exclamations``; ``n_stop_words``, written in lower case;
    ``n_lines``, lines holding a word; ``n_dup_lines``, such lines equal to an
    earlier one; ``n_repeat_words``, words in 3-word windows found at least
    twice; ``latin``, whether most characters are Latin, which take fewer bytes
    than those of other scripts.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(
        F.struct(*docs.columns).alias("doc"), words(body).alias("words"),
        F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD)).alias("lines"))
    hashed = found.select(
        "doc", F.array_join("words", "").alias("letters"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: w.isin(*stop_words))).cast("long").alias("n_stop_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    hashes = F.col("hashes")
    starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0)))
    windowed = hashed.withColumn("windows", F.transform(starts, _window_hash(hashes)))
    # Only texts with a repeated window need its positions.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = windowed.withColumn("ordered", F.when(repeats, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("hash"), i.alias("position"))))))
    letters = F.col("letters")
    return ordered.select("doc", F.struct(
        F.size("hashes").cast("long").alias("n_words"),
        F.length(letters).cast("long").alias("word_chars"),
        _count(letters, SYMBOLS).alias("n_symbols"), "n_dup_lines",
        F.when(F.col("ordered").isNull(), F.lit(0).cast("long"))
        .otherwise(_repeated_words(F.col("ordered"))).alias("n_repeat_words"),
        _count(letters, "!").alias("n_exclamations"), "n_stop_words", "n_lines",
        (2 * F.octet_length(letters) < 3 * F.length(letters)).alias("latin")).alias("measures"))


def judge(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES,
          min_words: int = 50, max_repeated_percent: int = 50,
          stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """Struct columns ``doc``, the input row, and ``quality``, its judgement.

    ``quality`` holds the base measures, ``base_failed`` and ``kept``.
    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated_percent`` of them in repeated 3-word windows. ``kept``: not
    ``base_failed`` and all ``rules`` hold. Empty and null texts fail.
    Repeated rows are judged each on their own.
    """
    flat = measure(docs, text_col, stop_words).select("doc", "measures.*")
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return flat.select("doc", F.struct(
        *MEASURES, failed.alias("base_failed"), (~failed & compile_rules(rules)).alias("kept"))
        .alias("quality"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document of the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge(docs).select("doc.doc_id", "quality.*")


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass the quality rules, unchanged."""
    # A filter on a plain column would be pushed below the measures, each copied
    # into it many times over. One that depends on the row's position stays here.
    kept = F.col("quality.kept") & (F.monotonically_increasing_id() >= 0)
    return judge(docs, text_col).select("doc", kept.alias("kept")).where("kept").select("doc.*")
