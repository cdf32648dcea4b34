"""Quality rules on whole texts, compiled from a threshold table into one Spark projection.

Measures of a text (length, symbols, function words, lines, repeated passages) are column
expressions; a rule names a measure and the range it must lie in. Everything runs in the
JVM, one row at a time, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.storage import BLANKS, documents

SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words in a passage whose repeats count

#: Languages whose frequent function words ``STOP_WORDS`` has; the share of those words says nothing about others.
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")
STOP_WORDS = (
    "the of and to in is that for it as was with be by on not he at this are or an from a "
    "le la les de des du et un une que qui en dans pour par sur est au il elle "
    "der die das und ist von zu den mit ein eine im auf nicht sich dem es "
    "el los las y del se por con para su lo como"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes if ``measure`` lies between ``least`` and ``most``; null bounds are open, null measures pass."""

    measure: str
    least: float | None = None
    most: float | None = None


#: Rules that decide beside the two basic ones (20 words or more, at most 30 % repeated passages).
RULES = (
    Rule("mean_word_length", least=2, most=16),
    Rule("symbols_per_word", most=0.5),
    Rule("stop_word_share", least=0.02),
    Rule("duplicate_line_share", most=0.5),
    Rule("upper_case_share", most=0.7),
)


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def _counted(docs: DataFrame, text_col: str) -> DataFrame:
    """Adds the counts of each text, in steps that compute every array once."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    first = docs.withColumns({"_words": words, "_lines": lines})
    n = F.size("_words")
    passages = F.when(n >= WINDOW, F.transform(
        F.sequence(F.lit(1), n - WINDOW + 1), lambda i: F.xxhash64(F.slice("_words", i, WINDOW)))
    ).otherwise(F.array().cast("array<bigint>"))
    lowered = F.transform("_words", F.lower)
    second = first.withColumns({
        "n_words": n.cast("long"),
        "word_chars": F.length(F.translate(text, BLANKS, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_stop_words": F.size(F.filter(lowered, lambda w: w.isin(STOP_WORDS))).cast("long"),
        "n_upper": F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long"),
        "_other_script": F.length(F.regexp_replace(text, "[[^\\p{L}\\p{M}]\\p{IsLatin}]+", "")),
        "_passages": passages,
    }).drop("_words", "_lines")
    return _with_repeats(second)


def _with_repeats(df: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words inside passages that occur twice or more in the text.

    Sorting the passages with their places puts equal ones side by side; the places of
    those, sorted again, each cover as many new words as they lie apart, at most a window.
    """
    repeats = F.size("_passages") > F.size(F.array_distinct("_passages"))
    pairs = F.when(repeats, F.array_sort(F.transform("_passages", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    third = df.withColumn("_sorted", pairs).drop("_passages")
    n = F.size("_sorted")
    end = F.array(F.lit(None).cast("struct<h:bigint,i:int>"))
    with_next = F.zip_with("_sorted", F.concat(F.slice("_sorted", 2, n), end), lambda a, b: F.struct(
        a["i"].alias("i"), F.coalesce(a["h"] == b["h"], F.lit(False)).alias("same")))
    fourth = third.withColumn("_next", F.when(n > 0, with_next)).drop("_sorted")
    start = F.array(F.lit(None).cast("struct<i:int,same:boolean>"))
    either = F.zip_with("_next", F.concat(start, F.slice("_next", 1, F.size("_next") - 1)), lambda a, before: F.when(
        a["same"] | F.coalesce(before["same"], F.lit(False)), a["i"]))
    fifth = fourth.withColumn("_places", F.when(F.size("_next") > 0, F.sort_array(F.filter(either, lambda i: i.isNotNull()))))
    covered = F.aggregate(
        "_places", F.struct(F.lit(-WINDOW).alias("at"), F.lit(0).cast("long").alias("n")),
        lambda s, i: F.struct(i.alias("at"), (s["n"] + F.least(F.lit(WINDOW), i - s["at"])).alias("n")), lambda s: s["n"])
    return fifth.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_next", "_places")


def _has_stop_words(docs: DataFrame, lang_col: str) -> Column:
    """Whether a text is in a language of ``STOP_WORDS``; without a language, if it is not mostly in another script."""
    latin = 2 * F.col("_other_script") <= F.col("word_chars")
    if lang_col not in docs.columns:
        return latin
    return F.coalesce(F.lower(F.substring_index(F.translate(lang_col, "_", "-"), "-", 1)).isin(*STOP_WORD_LANGUAGES), latin)


def score(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` with counts, measures, ``base_failed`` and ``kept``, one row for each input row.

    A null text counts as empty; texts of fewer than 20 words fail. ``stop_word_share`` is null
    for texts in languages whose function words are not listed. Added columns replace
    columns of ``docs`` that have the same name (the text column is kept). An empty table
    gives an empty result.
    """
    clash = [c for c in docs.columns if c in ADDED and c != text_col]
    counted = _counted(docs.drop(*clash), text_col)
    n = F.col("n_words")
    base_failed = (n < 20) | (100 * F.col("n_repeat_words") > 30 * n)
    measured = counted.withColumns({
        "mean_word_length": _share(F.col("word_chars"), n),
        "symbols_per_word": _share(F.col("n_symbols"), n),
        "stop_word_share": F.when(_has_stop_words(docs, lang_col), _share(F.col("n_stop_words"), n)),
        "duplicate_line_share": _share(F.col("n_dup_lines"), F.col("n_lines")),
        "upper_case_share": _share(F.col("n_upper"), F.col("word_chars")),
        "base_failed": base_failed,
    }).drop("_other_script")
    passes = lambda check: F.coalesce(check, F.lit(True))
    checks = [passes(F.col(r.measure) >= r.least) for r in rules if r.least is not None]
    checks += [passes(F.col(r.measure) <= r.most) for r in rules if r.most is not None]
    return measured.withColumn("kept", reduce(lambda a, b: a & b, checks, ~F.col("base_failed")))


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
ADDED = {*COUNTS, "n_lines", "n_stop_words", "n_upper", "mean_word_length", "symbols_per_word", "stop_word_share",
         "duplicate_line_share", "upper_case_share", "base_failed", "kept"}


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    scored = score(documents(spark, data_dir).select("doc_id", "text", "lang"))
    return scored.drop("text", "lang")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with their own columns."""
    scored = score(docs.select(F.struct(*docs.columns).alias("row"), *[c for c in ("text", "lang") if c in docs.columns]))
    # A column that depends on the task holds the filter above the projections; pushed below
    # them, it would repeat every measure it names, and theirs in turn.
    return scored.withColumn("task", F.spark_partition_id()).where("kept and task >= 0").select("row.*")
