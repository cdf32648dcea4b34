"""Secrets in texts, told apart by how widely each value is copied.

Patterns find credential-like values. A corpus-wide count of each value's distinct
repositories and owners then separates examples, which many owners copy, from values of few
owners, which look live. The count also finds more: a long random-looking word outside
every pattern is a secret too, unless many owners have it. All of it is DataFrame
operations, and only the places and hashes of values are shuffled, never texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.storage import documents, row_key, stored

#: Kind, pattern, and group and least length of the value; shorter matches are dropped after matching.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
    # Counts only with a lower-case letter, an upper-case letter and a digit, outside the others.
    ("word", r"[A-Za-z0-9+_=-]{24,}", 0, 24),
)
KINDS = [p[0] for p in PATTERNS]
WORD = KINDS.index("word")
MARK = "[SECRET]"


def _matches(text: Column, kind: int) -> Column:
    """Leftmost non-overlapping matches of one kind, each with the gap before it.

    Splitting a text at the matches gives the gaps; their lengths and those of the matches
    add up to places in code points. The last gap has no match and a null size.
    """
    _, pattern, group, least = PATTERNS[kind]
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("size"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def match(m: Column, i: Column) -> Column:
        value = m["value"]
        counts = F.length(value) >= least
        if kind == WORD:
            counts = counts & value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")
        return F.struct(F.lit(kind).alias("kind"), i.alias("i"), m["gap"].alias("gap"), m["size"].alias("size"),
                        counts.alias("counts"), F.xxhash64(value).alias("value"))

    none = F.array().cast("array<struct<kind:int,i:int,gap:int,size:int,counts:boolean,value:bigint>>")
    return F.when(text.rlike(pattern), F.transform(parts, match)).otherwise(none)


def find_secrets(
    docs: DataFrame, repository: Column, owner: Column, example_owners: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row for each row of ``docs``: its id, ``key`` (of id and text) and ``spans``, by start and kind.

    A span has ``start``, ``kind``, ``stop`` (code points, end exclusive), the number of
    distinct ``repositories`` and ``owners`` of its value, and ``live``: fewer than
    ``example_owners`` owners have it. Null texts are empty; null owners and repositories
    count as none; repeated rows each get their spans. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), row_key(id_col, text_col).alias("key"),
        repository.alias("repository"), owner.alias("owner"),
        F.concat(*[_matches(text, k) for k in range(len(PATTERNS))]).alias("found")), "secret-candidates")
    so_far = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    stop = F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(so_far).cast("int")
    placed = found.select("row", "repository", "owner", F.inline("found")).select(
        "*", stop.alias("stop")).where("counts").withColumn("start", F.col("stop") - F.col("size"))
    # A word counts only where no match of another kind touches it.
    earlier = (Window.unboundedPreceding, -1)
    before = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(*earlier)
    after = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind")).rowsBetween(*earlier)
    other = F.col("kind") != WORD
    touched = F.coalesce(F.max(F.when(other, F.col("stop"))).over(before) > F.col("start"), F.lit(False)) \
        | F.coalesce(F.min(F.when(other, F.col("start"))).over(after) < F.col("stop"), F.lit(False))
    spans = placed.withColumn("touched", touched).where(other | ~F.col("touched"))
    spread = spans.groupBy("value").agg(
        F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners"))
    judged = spans.join(spread, "value").withColumn("live", F.col("owners") < example_owners).where(other | F.col("live"))
    per_row = judged.groupBy("row").agg(F.sort_array(F.collect_list(
        F.struct("start", "kind", "stop", "repositories", "owners", "live"))).alias("spans"))
    empty = F.array().cast(per_row.schema["spans"].dataType)
    return found.select("row", "doc_id", "key").join(per_row, "row", "left").select(
        "doc_id", "key", F.coalesce("spans", empty).alias("spans"))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of what the patterns find, and all spans.

    A document is its own repository, and its source is the owner.
    """
    found = find_secrets(documents(spark, data_dir), F.col("doc_id"), F.col("source"))
    base = F.filter("spans", lambda s: s["kind"] != WORD)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(WORD)]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def redact(docs: DataFrame, repository: Column, owner: Column, example_owners: int = 3,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every live secret replaced by ``[SECRET]``; examples that many owners copy stay.

    Only texts that match a pattern meet their spans; all others pass through as they are.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    suspect = reduce(lambda a, b: a | b, [text.rlike(p[1]) for p in PATTERNS])
    live = find_secrets(docs.where(suspect), repository, owner, example_owners, id_col, text_col).select(
        "key", F.filter("spans", lambda s: s["live"]).alias("_spans")).where("size(_spans) > 0").dropDuplicates(["key"])
    joined = docs.where(suspect).withColumn("key_of_row", row_key(id_col, text_col)).join(
        live.withColumnRenamed("key", "key_of_row"), "key_of_row", "left")
    # The parts between spans, in order; a span that begins inside an earlier one only moves its end.
    cut = F.aggregate(
        F.sort_array(F.coalesce("_spans", F.array().cast(live.schema["_spans"].dataType))),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda s, m: F.struct(
            F.greatest(s["at"], m["stop"]).alias("at"),
            F.when(m["start"] >= s["at"], F.concat(s["parts"], F.array(
                F.substring(text, s["at"] + 1, m["start"] - s["at"]), F.lit(MARK)))).otherwise(s["parts"]).alias("parts")),
        lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    changed = joined.withColumn(text_col, F.when(F.col("_spans").isNotNull(), cut).otherwise(F.col(text_col)))
    return docs.where(~suspect).unionByName(changed.select(*docs.columns))
