"""Mix sources to target weights: whole blocks of tokens, apportioned by highest quotients.

A source's target is a number of words. Each source is cut into shards of bounded size, and a
shard into blocks of equal length. Sainte-Laguë apportionment gives every shard a whole
number of blocks: the next block always goes to the shard with the highest quotient of its
target and 2 n + 1, where n is the number of blocks it has. A shard lays its documents
out in an order that the seed fixes and takes its blocks from the start, and again from the
start where it needs more than it has.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.storage import BLANKS, documents, row_key

SHARD_ROWS = 4_000


def word_count(text: Column) -> Column:
    """Number of words between blanks; a null text has none."""
    inner = F.btrim(text, F.lit(BLANKS))
    return F.when(F.coalesce(inner, F.lit("")) == "", 0).otherwise(F.size(F.split(inner, "[ \\t-\\r]+"))).cast("long")


def targets(sizes: dict, weights: Iterable[float], share: float = 1.5, repeats: float = 2.0) -> dict:
    """Words each source should give: ``share`` of all words, dealt by weight and capped at ``repeats`` times its size.

    Sources come in the order of ``sizes``, and weights repeat in turn. What a cap leaves over
    goes to the others by weight, until none is above its cap.
    """
    weights = list(weights)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sizes)}
    left, open_sources, out = share * sum(sizes.values()), [s for s in sizes if sizes[s] > 0], dict.fromkeys(sizes, 0.0)
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if weight[s] * level >= repeats * sizes[s]]
        for s in full or open_sources:
            out[s] = repeats * sizes[s] if full else weight[s] * level
        left -= sum(out[s] for s in full)
        open_sources = [s for s in open_sources if s not in full] if full else []
    return out


def apportion(claims: dict, seats: int, most: dict) -> dict:
    """Sainte-Laguë: seats go one by one to the highest quotient claim / (2 n + 1), and none has more than ``most``.

    Seats that the quotients give in any case are given at once; the rest come from a heap.
    Equal quotients go to the claim that comes first.
    """
    total = sum(claims.values())
    if not total or seats <= 0:
        return dict.fromkeys(claims, 0)
    # With quotients above this bound fewer than ``seats`` are given: sum(c / b / 2 + 1/2) <= seats.
    bound = total / max(1e-9, 2 * seats - len(claims)) if 2 * seats > len(claims) else float("inf")
    given = {k: min(most[k], int((c / bound + 1) // 2)) for k, c in claims.items()}
    order = {k: i for i, k in enumerate(claims)}
    heap = [(-claims[k] / (2 * n + 1), order[k], k) for k, n in given.items() if n < most[k] and claims[k] > 0]
    heapq.heapify(heap)
    for _ in range(seats - sum(given.values())):
        if not heap:
            break
        _, i, k = heapq.heappop(heap)
        given[k] += 1
        if given[k] < most[k]:
            heapq.heappush(heap, (-claims[k] / (2 * given[k] + 1), i, k))
    return given


def mix(
    docs: DataFrame, source: Column, key: Column, size: Column, weights: Iterable[float] = (3, 1, 2), share: float = 1.5,
    repeats: int = 2, block: int = 16, seed: int = 7, shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """``docs`` with what the mix takes of each row, in words.

    Adds ``mix_size``, ``mix_source_size`` and ``mix_target`` of the row's source, and ``mix_taken``: whole
    takes of the row, then its first words for what is left. ``key`` fixes the row's place, so
    reruns agree.

    Sources are ordered by code point, null last, and weights repeat over them. Sources and
    shards are few (a shard holds about ``shard_rows`` rows), so their sizes are gathered; documents
    never are. Rows of size 0 are not taken; repeated rows are rows of their own; an empty table
    gives an empty result.
    """
    sized = docs.withColumns({"mix_size": size, "mix_source": source, "mix_key": F.xxhash64(key, F.lit(seed))})
    by_source = {r.mix_source: r for r in sized.groupBy("mix_source").agg(F.sum("mix_size").alias("size"), F.count("*").alias("n")).collect()}
    sources = sorted(by_source, key=lambda s: (s is None, s or ""))
    wanted = targets({s: by_source[s].size for s in sources}, weights, share, repeats)
    spark = docs.sparkSession
    table = spark.createDataFrame(
        [(s, -(-by_source[s].n // shard_rows), by_source[s].size, float(wanted[s])) for s in sources],
        "mix_source string, mix_shards long, mix_source_size long, mix_target double")
    known = _same_source(sized, table, []).withColumn("mix_shard", F.pmod("mix_key", "mix_shards"))
    shards = sorted(known.groupBy("mix_source", "mix_shard").agg(F.sum("mix_size").alias("size")).collect(),
                    key=lambda r: (r.mix_source is None, r.mix_source or "", r.mix_shard))
    words = {(r.mix_source, r.mix_shard): r.size for r in shards}
    claims = {k: wanted[k[0]] * n / max(1, by_source[k[0]].size) for k, n in words.items()}
    blocks = apportion(claims, round(sum(wanted.values()) / block), {k: -(-repeats * n // block) for k, n in words.items()})
    quotas = spark.createDataFrame(
        [(*k, words[k], min(blocks[k] * block, repeats * words[k])) for k in words],
        "mix_source string, mix_shard long, mix_shard_size long, mix_words long")
    in_turn = Window.partitionBy("mix_source", "mix_shard").orderBy("mix_key").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("mix_size").over(in_turn), F.lit(0))
    placed = _same_source(known.withColumn("mix_before", before), quotas, ["mix_shard"])
    shard_size = F.greatest("mix_shard_size", F.lit(1))
    rounds = F.floor(F.col("mix_words") / shard_size)
    rest = F.greatest(F.lit(0), F.least("mix_size", F.col("mix_words") - rounds * shard_size - F.col("mix_before")))
    return placed.withColumn("mix_taken", (rounds * F.col("mix_size") + rest).cast("long")).select(
        *docs.columns, "mix_size", "mix_source_size", "mix_target", "mix_taken")


def _same_source(left: DataFrame, right: DataFrame, also: list[str]) -> DataFrame:
    """Joins a small table on the source, null included, and on the columns ``also``."""
    other = right.withColumnsRenamed({c: f"{c}_right" for c in ["mix_source", *also]})
    on = left["mix_source"].eqNullSafe(other["mix_source_right"])
    for c in also:
        on &= left[c] == other[f"{c}_right"]
    return left.join(other, on).drop("mix_source_right", *[f"{c}_right" for c in also])


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that a mix of all sources takes."""
    docs = documents(spark, data_dir)
    rows = docs.select("doc_id", "source", row_key("doc_id", "text").alias("key"), word_count(F.col("text")).alias("size"))
    mixed = mix(rows, F.col("source"), F.col("key"), F.col("size"))
    return mixed.select("doc_id", "size", F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
                        F.col("mix_taken").alias("taken"))


def mixed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` as the mix takes them: repeated, cut after the last word taken, or left out."""
    mixed = mix(docs, F.col(source_col), row_key(id_col, text_col), word_count(F.col(text_col))).where("mix_taken > 0")
    whole, rest = F.floor(F.col("mix_taken") / F.col("mix_size")), F.col("mix_taken") % F.col("mix_size")
    takes = F.concat(F.array_repeat("mix_size", whole.cast("int")), F.when(rest > 0, F.array(rest)).otherwise(F.array()))
    taken = mixed.withColumn("mix_take", F.explode(takes))
    first = F.regexp_extract(text_col, "^[ \\t-\\r]*", 0)
    words = F.slice(F.split(F.btrim(F.col(text_col), F.lit(BLANKS)), "(?<=[ \\t-\\r])(?=[^ \\t-\\r])"), F.lit(1), F.col("mix_take").cast("int"))
    cut = F.when(F.col("mix_take") < F.col("mix_size"), F.concat(first, F.array_join(words, ""))).otherwise(F.col(text_col))
    return taken.withColumn(text_col, cut).select(*docs.columns)
