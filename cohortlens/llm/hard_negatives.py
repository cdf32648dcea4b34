"""Hard negatives by inner product, searched in R-trees packed by sort-tile-recursive.

Rows are cut into slabs by their first component, one task each; inside a slab they are sorted and cut
again by one component after another, until a leaf is small. Every box of the tree holds the least and
greatest value of each component, which bound the inner product of an anchor with any row inside.
A search opens boxes in order of their upper bound. It passes over boxes whose bounds lie outside
every score window, and stops where the bound is below the last of the rows found so far.

Anchors meet slabs in blocks, so no task holds more than a slab and a block, and only the best rows of
each pair of them are shuffled on. Vectors are integers; scores and ties are therefore exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.storage import stored

SLAB = 8192  # rows of one tree, about
BLOCK = 1024  # anchors that meet a slab in one task
LEAF = 256
FAN = 8  # boxes that a box above them holds
MOST = 2**53  # greatest score that a double holds exactly


def packed(vectors: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """Row numbers of each leaf: slabs by the most spread component, each cut in turn by the next."""
    by_spread = np.argsort(-vectors.astype(float).std(0), kind="stable")

    def cut(rows: np.ndarray, depth: int) -> Iterator[np.ndarray]:
        leaves = -(-len(rows) // leaf)
        if leaves <= 1 or depth == len(by_spread):
            yield from (rows[at:at + leaf] for at in range(0, len(rows), leaf))
            return
        slabs = int(np.ceil(leaves ** (1 / (len(by_spread) - depth)) - 1e-9))
        size = leaf * -(-leaves // slabs)
        order = rows[np.argsort(vectors[rows, by_spread[depth]], kind="stable")]
        for at in range(0, len(order), size):
            yield from cut(order[at:at + size], depth + 1)

    return list(cut(np.arange(len(vectors)), 0))


class Tree:
    """Boxes over ``vectors``; ``levels`` go from the leaves to the root."""

    def __init__(self, vectors: np.ndarray, leaf: int = LEAF):
        self.leaves = packed(vectors, leaf)
        low = np.stack([vectors[r].min(0) for r in self.leaves])
        high = np.stack([vectors[r].max(0) for r in self.leaves])
        self.levels = [(low, high)]
        while len(low) > 1:
            cuts = np.arange(0, len(low), FAN)
            low, high = np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)
            self.levels.append((low, high))

    def bounds(self, anchors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each level, the least and greatest score that each anchor can have with a row of each box."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return [(up @ low.T + down @ high.T, up @ high.T + down @ low.T) for low, high in self.levels]


def best_rows(
    tree: Tree, vectors: np.ndarray, ids: np.ndarray, anchor: np.ndarray, bounds: list[tuple[np.ndarray, np.ndarray]],
    allowed: np.ndarray, windows: np.ndarray, k: int,
) -> list[np.ndarray]:
    """For each of the ``windows`` (least and greatest score), its first ``k`` allowed rows by score, then smaller id.

    ``ids`` break ties; ``bounds`` are those of this anchor, one pair of arrays a level.
    """
    rows = [np.empty(0, int) for _ in windows]
    scores = [np.empty(0, windows.dtype) for _ in windows]
    least = windows[:, 0].copy()  # rises to the last score found once a window has k rows

    def wanted(level: int, box: int) -> bool:
        low, high = bounds[level][0][box], bounds[level][1][box]
        return bool(((high >= least) & (low <= windows[:, 1])).any())

    top = len(tree.levels) - 1
    queue = [(-bounds[top][1][0], top, 0)]
    while queue:
        _, level, box = heapq.heappop(queue)
        if not wanted(level, box):  # the bounds may have risen since it was queued
            continue
        if level:
            for child in range(box * FAN, min(box * FAN + FAN, len(bounds[level - 1][0]))):
                if wanted(level - 1, child):
                    heapq.heappush(queue, (-bounds[level - 1][1][child], level - 1, child))
            continue
        leaf = tree.leaves[box]
        found = (vectors[leaf] @ anchor).astype(windows.dtype)
        near = allowed[leaf] & (found >= least.min()) & (found <= windows[:, 1].max())
        leaf, found = leaf[near], found[near]
        if not len(leaf):
            continue
        for w, (_, most) in enumerate(windows):
            fits = (found >= least[w]) & (found <= most)
            if fits.any():
                r, s = np.concatenate([rows[w], leaf[fits]]), np.concatenate([scores[w], found[fits]])
                first = np.lexsort((ids[r], -s))[:k]
                rows[w], scores[w] = r[first], s[first]
                if len(first) == k:
                    least[w] = max(least[w], scores[w][-1])
    return rows


def _search(slabs: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The best ``k`` rows of every slab for each anchor and each of its ``windows`` of scores.

    ``slabs``: ``slab``, ``row``, ``id``, ``label``, ``vector``. ``anchors``: the same without the slab, with
    ``windows``, an array of ``number``, ``least`` and ``most``. Returns ``anchor`` (a row), ``number``, ``row``, ``id``, ``score``.
    """
    n_blocks = -(-anchors.count() // BLOCK)
    block = F.pmod(F.xxhash64("row"), F.lit(max(n_blocks, 1))).cast("int")
    blocks = F.explode(F.sequence(F.lit(0), F.lit(max(n_blocks, 1) - 1)))
    into = slabs.select(F.col("slab").alias("into")).distinct().withColumn("block", blocks)  # a row a slab and block
    asked = anchors.withColumn("block", block).join(into, "block")
    schema = "anchor long, number int, row long, id long, score long"

    def search(held: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        for length, part in held.groupby(held["vector"].map(len)):
            own = asking[asking["vector"].map(len) == length]
            if not len(own):
                continue
            vectors, of = np.stack(part["vector"]), np.stack(own["vector"])
            exact = float(np.abs(vectors).max()) * float(np.abs(of).max()) * length < MOST
            kind = float if exact else object  # whole numbers of any size
            vectors, of = vectors.astype(kind), of.astype(kind)
            tree = Tree(vectors)
            bounds = tree.bounds(of)
            rows, ids, labels = part["row"].to_numpy(), part["id"].to_numpy(), part["label"].to_numpy()
            for i, (row, label, windows) in enumerate(zip(own["row"], own["label"], own["windows"])):
                allowed = (labels == label) & (rows != row) if same_label else labels != label
                spans = np.array([[w["least"], w["most"]] for w in windows], dtype=float if exact else np.int64)
                here = [(low[i], high[i]) for low, high in bounds]
                for w, found in zip(windows, best_rows(tree, vectors, ids, of[i], here, allowed, spans, k)):
                    for r in found:
                        out.append((row, w["number"], rows[r], ids[r], int(vectors[r] @ of[i])))
        return pd.DataFrame(out, columns=["anchor", "number", "row", "id", "score"])

    dealt = slabs.withColumn("block", blocks)
    return dealt.groupBy("slab", "block").cogroup(asked.groupBy("into", "block")).applyInPandas(search, schema)


def _first(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of all slabs, numbered from 1 in ``rank``."""
    order = Window.partitionBy("anchor", "number").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def quantised(vector: Column, scale: int) -> Column:
    """``vector`` times ``scale``, rounded down; null if a component is null, not finite, or too large for an integer."""
    value = lambda x: F.floor(x.cast("double") * scale)
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < 2**31, F.lit(False)))
    return F.when(fits, F.transform(vector, lambda x: value(x).cast("long")))


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, closeness: int = 80,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "vector",
) -> DataFrame:
    """Rows of another label that score nearly as high with an anchor as its positives do.

    ``anchor`` tells which rows are anchors. An anchor's positives are its first other rows of the same label.
    Its negatives for a positive are the first rows of other labels that score at most as high, and at least
    ``closeness`` percent of that. Scores are inner products of integer vectors and must fit in a long; ties
    go to the smaller id. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null id, label, vector or component take no part, nor do empty vectors; vectors of different
    lengths have no score. Rows that share an id are rows of their own. Other columns are left out.
    An empty table, or one without anchors, gives an empty result.
    """
    vector = F.col(vector_col).cast("array<long>")
    whole = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), vector.alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("asks")).where(
        "id is not null and label is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
    rows = stored(whole.withColumn("row", F.monotonically_increasing_id()), "labelled-vectors")
    n_slabs = max(1, -(-rows.count() // SLAB))
    # The id splits a value that many rows share.
    slabs = stored(rows.drop("asks").repartitionByRange(n_slabs, F.col("vector")[0], F.col("id"), F.col("row")).withColumn(
        "slab", F.spark_partition_id()), "slabs")
    anchors = rows.where("asks").drop("asks")

    any_score = F.struct(F.lit(0).alias("number"), F.lit(-(2**62)).alias("least"), F.lit(2**62).alias("most"))
    pairs = stored(_first(_search(slabs, anchors.withColumn("windows", F.array(any_score)), True, positives), positives).select(
        "anchor", F.col("rank").alias("number"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # The least whole number of at least that share; a positive below zero has an empty window.
    least = F.ceil(F.col("positive_score").cast("decimal(38,0)") * closeness / 100).cast("long")
    windows = pairs.groupBy(F.col("anchor").alias("row")).agg(F.collect_list(F.struct(
        "number", least.alias("least"), F.col("positive_score").alias("most"))).alias("windows"))
    found = _first(_search(slabs, anchors.join(windows, "row"), False, negatives), negatives)
    return found.withColumnRenamed("id", "negative_id").join(pairs, ["anchor", "number"]).join(
        anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score"))
