"""Near-duplicate embeddings by product quantisation, with every link found.

Unit vectors lie in coarse inverted lists, each under its nearest centroid. What remains after
the centroid is cut into subspaces and stored as one code byte for each. A vector looks into its
own list and those whose border, the plane midway between two centroids, is near. Where two
linked vectors lie in different lists, one of them is at most half the link's length from the
border, so looking that far finds every link. In a list, distances to codes come from a table of
subspace distances. A code's own error is known, so a code that is too far even without its
error cannot be a link; for the rest the exact cosine decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.components import components
from cohortlens.llm.storage import stored

REACH = 0.5  # of a link's greatest length; the least that finds every link
SAMPLE = 20_000  # vectors that centroids and codes are fitted on; all vectors are indexed
MOST_LISTS = 4096
SUBSPACES, CODES = 8, 64
BLOCK = 4096  # vectors of a list that one group holds


def _means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centroids of ``points`` by Lloyd's algorithm from a seeded start; an empty cluster keeps its centroid."""
    centres = points[np.random.default_rng(11).choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = _squares(points, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        n = np.bincount(nearest, minlength=len(centres))
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` and ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


@dataclass
class Index:
    """Coarse centroids, and for each subspace its columns and code words."""

    centres: np.ndarray
    columns: list[np.ndarray]
    words: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Index:
        centres = _means(sample, lists)
        rest = sample - centres[_squares(sample, centres).argmin(1)]
        columns = [c for c in np.array_split(np.arange(sample.shape[1]), SUBSPACES) if len(c)]
        return cls(centres, columns, [_means(rest[:, c], CODES) for c in columns])

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, code and the code's error of each vector."""
        home = _squares(vectors, self.centres).argmin(1)
        rest = vectors - self.centres[home]
        code = np.stack([_squares(rest[:, c], w).argmin(1) for c, w in zip(self.columns, self.words)], 1).astype(np.uint8)
        decoded = np.concatenate([w[code[:, i]] for i, w in enumerate(self.words)], 1)
        return home, code, np.sqrt(((rest - decoded) ** 2).sum(1))

    def probes(self, vectors: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's own list and all whose border is within ``reach``: the vector's index and the list."""
        far = _squares(vectors, self.centres)
        home = far.argmin(1)
        apart = np.sqrt(_squares(self.centres, self.centres))[home]
        to_plane = (far - far.min(1)[:, None]) / np.maximum(2 * apart, 1e-12)
        return np.nonzero((to_plane <= reach) | (np.arange(len(self.centres)) == home[:, None]))

    def reaches(self, vectors: np.ndarray, home: int, lists: np.ndarray, reach: float) -> np.ndarray:
        """Whether each of the ``vectors`` of list ``home`` probes the list beside it."""
        other, own = self.centres[lists], self.centres[home]
        far = ((vectors - other) ** 2).sum(1) - ((vectors - own) ** 2).sum(1)
        return (lists == home) | (far <= 2 * reach * np.sqrt(((other - own) ** 2).sum(1)))

    def distances(self, vectors: np.ndarray, centre: int, code: np.ndarray) -> np.ndarray:
        """Distances of ``vectors`` to the codes of one list, from tables of subspace distances."""
        rest = vectors - self.centres[centre]
        total = np.zeros((len(vectors), len(code)))
        for i, (c, w) in enumerate(zip(self.columns, self.words)):
            total += _squares(rest[:, c], w)[:, code[:, i]]
        return np.sqrt(total)


def _units(column: pd.Series) -> np.ndarray:
    vectors = np.stack(column.to_numpy()).astype(np.float64)
    vectors /= np.abs(vectors).max(1)[:, None]  # so that squares neither vanish nor overflow
    return vectors / np.sqrt((vectors * vectors).sum(1))[:, None]


def _stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between each node and the smallest it is connected to, for the same groups as links ``a``, ``b``."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    low = np.arange(len(nodes))
    while True:
        new = low.copy()
        np.minimum.at(new, x, low[y])
        np.minimum.at(new, y, low[x])
        new = new[new]
        if (new == low).all():
            return nodes, nodes[low]
        low = new


def _links(nodes: DataFrame, n_nodes: int, least: float, share: float) -> DataFrame:
    """For distinct vectors of one length: ``a``, ``b`` connect linked nodes; ``n`` is what ``a`` links to, if given."""
    radius = float(np.sqrt(2 - 2 * least))
    reach = share * radius + 1e-9
    sample = nodes.select("embedding").sample(min(1.0, SAMPLE / n_nodes), 5).toPandas()["embedding"]
    if len(sample) < 2:
        sample = nodes.select("embedding").limit(100).toPandas()["embedding"]
    index = Index.fit(_units(sample), max(1, min(MOST_LISTS, int(n_nodes ** 0.5))))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            home, code, error = index.encode(_units(batch["embedding"]))
            yield pd.DataFrame({"node": batch["node"], "n": batch["n"], "embedding": batch["embedding"], "list": home,
                                "code": [c.tobytes() for c in code], "error": error})

    schema = "node long, n long, embedding array<float>, list int, code binary, error double"
    placed = stored(nodes.select("node", "n", "embedding").mapInPandas(place, schema), "codes")
    blocks = np.ones(len(index.centres), int)
    for r in placed.groupBy("list").count().collect():  # one row a list
        blocks[r["list"]] = -(-r["count"] // BLOCK)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each vector as a member of its list, and as a query in every list in reach; large lists in blocks."""
        for batch in batches:
            own = np.arange(len(batch))
            query, into = index.probes(_units(batch["embedding"]), reach)
            for rows, lists, asks in ((own, batch["list"].to_numpy(), False), (query, into, True)):
                n = blocks[lists]
                rows, lists, of = np.repeat(rows, n), np.repeat(lists, n), np.repeat(n, n)
                other = np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n)
                out = batch.iloc[rows].assign(list=lists, query=asks, home=batch["list"].to_numpy()[rows])
                mine = out["node"].to_numpy() % of
                out["members"], out["queries"] = (other, mine) if asks else (mine, other)
                for at in range(0, len(out), 10_000):
                    yield out.iloc[at:at + 10_000]

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        members, queries = cell[~cell["query"]], cell[cell["query"]]
        out = [pd.DataFrame({"a": [], "b": [], "n": []}, dtype="int64")]
        if len(members) and len(queries):
            code = np.frombuffer(b"".join(members["code"]), np.uint8).reshape(len(members), -1)
            centre = int(cell["list"].iloc[0])
            error, units = members["error"].to_numpy(), _units(members["embedding"])
            names, sizes = members["node"].to_numpy(), members["n"].to_numpy()
            for at in range(0, len(queries), 512):
                part = queries.iloc[at:at + 512]
                asked, own, counts = _units(part["embedding"]), part["node"].to_numpy(), part["n"].to_numpy()
                near = index.distances(asked, centre, code) <= radius + error + 1e-6
                i, j = np.nonzero(near & (own[:, None] != names))
                good = np.concatenate([np.einsum("ij,ij->i", asked[i[s:s + 65536]], units[j[s:s + 65536]]) >= least
                                       for s in range(0, len(i), 65536)] or [np.zeros(0, bool)])
                i, j = i[good], j[good]
                a, b = _stars(own[i], names[j])
                out.append(pd.DataFrame({"a": a, "b": b, "n": 0}))
                # A member that does not look into the query's list learns of the link here.
                alone = np.concatenate([~index.reaches(units[j[s:s + 65536]], centre, part["home"].to_numpy()[i[s:s + 65536]], reach)
                                        for s in range(0, len(i), 65536)] or [np.zeros(0, bool)])
                for node, n in ((own, np.bincount(i, sizes[j], len(part))),
                                (names, np.bincount(j[alone], counts[i[alone]], len(members)))):
                    out.append(pd.DataFrame({"a": node[n > 0], "b": node[n > 0], "n": n[n > 0].astype("int64")}))
        return pd.concat(out)

    dealt = placed.mapInPandas(deal, schema + ", query boolean, home int, members int, queries int")
    return stored(dealt.groupBy("list", "members", "queries").applyInPandas(compare, "a long, b long, n long"), "near")


def near_vectors(vectors: DataFrame, least: float = 0.95, reach: float = REACH, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's number of links (cosine ``least`` or more) and the group that links connect it to.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id reached, its own included) and ``kept``.
    Null vectors, zero vectors and those with null or non-finite components link with nothing,
    nor do vectors of different lengths. Equal vectors are compared as one and counted each.
    Repeated ids are vectors of their own; null ids are never the smallest unless alone. An
    empty table gives an empty result.
    """
    value = F.col(vector_col).cast("array<float>")
    size = F.aggregate(value, F.lit(0.0), lambda s, x: s + F.abs(x).cast("double"))
    good = F.coalesce((size > 0) & (size < float("inf")), F.lit(False))
    rows = stored(vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.when(good, value).alias("embedding"),
        F.when(good, F.xxhash64(value)).alias("h"), F.when(good, F.xxhash64(F.lit(1), value)).alias("g")), "vectors")
    nodes = stored(rows.where("h is not null").groupBy("h", "g").agg(
        F.min("vec_id").alias("low"), F.count("*").alias("n"), F.any_value("embedding").alias("embedding")).withColumn(
        "node", F.monotonically_increasing_id()), "nodes")
    links = [_links(nodes.where(F.size("embedding") == r.length), r["count"], least, reach)
             for r in nodes.groupBy(F.size("embedding").alias("length")).count().collect()]  # one row a length
    found = links[0] if links else rows.sparkSession.createDataFrame([], "a long, b long, n long")
    for more in links[1:]:
        found = found.unionByName(more)
    counts = found.where("n > 0").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    roots = components(found.where("n = 0").select("a", "b"))
    joined = stored(nodes.drop("embedding").join(counts, "node", "left").join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")), "grouped")
    low = joined.groupBy("root").agg(F.min("low").alias("component_id"))
    known = joined.join(low, "root").select("h", "g", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.drop("embedding").join(known, ["h", "g"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 or more."""
    return near_vectors(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
