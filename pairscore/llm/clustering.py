"""Exact k-means in whole numbers, with the Shallot search for the nearest centroid.

Every vector remembers its nearest and second-nearest centroid, with a bound on how far it is from
the first and from all others. Centroids that moved little leave most bounds apart, and such a
vector keeps its cluster unseen. For the rest, the search starts from the closer of the two
remembered centroids and walks along that one's neighbours, nearest first. No neighbour beyond the
distance to the start plus the distance to the second-best so far can be among the best two,
so the ball shrinks with every better one found. What lies inside is compared in whole numbers.

Vectors travel in blocks, in the partitions that they were read in. Between rounds, a block is
written with its bounds and its sums by cluster; only these sums, of which there are as
many as centroids have components, come to the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.llm.common import stored

CLUSTERS = 40
ROUNDS = 5
#: Room for rounding in the bounds, which only decide what is compared exactly.
ROOM = 1e-9
#: Squared distances of vectors below this size fit 64 bits, up to 1,024 components.
LARGEST = 1 << 25
BLOCK = "ids binary, vectors binary, first binary, second binary, near binary, far binary, sizes array<long>, sums array<long>"


def whole_vectors(vectors: pd.Series, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down."""
    whole = np.floor(np.stack(vectors.to_numpy()).astype(np.float64) * scale)
    if np.abs(whole).max() >= LARGEST:
        raise ValueError(f"a component times {scale} reaches {LARGEST}, too large for exact distances in 64 bits")
    return whole.astype(np.int32)


def squares(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The squared distance of each vector to the centroid beside it."""
    apart = vectors.astype(np.int64) - centroids
    return np.einsum("ij,ij->i", apart, apart)


class Shallot:
    """The search for the two nearest of some centroids. Ties go to the smaller number."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        apart = centroids[:, None, :] - centroids
        self.gaps = np.sqrt((apart * apart).sum(axis=2).astype(np.float64))
        self.neighbours = np.argsort(self.gaps, axis=1, kind="stable")

    def best_two(self, vectors: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
        """``first, second`` and their squared distances, starting from any two different centroids for each vector."""
        d1, d2 = squares(vectors, self.centroids[first]), squares(vectors, self.centroids[second])
        swap = (d2 < d1) | ((d2 == d1) & (second < first))
        first, second = np.where(swap, second, first), np.where(swap, first, second)
        d1, d2 = np.where(swap, d2, d1), np.where(swap, d1, d2)
        start, from_start = first.copy(), np.sqrt(d1.astype(np.float64))
        for centre in np.unique(start):
            open_ = np.flatnonzero(start == centre)
            for other in self.neighbours[centre]:
                # Neighbours come by distance, so a vector whose ball ends before this one is done.
                reach = (from_start[open_] + np.sqrt(d2[open_].astype(np.float64))) * (1 + ROOM)
                open_ = open_[reach >= self.gaps[centre, other]]
                if not len(open_):
                    break
                new = open_[(first[open_] != other) & (second[open_] != other)]
                d = squares(vectors[new], self.centroids[other])
                best = (d < d1[new]) | ((d == d1[new]) & (other < first[new]))
                next_ = ~best & ((d < d2[new]) | ((d == d2[new]) & (other < second[new])))
                top, late = new[best], new[next_]
                second[top], d2[top], first[top], d1[top] = first[top], d1[top], other, d[best]
                second[late], d2[late] = other, d[next_]
        return first, second, d1, d2


def assigned(vectors: np.ndarray, state: tuple[np.ndarray, ...] | None, search: Shallot, moved: np.ndarray) -> tuple[np.ndarray, ...]:
    """``first, second, near, far`` after the centroids have ``moved`` by so much.

    ``near`` is at least the distance to the first centroid, ``far`` at most that to any other.
    """
    n, k = len(vectors), len(search.centroids)
    if k == 1:
        return np.zeros(n, np.int32), np.zeros(n, np.int32), np.zeros(n), np.full(n, np.inf)
    if state is None:
        first, second = np.zeros(n, np.int32), np.ones(n, np.int32)
        near, far, open_ = np.zeros(n), np.zeros(n), np.arange(n)
    else:
        first, second, near, far = (a.copy() for a in state)
        order = np.argsort(moved)
        others = np.where(np.arange(k) == order[-1], moved[order[-2]], moved[order[-1]])
        near, far = (near + moved[first]) * (1 + ROOM), (far - others[first]) * (1 - ROOM)
        open_ = np.flatnonzero(near >= far)
        near[open_] = np.sqrt(squares(vectors[open_], search.centroids[first[open_]]).astype(np.float64)) * (1 + ROOM)
        open_ = open_[near[open_] >= far[open_]]
    if len(open_):
        a, b, d1, d2 = search.best_two(vectors[open_], first[open_], second[open_])
        first[open_], second[open_] = a, b
        near[open_], far[open_] = np.sqrt(d1.astype(np.float64)) * (1 + ROOM), np.sqrt(d2.astype(np.float64)) * (1 - ROOM)
    return first, second, near, far


def _first_centroids(rows: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors whose seeded hash of the id is smallest; ids that repeat are told apart by their vectors."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = rows.withColumn("digest", digest).orderBy(F.asc_nulls_last("digest"), "vector").limit(k).select("vector")
    return chosen.toPandas()["vector"]


def clusters(rows: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, id_col: str = "vec_id", vector_col: str = "embedding",
             components: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """``id_col, cluster, distance, cluster_inertia, inertia, centroid_sha256``, one row per vector used.

    Only vectors with exactly ``components`` components, all of them finite, take part; a NULL one
    doesn't. Components count as whole numbers, ``floor(scale * x)``. Clusters start at the ``k`` vectors (or
    all, if fewer) with the smallest sha256 of ``seed:id``, and move ``rounds`` times to the rounded-down mean of
    their vectors; an empty one stays. Distances are squared, ties go to the smaller cluster.
    Rows that repeat an id, or have none, are clustered like any other.
    """
    spark = rows.sparkSession
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        (F.size("vector") == components) & finite)
    start = _first_centroids(rows, k, seed)
    out = f"{id_col} long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if start.empty:
        return spark.createDataFrame([], out)
    centroids = whole_vectors(start, scale).astype(np.int64)
    k, moved = len(centroids), np.zeros(len(centroids))

    def vectors_of(block) -> np.ndarray:
        return np.frombuffer(block.vectors, np.int32).reshape(-1, components)

    def state_of(block) -> tuple[np.ndarray, ...]:
        return (np.frombuffer(block.first, np.int32), np.frombuffer(block.second, np.int32),
                np.frombuffer(block.near), np.frombuffer(block.far))

    def packed(ids: bytes, vectors: np.ndarray, state: tuple[np.ndarray, ...]) -> dict:
        sums = np.zeros((k, components), np.int64)
        np.add.at(sums, state[0], vectors)
        return {"ids": ids, "vectors": vectors.tobytes(), **dict(zip(("first", "second", "near", "far"), (a.tobytes() for a in state))),
                "sizes": np.bincount(state[0], minlength=k), "sums": sums.ravel()}

    def first_round(search: Shallot):
        def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    vectors = whole_vectors(batch["vector"], scale)
                    # A missing id is kept apart from all others by its mask.
                    ids = batch["id"].astype("Int64")
                    raw = ids.fillna(0).to_numpy(np.int64).tobytes() + ids.isna().to_numpy(np.uint8).tobytes()
                    yield pd.DataFrame([packed(raw, vectors, assigned(vectors, None, search, None))])
        return work

    def next_round(search: Shallot, moved: np.ndarray):
        def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for block in batch.itertuples():
                    vectors = vectors_of(block)
                    yield pd.DataFrame([packed(block.ids, vectors, assigned(vectors, state_of(block), search, moved))])
        return work

    def last_round(search: Shallot, moved: np.ndarray):
        def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for block in batch.itertuples():
                    vectors, n = vectors_of(block), len(block.vectors) // (4 * components)
                    cluster = assigned(vectors, state_of(block), search, moved)[0]
                    ids = pd.array(np.frombuffer(block.ids[:8 * n], np.int64), "Int64")
                    ids[np.frombuffer(block.ids[8 * n:], bool)] = pd.NA
                    yield pd.DataFrame({"id": ids, "cluster": cluster, "distance": squares(vectors, search.centroids[cluster])})
        return work

    blocks = None
    for _ in range(rounds):
        search = Shallot(centroids)
        blocks = stored(rows.mapInPandas(first_round(search), BLOCK) if blocks is None
                        else blocks.mapInPandas(next_round(search, moved), BLOCK), "cluster-blocks")
        # One row for each component of each centroid, whatever the number of vectors.
        totals = {name: np.array([r["n"] for r in blocks.select(F.posexplode(name).alias("at", "x")).groupBy("at").agg(
            F.sum("x").alias("n")).orderBy("at").collect()], np.int64) for name in ("sizes", "sums")}
        sizes = totals["sizes"][:, None]
        means = totals["sums"].reshape(k, components) // np.maximum(sizes, 1)
        old, centroids = centroids, np.where(sizes > 0, means, centroids)
        moved = np.sqrt(squares(old, centroids).astype(np.float64)) * (1 + ROOM)
    if blocks is None:
        blocks = stored(rows.mapInPandas(first_round(Shallot(centroids)), BLOCK), "cluster-blocks")
    found = stored(blocks.mapInPandas(last_round(Shallot(centroids), moved), "id long, cluster int, distance long"), "clusters")
    digests = [(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    by_cluster = {r["cluster"]: r["n"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    table = spark.createDataFrame([(i, by_cluster.get(i, 0), sum(by_cluster.values()), digest) for i, digest in digests],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(table), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
