"""Exact nearest neighbours by inner product, as a join of matrix blocks.

Vectors are packed into blocks of int8 components with one scale for each vector. Every
tile (a block of queries and a block of candidates) is one matrix product, which gives
approximate products with a bound on their quantisation error. Candidates whose upper
bound reaches the k-th best lower bound survive and are computed again from the original
components in double precision; a heap keeps each tile's best, and the tiles' lists
are merged by query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairscore.llm.common import stored

BLOCK_ROWS = 8_192
QUERY_ROWS = 1_024


def usable(vector: Column | str) -> Column:
    """Whether a vector has only finite components, and one that isn't zero."""
    column = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def _packed(rows: DataFrame, most: int) -> DataFrame:
    """``block, size, ids, vectors``: blocks of about ``most`` rows of equal length, dealt by a hash of the id."""
    blocks = max(1, -(-rows.count() // most))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({
            "block": [group["block"].iloc[0]], "size": [group["size"].iloc[0]],
            "ids": [group["id"].to_numpy(np.int64).tobytes()],
            "vectors": [np.stack(group["vector"].to_numpy()).astype(np.float64).tobytes()]})

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    return stored(dealt.groupBy("block", "size").applyInPandas(pack, "block int, size int, ids binary, vectors binary"),
                  "vector-blocks")


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 components, the scale of each row, and the length of what rounding has cut off."""
    scale = np.abs(vectors).max(axis=1) / 127
    small = np.rint(vectors / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(vectors - small * scale[:, None], axis=1)


def tile_best(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray,
              k: int) -> Iterator[tuple[int, int, float]]:
    """``query id, row id, product`` of each query's ``k`` best rows other than itself."""
    q, q_scale, q_lost = quantised(queries)
    r, r_scale, r_lost = quantised(rows)
    # Whole numbers below 2^24 are exact in float32, for which the product is fastest.
    near = (q.astype(np.float32) @ r.T.astype(np.float32)) * (q_scale[:, None] * r_scale)
    lengths = np.linalg.norm(rows, axis=1)
    for i, query_id in enumerate(query_ids):
        # |q.r - q'.r'| <= |q - q'| |r| + |q'| |r - r'|, and some room for rounding of the bound itself.
        bound = (q_lost[i] * lengths + (np.linalg.norm(queries[i]) + q_lost[i]) * r_lost) * (1 + 1e-6) + 1e-6 * np.abs(near[i])
        others = np.flatnonzero(row_ids != query_id)
        if len(others) > k:
            low = (near[i] - bound)[others]
            others = others[(near[i] + bound)[others] >= np.partition(low, len(low) - k)[len(low) - k]]
        exact = (rows[others] * queries[i]).sum(axis=1)
        best = heapq.nsmallest(k, zip(-exact, row_ids[others].tolist()))
        yield from ((int(query_id), row_id, -score) for score, row_id in best)


def nearest(rows: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, id_col, score``: each query's ``k`` nearest rows, nearest first.

    Ties go to the smaller id. A query isn't its own neighbour. Rows and queries take no part if their
    id is NULL or their vector is NULL, zero or has a NULL or non-finite component, and only
    vectors of equal length are compared. Rows that repeat an id count once, with the first vector in
    the vectors' own order.
    """
    def clean(table: DataFrame) -> DataFrame:
        return (table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
                .where(F.col("id").isNotNull() & usable("vector"))
                .groupBy("id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tile in batch.itertuples():
                found = tile_best(np.frombuffer(tile.q_vectors).reshape(-1, tile.size), np.frombuffer(tile.q_ids, np.int64),
                                  np.frombuffer(tile.vectors).reshape(-1, tile.size), np.frombuffer(tile.ids, np.int64), k)
                yield pd.DataFrame(found, columns=["query_id", "id", "score"])

    blocks = _packed(clean(rows), BLOCK_ROWS)
    asked = _packed(clean(queries), QUERY_ROWS).select(
        "size", F.col("block").alias("q_block"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
    # One row for each tile; the stated queries meet every block of rows.
    tiles = (blocks.select("size", "block").join(asked.select("size", "q_block"), "size")
             .join(blocks, ["size", "block"]).join(asked, ["size", "q_block"])
             .repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "block", "q_block"))
    found = tiles.select("size", "ids", "vectors", "q_ids", "q_vectors").mapInPandas(
        compare, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
