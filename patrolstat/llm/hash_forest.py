"""Nearest neighbours through a forest of hash prefixes.

Rows are dealt into blocks. In each block every tree gives each vector a hash
string of 32 random-hyperplane bits and keeps the strings in a sorted array,
which is a prefix tree laid flat. A query descends to the longest prefix it
shares with any string, then all trees ascend together, one bit at a time.
Each step adds the vectors that share the shorter prefix and measures them
exactly. The ascent ends once a vector as near as the current k-th neighbour
would have been met with probability ``confidence``; so clustered data stop
early and structureless data are searched widely, with the same recall.

Vectors that are null, all zeros, or hold null or non-finite components take
no part. A query has as many neighbours as there are candidates, if fewer than
k; its own id is never one of them. Repeated ids count once. Vectors are only
compared with others of the same length.

An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.sources.tables import read_table

BITS = 32
TREES = 24
NEIGHBOURS = 10
CONFIDENCE = 0.97
ROW_BLOCKS = 64
MAX_BLOCK_ROWS = 1 << 17
QUERY_BLOCK_ROWS = 4096


def usable(vector: Column) -> Column:
    """True for vectors with only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Forest:
    """Sorted hash strings of a block's vectors, one array for each tree."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.centre = vectors.mean(axis=0)
        planes = np.random.default_rng(len(self.centre)).normal(size=(TREES, len(self.centre), BITS))
        self.planes = planes
        hashes = self.hashes(vectors)
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, axis=1)

    def hashes(self, vectors: np.ndarray) -> np.ndarray:
        weights = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
        return np.stack([((vectors - self.centre) @ p > 0) @ weights for p in self.planes])

    def search(self, query: np.ndarray, hashes: np.ndarray, allowed: np.ndarray, ids: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of the k nearest allowed vectors found, nearest first, ties to smaller ids."""
        met = ~allowed
        rows, distances = np.zeros(0, np.int64), np.zeros(0)
        for depth in range(self.longest_match(hashes), -1, -1):
            low = hashes >> (BITS - depth) << (BITS - depth)
            found = [own[np.searchsorted(keys, a) : np.searchsorted(keys, a + (1 << (BITS - depth)))]
                     for own, keys, a in zip(self.order, self.sorted, low)]
            new = np.zeros(len(met), bool)
            new[np.concatenate(found)] = True
            new = np.flatnonzero(new & ~met)
            met[new] = True
            rows = np.append(rows, new)
            distances = np.append(distances, np.sqrt(((self.vectors[new] - query) ** 2).sum(axis=1)))
            best = np.lexsort((ids[rows], distances))[:k]
            rows, distances = rows[best], distances[best]
            if len(rows) == k and self.seen_nearer(query, rows[-1], depth) >= CONFIDENCE:
                break
        return rows, distances

    def longest_match(self, hashes: np.ndarray) -> int:
        """Most leading bits that the query shares with a string of any tree."""
        longest = 0
        for keys, own in zip(self.sorted, hashes):
            at = np.searchsorted(keys, own)
            near = keys[max(0, at - 1) : at + 1]
            longest = max(longest, *(BITS - int(x).bit_length() for x in near ^ own))
        return longest

    def seen_nearer(self, query: np.ndarray, row: int, depth: int) -> float:
        """Chance that a vector at this row's angle shares ``depth`` bits with the query in some tree."""
        a, b = query - self.centre, self.vectors[row] - self.centre
        norm = np.sqrt((a @ a) * (b @ b))
        same = 1 - np.arccos(np.clip(a @ b / norm, -1, 1)) / np.pi if norm else 0.0
        return 1 - (1 - same**depth) ** TREES


def search_block(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The k nearest rows of one block for each query of one block."""
    found: list[tuple] = []
    if rows.num_rows and queries.num_rows:
        ids = rows.column("vec_id").to_numpy()
        vectors = np.array(rows.column("vector").to_pylist(), np.float64)
        wanted = np.array(queries.column("vector").to_pylist(), np.float64)
        forest = Forest(vectors)
        for query_id, query, hashes in zip(queries.column("vec_id").to_pylist(), wanted, forest.hashes(wanted).T):
            best, distances = forest.search(query, hashes, ids != query_id, ids, k)
            found += zip([query_id] * len(best), ids[best].tolist(), distances.tolist())
    columns = list(zip(*found)) or [[], [], []]
    kinds = (pa.int64(), pa.int64(), pa.float64())
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest rows of ``vectors`` (vec_id, embedding) for each query row.

    Every block of queries meets every block of rows; each pair of blocks is
    one task-sized group that returns at most k rows a query.
    """
    good = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("is_query"))
    good = good.dropDuplicates(["vec_id"]).withColumn("dim", F.size("vector"))
    size = good.agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries")).first()
    n_rows = max(ROW_BLOCKS, -(-size["rows"] // MAX_BLOCK_ROWS))
    n_queries = max(1, -(-size["queries"] // QUERY_BLOCK_ROWS))

    def blocks(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    own = F.pmod(F.xxhash64("vec_id"), F.lit(n_rows)).cast("int")
    rows = good.select("dim", own.alias("row_block"), blocks(n_queries).alias("query_block"), "vec_id", "vector")
    asked = F.pmod(F.xxhash64("vec_id"), F.lit(n_queries)).cast("int")
    queries = good.where("is_query").select("dim", blocks(n_rows).alias("row_block"), asked.alias("query_block"),
                                            "vec_id", "vector")
    keys = ["dim", "row_block", "query_block"]
    found = rows.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(
        lambda a, b: search_block(a, b, k), "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.select("query_id", F.row_number().over(nearest).alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
