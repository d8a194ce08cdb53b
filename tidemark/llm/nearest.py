"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree hashes a vector to a long string of bits, the sides of random
hyperplanes, and keeps the strings in a sorted array.  A query descends each
tree to the vectors with the longest common prefix.  Then it ascends all trees
together, one bit at a time, until enough candidates share the prefix.  Their
exact distances decide.

Vectors are split into blocks of bounded size, each with a forest of its own.
Blocks of queries meet every block of vectors, and only the best of each block
are passed on, so neither side is ever gathered in one place.  The number of
candidates is a share of the block: vectors without any clusters, the hardest
case, need about half of it for nine of ten true neighbours.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

NEIGHBOURS = 10
TREES = 32
BITS = 24
CANDIDATE_SHARE = 0.6
BLOCK_NUMBERS = 2**19  # vector components in a block


class PrefixForest:
    """Sorted hash strings of one block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 1):
        self.centre = vectors.mean(axis=0)
        self.planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1], BITS))
        codes = self.codes(vectors)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=1)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """(tree, vector): the hash string as a number, first bit highest."""
        weights = 1 << np.arange(BITS - 1, -1, -1)
        return np.stack([((vectors - self.centre) @ p > 0) @ weights for p in self.planes])

    def candidates(self, codes: np.ndarray, wanted: int) -> np.ndarray:
        """Places of at least ``wanted`` distinct vectors (or all) with the longest common prefixes."""
        found = np.zeros(self.sorted.shape[1], dtype=bool)
        for left_out in range(BITS + 1):
            low = codes >> left_out << left_out
            for tree, code in enumerate(low.tolist()):
                lo, hi = np.searchsorted(self.sorted[tree], (code, code + (1 << left_out)))
                found[self.order[tree, lo:hi]] = True
            if np.count_nonzero(found) >= wanted:
                break
        return np.flatnonzero(found)


def _search(queries: pd.DataFrame, block: pd.DataFrame, k: int, share: float) -> pd.DataFrame:
    """The best ``k`` of one block for each query."""
    found = []
    if len(queries) and len(block):
        ids = block["vec_id"].to_numpy()
        vectors = np.stack(block["embedding"]).astype(np.float64)
        asked = np.stack(queries["embedding"]).astype(np.float64)
        forest = PrefixForest(vectors)
        wanted = int(np.ceil(share * len(ids))) + k + 1
        for query, vector, codes in zip(queries["vec_id"], asked, forest.codes(asked).T, strict=True):
            at = forest.candidates(codes, wanted)
            at = at[ids[at] != query]
            score = np.sqrt(((vectors[at] - vector) ** 2).sum(axis=1))
            best = np.lexsort((ids[at], score))[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[at][best], "score": score[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS, share: float = CANDIDATE_SHARE
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found by Euclidean distance, ties to the smaller id.

    Both tables have vec_id and embedding; a query never finds its own id.
    Vectors that are null, zero or hold a null or non-finite component take no
    part.  Of rows that share an id the smallest vector counts.  Vectors of
    different lengths are never compared.
    """

    def usable(table: DataFrame) -> DataFrame:
        numbers = F.col("embedding").cast("array<double>")
        bad = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        table = table.select("vec_id", numbers.alias("embedding")).where("vec_id IS NOT NULL AND embedding IS NOT NULL")
        table = table.where(~bad & F.exists(numbers, lambda x: x != 0))
        return table.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("length", F.size("embedding"))

    vectors, queries = usable(vectors), usable(queries)

    def blocks(table: DataFrame) -> int:
        return int((table.agg(F.sum("length")).first()[0] or 0) // BLOCK_NUMBERS) + 1

    n_vectors, n_queries = blocks(vectors), blocks(queries)

    def dealt(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int").alias(own)
        return table.select("*", place, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    key = ["length", "vector_block", "query_block"]
    left = dealt(queries, "query_block", n_queries, "vector_block", n_vectors).groupBy(*key)
    right = dealt(vectors, "vector_block", n_vectors, "query_block", n_queries).groupBy(*key)
    found = left.cogroup(right).applyInPandas(
        lambda q, v: _search(q, v, k, share), "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbours of every hundredth vector of ``embeddings`` among all of them."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 100 = 0"), vectors)
