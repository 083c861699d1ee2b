"""Nearest neighbours by collision counting over single projections.

Each block of vectors is projected onto many random lines and sorted along each.  A
query opens a window around its own place on every line and widens all windows
together, step by step (virtual rehashing: a wider window is a coarser bucket, and
nothing is hashed anew).  A vector that falls into enough of the windows collides often
enough to be worth an exact comparison.  Windows widen until enough of them are found.

Largest inner products become smallest distances by an added component: it brings all
vectors to the length of the longest, while queries get a zero there.
"""

from __future__ import annotations

from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LINES = 32
#: A window of half a line's width w holds a vector at distance w with this probability ...
HIT = 0.6827
#: ... and by chance it falls short of its expected collisions by more than this about once in 10 times.
NEEDED = ceil(LINES * HIT - 1.28 * sqrt(LINES * HIT * (1 - HIT)))
WIDEN = 1.2


class SortedProjections:
    """A block of vectors, sorted along each of the random lines."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray):
        self.keys, self.vectors = keys, vectors
        squares = (vectors**2).sum(axis=1)
        self.longest = squares.max()
        # Half as wide, for first scores; the best are computed again from the vectors themselves.
        self.rough = (vectors / sqrt(self.longest)).astype(np.float32)
        self.lines = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, LINES))
        places = np.column_stack([vectors, np.sqrt(self.longest - squares)]) @ self.lines
        self.order = np.argsort(places, axis=0, kind="stable").T.ravel()
        # All lines in one ascending array: each is moved beyond the one before.
        self.apart = 4 * np.abs(places).max() + 1
        self.places = (np.sort(places, axis=0) + self.apart * np.arange(LINES)).T.ravel()
        self.edges = np.arange(LINES + 1) * len(keys)

    def nearest(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and inner products of the ``k`` best vectors verified, ``own`` left out; fewer if there are fewer."""
        own_places = query @ self.lines[:-1]
        centre = own_places + self.apart * np.arange(LINES)
        length = float(query @ query)
        rough_query = (query * sqrt(self.longest)).astype(np.float32)
        scores = np.full(len(self.keys), -np.inf)
        seen = self.keys == own
        left = int(len(seen) - seen.sum())
        # The longest vector in the query's direction is the nearest that there could be.
        width = max(0.5 * sqrt(length + self.longest), 1e-9 * self.apart)
        counts = np.zeros(len(seen), dtype=np.int64)
        low = high = np.searchsorted(self.places, centre)
        while left:
            first = np.maximum(np.searchsorted(self.places, centre - width, side="left"), self.edges[:-1])
            last = np.minimum(np.searchsorted(self.places, centre + width, side="right"), self.edges[1:])
            widened = zip([*first.tolist(), *high.tolist()], [*low.tolist(), *last.tolist()])
            counts += np.bincount(np.concatenate([self.order[a:b] for a, b in widened]), minlength=len(seen))
            low, high = first, last
            new = np.flatnonzero((counts >= NEEDED) & ~seen)
            scores[new] = self.rough[new] @ rough_query
            seen[new] = True
            left -= len(new)
            found = np.flatnonzero(scores > -np.inf)
            if len(found) >= k:
                worst = np.partition(scores[found], len(found) - k)[len(found) - k]
                # Nearer ones than the k-th would have collided in windows as wide as its distance.
                if width**2 >= length + self.longest - 2 * worst:
                    break
            if (last - first).min() == len(seen):
                break
            width *= WIDEN
        found = np.flatnonzero(scores > -np.inf)
        if len(found) > k:
            # First scores are off by less than this, so nothing that may be among the best is left out.
            worst = np.partition(scores[found], len(found) - k)[len(found) - k]
            found = found[scores[found] >= worst - 1e-5 * (length + self.longest)]
        exact = (self.vectors[found] * query).sum(axis=1)
        best = np.lexsort((self.keys[found], -exact))[:k]
        return self.keys[found[best]], exact[best]


def _usable(vector: Column) -> Column:
    """Neither null nor zero, and every component finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _one_per_key(rows: pd.DataFrame) -> pd.DataFrame:
    """The row of greatest vector for each key; all rows of a key lie in the same block."""
    if rows["key"].is_unique:
        return rows
    order = sorted(range(len(rows)), key=lambda i: tuple(rows["vector"].iat[i]), reverse=True)
    return rows.iloc[order].drop_duplicates("key")


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 20,
    block: int = 8192,
    queries_at_once: int = 1024,
) -> DataFrame:
    """(query_id, rank, key, score): for each query row the ``k`` rows of largest inner product found.

    Every usable row is searched, apart from those with the query's own key.  Null and zero
    vectors, and those with a null or non-finite component, take no part; neither do rows
    with a null key.  A key that stands on several rows counts once, with the greatest of its vectors.  Vectors are compared with those of their own length only.  Ties go to
    the smaller key.  ``block`` rows meet ``queries_at_once`` queries in a task, which bounds
    its memory; blocks are dealt by the key's hash, so equal vectors don't gather in one.
    """
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
    counts = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, groups = max(1, ceil(counts[0] / block)), max(1, ceil(counts[1] / queries_at_once))
    rows = rows.where(F.col("key").isNotNull() & _usable(F.col("vector"))).withColumn("size", F.size("vector"))
    mixed = F.xxhash64("key")

    def numbers(n: int) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))

    data = rows.select(
        "key", "vector", "size", F.pmod(mixed, F.lit(blocks)).alias("block"), F.explode(numbers(groups)).alias("part")
    )
    queries = rows.where("asks").select(
        "key", "vector", "size", F.explode(numbers(blocks)).alias("block"), F.pmod(mixed, F.lit(groups)).alias("part")
    )

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "key": [], "score": []})
        asked, held = _one_per_key(asked), _one_per_key(held)
        index = SortedProjections(held["key"].to_numpy(), np.stack(held["vector"].to_list()))
        found = [index.nearest(query, own, k) for own, query in zip(asked["key"], asked["vector"])]
        keys, scores = (np.concatenate(part) for part in zip(*found))
        return pd.DataFrame({"query_id": np.repeat(asked["key"].to_numpy(), [len(own) for own, _ in found]), "key": keys, "score": scores})

    by = ["block", "part", "size"]
    near = queries.groupBy(*by).cogroup(data.groupBy(*by)).applyInPandas(search, "query_id long, key long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    return (
        near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", F.col("key").alias(key), "score")
    )
