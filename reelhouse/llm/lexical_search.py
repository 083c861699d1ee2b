"""The documents that match each query best by their words, found with hashed max-sketches.

What a term adds to a document's score is the term's weight times an impact that depends on
the document alone.  A document's sketch folds its terms' impacts into few places by the
terms' hashes and keeps the largest in each.  A query's weights, looked up at the places of
its terms, then give an upper bound of its score; one matrix product does so for all queries
and a batch of documents.  Exact scores are computed in descending order of the bounds until
these fall below the worst of the best ones found.  No document that belongs to the result
can be missed, whatever terms share a place.

Documents are read twice, once for the terms' frequencies and once for the search, and
never leave their tasks; a task passes on its own best for each query only.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from math import ceil, floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.texts import portions, slices

PLACES = 4096  # of a sketch, a power of two
SLACK = 1 + 1e-4  # more than single precision can lose in a bound

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
_TERMS = bytes(
    byte if byte > 127 or chr(byte).isdigit() or chr(byte).islower() else byte + 32 if chr(byte).isupper() else 32
    for byte in range(256)
)


def term_counts(text: str | None) -> Counter[bytes]:
    """How often each term stands in a text; a null text has none."""
    counts: Counter[bytes] = Counter()
    for part in slices((text or "").encode().translate(_TERMS)):
        counts.update(part.split())
    return counts


class Corpus(NamedTuple):
    documents: int  # with a term at least
    length: int  # all their terms
    holding: dict[bytes, int]  # documents that hold each of the queries' terms

    def weight(self, term: bytes) -> int:
        return floor(1000 * log((2 * self.documents + 2) / (2 * self.holding.get(term, 0) + 1)))

    def norm(self, length: int) -> int:
        """What stands for a document's length, 100 being the average."""
        return 100 - 25 + 25 * length * self.documents // self.length


def impact(times, norm):
    """A term's part in a document's score before weighting; for numbers and arrays."""
    return 1_000_000_000 * times // (1000 * times + 12 * norm)


def _measure(documents: DataFrame, text: str, terms: set[bytes]) -> Corpus:
    """Corpus statistics, of which only those of the given terms are gathered."""
    order = sorted(terms)
    number = {term: i for i, term in enumerate(order)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(order) + 2, dtype=np.int64)
        for batch in batches:
            for part in batch.column(0):
                own = term_counts(part.as_py())
                found[-2:] += bool(own), own.total()
                found[[number[term] for term in own.keys() & terms]] += 1
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], ["term", "n"])

    counted = documents.select(text).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {row.term: row.n for row in counted.collect()}
    return Corpus(
        found.get(len(order), 0), found.get(len(order) + 1, 0), {order[i]: n for i, n in found.items() if i < len(order)}
    )


class Searcher:
    """Keeps the best documents of each query while batches of documents pass by."""

    def __init__(self, queries: list[Counter[bytes]], corpus: Corpus, k: int):
        self.corpus, self.k = corpus, k
        self.queries = [[(term, times * corpus.weight(term)) for term, times in query.items()] for query in queries]
        self.lookup = np.zeros((PLACES, len(queries)), dtype=np.float32)
        for i, query in enumerate(self.queries):
            for term, weight in query:
                self.lookup[hash(term) % PLACES, i] += weight * SLACK
        self.best: list[list[tuple]] = [[] for _ in queries]  # heaps of (score, -key, key)

    def add(self, keys: list, texts: list[str | None]) -> None:
        documents = [term_counts(text) for text in texts]
        norms = [self.corpus.norm(own.total()) if own else 0 for own in documents]
        sizes = [len(own) for own in documents]
        if not sum(sizes):
            return
        owner = np.repeat(np.arange(len(documents)), sizes)
        place = np.fromiter((hash(term) % PLACES for own in documents for term in own), np.int64, len(owner))
        times = np.fromiter((n for own in documents for n in own.values()), np.int64, len(owner))
        sketches = np.zeros(len(documents) * PLACES, dtype=np.float32)
        np.maximum.at(sketches, owner * PLACES + place, impact(times, np.repeat(norms, sizes)).astype(np.float32))
        bounds = sketches.reshape(-1, PLACES) @ self.lookup
        for query, best, bound in zip(self.queries, self.best, bounds.T):
            hopeful = np.flatnonzero(bound >= (best[0][0] if len(best) == self.k else 1))
            for i in hopeful[np.argsort(-bound[hopeful], kind="stable")].tolist():
                if len(best) == self.k and bound[i] < best[0][0]:
                    break
                own, norm = documents[i], norms[i]
                score = sum(weight * impact(own[term], norm) for term, weight in query if term in own)
                if score:
                    # A null key comes first among equal scores, as it does in Spark.
                    entry = (score, 1 << 64 if keys[i] is None else -keys[i], keys[i] is None)
                    (heapq.heappush if len(best) < self.k else heapq.heappushpop)(best, entry)


def best_documents(
    documents: DataFrame,
    queries: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    query_key: str = "item_id",
    query_text: str = "text",
    k: int = 20,
    queries_at_once: int = 1000,
) -> DataFrame:
    """(query_key, rank, key, score): for each query the ``k`` documents of highest score above 0, best first.

    ``key`` is an integer.  Equal scores go by ascending key.  Null and empty texts have no terms, so they match
    nothing; a query without terms has no rows.  Texts under one query key make up one query, equal ones counting
    once.  Each row of ``documents`` is a document, also where keys or texts repeat.  Queries are worked on in
    blocks of about ``queries_at_once``, which bounds what a task holds; each block reads the documents again.
    """
    spark = documents.sparkSession
    items = queries.groupBy(F.col(query_key).alias("query")).agg(F.array_sort(F.collect_set(query_text)).alias("texts"))
    blocks = max(1, ceil(items.count() / queries_at_once))
    names = T.StructType([T.StructField("number", T.IntegerType()), T.StructField("query", queries.schema[query_key].dataType)])
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).collect()
        terms = [sum(map(term_counts, row.texts), Counter()) for row in rows]
        corpus = _measure(documents, text, set().union(*terms))

        def search(batches: Iterator[pa.RecordBatch], terms=terms, corpus=corpus) -> Iterator[pa.RecordBatch]:
            searcher = Searcher(terms, corpus, k)
            for batch in batches:
                keys, texts = (column.to_pylist() for column in batch.columns)
                for part in portions(texts):
                    searcher.add(keys[part], texts[part])
            best = [(i, None if null else -key, score) for i, own in enumerate(searcher.best) for score, key, null in own]
            numbers, keys, scores = zip(*best) if best else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(numbers, pa.int32()), pa.array(keys, pa.int64()), pa.array(scores, pa.int64())], ["number", "key", "score"]
            )

        near = documents.select(F.col(key).cast("long"), text).mapInArrow(search, "number int, key long, score long")
        named = near.join(spark.createDataFrame([(i, row.query) for i, row in enumerate(rows)], names), "number").drop("number")
        found = named if found is None else found.unionByName(named)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(query_key), "rank", F.col("key").alias(key), "score")
