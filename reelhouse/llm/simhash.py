"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Fingerprints are compared by pigeonring filtering.  A 64-bit fingerprint is a ring of
equal segments.  If two differ in at most ``d`` bits, then from some segment on, every
run of the next ``l`` segments differs in at most ``l * d / segments`` bits in total.
Where that quota is below one, the run must be equal, which makes it a join key; the
longer runs prune what shares a key before the whole distance is checked.  No pair is
lost, and a key is longer than the segment that the plain pigeonhole rule would give.

Texts of equal fingerprint are collapsed first, so copies cost one row, not pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.components import connected_components

BITS, SEGMENTS = 64, 16
SEED = 42


def simhash(text: str | None, words: int = 3) -> int:
    """The signed 64-bit fingerprint: each bit is the strict majority over the shingles' XXH64.

    Words are separated by ASCII white space, with A-Z lower-cased.  A text of fewer
    words is one shingle; a null text, or one without a word, has fingerprint 0.
    """
    found = text.encode().lower().split() if text else []
    if not found:
        return 0
    digest = xxhash.xxh64_intdigest
    shingles = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    hashes = np.array([digest(b" ".join(shingle), SEED) for shingle in shingles], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = bits.sum(axis=0, dtype=np.uint32) * 2 > len(hashes)
    return int(np.packbits(most, bitorder="little").view("<i8")[0])


def fingerprint_of(text: Column, words: int = 3) -> Column:
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, words) for text in texts], dtype="int64")

    return fingerprint(text)


def _quotas(distance: int) -> list[tuple[int, int]]:
    """(bits of a run, most differing bits in it), for the longest run of each quota."""
    longest = {length * distance // SEGMENTS: length for length in range(1, SEGMENTS + 1)}
    return [(length * BITS // SEGMENTS, quota) for quota, length in sorted(longest.items())]


def fingerprint_links(fingerprints: DataFrame, distance: int = 2) -> DataFrame:
    """Every pair (a, b), a < b, of distinct values of ``fingerprint`` at most ``distance`` bits apart."""
    if not 0 <= distance < SEGMENTS:
        raise ValueError(f"distance must be from 0 to {SEGMENTS - 1}")
    (exact, _), *quotas = _quotas(distance)
    own = F.col("fingerprint")
    turns = F.array(
        *(
            F.struct(
                F.lit(turn).alias("turn"),
                (F.shiftleft(own, turn).bitwiseOR(F.shiftrightunsigned(own, BITS - turn)) if turn else own).alias("ring"),
            )
            for turn in range(0, BITS, BITS // SEGMENTS)
        )
    )
    rings = (
        fingerprints.select("fingerprint").where("fingerprint IS NOT NULL").distinct()
        .select("fingerprint", F.inline(turns))
        .withColumn("run", F.shiftrightunsigned("ring", BITS - exact) if exact < BITS else F.col("ring"))
    )
    a, b = rings.alias("a"), rings.alias("b")
    differing = F.col("a.ring").bitwiseXOR(F.col("b.ring"))
    near = F.col("a.fingerprint") < F.col("b.fingerprint")
    for length, quota in quotas:
        near &= F.bit_count(F.shiftrightunsigned(differing, BITS - length) if length < BITS else differing) <= quota
    return a.join(b, (F.col("a.turn") == F.col("b.turn")) & (F.col("a.run") == F.col("b.run")) & near).select(
        F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")
    )


def near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, distance: int = 2
) -> DataFrame:
    """(key, fingerprint, component) per row, the component being the smallest key that links can reach.

    Rows link if their fingerprints differ in at most ``distance`` bits.  Null and empty
    texts have fingerprint 0 and link like any others.  Rows of a repeated key are nodes
    of their own fingerprint.  A row with a null key gets its component from the others,
    or null if there are none.
    """
    rows = documents.select(F.col(key).alias("key"), fingerprint_of(F.col(text), words).alias("fingerprint")).checkpoint()
    first = rows.groupBy("fingerprint").agg(F.min("key").alias("first")).checkpoint()
    # A fingerprint stands in the graph for all its rows; the smallest key is looked up at the end.
    links = fingerprint_links(first, distance).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    found = connected_components(first.select(F.col("fingerprint").alias("node")), links)
    member = found.join(first.withColumnRenamed("fingerprint", "node"), "node")
    least = member.groupBy("component").agg(F.min("first").alias("least"))
    by_print = member.join(least, "component").select(F.col("node").alias("fingerprint"), F.col("least").alias("component"))
    return rows.join(by_print.checkpoint(), "fingerprint").select(F.col("key").alias(key), "fingerprint", "component")
