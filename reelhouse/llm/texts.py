"""Working through batches of texts of very different lengths."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def portions(texts: Sequence[str | None], letters: int = 2_500_000) -> Iterator[slice]:
    """Consecutive slices of texts that hold about so many characters each, or one longer text."""
    first = total = 0
    for i, text in enumerate(texts):
        if total and total + len(text or "") > letters:
            yield slice(first, i)
            first, total = i, 0
        total += len(text or "")
    if first < len(texts):
        yield slice(first, len(texts))



def slices(data: bytes, size: int = 1_000_000, at: bytes = b" ") -> Iterator[bytes]:
    """Consecutive parts of about ``size`` bytes, cut before an ``at``, so that a long text's words needn't all be held."""
    first = 0
    while first < len(data):
        last = data.find(at, first + size)
        last = len(data) if last < 0 else last
        yield data[first:last]
        first = last


def sample_texts(rows: DataFrame, text: str, most: int, longest: int) -> list[str]:
    """Up to ``most`` different texts of at most ``longest`` characters, picked by their hash, in its order.

    Repeated texts count once, so what reaches the driver is bounded however often one stands in the table.
    """
    short = rows.where(F.length(text) <= longest).select(F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    hashes = [row.hash for row in short.select("hash").distinct().orderBy("hash").limit(most).collect()]
    if not hashes:
        return []
    picked = short.where(F.col("hash") <= hashes[-1]).groupBy("hash").agg(F.min("text").alias("text"))
    return [row.text for row in picked.orderBy("hash").collect()]
