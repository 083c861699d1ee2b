"""Packing tokenised texts into sequences of a fixed length.

Best-fit decreasing: the longest piece goes first, each into the open sequence that it
fills most tightly.  A segment tree over remaining capacities finds that sequence in
logarithmic time.  Spark gathers pieces with their token ids into even partitions that
are packed on their own; each leaves about one sequence that isn't full.
"""

from __future__ import annotations

import base64
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.bpe import PIECES, codec

LENGTH = 2048
END = 0  # the id that closes each text
LONG_GAP = regex.compile(r"\s{100000}")  # the tokenizer library runs out of stack in white space not much longer


@lru_cache(maxsize=2)
def tokenizer(rank_file: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, made once in each process; no string is special to it."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


def token_ids(text: str | None, rank_file: str) -> list[int]:
    """A text's token ids, without the closing one."""
    if text and len(text) >= 100_000 and LONG_GAP.search(text):
        return np.frombuffer(next(iter(codec(rank_file).encode([text]))), "<u4").tolist()
    return tokenizer(rank_file).encode_ordinary(text or "")


def token_pieces(text: Column, rank_file: str, length: int = LENGTH) -> Column:
    """An array of (piece, start, length, ids) per text: its ids and the closing one, cut to ``length``.

    ``ids`` are little-endian unsigned 32-bit integers.  Only a text's first piece is shorter
    than ``length``.  A null or empty text is one piece that holds just the closing id.
    """

    @F.pandas_udf("array<struct<piece: int, start: long, length: int, ids: binary>>")
    def cut(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            ids = array("I", [*token_ids(text, rank_file), END])
            if sys.byteorder == "big":
                ids.byteswap()
            total = len(ids)
            starts = [0, *range(total % length or length, total, length)]
            ends = [*starts[1:], total]
            rows.append([(i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(starts, ends, strict=True))])
        return pd.Series(rows, dtype=object)

    return cut.asNondeterministic()(text)  # keeps Spark from encoding twice


class OpenSequences:
    """Open sequences by remaining capacity: leaf c of the tree counts those with c tokens left."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(length + 1)]

    def _add(self, capacity: int, change: int) -> None:
        at = self.leaves + capacity
        while at:
            self.count[at] += change
            at >>= 1

    def put(self, sequence: int, capacity: int) -> None:
        self.open[capacity].append(sequence)
        self._add(capacity, 1)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the sequence of least capacity that ``size`` fits, and that capacity."""
        at = self.leaves + size
        if not self.count[at]:
            # Climb until a right-hand neighbour holds something, then go down to its smallest leaf.
            while at > 1 and (at & 1 or not self.count[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at *= 2
                if not self.count[at]:
                    at += 1
        capacity = at - self.leaves
        self._add(capacity, -1)
        return self.open[capacity].pop(), capacity


def best_fit(sizes: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, whose size is from 1 to ``length``."""
    sequence, offset = np.empty(len(sizes), dtype=np.int64), np.empty(len(sizes), dtype=np.int64)
    waiting, started = OpenSequences(length), 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        if found := waiting.take_tightest(size):
            into, capacity = found
        else:
            into, capacity, started = started, length, started + 1
        sequence[i], offset[i] = into, length - capacity
        if capacity > size:
            waiting.put(into, capacity - size)
    return sequence, offset


def pack(pieces: DataFrame, size: str = "length", length: int = LENGTH, held_bytes: int = 128 << 20) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows by the number of tokens in column ``size``.

    Every size must be from 1 to ``length``.  Sequences are filled without gaps from offset
    0.  Rows may carry their token ids: a task holds ``held_bytes`` of rows at a time, packs
    them and goes on with the next, so that its memory doesn't grow with its partition.
    """
    added = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        started = TaskContext.get().partitionId() << 40
        for held in _groups(batches, held_bytes):
            sizes = np.concatenate([batch.column(size).to_numpy(zero_copy_only=False) for batch in held])
            sequence, offset = best_fit(sizes, length)
            at = 0
            for batch in held:
                here = slice(at, at + batch.num_rows)
                columns = [*batch.columns, pa.array(sequence[here] + started), pa.array(offset[here])]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "sequence_id", "offset"])
                at = here.stop
            started += int(sequence.max()) + 1

    return pieces.hint("rebalance").mapInArrow(place, T.StructType([*pieces.schema, *added]))


def _groups(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[list[pa.RecordBatch]]:
    """Consecutive batches with rows, gathered until they reach ``most`` bytes."""
    held: list[pa.RecordBatch] = []
    total = 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            total += batch.nbytes
        if total >= most:
            yield held
            held, total = [], 0
    if held:
        yield held
