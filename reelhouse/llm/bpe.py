"""Byte-level BPE encoding and decoding with numpy matrices.

A text is split into pieces by the tokenizer's pattern.  Pieces that a task has not
met before are encoded together: those of similar length form a matrix of token ids
padded with -1, and each round merges, in every row, the leftmost pair of lowest rank
and closes the gap.  Pairs are looked up in a hash table held in two arrays.  Pieces
longer than the widest matrix are merged one by one with a heap, since a round for
each merge would take time that grows with the square of their length.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.llm.texts import portions

#: How the tokenizer splits a text before it merges bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 512)
ROWS = 1 << 15  # of a matrix
KNOWN = 500_000  # pieces that a task remembers before it starts anew
NO_RANK = np.int32(2**31 - 1)


class PairRanks:
    """(left id, right id) -> id of the merged token, by open addressing in arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        keys = np.array([key for key, _ in pairs], dtype=np.uint64)
        merged = np.array([rank for _, rank in pairs], dtype=np.int32)
        self.bits = max(4, int(np.ceil(np.log2(len(keys) + 1))) + 2)
        self.keys = np.full(1 << self.bits, np.iinfo(np.uint64).max, dtype=np.uint64)
        self.merged = np.full(1 << self.bits, NO_RANK, dtype=np.int32)
        left, slots = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = self.keys[slots] == np.iinfo(np.uint64).max
            self.keys[slots[free]] = keys[left[free]]  # of several keys for a slot, one stays
            placed = self.keys[slots] == keys[left]
            self.merged[slots[placed]] = merged[left[placed]]
            left, slots = left[~placed], (slots[~placed] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged ids of pairs of any shape; NO_RANK where there is no such token or an id is negative."""
        keys = left.astype(np.int64).astype(np.uint64) << np.uint64(32) | right.astype(np.int64).astype(np.uint64)
        slots = self._slot(keys)
        held = self.keys[slots]
        found = np.where(held == keys, self.merged[slots], NO_RANK)
        on = np.nonzero((held != keys) & (held != np.iinfo(np.uint64).max))
        while len(on[0]):
            slots = (slots[on] + 1) & (len(self.keys) - 1) if slots.shape == keys.shape else (slots + 1) & (len(self.keys) - 1)
            held, wanted = self.keys[slots], keys[on]
            hit = held == wanted
            found[tuple(axis[hit] for axis in on)] = self.merged[slots[hit]]
            more = ~hit & (held != np.iinfo(np.uint64).max)
            on, slots = tuple(axis[more] for axis in on), slots[more]
        return np.where((left < 0) | (right < 0), NO_RANK, found)


class BytePairCodec:
    """Encodes texts to ids and ids to bytes by a table of token ranks, which are the ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PIECES):
        self.ranks = ranks
        self.pairs = PairRanks(ranks)
        self.split = regex.compile(pattern).findall
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.tokens = dict(zip(ranks.values(), ranks.keys(), strict=True))
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; none for a null or empty text."""
        for part in portions(texts):
            split = [self.split(text) if text else [] for text in texts[part]]
            new = set().union(*split).difference(self.known)
            if len(self.known) + len(new) > KNOWN:
                self.known, new = {}, set().union(*split)
            self.learn(new)
            for pieces in split:
                yield b"".join(map(self.known.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode pieces and remember them."""
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            data = piece.encode()
            if (whole := self.ranks.get(data)) is not None:
                self.known[piece] = whole.to_bytes(4, "little")
            elif len(data) > WIDTHS[-1]:
                self.known[piece] = self._merge_long(data)
            else:
                by_width.setdefault(WIDTHS[bisect_left(WIDTHS, len(data))], []).append((piece, data))
        for width, members in by_width.items():
            for first in range(0, len(members), ROWS):
                part = members[first : first + ROWS]
                for (piece, _), ids in zip(part, self._merge([data for _, data in part], width), strict=True):
                    self.known[piece] = ids

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        sizes = np.array([len(piece) for piece in pieces])
        raw = np.frombuffer(b"".join(piece.ljust(width, b"\0") for piece in pieces), dtype=np.uint8)
        ids = np.where(np.arange(width) < sizes[:, None], self.single[raw.reshape(-1, width)], -1)
        ranks = self.pairs.find(ids[:, :-1], ids[:, 1:])
        done: list[bytes] = [b""] * len(pieces)
        owner = np.arange(len(pieces))
        while len(owner):
            row = np.arange(len(owner))
            best = ranks.argmin(axis=1)  # the leftmost of equal ones
            low = ranks[row, best]
            over = low == NO_RANK
            if over.any():
                counts = (ids[over] >= 0).sum(axis=1)
                for to, tokens, n in zip(owner[over], ids[over].astype("<u4"), counts, strict=True):
                    done[to] = tokens[:n].tobytes()
                owner, ids, ranks, best, low = owner[~over], ids[~over], ranks[~over], best[~over], low[~over]
                row = np.arange(len(owner))
                if not len(owner):
                    break
            # Close the gap: what follows the merged pair moves one place to the left.
            at = np.arange(ids.shape[1] - 1)
            shifted = at + (at > best[:, None])
            ids = np.take_along_axis(ids, shifted, axis=1)
            ids[row, best] = low
            if ids.shape[1] == 1:
                for to, token in zip(owner, low.astype("<u4"), strict=True):
                    done[to] = token.tobytes()
                break
            ranks = np.take_along_axis(ranks, np.minimum(shifted[:, :-1], ranks.shape[1] - 1), axis=1)
            for side in (best - 1, best):  # only the merged token's own pairs have changed
                inside = (side >= 0) & (side < ranks.shape[1])
                r, c = row[inside], side[inside]
                ranks[r, c] = self.pairs.find(ids[r, c], ids[r, c + 1])
        return done

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges in the same order, by a heap of (rank, position) over linked tokens."""
        ids = self.single[np.frombuffer(piece, dtype=np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        pair = lru_cache(maxsize=1 << 16)(lambda a, b: int(self.ranks.get(self.tokens[a] + self.tokens[b], NO_RANK)))
        heap = [(rank, i) for i in range(len(ids) - 1) if (rank := pair(ids[i], ids[i + 1])) < NO_RANK]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            right = after[i]
            if ids[i] < 0 or right >= len(ids) or pair(ids[i], ids[right]) != rank:
                continue  # one of the two has been merged since
            ids[i], ids[right], after[i] = rank, -1, after[right]
            if after[i] < len(ids):
                before[after[i]] = i
                if (new := pair(rank, ids[after[i]])) < NO_RANK:
                    heapq.heappush(heap, (new, i))
            if before[i] >= 0 and (new := pair(ids[before[i]], rank)) < NO_RANK:
                heapq.heappush(heap, (new, before[i]))
        return np.array([token for token in ids if token >= 0], dtype="<u4").tobytes()


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """The codec of a rank file (a base64 token and its rank per line), made once in each process."""
    with open(path, "rb") as lines:
        return BytePairCodec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def encoded(text: Column, rank_file: str) -> Column:
    """Each text's token ids as binary, little-endian unsigned 32-bit; empty for a null or empty text.

    ``rank_file`` must be readable under that path wherever tasks run.
    """

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(list(codec(rank_file).encode(texts.tolist())), dtype=object)

    return encode(text)


def decoded(ids: Column, rank_file: str) -> Column:
    """The bytes that encoded ids stand for; null stays null."""

    @F.pandas_udf("binary")
    def decode(batch: pd.Series) -> pd.Series:
        return batch.map(codec(rank_file).decode, na_action="ignore")

    return decode(ids)


def round_trip(text: Column, rank_file: str) -> Column:
    """A struct of ``n_tokens`` and the SHA-256 of the encoded ids and of the bytes decoded from them."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def both(texts: pd.Series) -> pd.DataFrame:
        own = codec(rank_file)
        rows = [
            (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(own.decode(ids)).hexdigest())
            for ids in own.encode(texts.tolist())
        ]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return both.asNondeterministic()(text)  # keeps Spark from encoding twice
