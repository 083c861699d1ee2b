"""Removing every stretch of bytes that already stood earlier in the corpus.

A byte goes if some string of ``LENGTH`` bytes that covers it also starts earlier: in a
document of smaller key, or before it in the same document.

1.  Each window of a text marks its 32-byte string of least hash, so equal windows mark
    the same string at the same offset.  Only strings marked more than once go on.
2.  A mark's surroundings hold every window that could have chosen it.  If they are the
    same as at an earlier place, all of those windows are repeats.
3.  Where one mark has different surroundings, the earliest place of each is kept and cut
    down to what another place has in common with it.  A suffix array over what is then
    still different, with the marked string as one symbol, brings equal windows together,
    and all but the first are repeats.  Marks with very many different surroundings, as in
    a line that is common to unlike texts, are first divided by what stands next to them.

Tasks hold one batch of texts, or the surroundings of a batch of marks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.suffix_array import common_prefixes, suffix_array
from reelhouse.llm.texts import portions
from reelhouse.session import RunTables

LENGTH = 100
GRAM = 32
REACH = LENGTH - GRAM  # a window that marks a string starts at most so far before it
PART = 1 << 18  # positions worked on at a time
TEXTS_AT_ONCE = 500_000  # characters
MARKS_HELD = 2_000_000
BLOCK = 50_000_000  # bytes of text whose marks one task compares
PLACE = np.uint64((1 << 20) - 1)
MANY = 500  # different surroundings of one mark that a suffix array takes
SORTED_AT_ONCE = 100_000  # symbols
STRETCH = "key long, version int, start int, end int"


def _hashes(text: bytes) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on."""
    data, found = np.frombuffer(text, np.uint8), np.empty(len(text) - GRAM + 1, np.uint64)
    for first in range(0, len(found), PART):
        own = data[first : first + PART + GRAM - 1].astype(np.uint64) + np.uint64(1)
        factor, size = 0x9E3779B97F4A7C15, 1
        while size < GRAM:  # the hash of twice as long a string from those of its halves
            own = own[:-size] * np.uint64(factor) + own[size:]
            factor, size = factor * factor % 2**64, 2 * size
        own = (own ^ (own >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        found[first : first + PART] = own ^ (own >> np.uint64(32))
    return found


def marked_places(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where each window's leftmost string of least hash starts, as (text's number, place), those hashes, and a hash of what surrounds each."""
    sizes = np.array([len(text) for text in texts], dtype=np.int64)
    if not len(sizes) or sizes.max() < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    # Short texts are worked on together, as one; windows that reach from one into the next don't count.
    hashes, ends, chosen = _hashes(b"".join(texts)), np.cumsum(sizes), []
    inside = np.ones(ends[-1] - LENGTH + 1, dtype=bool)
    for end in ends[:-1].tolist():
        inside[max(end - LENGTH + 1, 0) : end] = False
    for first in range(0, len(inside), PART):
        # The place goes into the lowest bits, so one minimum finds both; equal hashes leave it to the leftmost.
        own = hashes[first : first + PART + REACH]
        least, size = (own & ~PLACE) | np.arange(len(own), dtype=np.uint64), 1
        while size < REACH + 1:
            step = min(size, REACH + 1 - size)
            least = np.minimum(least[step:], least[:-step])
            size += step
        least = least[inside[first : first + PART]] & PLACE
        chosen.append(least[np.flatnonzero(np.diff(least, prepend=PLACE))].astype(np.int64) + first)
    place = np.concatenate(chosen)
    place = place[np.flatnonzero(np.diff(place, prepend=-1))]
    text, firsts = np.searchsorted(ends, place, side="right"), ends - sizes
    # Strings that together cover the surroundings; at a text's ends these are shorter, which counts, too.
    before, after = np.minimum(place - firsts[text], REACH), np.minimum(ends[text] - place, LENGTH)
    around = (before * LENGTH + after).astype(np.uint64)
    for offset in (*range(-REACH, REACH, GRAM), REACH):
        at = place + np.clip(offset, -before, after - GRAM)
        around = (around ^ (around >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[at]
    return text, place - firsts[text], hashes[place], around


def _marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The marks of texts, where they stand and a hash of what surrounds them."""
    for batch in batches:
        for part in portions(batch["text"].tolist(), TEXTS_AT_ONCE):
            rows = batch.iloc[part]
            text, places, marks, around = marked_places([text.encode() for text in rows["text"]])
            owners = {name: rows[name].to_numpy()[text] for name in ("key", "version")}
            yield pd.DataFrame({"mark": marks.view(np.int64), "around": around.view(np.int64), **owners, "at": places})


def _at_most_twice(marks: list[np.ndarray]) -> np.ndarray:
    """All marks in ascending order, without third and further copies."""
    ordered = np.sort(np.concatenate(marks))
    return ordered[np.append([True, True], ordered[2:] != ordered[:-2])[: len(ordered)]]


def _repeated_marks(texts: DataFrame) -> DataFrame:
    """(mark): those that stand in more than one place.

    They are shuffled in blocks, arrays of marks in one cell, which is far less work than a row for each.  The number
    of blocks grows with the texts, so that each stays small; a frequent mark counts twice per array at most.
    """
    blocks = 16 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK

    def cells(marks: list[np.ndarray]) -> pd.DataFrame:
        own = _at_most_twice(marks)
        block = (own % np.uint64(blocks)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        numbers, starts = np.unique(block[order], return_index=True)
        return pd.DataFrame({"block": numbers, "marks": [part.tobytes() for part in np.split(own[order], starts)[1:]]})

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []
        for batch in batches:
            for part in portions(batch["text"].tolist(), TEXTS_AT_ONCE):
                held.append(marked_places([text.encode() for text in batch["text"].iloc[part]])[2])
                if sum(map(len, held)) > MARKS_HELD:
                    yield cells(held)
                    held = []
        if held:
            yield cells(held)

    def repeated(block: pd.DataFrame) -> pd.DataFrame:
        marks = _at_most_twice([np.frombuffer(cell, np.uint64) for cell in block["marks"]])
        return pd.DataFrame({"mark": marks[1:][marks[1:] == marks[:-1]].view(np.int64)})

    return texts.mapInPandas(gather, "block long, marks binary").groupBy("block").applyInPandas(repeated, "mark long")


def _surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What stands on either side of the marked strings that each text's ``places`` list."""
    for batch in batches:
        for part in portions(batch["text"].tolist()):
            rows = []
            for key, version, text, places in batch.iloc[part].itertuples(index=False):
                data = text.encode()
                for place in places:
                    at = place["at"]
                    left, right = data[max(at - REACH, 0) : at], data[at + GRAM : at + LENGTH]
                    rows.append((place["mark"], place["kinds"], key, version, at, left, right))
            yield pd.DataFrame(rows, columns=["mark", "kinds", "key", "version", "at", "left", "right"])


def _shared_prefixes(strings: list[bytes]) -> tuple[list[int], set[int]]:
    """For each string, the length of the longest prefix that it has in common with another; and all lengths after which two part."""
    longest, parting, numbers = [0] * len(strings), set(), [int.from_bytes(string, "little") for string in strings]
    for i, j in pairwise(sorted(range(len(strings)), key=strings.__getitem__)):
        common, differing = min(len(strings[i]), len(strings[j])), numbers[i] ^ numbers[j]
        if differing:  # its lowest bit lies in the first byte that differs
            common = min(common, ((differing & -differing).bit_length() - 1) // 8)
        longest[i], longest[j] = max(longest[i], common), common
        parting.add(common)
    return longest, parting


def _pieces(string: bytes, cuts: list[int]) -> list[bytes]:
    edges = [0, *(cut for cut in cuts if 0 < cut < len(string)), len(string)]
    return [string[a:b] for a, b in pairwise(edges)] if string else []


class _Windows:
    """Strings around marks, gathered until they are worth sorting.

    A string is a row of pieces, each of them one symbol: cut wherever two strings of the mark part, so
    that they share a piece wholly or not at all.  What is left of the mark is cut as well where a window
    that starts there ends in another piece.  So all windows that start in a piece repeat, or none does.
    """

    def __init__(self) -> None:
        self.symbols: list[int] = []
        self.sizes: list[int] = []  # bytes that each symbol stands for
        self.lengths: list[int] = []  # symbols of each string
        self.places: list[tuple[int, int, int, int]] = []  # key, version, start and mark of each string
        self.numbers: dict[bytes, int] = {}  # the pieces' symbols; marks and ends of strings have negative ones

    def add(self, group: list[tuple]) -> Iterator[tuple[int, int, int, int]]:
        """Take the different surroundings of one mark; stretches that are equal once cut to what is shared come back."""
        lefts, left_cuts = _shared_prefixes([row.left[::-1] for row in group])
        rights, right_cuts = _shared_prefixes([row.right for row in group])
        alike: dict[tuple[bytes, bytes], list[tuple[int, int, int, int]]] = {}
        for row, left, right in zip(group, lefts, rights):
            if left + right >= REACH:  # else no whole window is shared
                cut = row.left[len(row.left) - left :], row.right[:right]
                alike.setdefault(cut, []).append((row.key, row.version, row.at - left, row.at))
        cuts = sorted(left_cuts.union(REACH - 1 - cut for cut in (0, *right_cuts))), sorted(right_cuts)
        mark = -1 - len(self.symbols)
        for (left, right), places in alike.items():
            first = min(places)
            yield from ((*place[:3], place[3] + GRAM + len(right)) for place in places if place != first)
            if len(alike) > 1:
                before, after = _pieces(left[::-1], cuts[0])[::-1], _pieces(right, cuts[1])
                own = [self.numbers.setdefault(piece, len(self.numbers)) for piece in (*before, *after)]
                own.insert(len(before), mark)
                self.symbols += own
                self.symbols.append(-1 - len(self.symbols))  # no other symbol has this number
                self.sizes += [*map(len, before), GRAM, *map(len, after), 0]
                self.lengths.append(len(own) + 1)
                self.places.append(first)

    def repeated(self) -> list[tuple[int, int, int, int]]:
        """Stretches of windows that are equal to one at an earlier place."""
        order = suffix_array(self.symbols)
        shared, at = np.array(common_prefixes(self.symbols, order), dtype=np.int64), np.array(order, dtype=np.int64)
        ends = np.append(0, np.cumsum(np.array(self.sizes, dtype=np.int64)))
        # Suffixes that begin with equal windows follow one another.
        follows = ends[at + shared] - ends[at] >= LENGTH
        equal = follows | np.append(follows[1:], False)
        at, group = at[equal], np.cumsum(~follows)[equal]
        if not len(at):
            return []
        lengths = np.array(self.lengths)
        string, base = np.repeat(np.arange(len(lengths)), lengths)[at], ends[np.cumsum(lengths) - lengths]
        places = np.array(self.places, dtype=np.int64)[string]
        places[:, 2] += ends[at] - base[string]
        # The last window of a piece starts at its last byte, that of a mark at its first.
        places[:, 3] = np.minimum(places[:, 2] + ends[at + 1] - ends[at] - 1, places[:, 3]) + LENGTH
        order = np.lexsort((*places.T[::-1], group))
        places, group = places[order], group[order]
        later = places[np.diff(group, prepend=-1) == 0]
        later = later[np.lexsort(later.T[::-1])]
        if not len(later):
            return []
        # Neighbouring stretches of a text make up one.
        apart = np.append(True, (later[1:, :2] != later[:-1, :2]).any(axis=1) | (later[1:, 2] > later[:-1, 3]))
        starts = np.flatnonzero(apart)
        last = np.maximum.reduceat(later[:, 3], starts)
        return [(*place, end) for place, end in zip(later[starts, :3].tolist(), last.tolist())]


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated stretches among the surroundings of each mark, whose rows lie together."""
    windows, group, found = _Windows(), [], []
    for batch in batches:
        for row in batch.itertuples(index=False):
            if group and group[0].mark != row.mark:
                found += windows.add(group)
                group = []
                if len(windows.symbols) > SORTED_AT_ONCE:
                    found += windows.repeated()
                    windows = _Windows()
            group.append(row)
        yield pd.DataFrame(found, columns=["key", "version", "start", "end"])
        found = []
    if group:
        found += windows.add(group)
    found += windows.repeated()
    yield pd.DataFrame(found, columns=["key", "version", "start", "end"])


def _divide(strings: DataFrame, tables: RunTables) -> tuple[DataFrame, DataFrame | None]:
    """Surroundings in groups of at most ``MANY``, and repeated stretches that were found on the way.

    The windows around a mark are halved by how many of their bytes stand before it.  All windows of one half have some
    bytes next to the mark in common, so only strings that agree in these can share a window.  They make up a group, in
    which each string is cut down to what the half's windows cover.  Those that are equal then are repeats of the first,
    and those that are alone in their group are none.  Groups that are still too large are halved again, down to
    a single window, where all strings of a group are equal.
    """
    columns, place = ["mark", "key", "version", "at", "left", "right"], F.struct("key", "version", "at")
    small, found, step = strings.where(F.col("kinds") <= MANY).select(columns), None, 0
    large = strings.where(F.col("kinds") > MANY).select(*columns, F.lit(0).alias("low"), F.lit(REACH).alias("high"))
    while not large.isEmpty():
        step += 1
        middle = F.expr("int((low + high) div 2)")
        halves = F.array(F.struct("low", middle.alias("high")), F.struct((middle + 1).alias("low"), "high"))
        halves = (
            large.select(*columns, F.inline(halves))
            .where(f"length(left) >= low AND length(right) >= {REACH} - high AND length(left) + length(right) >= {REACH}")
            .withColumn("mark", F.expr(f"xxhash64(mark, low, high, substring(left, length(left) - low + 1, low), substring(right, 1, {REACH} - high))"))
            .withColumn("left", F.expr("substring(left, greatest(length(left) - high, 0) + 1, high)"))
            .withColumn("right", F.expr(f"substring(right, 1, {REACH} - low)"))
            .withColumn("around", F.xxhash64("left", "right"))
        )
        several = halves.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("mark")
        halves = tables.store(f"halves-{step}", halves.join(several.hint("shuffle_hash"), "mark", "left_semi"))
        first = tables.store(f"firsts-{step}", halves.groupBy("mark", "around").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times")))
        again = halves.join(first.where("times > 1").hint("shuffle_hash"), ["mark", "around"]).where(place > F.col("first")).select(
            "key", "version", (F.col("at") - F.length("left")).alias("start"), (F.col("at") + GRAM + F.length("right")).alias("end")
        )
        again = tables.store(f"again-{step}", _by_text(again))
        found = again if found is None else found.unionByName(again)
        kinds = first.groupBy("mark").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
        left = halves.join(first.select("mark", "around", "first").hint("shuffle_hash"), ["mark", "around"]).where(place == F.col("first"))
        left = tables.store(f"groups-{step}", left.join(kinds.hint("shuffle_hash"), "mark").select(*columns, "low", "high", "kinds"))
        tables.drop(f"halves-{step}")
        tables.drop(f"firsts-{step}")
        small = small.unionByName(left.where(F.col("kinds") <= MANY).select(columns))
        large = left.where(F.col("kinds") > MANY).drop("kinds")
    return small, found


def _by_text(stretches: DataFrame) -> DataFrame:
    return stretches.groupBy("key", "version").agg(F.collect_set(F.struct("start", "end")).alias("stretches"))


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """(key, version, stretches): for each text with repeats, arrays (start, end) of bytes to remove, which may overlap.

    ``documents`` has ``key``, ``version`` and ``text``, none of them null.  What each step finds is stored
    by text, and the tables behind it are dropped, so that few of them take up space at a time.
    """
    # The hashed side of each join holds a key once, so however often one stands on the other side, it stays even.
    tables = RunTables(documents.sparkSession, "byte-dedup")
    shared = _repeated_marks(documents.select("text"))
    marks = documents.select("key", "version", "text").mapInPandas(
        _marks, "mark long, around long, key long, version int, at int"
    )
    # Stored before they are joined again: then adaptive execution can split a frequent mark.
    hits = tables.store("marks", marks.join(shared.hint("shuffle_hash"), "mark", "left_semi"))
    place = F.struct("key", "version", "at")
    first = tables.store("firsts", hits.groupBy("mark", "around").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times")))
    same = hits.join(first.where("times > 1").select("mark", "around", "first").hint("shuffle_hash"), ["mark", "around"]).where(place > F.col("first")).select(
        "key", "version", F.greatest(F.col("at") - REACH, F.lit(0)).alias("start"), (F.col("at") + LENGTH).alias("end")
    )
    same = tables.store("same", _by_text(same))
    tables.drop("marks")

    several = first.groupBy("mark").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    unlike = (
        first.join(several.hint("shuffle_hash"), "mark")
        .groupBy("first.key", "first.version")
        .agg(F.collect_list(F.struct("first.at", "mark", "kinds")).alias("places"))
    )
    strings = tables.store(
        "surroundings",
        documents.join(unlike.hint("shuffle_hash"), ["key", "version"])
        .select("key", "version", "text", "places")
        .mapInPandas(_surroundings, "mark long, kinds long, key long, version int, at int, left binary, right binary"),
    )
    tables.drop("firsts")
    few, again = _divide(strings, tables)
    alike = tables.store("sorted", _by_text(few.repartition("mark").sortWithinPartitions("mark").mapInPandas(_compare, STRETCH)))
    tables.drop("surroundings")
    found = same.unionByName(alike)
    if again is not None:
        found = found.unionByName(again)
    return found.groupBy("key", "version").agg(F.flatten(F.collect_list("stretches")).alias("stretches"))


def without_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, removed, kept): the removed runs of bytes (start, end) and the bytes that are left, per row.

    Texts are UTF-8 and judged as they came, not by what is left.  A null text is empty.
    Rows with a null key keep their text and make nothing a repeat.  Rows that agree in key and
    text are one document and fare alike; those that agree in the key only are different ones.
    """
    rows = documents.select(
        F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.hash(text).alias("version")
    )
    found = repeated_stretches(rows.where(F.col("key").isNotNull() & (F.length("text") > 0)))

    @F.pandas_udf("n_bytes long, removed array<struct<start: int, end: int>>, kept binary")
    def remove(texts: pd.Series, stretches: pd.Series) -> pd.DataFrame:
        result = []
        for text, own in zip(texts, stretches):
            data, removed = text.encode(), []
            for start, end in sorted((s["start"], s["end"]) for s in (own if own is not None else ())):
                end = min(end, len(data))
                if removed and start <= removed[-1][1]:
                    removed[-1] = removed[-1][0], max(end, removed[-1][1])
                else:
                    removed.append((start, end))
            edges = [0, *(edge for run in removed for edge in run), len(data)]
            result.append((len(data), removed, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))))
        return pd.DataFrame(result, columns=["n_bytes", "removed", "kept"])

    left = rows.join(found.hint("shuffle_hash"), ["key", "version"], "left").select("key", remove.asNondeterministic()("text", "stretches").alias("r"))
    return left.select(F.col("key").alias(key), "r.*")
