"""Phrases whose words stand together more often than chance would have them.

A phrase can only be frequent if what is left without its first word, and without its last,
is frequent, too.  Phrases are therefore counted by length.  The frequent ones so far form
a trie over word numbers, held as a double array: a state's base plus the next word's
number is the place of the next state, if that place names the state as its parent.  Every
task gets the trie, and numpy moves the states of all text positions on at once, a word at
a time.  Two neighbouring positions that both end in a state make a phrase that is one word
longer and worth counting.  The tasks' counts are summed by Spark.

The trie holds at most one phrase of each length in ``least`` words of text.  If that is
more than fits a task, phrases are counted by shuffling them instead, with equal results.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.texts import portions, slices
from reelhouse.session import stored

UNKNOWN = "und"
BREAK = b"!"  # stands for every character that ends a piece
_WORDS = bytes(
    ord(BREAK) if chr(byte) in ".,;:!?\n\x0b\x0c\r" else 32 if byte == 9 else byte + 32 if 65 <= byte <= 90 else byte
    for byte in range(256)
)


def _words(text: str | None) -> Iterator[list[bytes]]:
    """A text's words with A-Z lower-cased, and breaks between its pieces, in lists of bounded length."""
    for part in slices((text or "").encode().translate(_WORDS)):
        yield part.replace(BREAK, b" ! ").split()


class PhraseTrie:
    """Frequent phrases as a double array.  State 0 is no phrase, and a word's own state is its number."""

    def __init__(self, n_words: int):
        self.n_words = n_words
        self.base = np.zeros(n_words + 1, dtype=np.int32)
        self.parent = np.zeros(2 * n_words + 2, dtype=np.int32)  # of each place; -1 for a single word
        self.parent[1 : n_words + 1] = -1

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The states after one more word each, or 0."""
        at = self.base[states] + words
        return np.where((states > 0) & (words > 0) & (self.parent[at] == states), at, 0)

    def add(self, states: np.ndarray, words: np.ndarray) -> None:
        """Take in phrases that are a word longer than those of ``states``, which must be the longest so far."""
        order = np.lexsort((words, states))
        states, words = states[order], words[order]
        parents, starts, sizes = np.unique(states, return_index=True, return_counts=True)
        random, first = np.random.default_rng(0), len(self.base)
        taken = np.zeros(first + self.n_words + len(words), dtype=bool)
        taken[:first] = True
        bases = np.zeros(len(parents), dtype=np.int64)
        # States with many next words are placed first, while there is much room.
        for i in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)].tolist():
            own = words[starts[i] : starts[i] + sizes[i]]
            for at in random.integers(first - own[0], len(taken) - own[-1], 16).tolist():
                if not taken[at + own].any():
                    break
            else:
                at = len(taken) - int(own[0])
                taken = np.append(taken, np.zeros(self.n_words, dtype=bool))
            taken[at + own] = True
            bases[i] = at
        single = np.flatnonzero(sizes == 1)
        taken = np.append(taken, np.zeros(len(single), dtype=bool))
        bases[single] = np.flatnonzero(~taken)[: len(single)] - words[starts[single]]
        base, parent = np.zeros(len(taken), dtype=np.int32), np.zeros(len(taken) + self.n_words + 1, dtype=np.int32)
        base[:first], base[parents] = self.base, bases
        parent[:first] = self.parent[:first]
        parent[np.repeat(bases, sizes) + words] = states
        self.base, self.parent = base, parent


def _count_words(batches: Iterator[pa.RecordBatch], most: int = 500_000) -> Iterator[pa.RecordBatch]:
    """(lang, phrase, n) of single words, and of all words together with a null phrase."""

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, own in counts.items():
            total = own.total() - own.pop(BREAK, 0)
            names = pa.array([*own, None], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(names), pa.string()), names, pa.array([*own.values(), total])], ["lang", "phrase", "n"])

    counts: dict[str, Counter[bytes]] = defaultdict(Counter)
    for batch in batches:
        for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
            for words in _words(text):
                counts[lang].update(words)
        if sum(map(len, counts.values())) > most:
            yield from rows()
            counts.clear()
    yield from rows()


class WordNumbers:
    """Each language's words with numbers from 1 on.

    They are Arrow arrays, since every task holds them: a dictionary of Python strings takes many times the memory.
    """

    def __init__(self, words: pa.Table):
        self.size, self._words = 0, {}
        for lang in pc.unique(words["lang"]).to_pylist():
            own = words.filter(pc.equal(words["lang"], lang))["phrase"].combine_chunks().cast(pa.binary())
            self._words[lang] = self.size + 1, own
            self.size += len(own)

    def __contains__(self, lang: str) -> bool:
        return lang in self._words

    def of(self, lang: str, words: pa.Array) -> np.ndarray:
        """The words' numbers, 0 for those without one."""
        first, own = self._words[lang]
        at = pc.index_in(words, value_set=own)
        return pc.fill_null(pc.add(at, first), 0).to_numpy(zero_copy_only=False).astype(np.int32)


def _count_by_shuffling(texts: DataFrame, least: int, longest: int) -> DataFrame:
    """(lang, phrase, words, n) of frequent phrases of two words or more, without a trie."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                own: Counter = Counter()
                before: list[bytes] = []
                for words in _words(text):
                    words = before + words
                    for n in range(2, longest + 1):
                        # The last words of the list before stand here again: what they hold alone has been counted.
                        grams = zip(*(words[max(len(before) - n + 1, 0) + i :] for i in range(n)))
                        own.update((b" ".join(gram), n) for gram in grams if BREAK not in gram)
                    before = words[1 - longest :]
                names = pa.array([name for name, _ in own], pa.binary()).cast(pa.string())
                sizes = pa.array([n for _, n in own], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(own), pa.string()), names, sizes, pa.array(own.values(), pa.int64())], ["lang", "phrase", "words", "n"]
                )

    found = texts.mapInArrow(count, "lang string, phrase string, words int, n long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def frequent_phrases(
    documents: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, longest: int = 5, held: int = 2_000_000
) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times in a language, and each language's word count.

    Returns (lang, phrase, words, n) and (lang, total).  ``held`` is the largest number of phrases of one length
    that driver and tasks hold; with more, they are counted by shuffling.
    """
    texts = documents.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    counted = texts.mapInArrow(_count_words, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    counted = stored(counted.where((F.col("n") >= least) | F.col("phrase").isNull()), "phrases")
    totals = counted.where("phrase IS NULL").select("lang", F.col("n").alias("total"))
    words = counted.where("phrase IS NOT NULL").select("lang", "phrase", F.lit(1).alias("words"), "n")
    if words.count() > held:
        return words.unionByName(_count_by_shuffling(texts, least, longest)), totals

    numbers = WordNumbers(words.select("lang", "phrase").toArrow())
    n_words = numbers.size
    width = n_words + 1

    @F.pandas_udf("long")
    def number_of(langs: pd.Series, phrases: pd.Series) -> pd.Series:
        found = pd.Series(0, index=langs.index)
        for lang, own in phrases.groupby(langs):
            found[own.index] = numbers.of(lang, pa.array(own, pa.string()).cast(pa.binary()))
        return found

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts as word numbers, 0 being a rare word or a break."""
        for batch in batches:
            langs, texts = (column.to_pylist() for column in batch.columns)
            for part in portions(texts):
                by_lang: dict[str, list[str | None]] = defaultdict(list)
                for lang, text in zip(langs[part], texts[part]):
                    if lang in numbers:
                        by_lang[lang].append(text)
                for lang, own in by_lang.items():
                    found, held = [], []
                    for text in own:
                        for words in _words(text):
                            held += words
                            if len(held) > 500_000:
                                found.append(numbers.of(lang, pa.array(held, pa.binary())))
                                held = []
                        held.append(BREAK)
                    found.append(numbers.of(lang, pa.array(held, pa.binary())))
                    yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(found).tobytes()], pa.binary())], ["words"])

    encoded = stored(texts.mapInArrow(encode, "words binary"), "phrase-texts")
    named = stored(words.withColumn("state", number_of("lang", "phrase")), "phrases")
    word_names = named.select(F.col("phrase").alias("last"), F.col("state").alias("word"))
    trie, levels = PhraseTrie(n_words), [named]
    blocks = 64 + (totals.agg(F.sum("total")).first()[0] or 0) // 1_000_000
    for size in range(2, longest + 1):
        if size > 2:
            codes = levels[-1].select("code").toPandas()["code"].to_numpy(dtype=np.int64)
            trie.add(codes // width, codes % width)
            levels[-1] = levels[-1].withColumn("state", _state_of(trie)("code")).drop("code")
        found = encoded.mapInArrow(_extensions(trie, size, blocks), "block long, codes binary, n binary")
        found = found.repartition("block").sortWithinPartitions("block").mapInArrow(_sum_blocks(least), "code long, n long")
        found = stored(found, "phrases")
        if found.count() > held:
            return words.unionByName(_count_by_shuffling(texts, least, longest)), totals
        before = levels[-1].select("lang", F.col("phrase").alias("first"), "state")
        longer = found.join(before, F.expr(f"code div {width}") == F.col("state")).drop("state")
        longer = longer.join(word_names, F.expr(f"code % {width}") == F.col("word"))
        levels.append(stored(longer.select("lang", F.concat_ws(" ", "first", "last").alias("phrase"), F.lit(size).alias("words"), "n", "code"), "phrases"))
    every = words
    for level in levels[1:]:
        every = every.unionByName(level.select("lang", "phrase", "words", "n"))
    return every, totals


def _state_of(trie: PhraseTrie):
    @F.pandas_udf("long")
    def state(codes: pd.Series) -> pd.Series:
        values = codes.to_numpy(dtype=np.int64)
        return pd.Series(trie.step(values // (trie.n_words + 1), values % (trie.n_words + 1)))

    return state


def _summed(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each code once, in ascending order, with the sum of its numbers."""
    if not len(codes):
        return codes, n
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    return codes[starts], np.add.reduceat(n[order], starts)


def _extensions(trie: PhraseTrie, size: int, blocks: int, most: int = 2_000_000):
    """Counts the phrases of ``size`` words whose first and last ``size - 1`` words the trie accepts.

    Counts come in ``blocks`` by the phrases' codes, each an array in one cell: that is far less work to shuffle than
    a row for each phrase.
    """

    def sums(codes: list[np.ndarray]) -> pa.RecordBatch:
        code, n = np.unique(np.concatenate(codes), return_counts=True)
        block = code % blocks
        order = np.argsort(block, kind="stable")
        block, starts = np.unique(block[order], return_index=True)
        cells = [[part.tobytes() for part in np.split(values[order], starts[1:])] for values in (code, n)]
        return pa.RecordBatch.from_arrays([pa.array(block), *(pa.array(own, pa.binary()) for own in cells)], ["block", "codes", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, held = [], 0
        for batch in batches:
            for cell in batch.column(0):
                words = np.frombuffer(cell.as_py(), np.int32).astype(np.int64)
                states = words
                for ahead in range(1, size - 1):
                    states = trie.step(states[:-1], words[ahead:])
                at = np.flatnonzero((states[:-1] > 0) & (states[1:] > 0))
                codes.append(states[at] * (trie.n_words + 1) + words[at + size - 1])
                held += len(at)
                if held > most:
                    yield sums(codes)
                    codes, held = [], 0
        if held:
            yield sums(codes)

    return count


def _sum_blocks(least: int):
    """Sums the tasks' counts, block by block, and keeps the phrases that occur often enough."""

    def total(held: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
        codes, n = _summed(*(np.frombuffer(b"".join(cells), np.int64) for cells in zip(*held)))
        return pa.RecordBatch.from_arrays([pa.array(codes[n >= least]), pa.array(n[n >= least])], ["code", "n"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = None, []
        for batch in batches:
            for own, *cells in zip(*(column.to_pylist() for column in batch.columns)):
                if own != block and held:
                    yield total(held)
                    held = []
                block = own
                held.append(cells)
        if held:
            yield total(held)

    return add_up


def collocations(
    documents: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, longest: int = 5, k: int = 2000, held: int = 2_000_000
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``k`` phrases that hold together best.

    Phrases have two to ``longest`` words, lie within a piece of text between punctuation marks or line ends, and
    occur ``a >= least`` times.  Cut in two, the parts occur ``l`` and ``r`` times among the language's ``n`` words; the
    score floor(1000 a n / (l r)) is that of the worst cut, the earliest if equal.  A phrase goes if a longer one
    holds it and occurs as often.  Null texts are empty, and a null language counts as ``und``.
    """
    found, totals = frequent_phrases(documents, text, lang, least, longest, held)
    found = stored(found, "phrases")
    longer = found.where("words > 2")
    ends = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))
    inside = longer.select("lang", "n", F.explode(ends).alias("phrase"))
    kept = found.where("words > 1").join(inside.distinct(), ["lang", "phrase", "n"], "left_anti")
    cuts = kept.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
    part = found.select("lang", "phrase", "n")
    scored = (
        cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', cut)"), "rest": F.expr("substring_index(phrase, ' ', cut - words)")})
        .join(part.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(part.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .join(totals.withColumnRenamed("total", "n"), "lang")
        # Products of three counts may pass 64 bits.
        .withColumn("score", F.expr("(CAST(1000 * a AS DECIMAL(38, 0)) * n) DIV (CAST(l AS DECIMAL(38, 0)) * r)"))
    )
    worst = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("w"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = worst.select("lang", "phrase", "a", "w.l", "w.r", "n", "w.score").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
