"""Judging texts by how much of them is content.

A linear-chain conditional random field labels each line as content or boilerplate,
from the line's length, characters, ending and repetition and from its neighbours'
labels; Viterbi decoding finds the most probable labels of all lines together.  The
share of a text's characters that lie in content lines decides whether to keep it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import crf
from reelhouse.llm.texts import portions

BOILERPLATE, CONTENT = 0, 1
LONG = 200_000  # words, beyond which a text is counted in a way that saves memory
LEVELS = 8  # each measure of a line is told to the model as one of so many levels
SYMBOLS = b"#*$%&|<>"

#: Character classes: each byte of UTF-8 belongs to one column; those above 127 count as letters.
_CLASSES = np.zeros((256, 7), dtype=np.uint8)
for _column, _members in enumerate(
    (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", SYMBOLS, b"!?", b".,;:'\"()-", b" \t\n\r\x0b\x0c")
):
    _CLASSES[list(_members), _column] = 1
_CLASSES[_CLASSES.sum(axis=1) == 0, 6] = 1
UPPER, DIGIT, SYMBOL, SHOUT, POINT, SPACE, LETTER = range(7)


def _class_counts(text: bytes, starts: np.ndarray, part: int = 1 << 20) -> np.ndarray:
    """How many bytes of each class every line has, counted in parts so that a long text needs little memory."""
    data, counts = np.frombuffer(text, dtype=np.uint8), np.zeros((len(starts), _CLASSES.shape[1]), dtype=np.int64)
    for first in range(0, len(data), part):
        lines = slice(np.searchsorted(starts, first, "right") - 1, np.searchsorted(starts, first + part))
        cuts = np.maximum(starts[lines] - first, 0)
        counts[lines] += np.add.reduceat(_CLASSES[data[first : first + part]], cuts, axis=0, dtype=np.int64)
    return counts


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and size of each line that holds a word."""
    lines = text.split(b"\n")
    starts = np.cumsum([0, *(len(line) + 1 for line in lines[:-1])])
    counts = _class_counts(text + b"\n", starts)  # the added line end gives the last line its own
    sizes = np.array([len(line) for line in lines])
    times = Counter(lines)
    repeated = np.array([times[line] > 1 for line in lines], dtype=np.int64)
    ends = np.array([line.rstrip()[-1:] in (b".", b"!", b"?", b":", b'"') for line in lines], dtype=np.int64)
    filled = sizes > counts[:, SPACE] - 1
    size = np.maximum(sizes, 1)
    gaps = np.maximum(counts[:, SPACE], 1)

    def share(n: np.ndarray, scale: int) -> np.ndarray:
        return np.minimum(n * scale / size, LEVELS - 1).astype(np.int64)

    levels = np.stack(
        [
            np.minimum(np.log2(size), LEVELS - 1).astype(np.int64),
            np.minimum(size / gaps / 2, LEVELS - 1).astype(np.int64),
            share(counts[:, UPPER], 12),
            share(counts[:, DIGIT], 20),
            share(counts[:, SYMBOL], 60),
            share(counts[:, SHOUT], 60),
            share(counts[:, POINT], 60),
            share(counts[:, LETTER], LEVELS),
            repeated,
            ends,
        ],
        axis=1,
    )
    return (levels + 1 + LEVELS * np.arange(levels.shape[1]))[filled], sizes[filled]


N_FEATURES = 1 + 10 * LEVELS


def learn_lines(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", good: str = "quality",
    sample: int = 2000, longest: int = 100_000,
) -> crf.ChainModel:
    """Fit on the lines of up to ``sample`` texts labelled good (1) or bad (0), picked by their key's hash.

    Texts of over ``longest`` characters teach nothing, and of those under one key one does.

    A labelled text's lines all take its label; what good and bad texts share gets little
    weight.  Without labelled texts the model calls every line content.
    """
    picked = (
        labels.where(F.col(good).isin(0, 1) & F.col(key).isNotNull())
        .select(key, F.col(good).alias("good"))
        .distinct()
        .orderBy(F.xxhash64(key), key, "good")
        .limit(sample)
    )
    rows = (
        documents.select(key, F.col(text).alias("text"))
        .join(F.broadcast(picked), key)
        .where(F.length("text") <= longest)
        .groupBy(key, "good").agg(F.min("text").alias("text"))
        .select("good", "text")
        .toPandas()
        .sort_values(["good", "text"])
    )
    found = [line_features(t.encode())[0] for t in rows["text"]]
    lengths = np.array([len(x) for x in found], dtype=np.int64)
    if not lengths.sum():
        return crf.ChainModel(np.tile(np.float32([0, 1]), (N_FEATURES, 1)), np.zeros((2, 2)))
    gold = np.repeat(rows["good"].to_numpy(dtype=np.int64), lengths)
    return crf.fit(np.vstack(found), gold, lengths[lengths > 0], N_FEATURES, 2, rounds=30, batch=64)


def content_share(texts: list[bytes], model: crf.ChainModel) -> np.ndarray:
    """Share of each text's characters, lines without a word aside, that lie in content lines."""
    found = [line_features(text) for text in texts]
    lengths = np.array([len(rows) for rows, _ in found], dtype=np.int64)
    if not lengths.sum():
        return np.zeros(len(texts))
    label = crf.viterbi(crf.scores(model, np.vstack([rows for rows, _ in found])), model.moves, lengths)
    sizes, owner = np.concatenate([sizes for _, sizes in found]), np.repeat(np.arange(len(texts)), lengths)
    whole = np.bincount(owner, sizes, minlength=len(texts))
    return np.bincount(owner, sizes * (label == CONTENT), minlength=len(texts)) / np.maximum(whole, 1)


def _repeated_in_long(words: list[bytes]) -> int:
    """Words in repeated three-word windows, by numbers instead of a tuple for each window."""
    numbers = pd.factorize(np.array(words, dtype=object))[0].astype(np.int64)
    pairs = pd.factorize(numbers[:-1] * len(words) + numbers[1:])[0].astype(np.int64)
    windows = pd.factorize(pairs[:-1] * len(words) + numbers[2:])[0]
    often = np.bincount(windows)[windows] > 1
    covered = np.zeros(len(words), dtype=bool)
    for offset in range(3):
        covered[offset : offset + len(often)] |= often
    return int(covered.sum())


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated three-word windows.

    Words are separated by ASCII white space.  Every occurrence of a repeated window
    counts, each word once; of repeated lines that hold a word, all but the first count.
    """
    words = text.split()
    repeated = end = 0
    if len(words) > LONG:
        repeated = _repeated_in_long(words)
        windows = times = ()
    else:
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
    if len(times) < len(windows):
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    lines = [line for line in text.split(b"\n") if line.strip()]
    joined = b"".join(words)
    characters = len(joined.decode())
    symbols = len(joined) - len(joined.translate(None, SYMBOLS))
    return len(words), characters, symbols, len(lines) - len(set(lines)), repeated


def quality_of(text: Column, model: crf.ChainModel) -> Column:
    """A struct of the five counts of ``text_counts`` and ``content_share``; all 0 for a null or empty text."""

    @F.pandas_udf(
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_share double"
    )
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
        for batch in batches:
            own, rows = batch.tolist(), []
            for part in portions(own):
                texts = [(text or "").encode() for text in own[part]]
                counts = pd.DataFrame([text_counts(text) for text in texts], columns=names, dtype="int64")
                rows.append(counts.assign(content_share=content_share(texts, model)))
            yield pd.concat(rows, ignore_index=True)

    return judge.asNondeterministic()(text)  # keeps Spark from judging twice
