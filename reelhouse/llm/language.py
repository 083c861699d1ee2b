"""Language identification of texts whose words may switch between languages.

A linear-chain conditional random field labels every word.  It looks at the word's
beginning and end, at its letter n-grams and at lexicons of each language's
frequent words, and learns how readily a text passes from one language to another.
Forward-backward gives each word's probabilities; a text's language is the one with
the largest mean over its words, and that mean is the score.  How sure the words' own
labels are is the certainty, which stays high where a text switches languages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm import crf
from reelhouse.llm.texts import portions

UNKNOWN = "und"
WORD_LETTERS = 24  # a longer run of letters counts as several words

_words = regex.compile(r"\p{L}{1,%d}" % WORD_LETTERS).findall


def words_of(text: str | None) -> list[str]:
    return _words(text.lower()) if text else []


class LanguageModel:
    """Learned from (text, language) rows held in memory; small enough to send to every task."""

    def __init__(self, texts: list[str], languages: list[str], buckets: int = 1 << 17, lexicon: int = 1000):
        self.languages = sorted(set(languages))
        self.buckets = buckets
        number = {name: k for k, name in enumerate(self.languages)}
        labels = [number[name] for name in languages]
        documents = [words_of(text) for text in texts]
        self.lexicon = self._lexicon(documents, labels, lexicon)
        words, gold, lengths = self._switching(documents, labels)
        codes, distinct = pd.factorize(np.array(words, dtype=object))
        self.chain = crf.fit(
            self.features(distinct)[codes], gold, lengths, buckets, len(self.languages)
        ) if words else crf.ChainModel(np.zeros((buckets, len(self.languages)), np.float32), np.zeros((len(self.languages),) * 2))

    @staticmethod
    def _lexicon(documents: list[list[str]], labels: list[int], most: int) -> pd.Series:
        """Word -> language, for each language's frequent words that others hardly use."""
        counts: dict[int, Counter] = {}
        for words, label in zip(documents, labels, strict=True):
            counts.setdefault(label, Counter()).update(words)
        everywhere: Counter = sum(counts.values(), Counter())
        return pd.Series(
            {
                word: label
                for label, own in sorted(counts.items())
                for word, n in own.most_common(most)
                if n >= 3 and n > 0.8 * everywhere[word]
            },
            dtype="int64",
        )

    @staticmethod
    def _switching(documents: list[list[str]], labels: list[int], piece: int = 40, pieces: int = 4):
        """Training sequences that change languages: pieces of the texts, shuffled and joined."""
        cut = [(words[i : i + piece], label) for words, label in zip(documents, labels, strict=True) for i in range(0, len(words), piece)]
        order = np.random.default_rng(0).permutation(len(cut))
        cut = [cut[i] for i in order]
        sizes = np.array([len(words) for words, _ in cut], dtype=np.int64)
        gold = np.repeat(np.array([label for _, label in cut], dtype=np.int64), sizes)
        lengths = np.add.reduceat(sizes, np.arange(0, len(sizes), pieces)) if len(sizes) else sizes
        return [word for words, _ in cut for word in words], gold, lengths

    def features(self, words: np.ndarray) -> np.ndarray:
        """Rows of feature numbers: lexicon, then every 2- to 4-gram of ``^word$``, so affixes too."""
        if not len(words):
            return np.zeros((0, 1), dtype=np.int64)
        marked = np.array([f"^{word}$" for word in words])
        letters = marked.view(np.uint32).reshape(len(words), -1).astype(np.uint64)
        first = 1 + len(self.languages)
        found = [self.lexicon.reindex(words).fillna(-1).to_numpy(dtype=np.int64)[:, None] + 1]
        gram = letters
        for n in (2, 3, 4):
            if letters.shape[1] < n:
                break
            gram = gram[:, :-1] * np.uint64(0x9E3779B97F4A7C15) + letters[:, n - 1 :]
            mixed = (gram ^ (gram >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            number = first + ((mixed >> np.uint64(20)) % np.uint64(self.buckets - first)).astype(np.int64)
            found.append(np.where(letters[:, n - 1 :] > 0, number, 0))
        return np.hstack(found)

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """``lang_pred``, ``score`` and ``certainty`` per text; one without letters is unknown, with 0 for both."""
        documents = [words_of(text) for text in texts]
        lengths = np.array([len(words) for words in documents], dtype=np.int64)
        share = np.zeros((len(texts), len(self.languages)))
        if self.languages and lengths.sum():
            codes, distinct = pd.factorize(np.array([word for words in documents for word in words], dtype=object))
            by_word, _ = crf.forward_backward(crf.scores(self.chain, self.features(distinct))[codes], self.chain.moves, lengths)
            document = np.repeat(np.arange(len(texts)), lengths)
            for k in range(len(self.languages)):
                share[:, k] = np.bincount(document, by_word[:, k], minlength=len(texts)) / np.maximum(lengths, 1)
            certainty = np.bincount(document, by_word.max(axis=1), minlength=len(texts)) / np.maximum(lengths, 1)
            best = share.argmax(axis=1)
            names = np.where(lengths > 0, np.array(self.languages, dtype=object)[best], UNKNOWN)
            return pd.DataFrame(
                {"lang_pred": names, "score": np.clip(share.max(axis=1), 0, 1), "certainty": np.clip(certainty, 0, 1)}
            )
        return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": np.zeros(len(texts)), "certainty": np.zeros(len(texts))})


def learn_languages(
    labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 200, longest: int = 100_000
) -> LanguageModel:
    """Fit on a bounded sample: ``per_language`` whole texts of each language, picked by their key's hash.

    Rows with a null key, text or language teach nothing, nor do texts of over ``longest`` characters.  Of the texts
    under one key, one for each language counts.
    """
    rows = labelled.select(key, F.col(text).alias("text"), F.col(lang).alias("lang")).dropna().where(F.length("text") <= longest)
    pick = Window.partitionBy("lang").orderBy(F.xxhash64(key), key)
    # Keys are picked first, so that no texts but the sample's leave their partition.
    picked = rows.select(key, "lang").withColumn("pick", F.row_number().over(pick)).where(F.col("pick") <= per_language)
    sample = (
        rows.join(F.broadcast(picked.select(key, "lang").distinct()), [key, "lang"])
        .groupBy(key, "lang").agg(F.min("text").alias("text"))
        .select("text", "lang")
        .toPandas()
        .sort_values(["lang", "text"])
    )
    return LanguageModel(sample["text"].tolist(), sample["lang"].tolist())


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``certainty`` (0 to 1) for a text column.

    The score is the language's share of the text; the certainty is the mean probability of
    each word's own best label.  A null text, and one without letters, is ``und`` with 0 for both.
    """

    @F.pandas_udf("lang_pred string, score double, certainty double")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Texts of like length go together, since all of a portion are worked on for as long as its longest.
            batch = batch.reset_index(drop=True)
            texts = batch.iloc[np.argsort(batch.str.len().fillna(0), kind="stable")]
            # Small portions: Python workers keep what they once took, beside the JVM of later stages.
            parts = [model.predict(texts.iloc[part].tolist()) for part in portions(texts.tolist(), 600_000)]
            yield pd.concat(parts).set_axis(texts.index).sort_index()

    return label.asNondeterministic()(text)  # keeps Spark from labelling twice
