"""Suggesting a genre for films that have none, from their titles, overviews and keywords."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.catalogue import GENRES, KEYWORDS
from reelhouse.functions.lists import element_names, parse_list
from reelhouse.session import stored


def film_words(typed: DataFrame) -> DataFrame:
    """(id, genre_names, words) per film: the distinct values of all its rows, words being told apart by their source."""

    def words(column: str) -> F.Column:
        split = F.split(F.lower(F.coalesce(column, F.lit(""))), r"[^\p{L}\p{N}]+")
        return F.transform(F.filter(split, lambda word: word != ""), lambda word: F.concat(F.lit(f"{column}:"), word))

    keywords = F.transform(element_names(parse_list(KEYWORDS)), lambda name: F.concat(F.lit("keyword:"), name))
    rows = typed.where("id IS NOT NULL").select(
        "id", element_names(parse_list(GENRES)).alias("genres"), F.concat(words("title"), words("overview"), keywords).alias("words")
    )
    # Sets are merged within each task first, so a film delivered very often stays small.
    return rows.groupBy("id").agg(
        F.array_distinct(F.flatten(F.collect_set("genres"))).alias("genre_names"),
        F.array_distinct(F.flatten(F.collect_set("words"))).alias("words"),
    )


def suggest_genres(films: DataFrame, learn_from: DataFrame, features: int = 1 << 16) -> DataFrame:
    """(id, genre_name, score) for each of ``films``, learned from those of ``learn_from`` that have genres.

    A naive Bayes model weighs each word by how much oftener it stands on films of a genre.  One pass of counting
    fits it, whatever the number of films.  A film with several genres speaks for each of them.  The
    score is the genre's probability.  A film without any words gets the most frequent genre.
    No rows come back if no film has a genre.
    """
    labelled = learn_from.select("words", F.explode("genre_names").alias("genre"))
    if labelled.isEmpty():
        return films.select("id", F.lit("").alias("genre_name"), F.lit(0.0).alias("score")).limit(0)
    genres = StringIndexer(inputCol="genre", outputCol="label", stringOrderType="frequencyDesc").fit(labelled)
    model = Pipeline(
        stages=[
            genres,
            HashingTF(inputCol="words", outputCol="features", numFeatures=features, binary=True),
            NaiveBayes(),
        ]
    ).fit(labelled)
    hashing, bayes = model.stages[1:]
    named = IndexToString(inputCol="prediction", outputCol="genre_name", labels=genres.labels)
    scored = named.transform(bayes.transform(hashing.transform(films)))
    return scored.select("id", "genre_name", F.array_max(vector_to_array("probability")).alias("score"))


def genre_suggestion(typed: DataFrame) -> DataFrame:
    """A suggestion for every film without a genre."""
    films = stored(film_words(typed), "film-words")
    return suggest_genres(films.where(F.size("genre_names") == 0), films.where(F.size("genre_names") > 0))
