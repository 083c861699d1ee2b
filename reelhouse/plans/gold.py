"""The six catalogue reports over typed film rows.

Each report is defined over the wide table (films fanned out over genres x
keywords x companies x countries), but computed on the nested form: rows whose
four lists all have an element, with only the list the report reads exploded.
This gives the same answer as the wide formulation while shuffling one row per
film and element instead of one per combination.  Distincts and group-bys use
hash aggregation with a map-side partial step, so a hot key (one company on a
tenth of the rows) arrives at its reducer already collapsed.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.catalogue import COMPANIES, COUNTRIES, GENRES
from reelhouse.functions.casts import utc_year
from reelhouse.operators.cleaning import filter_trailing_years, filter_valid_financials
from reelhouse.operators.nested import flatten_list, surviving_films, wide_weight

# Reports are computed as of a pinned instant so reruns are reproducible; pass
# ``now`` to report as of another time.
AS_OF = datetime(2027, 1, 1, tzinfo=timezone.utc)


def genre_popularity(films: DataFrame, now: datetime = AS_OF, years: int = 10) -> DataFrame:
    """Mean popularity per genre over the wide rows of films released in the trailing years.

    A film weighs once per keyword x company x country combination, as in the wide
    table, so the mean is ``sum(popularity * w) / sum(w)`` over its genre elements.
    NULL popularity is skipped; a NaN makes the genre's mean NaN.
    """
    recent = filter_trailing_years(surviving_films(films), now, years)
    weighted = recent.select(
        F.explode(GENRES.column).alias("_g"), F.col("popularity"), wide_weight(GENRES).alias("w")
    ).select(F.col("_g.name").alias("genre_name"), "popularity", "w")
    return (
        weighted.groupBy("genre_name")
        .agg(
            (
                F.sum(F.col("popularity") * F.col("w"))
                / F.sum(F.when(F.col("popularity").isNotNull(), F.col("w")))
            ).alias("average_popularity")
        )
        .orderBy(F.col("average_popularity").desc_nulls_last())
    )


def budget_by_year(films: DataFrame) -> DataFrame:
    """Mean budget per UTC release year over distinct (id, budget, year) with budget > 0."""
    triples = (
        surviving_films(films)
        .where(F.col("budget") > 0)
        .select("id", "budget", utc_year("release_date").alias("year"))
        .distinct()
    )
    return (
        triples.groupBy("year")
        .agg(F.avg("budget").alias("avg_budget"))
        .orderBy(F.col("year").desc_nulls_last())
    )


def genre_financials(films: DataFrame) -> DataFrame:
    """Distinct (id, budget, genre_name, revenue, year) for films with budget > 0 and known revenue."""
    valid = filter_valid_financials(surviving_films(films))
    return (
        valid.select(
            "id", "budget", F.explode(GENRES.column).alias("_g"), "revenue",
            utc_year("release_date").alias("year"),
        )
        .select("id", "budget", F.col("_g.name").alias("genre_name"), "revenue", "year")
        .distinct()
    )


def genre_profit_by_year(films: DataFrame, now: datetime = AS_OF, years: int = 20) -> DataFrame:
    """Total revenue minus total budget per (year, genre) over the trailing years.

    Built as one aggregation (partial sums before the shuffle) rather than a
    window over every row of a group.
    """
    tuples = genre_financials(filter_trailing_years(films, now, years))
    return (
        tuples.groupBy("year", "genre_name")
        .agg((F.sum("revenue").cast("bigint") - F.sum("budget").cast("bigint")).alias("total_profit"))
        .orderBy(F.col("year").desc_nulls_last())
    )


def movies_by_company(films: DataFrame) -> DataFrame:
    """Distinct films per production company name (names that match exactly merge)."""
    pairs = (
        flatten_list(surviving_films(films).select("id", COMPANIES.column), COMPANIES)
        .select("id", "production_company_name")
        .distinct()
    )
    return (
        pairs.groupBy("production_company_name")
        .agg(F.count(F.lit(1)).alias("count_movies"))
        .orderBy(F.col("count_movies").desc())
    )


def top_movie_by_country(films: DataFrame) -> DataFrame:
    """The most popular film row of each production country name.

    NaN ranks above every number and NULL below every value; ties go to the
    smallest original_title (code point order, NULL titles last).  The
    ``row_number() == 1`` filter is planned as a per-partition group limit before
    the shuffle, so even the largest country sends one row per map task.
    """
    rows = flatten_list(
        surviving_films(films).select("original_title", "popularity", COUNTRIES.column), COUNTRIES
    ).select("production_country_name", "original_title", "popularity")
    w = Window.partitionBy("production_country_name").orderBy(
        F.col("popularity").desc_nulls_last(), F.col("original_title").asc_nulls_last()
    )
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def movies_by_year(films: DataFrame) -> DataFrame:
    """Distinct films per UTC release year, NULL year included, in column ``count``."""
    pairs = (
        surviving_films(films)
        .select("id", utc_year("release_date").alias("release_year"))
        .distinct()
    )
    return pairs.groupBy("release_year").agg(F.count(F.lit(1)).alias("count"))


# --- variants the reports describe ----------------------------------------------------------


def genre_popularity_per_film(films: DataFrame, now: datetime = AS_OF, years: int = 10) -> DataFrame:
    """Mean popularity per genre with each film counted once per distinct popularity.

    Same surviving rows and date filter as :func:`genre_popularity`, then distinct
    (id, genre_name, popularity) triples, so keyword, company and country counts no
    longer weight a film.
    """
    recent = filter_trailing_years(surviving_films(films), now, years)
    triples = (
        recent.select("id", F.explode(GENRES.column).alias("_g"), "popularity")
        .select("id", F.col("_g.name").alias("genre_name"), "popularity")
        .distinct()
    )
    return (
        triples.groupBy("genre_name")
        .agg(F.avg("popularity").alias("average_popularity"))
        .orderBy(F.col("average_popularity").desc_nulls_last())
    )


def budget_change_by_year(films: DataFrame) -> DataFrame:
    """Year-over-year relative change of the mean budget (NULL when the prior year is missing).

    The yearly table has one row per year, so the previous year is joined by key
    rather than read through a window over a single partition.
    """
    yearly = budget_by_year(films).where(F.col("year").isNotNull())
    prior = yearly.select((F.col("year") + 1).alias("year"), F.col("avg_budget").alias("prev_avg_budget"))
    return (
        yearly.join(prior, "year", "left")
        .select(
            "year",
            "avg_budget",
            "prev_avg_budget",
            ((F.col("avg_budget") - F.col("prev_avg_budget")) / F.col("prev_avg_budget")).alias("change"),
        )
        .orderBy(F.col("year").desc())
    )


def genre_profit_ranked(films: DataFrame, now: datetime = AS_OF, years: int = 20) -> DataFrame:
    """Mean profit per (year, genre) over the trailing years, ranked within each year."""
    tuples = genre_financials(filter_trailing_years(films, now, years))
    groups = tuples.groupBy("year", "genre_name").agg(
        F.count(F.lit(1)).alias("films"),
        F.avg(F.col("revenue").cast("bigint") - F.col("budget")).alias("avg_profit"),
    )
    w = Window.partitionBy("year").orderBy(F.col("avg_profit").desc())
    return groups.withColumn("rank", F.rank().over(w)).orderBy(F.col("year").desc_nulls_last(), "rank")
