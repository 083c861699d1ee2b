"""Runnable jobs: each reads the catalogue tables from a folder and returns its result.

Every job takes ``(spark, tables_dir)`` plus optional parameters, reads the stored
tables it needs (``film_records``, ``film_typed`` or ``csv_deliveries``) and
returns a lazy DataFrame.  Jobs that must write (layers, streams) do so under a
fresh folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.catalogue import WIDE_REVENUE_CASTS
from reelhouse.operators import cleaning, nested, quality, records
from reelhouse.operators.profiling import column_profile, coverage_gaps, list_cell_profile
from reelhouse.plans import catalogue_reports as cat
from reelhouse.plans import deliveries as dv
from reelhouse.plans import gold, history, keywords, layers, models, publishing, refresh, suggestion
from reelhouse.session import new_run_dir
from reelhouse.sources import deliveries as dl
from reelhouse.sources.layers import check_file_count as _check_file_count
from reelhouse.sources.layers import file_manifest, write_layer
from reelhouse.sources.tables import CSV_DELIVERIES, FILM_RECORDS, FILM_TYPED, read_table, table_path
from reelhouse.sources.versions import VersionedTables
from reelhouse.streaming import pipelines as st


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FILM_TYPED)


# --- gold reports ---------------------------------------------------------------------------


def genre_popularity(spark: SparkSession, tables_dir: str, now: datetime = gold.AS_OF, years: int = 10) -> DataFrame:
    """Mean popularity per genre over wide rows released within the trailing years."""
    return gold.genre_popularity(_typed(spark, tables_dir), now, years)


def budget_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean budget per release year over distinct (film, budget, year) with a positive budget."""
    return gold.budget_by_year(_typed(spark, tables_dir))


def genre_financials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per film and genre with budget, revenue and year, for valid financials."""
    return gold.genre_financials(_typed(spark, tables_dir))


def genre_profit_by_year(
    spark: SparkSession, tables_dir: str, now: datetime = gold.AS_OF, years: int = 20
) -> DataFrame:
    """Total profit per release year and genre over the trailing years."""
    return gold.genre_profit_by_year(_typed(spark, tables_dir), now, years)


def movies_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct films per production company name."""
    return gold.movies_by_company(_typed(spark, tables_dir))


def top_movie_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most popular film of each production country."""
    return gold.top_movie_by_country(_typed(spark, tables_dir))


def movies_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct films per release year."""
    return gold.movies_by_year(_typed(spark, tables_dir))


# --- flattening and wide tables ---------------------------------------------------------------




def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FILM_RECORDS)


def _deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CSV_DELIVERIES)


def flatten_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per typed row and genre element."""
    return nested.flatten_genres(_typed(spark, tables_dir))


def flatten_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per typed row and keyword element."""
    return nested.flatten_keywords(_typed(spark, tables_dir))


def flatten_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per typed row and production company element."""
    return nested.flatten_companies(_typed(spark, tables_dir))


def flatten_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per typed row and production country element."""
    return nested.flatten_countries(_typed(spark, tables_dir))


def catalogue_wide_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide table that keeps films whose lists are empty or unreadable (NULL element)."""
    return nested.wide_table(_typed(spark, tables_dir), outer=True)


def films_after_cutoff(spark: SparkSession, tables_dir: str, now: datetime = gold.AS_OF, years: int = 5) -> DataFrame:
    """Typed rows released strictly after ``now`` minus 365 x ``years`` days."""
    return cleaning.filter_trailing_years(_typed(spark, tables_dir), now, years)


# --- silver layers from raw records ---------------------------------------------------------


def _gated(spark: SparkSession, tables_dir: str, name: str, build, publish_to: str | None, fail: bool) -> DataFrame:
    """The layer that ``build`` makes of the typed rows, published if they pass the quality gate."""
    folder = publish_to or new_run_dir(spark, f"silver_{name}")
    typed = layers.typed_rows(_records(spark, tables_dir))
    layers.publish_gated(spark, typed, f"{folder}/{name}", f"{folder}/rules", build, fail)
    return build(typed)


def silver_typed_layer(spark: SparkSession, tables_dir: str, publish_to: str | None = None, fail: bool = False) -> DataFrame:
    """Raw catalogue rows typed leniently.

    The rule table is written to ``rules`` in the folder ``publish_to`` (a fresh one by default), and the rows to
    ``typed`` if every rule passes.  Else an earlier layer stays; the rows come back all the same, unless
    ``fail`` asks for a ``QualityGateError``.
    """
    return _gated(spark, tables_dir, "typed", lambda typed: typed, publish_to, fail)


def silver_nested_layer(spark: SparkSession, tables_dir: str, publish_to: str | None = None, fail: bool = False) -> DataFrame:
    """Typed rows with the four lists parsed into arrays, one row per input row; published as ``nested`` like the typed layer."""
    return _gated(spark, tables_dir, "nested", layers.nested_rows, publish_to, fail)


def silver_wide_layer(spark: SparkSession, tables_dir: str, publish_to: str | None = None, fail: bool = False) -> DataFrame:
    """Typed rows fanned out over genres x keywords x companies x countries; published as ``wide`` like the typed layer."""
    return _gated(spark, tables_dir, "wide", layers.wide_layer, publish_to, fail)


def silver_clean_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows that pass every quality rule; failing rows go to a quarantine table.

    Both outputs are written under a fresh run folder; the clean layer is returned.
    """
    run = new_run_dir(spark, "silver_clean")
    typed = layers.typed_rows(_records(spark, tables_dir))
    layers.publish_clean_split(typed, f"{run}/typed", f"{run}/quarantine", f"{run}/staging")
    return spark.read.parquet(f"{run}/typed")


# --- quality rules ------------------------------------------------------------------------


def _recorded(spark: SparkSession, rules: DataFrame, name: str, folder: str | None, fail: bool) -> DataFrame:
    """The rule rows, written to ``name`` in the folder first; then a broken rule may raise ``QualityGateError``."""
    path = f"{folder or new_run_dir(spark, 'rules')}/{name}"
    write_layer(rules.coalesce(1), path)
    recorded = spark.read.schema(rules.schema).parquet(path)
    if fail:
        quality.enforce(recorded)
    return recorded


def check_not_null(spark: SparkSession, tables_dir: str, record_to: str | None = None, fail: bool = False) -> DataFrame:
    """Rows of the typed table without a film id."""
    return _recorded(spark, quality.check_not_null(_typed(spark, tables_dir), "id"), "not_null", record_to, fail)


def check_unique(spark: SparkSession, tables_dir: str, record_to: str | None = None, fail: bool = False) -> DataFrame:
    """Rows of the typed table whose film id repeats."""
    return _recorded(spark, quality.check_unique(_typed(spark, tables_dir), "id"), "unique", record_to, fail)


def check_matches_any(spark: SparkSession, tables_dir: str, record_to: str | None = None, fail: bool = False) -> DataFrame:
    """Present statuses that match none of the allowed patterns."""
    return _recorded(spark, quality.check_matches_any(_typed(spark, tables_dir), "status"), "matches_any", record_to, fail)


def check_between(spark: SparkSession, tables_dir: str, record_to: str | None = None, fail: bool = False) -> DataFrame:
    """Present vote averages that are NaN or outside [0, 10]."""
    return _recorded(spark, quality.check_between(_typed(spark, tables_dir), "vote_average"), "between", record_to, fail)


def quality_gate(spark: SparkSession, tables_dir: str, record_to: str | None = None, fail: bool = False) -> DataFrame:
    """The four rules on the typed table in one pass (the table a gate enforces)."""
    return _recorded(spark, quality.rule_table(_typed(spark, tables_dir)), "rules", record_to, fail)


def film_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every typed row that breaks a rule, once per rule it breaks."""
    return quality.rule_violations(_typed(spark, tables_dir))


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct films per status value exactly as stored."""
    return _typed(spark, tables_dir).groupBy("status").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("id").alias("films")
    )


# --- raw records and deliveries ---------------------------------------------------------------


def distinct_film_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw rows with how often each was delivered."""
    return records.distinct_records(_records(spark, tables_dir))


def conflicting_film_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film ids delivered with conflicting content, and the columns that disagree."""
    return records.conflicting_records(_records(spark, tables_dir))


def cast_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cast column, the raw texts the lenient casts turn into NULL or NaN."""
    return records.cast_failure_counts(_records(spark, tables_dir))


def delivery_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: records, short and long records, records without an id."""
    return dl.record_counts(_deliveries(spark, tables_dir))


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every delivered file's records in a bronze folder and return the landed rows."""
    bronze = f"{new_run_dir(spark, 'bronze')}/bronze"
    layers.land_deliveries(spark, _deliveries(spark, tables_dir), bronze)
    return spark.read.parquet(bronze)


def check_file_count(spark: SparkSession, tables_dir: str, expected: int | None = None, fail: bool = False) -> DataFrame:
    """Write the raw rows to a bronze folder as Snappy Parquet and count its data files.

    With ``fail``, a count other than ``expected`` (by default, none at all) raises ``QualityGateError``.
    """
    run = new_run_dir(spark, "bronze_check")
    write_layer(_records(spark, tables_dir), f"{run}/bronze")
    return _recorded(spark, _check_file_count(spark, f"{run}/bronze", expected), "file_count", run, fail)


def layer_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed table as a Parquet layer and list its data files with sizes."""
    layer = f"{new_run_dir(spark, 'typed_layer')}/typed"
    write_layer(_typed(spark, tables_dir), layer)
    return file_manifest(spark, layer)


def unparseable_list_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per list column: NULL, empty and unreadable cells, elements and elements with NULL fields."""
    return list_cell_profile(_typed(spark, tables_dir))


# --- catalogue analytics ----------------------------------------------------------------------


def genre_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release year and genre: films, rows, mean popularity, budget and revenue totals."""
    return cat.genre_year_summary(_typed(spark, tables_dir))


def company_genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct films per company name and genre occurring together."""
    return cat.company_genre_counts(_typed(spark, tables_dir))


def country_year_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct films per production country code and release year."""
    return cat.country_year_releases(_typed(spark, tables_dir))


def keyword_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct films per keyword name, with the ids seen under the name."""
    return cat.keyword_frequency(_typed(spark, tables_dir))


def top_keywords_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten keywords on the most distinct films within each genre."""
    return cat.top_keywords_per_genre(_typed(spark, tables_dir))


def genre_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct films per pair of genres carried together."""
    return cat.genre_pairs(_typed(spark, tables_dir))


def company_country_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company name: distinct films and distinct production countries."""
    return cat.company_country_reach(_typed(spark, tables_dir))


def top_profit_films_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most profitable films of each genre."""
    return cat.top_profit_films_per_genre(_typed(spark, tables_dir))


def genre_vote_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote-count-weighted mean rating per genre."""
    return cat.genre_vote_average(_typed(spark, tables_dir))


def company_active_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company id: first and last release years, films and names used."""
    return cat.company_active_years(_typed(spark, tables_dir))


def country_top_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The genre on the most distinct films in each production country."""
    return cat.country_top_genre(_typed(spark, tables_dir))


def company_profit_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total profit per company name and release year."""
    return cat.company_profit_by_year(_typed(spark, tables_dir))


def decade_genre_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each decade's films carrying each genre."""
    return cat.decade_genre_share(_typed(spark, tables_dir))


def budget_quantiles_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile budget per release year."""
    return cat.budget_quantiles_by_year(_typed(spark, tables_dir))


def revenue_budget_fit_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre, the least-squares line of revenue on budget."""
    return cat.revenue_budget_fit_by_genre(_typed(spark, tables_dir))


def genre_profit_full_revenue(
    spark: SparkSession, tables_dir: str, now: datetime = gold.AS_OF, years: int = 20
) -> DataFrame:
    """genre_profit_by_year over raw rows typed with a 64-bit revenue."""
    typed = layers.typed_rows(_records(spark, tables_dir), WIDE_REVENUE_CASTS)
    return gold.genre_profit_by_year(typed, now, years)


def late_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered after a file with a higher sequence number, and by how many seconds."""
    return dv.late_deliveries(_deliveries(spark, tables_dir))


def catalogue_upsert(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The current catalogue: per film id, the record from the latest delivered file.

    Given the ``folder`` of an earlier run, only files delivered since are merged.  Records whose
    id cell is unreadable are set aside there.
    """
    tables = VersionedTables(spark, folder or new_run_dir(spark, "catalogue_upsert"))
    dv.merge_catalogue(tables, _deliveries(spark, tables_dir))
    return tables.read("current").select(*dv.CURRENT_COLUMNS)


def film_history(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Every version of every film over all deliveries, with the period in which it was current.

    Given the ``folder`` of an earlier run, only files delivered since are merged.
    """
    tables = VersionedTables(spark, folder or new_run_dir(spark, "film_history"))
    history.build_history(tables, _deliveries(spark, tables_dir))
    return tables.read("history")


def current_clean_catalogue(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The typed current catalogue, published behind the quality gate, without films that break a rule.

    Given the ``folder`` of an earlier run, only files delivered since are merged, and a stopped run is completed.
    """
    folder = folder or new_run_dir(spark, "clean_catalogue")
    merged, clean = VersionedTables(spark, f"{folder}/merged"), VersionedTables(spark, f"{folder}/clean")
    dv.merge_catalogue(merged, _deliveries(spark, tables_dir))
    publishing.publish_clean_catalogue(clean, merged.read("current"), merged.read("set_aside"))
    return clean.read("catalogue")


def catalogue_star_schema(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The current catalogue as films, four dimensions and their links; returns the links with their members' names."""
    folder = folder or new_run_dir(spark, "star_schema")
    merged = VersionedTables(spark, f"{folder}/merged")
    dv.merge_catalogue(merged, _deliveries(spark, tables_dir))
    return publishing.publish_star_schema(VersionedTables(spark, f"{folder}/star"), merged.read("current"))


def catalogue_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw column: missing, blank and distinct values, text lengths and the most frequent value."""
    return column_profile(_records(spark, tables_dir))


def report_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films that the wide table and all reports leave out, with the lists that cause it."""
    return coverage_gaps(layers.typed_rows(_records(spark, tables_dir)))


def similar_films_by_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each film, the five others with the most similar keyword sets."""
    return keywords.similar_films(_typed(spark, tables_dir))


def keyword_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which keywords go together on at least one film in a hundred, with confidence and lift."""
    return keywords.keyword_associations(_typed(spark, tables_dir))


def genre_popularity_per_film(spark: SparkSession, tables_dir: str, now: datetime = gold.AS_OF, years: int = 10) -> DataFrame:
    """Mean popularity per genre with each film counted once."""
    return gold.genre_popularity_per_film(_typed(spark, tables_dir), now, years)


def budget_change_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year relative change of the mean film budget."""
    return gold.budget_change_by_year(_typed(spark, tables_dir))


def genre_profit_ranked(spark: SparkSession, tables_dir: str, now: datetime = gold.AS_OF, years: int = 20) -> DataFrame:
    """Mean profit per genre and year over the trailing years, ranked within each year."""
    return gold.genre_profit_ranked(_typed(spark, tables_dir), now, years)


def duplicate_title_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct film ids sharing a normalized title and release year."""
    return cat.duplicate_title_candidates(_typed(spark, tables_dir))


def approx_movies_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct films per production company name."""
    return cat.approx_movies_by_company(_typed(spark, tables_dir))


def approx_budget_quantiles_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile budget per release year."""
    return cat.approx_budget_quantiles_by_year(_typed(spark, tables_dir))


def approx_keywords_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct keyword names per genre."""
    return cat.approx_keywords_per_genre(_typed(spark, tables_dir))


def approx_top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keywords on at least one percent of keyword occurrences."""
    return cat.approx_top_keywords(_typed(spark, tables_dir))


# --- streaming ----------------------------------------------------------------------------
# Each streaming job processes all input available now and returns its output table.
# State, progress and output are in ``folder``: given that of an earlier run, a job goes on
# where it stopped.  By default it starts afresh.


def bronze_stream_ingest(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Land arriving delivery files in bronze, each exactly once, with the source file name."""
    run = folder or new_run_dir(spark, "bronze_stream")
    stream = st.table_stream(spark, table_path(tables_dir, CSV_DELIVERIES))
    st.run_available(st.bronze_stream(stream, f"{run}/bronze", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/bronze")


def stream_movies_by_year(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Distinct films per release year, maintained as typed rows arrive."""
    run = folder or new_run_dir(spark, "stream_movies_by_year")
    stream = st.table_stream(spark, table_path(tables_dir, FILM_TYPED))
    st.run_available(st.movies_by_year_stream(stream, f"{run}/report", f"{run}/checkpoint"))
    return st.read_latest_report(spark, f"{run}/report")


def stream_company_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Distinct films per company name, maintained from arriving delivery files."""
    run = folder or new_run_dir(spark, "stream_company_counts")
    stream = st.table_stream(spark, table_path(tables_dir, CSV_DELIVERIES))
    st.run_available(st.company_counts_stream(stream, f"{run}/report", f"{run}/checkpoint"))
    return st.read_latest_report(spark, f"{run}/report")


def stream_deliveries_per_day(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Files and records per UTC delivery day, maintained as files arrive."""
    run = folder or new_run_dir(spark, "stream_deliveries_per_day")
    stream = st.table_stream(spark, table_path(tables_dir, CSV_DELIVERIES))
    st.run_available(st.deliveries_per_day_stream(stream, f"{run}/report", f"{run}/checkpoint"))
    return st.read_latest_report(spark, f"{run}/report")


def stream_latest_film_state(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The current catalogue (latest delivered version per film id), maintained as files arrive."""
    run = folder or new_run_dir(spark, "stream_latest_film_state")
    stream = st.table_stream(spark, table_path(tables_dir, CSV_DELIVERIES))
    for query in st.latest_film_state_stream(stream, f"{run}/changes", f"{run}/set_aside", f"{run}/checkpoint"):
        st.run_available(query)
    return st.current_catalogue(spark, f"{run}/changes")


def stream_quality_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The four quality rules over typed records of all arrived files, maintained incrementally."""
    run = folder or new_run_dir(spark, "stream_quality_counts")
    stream = st.table_stream(spark, table_path(tables_dir, CSV_DELIVERIES))
    st.run_available(st.quality_counts_stream(stream, f"{run}/changes", f"{run}/checkpoint"))
    return st.quality_report(spark, f"{run}/changes")


# --- graph and learning -------------------------------------------------------------------


def company_collaboration_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of production companies connected by co-producing films."""
    return models.company_collaboration_components(_typed(spark, tables_dir))


def popularity_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A popularity model from genres, budget, runtime and year, scored on every film row."""
    return models.popularity_prediction(_typed(spark, tables_dir))


def genre_suggestion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A genre for each film that has none, learned from the texts and keywords of those that have."""
    return suggestion.genre_suggestion(_typed(spark, tables_dir))


def catalogue_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, type, gate (quarantining failing rows), flatten and run the six reports.

    Runs in a fresh work folder; the returned step log lists each step and its output.
    """
    return refresh.refresh_catalogue(spark, _deliveries(spark, tables_dir), new_run_dir(spark, "refresh"))
