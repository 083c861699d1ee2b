"""Every job that has reference SQL, compared with DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from reelhouse import jobs
from reelhouse.plans import catalogue_sql as cs
from reelhouse.plans import gold_sql
from reelhouse.plans import layers_sql as ls
from reelhouse.plans import quality_sql as qs
from reelhouse.plans import records_sql as rs

from support import assert_matches_sql

CASES = [
    ("flatten_genres", ls.FLATTEN_GENRES_SQL, 0),
    ("flatten_keywords", ls.FLATTEN_KEYWORDS_SQL, 0),
    ("flatten_companies", ls.FLATTEN_COMPANIES_SQL, 0),
    ("flatten_countries", ls.FLATTEN_COUNTRIES_SQL, 0),
    ("catalogue_wide_outer", ls.CATALOGUE_WIDE_OUTER_SQL, 0),
    ("films_after_cutoff", ls.FILMS_AFTER_CUTOFF_SQL, 0),
    ("silver_typed_layer", ls.SILVER_TYPED_LAYER_SQL, 0),
    ("silver_nested_layer", ls.SILVER_NESTED_LAYER_SQL, 0),
    ("silver_wide_layer", ls.SILVER_WIDE_LAYER_SQL, 0),
    ("genre_profit_full_revenue", ls.GENRE_PROFIT_FULL_REVENUE_SQL, 0),
    ("check_not_null", qs.CHECK_NOT_NULL_SQL, 0),
    ("check_unique", qs.CHECK_UNIQUE_SQL, 0),
    ("check_matches_any", qs.CHECK_MATCHES_ANY_SQL, 0),
    ("check_between", qs.CHECK_BETWEEN_SQL, 0),
    ("quality_gate", qs.QUALITY_GATE_SQL, 0),
    ("film_rule_violations", qs.FILM_RULE_VIOLATIONS_SQL, 0),
    ("status_counts", qs.STATUS_COUNTS_SQL, 0),
    ("silver_clean_layer", qs.SILVER_CLEAN_LAYER_SQL, 0),
    ("distinct_film_records", rs.DISTINCT_FILM_RECORDS_SQL, 0),
    ("conflicting_film_records", rs.CONFLICTING_FILM_RECORDS_SQL, 0),
    ("cast_failure_counts", rs.CAST_FAILURE_COUNTS_SQL, 0),
    ("unparseable_list_cells", rs.UNPARSEABLE_LIST_CELLS_SQL, 0),
    ("late_delivery_report", rs.LATE_DELIVERY_REPORT_SQL, 0),
    ("catalogue_profile", rs.CATALOGUE_PROFILE_SQL, 0),
    ("report_coverage_gaps", rs.REPORT_COVERAGE_GAPS_SQL, 0),
    ("similar_films_by_keywords", cs.SIMILAR_FILMS_BY_KEYWORDS_SQL, 1e-12),
    ("genre_year_summary", cs.GENRE_YEAR_SUMMARY_SQL, 1e-9),
    ("company_genre_counts", cs.COMPANY_GENRE_COUNTS_SQL, 0),
    ("country_year_releases", cs.COUNTRY_YEAR_RELEASES_SQL, 0),
    ("keyword_frequency", cs.KEYWORD_FREQUENCY_SQL, 0),
    ("top_keywords_per_genre", cs.TOP_KEYWORDS_PER_GENRE_SQL, 0),
    ("genre_pairs", cs.GENRE_PAIRS_SQL, 0),
    ("company_country_reach", cs.COMPANY_COUNTRY_REACH_SQL, 0),
    ("top_profit_films_per_genre", cs.TOP_PROFIT_FILMS_PER_GENRE_SQL, 0),
    ("genre_vote_average", cs.GENRE_VOTE_AVERAGE_SQL, 1e-9),
    ("company_active_years", cs.COMPANY_ACTIVE_YEARS_SQL, 0),
    ("country_top_genre", cs.COUNTRY_TOP_GENRE_SQL, 0),
    ("company_profit_by_year", cs.COMPANY_PROFIT_BY_YEAR_SQL, 0),
    ("decade_genre_share", cs.DECADE_GENRE_SHARE_SQL, 1e-12),
    ("budget_quantiles_by_year", cs.BUDGET_QUANTILES_BY_YEAR_SQL, 0),
    ("revenue_budget_fit_by_genre", cs.REVENUE_BUDGET_FIT_BY_GENRE_SQL, 1e-6),
]


@pytest.mark.parametrize("name,sql,rel", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, name, sql, rel):
    df = getattr(jobs, name)(spark, sf001)
    assert_matches_sql(df, sf001, sql, rel=rel)


VARIANTS = [
    ("genre_popularity_per_film", gold_sql.GENRE_POPULARITY_PER_FILM_SQL, 1e-9),
    ("budget_change_by_year", gold_sql.BUDGET_CHANGE_BY_YEAR_SQL, 1e-12),
    ("genre_profit_ranked", gold_sql.GENRE_PROFIT_RANKED_SQL, 1e-12),
    ("duplicate_title_candidates", cs.DUPLICATE_TITLE_CANDIDATES_SQL, 0),
]


@pytest.mark.parametrize("name,sql,rel", VARIANTS, ids=[c[0] for c in VARIANTS])
def test_variant_matches_reference_sql(spark, sf001, name, sql, rel):
    df = getattr(jobs, name)(spark, sf001)
    assert_matches_sql(df, sf001, sql, rel=rel)


ALL_CASES = CASES + VARIANTS


@pytest.mark.parametrize("name,sql,rel", ALL_CASES, ids=[c[0] for c in ALL_CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name, sql, rel):
    """The same comparisons on a small copy of the tables with nulls, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_matches_sql(getattr(jobs, name)(spark, odd), odd, sql, rel=rel)
