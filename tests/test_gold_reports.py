"""The six catalogue reports against their reference SQL over the wide rows."""

from __future__ import annotations

import pytest

from reelhouse import jobs
from reelhouse.plans import gold_sql

from support import assert_matches_sql

CASES = [
    ("genre_popularity", gold_sql.GENRE_POPULARITY_SQL, 1e-9),
    ("budget_by_year", gold_sql.BUDGET_BY_YEAR_SQL, 1e-12),
    ("genre_financials", gold_sql.GENRE_FINANCIALS_SQL, 0),
    ("genre_profit_by_year", gold_sql.GENRE_PROFIT_BY_YEAR_SQL, 0),
    ("movies_by_company", gold_sql.MOVIES_BY_COMPANY_SQL, 0),
    ("top_movie_by_country", gold_sql.TOP_MOVIE_BY_COUNTRY_SQL, 0),
    ("movies_by_year", gold_sql.MOVIES_BY_YEAR_SQL, 0),
]


@pytest.mark.parametrize("name,sql,rel", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, sf001, name, sql, rel):
    df = getattr(jobs, name)(spark, sf001)
    assert_matches_sql(df, sf001, sql, rel=rel)
