"""Eight hand-written films whose report results are worked out by hand.

Each film exercises one rule: wide-row weighting, zero revenue, revenue beyond the
int range, a zero budget, a film that vanishes for lack of keywords, a release
exactly on the cutoff, a NULL release date and a future release with NULL
popularity.  The clock is 2020-01-01 UTC.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest

from reelhouse.catalogue import RAW_COLUMNS, RAW_SCHEMA
from reelhouse.operators.nested import flatten_all
from reelhouse.plans import gold
from reelhouse.plans.layers import typed_rows

NOW = datetime(2020, 1, 1, tzinfo=timezone.utc)
IDS = {"Action": 1, "Drama": 2, "Comedy": 3, "k1": 11, "k2": 12, "k3": 13, "North": 21, "South": 22, "East": 23}


def _list(names, key="id"):
    return json.dumps([{key: (n if key != "id" else IDS[n]), "name": n} for n in names])


def _countries(codes):
    return json.dumps([{"iso_3166_1": c, "name": c} for c in codes])


FILMS = [
    # id, title, date, budget, revenue, popularity, genres, keywords, companies, countries
    (1, "Alpha", "2015-06-01", "100", "300", "10", ["Action", "Drama"], ["k1", "k2", "k3"], ["North"], ["US"]),
    (2, "Beta", "2015-09-01", "200", "0", "50", ["Action"], ["k1"], ["North", "South"], ["US"]),
    (3, "Gamma", "2016-01-01", "500", "3000000000", "50", ["Drama"], ["k1"], ["South"], ["US", "GB"]),
    (4, "Delta", "2016-03-01", "0", "80", "4", ["Drama"], ["k2"], ["South"], ["GB"]),
    (5, "Epsilon", "2017-01-01", "70", "700", "99", ["Action"], [], ["North"], ["FR"]),
    (6, "Zeta", "2010-01-03", "40", "90", "8", ["Comedy"], ["k1"], ["East"], ["FR"]),
    (7, "Eta", None, "60", "10", "2", ["Comedy"], ["k3"], ["East"], ["FR"]),
    (8, "Theta", "2021-05-01", "10", "25", None, ["Comedy"], ["k1"], ["East"], ["DE"]),
]


@pytest.fixture(scope="module")
def films(spark):
    rows = []
    for fid, title, date, budget, revenue, pop, genres, keywords, companies, countries in FILMS:
        cells = dict.fromkeys(RAW_COLUMNS)
        cells.update(
            id=str(fid), original_title=title, title=title, release_date=date, budget=budget, revenue=revenue,
            popularity=pop, genres=_list(genres), keywords=_list(keywords), production_companies=_list(companies),
            production_countries=_countries(countries), status="Released",
        )
        rows.append(tuple(cells[c] for c in RAW_COLUMNS))
    return typed_rows(spark.createDataFrame(rows, RAW_SCHEMA))


def test_wide_rows(films):
    assert flatten_all(films).count() == 14


def test_genre_popularity(films):
    got = [tuple(r) for r in gold.genre_popularity(films, NOW, 10).collect()]
    assert got[0] == ("Action", 26.0)
    assert got[1][0] == "Drama" and got[1][1] == pytest.approx(134 / 6)
    assert got[2] == ("Comedy", None)


def test_budget_by_year(films):
    got = [tuple(r) for r in gold.budget_by_year(films).collect()]
    assert got == [(2021, 10.0), (2016, 500.0), (2015, 150.0), (2010, 40.0), (None, 60.0)]


def test_genre_financials(films):
    ids = sorted(r.id for r in gold.genre_financials(films).collect())
    assert ids == [1, 1, 2, 6, 7, 8]


def test_genre_profit_by_year(films):
    got = [tuple(r) for r in gold.genre_profit_by_year(films, NOW, 20).collect()]
    assert got[0] == (2021, "Comedy", 15)
    assert sorted(got[1:3]) == [(2015, "Action", 0), (2015, "Drama", 200)]
    assert got[3] == (2010, "Comedy", 50)


def test_movies_by_company(films):
    got = [tuple(r) for r in gold.movies_by_company(films).collect()]
    assert sorted(got[:2]) == [("East", 3), ("South", 3)]
    assert got[2] == ("North", 2)


def test_top_movie_by_country(films):
    got = {r[0]: (r[1], r[2]) for r in gold.top_movie_by_country(films).collect()}
    assert got == {"US": ("Beta", 50.0), "GB": ("Gamma", 50.0), "FR": ("Zeta", 8.0), "DE": ("Theta", None)}


def test_movies_by_year(films):
    got = sorted((tuple(r) for r in gold.movies_by_year(films).collect()), key=lambda t: (t[0] is None, t[0]))
    assert got == [(2010, 1), (2015, 2), (2016, 2), (2021, 1), (None, 1)]


def test_reports_plan_without_python_or_dead_sort(films):
    plan = gold.genre_popularity(films, NOW, 10)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    profit = gold.genre_profit_by_year(films, NOW, 20)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in profit
