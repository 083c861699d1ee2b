"""Reference SQL (DuckDB) for the catalogue analytics over film rows."""

from reelhouse.plans.sql_lists import FILM_ROWS_CTE, int_field, list_elements, name_pairs_cte, str_field

_G = name_pairs_cte("g", "genres", "genre_name")
_K = name_pairs_cte("k", "keywords", "keyword_name")
_C = name_pairs_cte("c", "production_companies", "production_company_name")
_N = name_pairs_cte("n", "production_countries", "production_country_name")


def _codes_cte(name: str = "codes") -> str:
    code = str_field("u.e", "iso_3166_1")
    return (
        f"{name} AS (SELECT DISTINCT f.rk, f.id, f.year, {code} AS code FROM film_rows f, "
        f"unnest({list_elements('f.production_countries')}) AS u(e) "
        f"WHERE {code} IS NOT NULL AND {str_field('u.e', 'name')} IS NOT NULL)"
    )


GENRE_YEAR_SUMMARY_SQL = f"""
WITH {FILM_ROWS_CTE}, {_G}
SELECT f.year, g.genre_name, count(DISTINCT f.id) AS films, count(*) AS row_count,
       avg(f.popularity) AS avg_popularity, CAST(sum(f.budget) AS BIGINT) AS total_budget,
       CAST(sum(f.revenue) AS BIGINT) AS total_revenue
FROM g JOIN film_rows f USING (rk)
GROUP BY f.year, g.genre_name
"""

COMPANY_GENRE_COUNTS_SQL = f"""
WITH {FILM_ROWS_CTE}, {_G}, {_C}
SELECT c.production_company_name, g.genre_name, count(DISTINCT c.id) AS films
FROM c JOIN g USING (rk)
GROUP BY 1, 2
"""

COUNTRY_YEAR_RELEASES_SQL = f"""
WITH {FILM_ROWS_CTE}, {_codes_cte()}
SELECT code AS production_country_id, year, count(DISTINCT id) AS films
FROM codes GROUP BY 1, 2
"""

KEYWORD_FREQUENCY_SQL = f"""
WITH {FILM_ROWS_CTE},
e AS (
  SELECT f.id, {str_field('u.e', 'name')} AS keyword_name, {int_field('u.e', 'id')} AS keyword_id
  FROM film_rows f, unnest({list_elements('f.keywords')}) AS u(e)
)
SELECT keyword_name, count(DISTINCT id) AS films,
       coalesce(list_sort(list_distinct(array_agg(keyword_id) FILTER (WHERE keyword_id IS NOT NULL))), []::INTEGER[]) AS keyword_ids
FROM e WHERE keyword_name IS NOT NULL
GROUP BY keyword_name
"""

TOP_KEYWORDS_PER_GENRE_SQL = f"""
WITH {FILM_ROWS_CTE}, {_G}, {_K},
counts AS (
  SELECT g.genre_name, k.keyword_name, count(DISTINCT g.id) AS films
  FROM g JOIN k USING (rk) GROUP BY 1, 2
)
SELECT genre_name, rank, keyword_name, films FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY genre_name ORDER BY films DESC, keyword_name) AS INTEGER) AS rank
  FROM counts
) WHERE rank <= 10
"""

GENRE_PAIRS_SQL = f"""
WITH {FILM_ROWS_CTE}, {_G}
SELECT a.genre_name AS genre_a, b.genre_name AS genre_b, count(DISTINCT a.id) AS films
FROM g a JOIN g b ON a.rk = b.rk AND a.genre_name < b.genre_name
GROUP BY 1, 2
"""

COMPANY_COUNTRY_REACH_SQL = f"""
WITH {FILM_ROWS_CTE}, {_C}, {_codes_cte()}
SELECT c.production_company_name, count(DISTINCT c.id) AS films, count(DISTINCT codes.code) AS countries
FROM c LEFT JOIN codes USING (rk)
GROUP BY 1
"""

TOP_PROFIT_FILMS_PER_GENRE_SQL = f"""
WITH {FILM_ROWS_CTE}, {name_pairs_cte('g', 'genres', 'genre_name', 'f.budget > 0 AND f.revenue IS NOT NULL')},
best AS (
  SELECT g.genre_name, f.id, f.original_title, CAST(f.revenue AS BIGINT) - f.budget AS profit,
         row_number() OVER (PARTITION BY g.genre_name, f.id
                            ORDER BY CAST(f.revenue AS BIGINT) - f.budget DESC, f.original_title ASC NULLS LAST) AS rn
  FROM g JOIN film_rows f USING (rk)
)
SELECT genre_name, rank, id, original_title, profit FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY genre_name ORDER BY profit DESC, id) AS INTEGER) AS rank
  FROM best WHERE rn = 1
) WHERE rank <= 5
"""

GENRE_VOTE_AVERAGE_SQL = f"""
WITH {FILM_ROWS_CTE},
{name_pairs_cte('g', 'genres', 'genre_name', 'f.vote_average BETWEEN 0 AND 10 AND NOT isnan(f.vote_average) AND f.vote_count > 0')}
SELECT g.genre_name, count(DISTINCT f.id) AS films, CAST(sum(f.vote_count) AS BIGINT) AS votes,
       sum(f.vote_average * f.vote_count) / sum(f.vote_count) AS weighted_vote
FROM g JOIN film_rows f USING (rk)
GROUP BY 1
"""

COMPANY_ACTIVE_YEARS_SQL = f"""
WITH {FILM_ROWS_CTE},
e AS (
  SELECT f.id, f.year, {int_field('u.e', 'id')} AS production_company_id, {str_field('u.e', 'name')} AS name
  FROM film_rows f, unnest({list_elements('f.production_companies')}) AS u(e)
)
SELECT production_company_id, min(year) AS first_year, max(year) AS last_year, count(DISTINCT id) AS films,
       list_sort(list_distinct(array_agg(name))) AS names
FROM e WHERE production_company_id IS NOT NULL AND name IS NOT NULL
GROUP BY 1
"""

COUNTRY_TOP_GENRE_SQL = f"""
WITH {FILM_ROWS_CTE}, {_G}, {_N},
counts AS (
  SELECT n.production_country_name, g.genre_name, count(DISTINCT g.id) AS films
  FROM n JOIN g USING (rk) GROUP BY 1, 2
)
SELECT production_country_name, genre_name, films FROM (
  SELECT *, row_number() OVER (PARTITION BY production_country_name ORDER BY films DESC, genre_name) AS rn
  FROM counts
) WHERE rn = 1
"""

COMPANY_PROFIT_BY_YEAR_SQL = f"""
WITH {FILM_ROWS_CTE}, {name_pairs_cte('c', 'production_companies', 'production_company_name', 'f.budget > 0 AND f.revenue IS NOT NULL')},
t AS (
  SELECT DISTINCT c.production_company_name, f.id, f.budget, f.revenue, f.year
  FROM c JOIN film_rows f USING (rk)
)
SELECT year, production_company_name, count(DISTINCT id) AS films,
       CAST(sum(revenue) - sum(budget) AS BIGINT) AS total_profit
FROM t GROUP BY 1, 2
"""

DECADE_GENRE_SHARE_SQL = f"""
WITH {FILM_ROWS_CTE}, {name_pairs_cte('g', 'genres', 'genre_name', 'f.year IS NOT NULL')},
d AS (SELECT g.id, g.genre_name, CAST(floor(f.year / 10) * 10 AS INTEGER) AS decade FROM g JOIN film_rows f USING (rk)),
base AS (SELECT decade, count(DISTINCT id) AS base FROM d GROUP BY decade)
SELECT d.decade, d.genre_name, count(DISTINCT d.id) AS films, count(DISTINCT d.id) / any_value(base.base) AS share
FROM d JOIN base USING (decade)
GROUP BY d.decade, d.genre_name
"""

BUDGET_QUANTILES_BY_YEAR_SQL = f"""
WITH {FILM_ROWS_CTE},
t AS (SELECT DISTINCT id, budget, year FROM film_rows WHERE budget > 0),
r AS (SELECT year, budget, row_number() OVER (PARTITION BY year ORDER BY budget) AS rn,
             count(*) OVER (PARTITION BY year) AS n FROM t)
SELECT year, CAST(any_value(n) AS BIGINT) AS films,
       min(budget) FILTER (WHERE rn >= ceil(0.5 * n)) AS median_budget,
       min(budget) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90_budget
FROM r GROUP BY year
"""

REVENUE_BUDGET_FIT_BY_GENRE_SQL = f"""
WITH {FILM_ROWS_CTE}, {name_pairs_cte('g', 'genres', 'genre_name', 'f.budget > 0 AND f.revenue > 0')},
t AS (SELECT DISTINCT g.genre_name, f.id, f.budget, f.revenue FROM g JOIN film_rows f USING (rk))
SELECT genre_name, count(*) AS films,
       CASE WHEN count(DISTINCT budget) >= 2 THEN regr_slope(revenue, budget) END AS slope,
       CASE WHEN count(DISTINCT budget) >= 2 THEN regr_intercept(revenue, budget) END AS intercept,
       CASE WHEN count(DISTINCT budget) >= 2 AND var_pop(revenue) > 0 THEN regr_r2(revenue, budget) END AS r2
FROM t GROUP BY genre_name
"""

DUPLICATE_TITLE_CANDIDATES_SQL = """
WITH k AS (
  SELECT DISTINCT
    regexp_replace(regexp_replace(lower(title), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS title_key,
    CAST(year(release_date AT TIME ZONE 'UTC') AS INTEGER) AS release_year, id
  FROM film_typed
  WHERE id IS NOT NULL AND title IS NOT NULL AND release_date IS NOT NULL
)
SELECT title_key, release_year, list_sort(array_agg(id)) AS ids, count(*) AS films
FROM k GROUP BY 1, 2 HAVING count(*) >= 2
"""

SIMILAR_FILMS_BY_KEYWORDS_SQL = f"""
WITH {FILM_ROWS_CTE}, {_K},
own AS (SELECT DISTINCT id, keyword_name FROM k),
sizes AS (SELECT id, count(*) AS n FROM own GROUP BY id),
near AS (
  SELECT a.id, b.id AS other_id, count(*) AS shared
  FROM own a JOIN own b ON a.keyword_name = b.keyword_name AND a.id <> b.id GROUP BY 1, 2
),
scored AS (
  SELECT near.id, other_id, shared / (a.n + b.n - shared) AS similarity
  FROM near JOIN sizes a ON a.id = near.id JOIN sizes b ON b.id = other_id
)
SELECT id, CAST(rank AS INTEGER) AS rank, other_id, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY similarity DESC, other_id) AS rank FROM scored)
WHERE rank <= 5
"""
