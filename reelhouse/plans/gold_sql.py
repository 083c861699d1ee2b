"""Reference SQL (DuckDB) for the six catalogue reports, stated over the wide rows.

These spell each report the direct way, over the fanned-out wide table, so they
check the nested computation in :mod:`reelhouse.plans.gold` independently.  The
clock is pinned at 2027-01-01 00:00 UTC as in the jobs' default.
"""

from reelhouse.plans.sql_lists import wide_rows

_WIDE = f"wide AS ({wide_rows('film_typed')})"

GENRE_POPULARITY_SQL = f"""
WITH {_WIDE}
SELECT genre_name, avg(popularity) AS average_popularity
FROM wide
WHERE release_date > TIMESTAMPTZ '2017-01-03 00:00:00+00'
GROUP BY genre_name
ORDER BY average_popularity DESC NULLS LAST
"""

BUDGET_BY_YEAR_SQL = f"""
WITH {_WIDE}
SELECT year, avg(budget) AS avg_budget
FROM (SELECT DISTINCT id, budget, release_year AS year FROM wide WHERE budget > 0)
GROUP BY year
ORDER BY year DESC NULLS LAST
"""

GENRE_FINANCIALS_SQL = f"""
WITH {_WIDE}
SELECT DISTINCT id, budget, genre_name, revenue, release_year AS year
FROM wide
WHERE budget > 0 AND revenue IS NOT NULL
"""

GENRE_PROFIT_BY_YEAR_SQL = f"""
WITH {_WIDE}
SELECT year, genre_name, CAST(sum(revenue) - sum(budget) AS BIGINT) AS total_profit
FROM (
  SELECT DISTINCT id, budget, genre_name, revenue, release_year AS year
  FROM wide
  WHERE budget > 0 AND revenue IS NOT NULL
    AND release_date > TIMESTAMPTZ '2007-01-06 00:00:00+00'
)
GROUP BY year, genre_name
ORDER BY year DESC NULLS LAST
"""

MOVIES_BY_COMPANY_SQL = f"""
WITH {_WIDE}
SELECT production_company_name, count(*) AS count_movies
FROM (SELECT DISTINCT id, production_company_name FROM wide)
GROUP BY production_company_name
ORDER BY count_movies DESC
"""

TOP_MOVIE_BY_COUNTRY_SQL = f"""
WITH {_WIDE}
SELECT production_country_name, original_title, popularity
FROM (
  SELECT production_country_name, original_title, popularity,
         row_number() OVER (
           PARTITION BY production_country_name
           ORDER BY CASE WHEN popularity IS NULL THEN 2 WHEN isnan(popularity) THEN 0 ELSE 1 END,
                    popularity DESC, original_title ASC NULLS LAST
         ) AS rn
  FROM wide
)
WHERE rn = 1
"""

MOVIES_BY_YEAR_SQL = f"""
WITH {_WIDE}
SELECT release_year, count(*) AS count
FROM (SELECT DISTINCT id, release_year FROM wide)
GROUP BY release_year
"""

GENRE_POPULARITY_PER_FILM_SQL = f"""
WITH {_WIDE}
SELECT genre_name, avg(popularity) AS average_popularity
FROM (SELECT DISTINCT id, genre_name, popularity FROM wide
      WHERE release_date > TIMESTAMPTZ '2017-01-03 00:00:00+00')
GROUP BY genre_name
ORDER BY average_popularity DESC NULLS LAST
"""

BUDGET_CHANGE_BY_YEAR_SQL = f"""
WITH {_WIDE},
y AS (SELECT year, avg(budget) AS avg_budget
      FROM (SELECT DISTINCT id, budget, release_year AS year FROM wide WHERE budget > 0)
      WHERE year IS NOT NULL GROUP BY year)
SELECT a.year, a.avg_budget, b.avg_budget AS prev_avg_budget,
       (a.avg_budget - b.avg_budget) / b.avg_budget AS change
FROM y a LEFT JOIN y b ON b.year = a.year - 1
ORDER BY a.year DESC
"""

GENRE_PROFIT_RANKED_SQL = f"""
WITH {_WIDE},
t AS (SELECT DISTINCT id, budget, genre_name, revenue, release_year AS year FROM wide
      WHERE budget > 0 AND revenue IS NOT NULL AND release_date > TIMESTAMPTZ '2007-01-06 00:00:00+00'),
g AS (SELECT year, genre_name, count(*) AS films, avg(CAST(revenue AS BIGINT) - budget) AS avg_profit
      FROM t GROUP BY year, genre_name)
SELECT year, genre_name, films, avg_profit,
       CAST(rank() OVER (PARTITION BY year ORDER BY avg_profit DESC) AS INTEGER) AS rank
FROM g
ORDER BY year DESC NULLS LAST, rank
"""
