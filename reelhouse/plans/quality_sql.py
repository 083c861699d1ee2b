"""Reference SQL (DuckDB) for the quality rules and status counts on the typed table."""

from reelhouse.plans.sql_casts import typed_select

_STATUS_BAD = (
    "status IS NOT NULL AND NOT (regexp_matches(status, 'Post Production') "
    "OR regexp_matches(status, 'Released') OR regexp_matches(status, 'Rumored'))"
)
_VOTE_BAD = "vote_average IS NOT NULL AND (isnan(vote_average) OR vote_average < 0 OR vote_average > 10)"
_REPEATED = "SELECT id FROM film_typed WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"

CHECK_NOT_NULL_SQL = """
SELECT 'id' AS checked_column, count(*) FILTER (WHERE id IS NULL) AS violations,
       count(*) FILTER (WHERE id IS NULL) = 0 AS success
FROM film_typed
"""

CHECK_UNIQUE_SQL = """
WITH c AS (SELECT id, count(*) AS n FROM film_typed WHERE id IS NOT NULL GROUP BY id)
SELECT 'id' AS checked_column,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS violations,
       count(*) FILTER (WHERE n > 1) AS repeated_values,
       coalesce(sum(n) FILTER (WHERE n > 1), 0) = 0 AS success
FROM c
"""

CHECK_MATCHES_ANY_SQL = f"""
SELECT 'status' AS checked_column, count(*) FILTER (WHERE {_STATUS_BAD}) AS violations,
       count(*) FILTER (WHERE {_STATUS_BAD}) = 0 AS success
FROM film_typed
"""

CHECK_BETWEEN_SQL = f"""
SELECT 'vote_average' AS checked_column, count(*) FILTER (WHERE {_VOTE_BAD}) AS violations,
       count(*) FILTER (WHERE {_VOTE_BAD}) = 0 AS success
FROM film_typed
"""

QUALITY_GATE_SQL = f"""
WITH counts AS (
  SELECT count(*) FILTER (WHERE id IS NULL) AS not_null,
         count(*) FILTER (WHERE id IN ({_REPEATED})) AS uniq,
         count(*) FILTER (WHERE {_STATUS_BAD}) AS matches_any,
         count(*) FILTER (WHERE {_VOTE_BAD}) AS btw
  FROM film_typed
)
SELECT 'not_null' AS rule, 'id' AS checked_column, not_null AS violations, not_null = 0 AS success FROM counts
UNION ALL SELECT 'unique', 'id', uniq, uniq = 0 FROM counts
UNION ALL SELECT 'matches_any', 'status', matches_any, matches_any = 0 FROM counts
UNION ALL SELECT 'between', 'vote_average', btw, btw = 0 FROM counts
"""

FILM_RULE_VIOLATIONS_SQL = f"""
SELECT 'not_null' AS rule, * FROM film_typed WHERE id IS NULL
UNION ALL SELECT 'unique' AS rule, * FROM film_typed WHERE id IN ({_REPEATED})
UNION ALL SELECT 'matches_any' AS rule, * FROM film_typed WHERE {_STATUS_BAD}
UNION ALL SELECT 'between' AS rule, * FROM film_typed WHERE {_VOTE_BAD}
"""

STATUS_COUNTS_SQL = """
SELECT status, count(*) AS row_count, count(DISTINCT id) AS films FROM film_typed GROUP BY status
"""

SILVER_CLEAN_LAYER_SQL = f"""
WITH film_typed AS ({typed_select('film_records')}),
rep AS ({_REPEATED})
SELECT * FROM film_typed
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM rep)
  AND NOT ({_STATUS_BAD}) AND NOT ({_VOTE_BAD})
"""
