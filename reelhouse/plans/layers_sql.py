"""Reference SQL (DuckDB) for flattening, typing and the silver layers."""

from reelhouse.catalogue import WIDE_REVENUE_CASTS
from reelhouse.plans.sql_casts import typed_select
from reelhouse.plans.sql_lists import flatten_select, int_field, list_elements, null_element, str_field, wide_rows

FLATTEN_GENRES_SQL = flatten_select("film_typed", "genres", "id", True, "genre_id", "genre_name")
FLATTEN_KEYWORDS_SQL = flatten_select("film_typed", "keywords", "id", True, "keyword_id", "keyword_name")
FLATTEN_COMPANIES_SQL = flatten_select(
    "film_typed", "production_companies", "id", True, "production_company_id", "production_company_name"
)
FLATTEN_COUNTRIES_SQL = flatten_select(
    "film_typed", "production_countries", "iso_3166_1", False, "production_country_id", "production_country_name"
)

_OUTER = "film_typed"
for _col, _key, _is_int, _id_out, _name_out in (
    ("genres", "id", True, "genre_id", "genre_name"),
    ("keywords", "id", True, "keyword_id", "keyword_name"),
    ("production_companies", "id", True, "production_company_id", "production_company_name"),
    ("production_countries", "iso_3166_1", False, "production_country_id", "production_country_name"),
):
    _OUTER = f"({flatten_select(_OUTER, _col, _key, _is_int, _id_out, _name_out, outer=True)})"

CATALOGUE_WIDE_OUTER_SQL = (
    f"SELECT *, CAST(year(release_date AT TIME ZONE 'UTC') AS INTEGER) AS release_year FROM {_OUTER}"
)

FILMS_AFTER_CUTOFF_SQL = "SELECT * FROM film_typed WHERE release_date > TIMESTAMPTZ '2022-01-02 00:00:00+00'"

SILVER_TYPED_LAYER_SQL = typed_select("film_records")

SILVER_WIDE_LAYER_SQL = wide_rows(f"({typed_select('film_records')})")


def _nested(column: str, id_key: str, is_int: bool) -> str:
    id_expr = int_field("e", id_key) if is_int else str_field("e", id_key)
    return (
        f"list_transform({list_elements(column)}, lambda e: CASE WHEN {null_element('e')} THEN NULL "
        f"ELSE struct_pack({id_key} := {id_expr}, name := {str_field('e', 'name')}) END) AS {column}"
    )


SILVER_NESTED_LAYER_SQL = (
    "SELECT budget, "
    + _nested("genres", "id", True)
    + ", homepage, id, "
    + _nested("keywords", "id", True)
    + ", original_language, original_title, overview, popularity, "
    + _nested("production_companies", "id", True)
    + ", "
    + _nested("production_countries", "iso_3166_1", False)
    + ", release_date, revenue, runtime, spoken_languages, status, tagline, title, vote_average, vote_count "
    + f"FROM ({typed_select('film_records')})"
)

_WIDE64 = f"wide AS ({wide_rows('(' + typed_select('film_records', WIDE_REVENUE_CASTS) + ')')})"

GENRE_PROFIT_FULL_REVENUE_SQL = f"""
WITH {_WIDE64}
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
