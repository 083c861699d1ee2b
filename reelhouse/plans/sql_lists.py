"""DuckDB SQL fragments that read catalogue list cells by the library's list rule.

They let reference SQL state a query's result independently of Spark: each
fragment turns a JSON list cell into a DuckDB ``LIST`` of JSON elements with the
same outcome as the Spark parser (single quotes accepted, a bare object is one
element, a non-object element voids the cell, fields read by exact key, ids only
from JSON integers in the int range).
"""

from __future__ import annotations


def json_cell(col: str) -> str:
    """The cell as JSON, or NULL when it is not JSON even with single quotes read as double."""
    swapped = f"replace({col}, '''', '\"')"
    return (
        f"(CASE WHEN json_valid({col}) THEN {col}::JSON "
        f"WHEN json_valid({swapped}) THEN ({swapped})::JSON END)"
    )


def list_elements(col: str) -> str:
    """LIST of JSON elements of a list cell; NULL when the cell yields no list."""
    j = json_cell(col)
    raw = f"(CASE json_type({j}) WHEN 'OBJECT' THEN [{j}] WHEN 'ARRAY' THEN json_extract({j}, '$[*]') END)"
    ok = f"list_bool_and(list_transform({raw}, lambda x: coalesce(json_type(x), 'NULL') IN ('OBJECT', 'NULL')))"
    return f"(CASE WHEN len({raw}) = 0 OR {ok} THEN {raw} END)"


def int_field(elem: str, key: str) -> str:
    """An integer field of a JSON element: NULL unless it is a JSON integer within int range."""
    path = f"'$.{key}'"
    return (
        f"(CASE WHEN json_type({elem}, {path}) IN ('BIGINT', 'UBIGINT') "
        f"AND TRY_CAST(json_extract_string({elem}, {path}) AS HUGEINT) BETWEEN -2147483648 AND 2147483647 "
        f"THEN CAST(json_extract_string({elem}, {path}) AS INTEGER) END)"
    )


def str_field(elem: str, key: str) -> str:
    """A text field of a JSON element (NULL when missing or JSON null)."""
    return f"json_extract_string({elem}, '$.{key}')"


def utc_year_sql(col: str) -> str:
    """The UTC calendar year of a TIMESTAMPTZ column as INTEGER."""
    return f"CAST(year(({col}) AT TIME ZONE 'UTC') AS INTEGER)"


def wide_rows(table: str = "film_typed") -> str:
    """A SELECT over the wide rows of a typed table: one row per genre x keyword x
    company x country element, with release_year; films with an empty or unreadable
    list yield nothing."""
    scalars = (
        "t.budget, t.homepage, t.id, t.original_language, t.original_title, t.overview, "
        "t.popularity, t.release_date, t.revenue, t.runtime, t.spoken_languages, t.status, "
        "t.tagline, t.title, t.vote_average, t.vote_count"
    )
    return (
        f"SELECT {scalars}, "
        f"{int_field('g.e', 'id')} AS genre_id, {str_field('g.e', 'name')} AS genre_name, "
        f"{int_field('k.e', 'id')} AS keyword_id, {str_field('k.e', 'name')} AS keyword_name, "
        f"{int_field('c.e', 'id')} AS production_company_id, {str_field('c.e', 'name')} AS production_company_name, "
        f"{str_field('n.e', 'iso_3166_1')} AS production_country_id, {str_field('n.e', 'name')} AS production_country_name, "
        f"{utc_year_sql('t.release_date')} AS release_year "
        f"FROM {table} t, "
        f"unnest({list_elements('t.genres')}) AS g(e), "
        f"unnest({list_elements('t.keywords')}) AS k(e), "
        f"unnest({list_elements('t.production_companies')}) AS c(e), "
        f"unnest({list_elements('t.production_countries')}) AS n(e)"
    )


def null_element(elem: str) -> str:
    """True for a JSON null element (``[null]``)."""
    return f"(coalesce(json_type({elem}), 'NULL') = 'NULL')"


def flatten_select(table: str, column: str, id_key: str, id_is_int: bool, id_out: str, name_out: str, outer: bool = False) -> str:
    """SELECT of a table with one list column replaced by one row per element."""
    elems = list_elements(f"t.{column}")
    if outer:
        elems = f"(CASE WHEN len({elems}) > 0 THEN {elems} ELSE [NULL::JSON] END)"
    id_expr = int_field("u.e", id_key) if id_is_int else str_field("u.e", id_key)
    return (
        f"SELECT t.* EXCLUDE ({column}), {id_expr} AS {id_out}, {str_field('u.e', 'name')} AS {name_out} "
        f"FROM {table} t, unnest({elems}) AS u(e)"
    )


# Film rows: typed rows with an id, exact repeats removed, a row key and the UTC year.
FILM_ROWS_CTE = (
    "film_rows AS (SELECT *, row_number() OVER () AS rk, "
    + utc_year_sql("release_date")
    + " AS year FROM (SELECT DISTINCT * FROM film_typed WHERE id IS NOT NULL))"
)


def name_pairs_cte(name: str, column: str, out: str, where: str = "TRUE") -> str:
    """CTE of distinct (rk, id, name) for a film-rows list column, NULL names skipped."""
    n = str_field("u.e", "name")
    return (
        f"{name} AS (SELECT DISTINCT f.rk, f.id, {n} AS {out} FROM film_rows f, "
        f"unnest({list_elements('f.' + column)}) AS u(e) WHERE {n} IS NOT NULL AND ({where}))"
    )
