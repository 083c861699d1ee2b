"""Reference SQL (DuckDB) for raw-record profiling, deduplication and delivery lateness."""

from reelhouse.catalogue import LIST_SPECS, RAW_COLUMNS, TYPED_CASTS
from reelhouse.plans.sql_casts import cast_sql, int_sql
from reelhouse.plans.sql_lists import int_field, list_elements, null_element, str_field

_ALL = ", ".join(RAW_COLUMNS)

DISTINCT_FILM_RECORDS_SQL = f"SELECT {_ALL}, count(*) AS copies FROM film_records GROUP BY ALL"


def _differs(c: str) -> str:
    return f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END"


CONFLICTING_FILM_RECORDS_SQL = f"""
SELECT fid AS id, count(*) AS row_count, count(DISTINCT ({_ALL})) AS versions,
       list_filter([{', '.join(_differs(c) for c in sorted(RAW_COLUMNS))}], lambda x: x IS NOT NULL) AS differing_columns
FROM (SELECT *, {int_sql('id')} AS fid FROM film_records)
WHERE fid IS NOT NULL
GROUP BY fid
HAVING count(DISTINCT ({_ALL})) >= 2
"""


def _cast_counts(c: str) -> str:
    v = cast_sql(c, TYPED_CASTS[c])
    nan = f"count(*) FILTER (WHERE isnan({v}))" if TYPED_CASTS[c] == "double" else "CAST(0 AS BIGINT)"
    return (
        f"SELECT '{c}' AS checked_column, count(*) AS row_count, count({c}) AS non_null, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND {v} IS NULL) AS failed, {nan} AS nan FROM film_records"
    )


CAST_FAILURE_COUNTS_SQL = "\nUNION ALL\n".join(_cast_counts(c) for c in sorted(TYPED_CASTS))


def _list_profile(column: str, id_key: str, is_int: bool) -> str:
    lst = list_elements(column)
    id_expr = int_field("e", id_key) if is_int else str_field("e", id_key)
    bad = f"list_filter({lst}, lambda e: {null_element('e')} OR {id_expr} IS NULL OR {str_field('e', 'name')} IS NULL)"
    return (
        f"SELECT '{column}' AS list_column, count(*) AS row_count, "
        f"count(*) FILTER (WHERE {column} IS NULL) AS null_cells, "
        f"count(*) FILTER (WHERE {lst} IS NOT NULL AND len({lst}) = 0) AS empty_lists, "
        f"count(*) FILTER (WHERE {column} IS NOT NULL AND {lst} IS NULL) AS unparseable, "
        f"CAST(coalesce(sum(len({lst})), 0) AS BIGINT) AS elements, "
        f"CAST(coalesce(sum(len({bad})), 0) AS BIGINT) AS null_field_elements FROM film_typed"
    )


UNPARSEABLE_LIST_CELLS_SQL = "\nUNION ALL\n".join(
    _list_profile(s.column, s.id_key, s.id_type == "int") for s in LIST_SPECS
)

LATE_DELIVERY_REPORT_SQL = """
WITH f AS (
  SELECT file_name, delivered_at,
         CAST(regexp_extract(file_name, '^[^_]*_[^_]*_([0-9]+)', 1) AS BIGINT) AS seq
  FROM csv_deliveries
),
m AS (
  SELECT a.file_name, a.seq, a.delivered_at, min(b.delivered_at) AS first_later
  FROM f a JOIN f b ON b.seq > a.seq
  GROUP BY a.file_name, a.seq, a.delivered_at
)
SELECT file_name, seq, delivered_at,
       CAST(floor((epoch_us(delivered_at) - epoch_us(first_later)) / 1000000) AS BIGINT) AS late_by_seconds
FROM m
WHERE first_later < delivered_at
"""


def _profile(c: str) -> str:
    return (
        f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS nulls, "
        f"count_if(replace({c}, ' ', '') = '') AS blanks, count(DISTINCT {c}) AS distinct_values, "
        f"min(length({c}))::INTEGER AS min_length, max(length({c}))::INTEGER AS max_length, "
        f"(SELECT {c} FROM film_records WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top_value, "
        f"coalesce((SELECT count(*) FROM film_records WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC LIMIT 1), 0) AS top_count "
        f"FROM film_records"
    )


CATALOGUE_PROFILE_SQL = " UNION ALL ".join(_profile(c) for c in RAW_COLUMNS)


def _no_element(c: str) -> str:
    return f"coalesce(len({list_elements(c)}), 0) = 0"


_LISTS = sorted(spec.column for spec in LIST_SPECS)

REPORT_COVERAGE_GAPS_SQL = f"""
WITH rows AS (SELECT {int_sql('id')} AS fid, {', '.join(f'{_no_element(c)} AS no_{c}' for c in _LISTS)} FROM film_records)
SELECT fid AS id, count(*) AS row_count,
       list_filter([{', '.join(f"CASE WHEN bool_or(no_{c}) THEN '{c}' END" for c in _LISTS)}], lambda x: x IS NOT NULL) AS empty_lists
FROM rows WHERE fid IS NOT NULL
GROUP BY fid
HAVING bool_and({' OR '.join(f'no_{c}' for c in _LISTS)})
"""
