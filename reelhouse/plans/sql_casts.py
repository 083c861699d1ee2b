"""DuckDB SQL fragments for the lenient typing rule, used by reference SQL.

Integers ignore surrounding white space and truncate a plain decimal fraction;
exponent forms, out-of-range values and other text give NULL.  Doubles accept
decimals, exponents and NaN.  Dates accept ``yyyy``, ``yyyy-M`` and ``yyyy-M-d``
with an optional ``H:m[:s]`` time of day, read as UTC; impossible dates give NULL.
"""

from __future__ import annotations

from reelhouse.catalogue import RAW_COLUMNS, TYPED_CASTS

_DATE = r"^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}(?:\.\d{1,6})?))?)?$"

_DUCK_TYPES = {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE", "timestamp": "TIMESTAMPTZ"}


def stripped(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"


def int_sql(col: str, duck_type: str = "INTEGER") -> str:
    t = stripped(col)
    whole = f"regexp_extract({t}, '^([+-]?[0-9]*)', 1)"
    whole = f"(CASE WHEN {whole} IN ('', '+', '-') THEN '0' ELSE {whole} END)"
    return (
        f"(CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') "
        f"THEN TRY_CAST({whole} AS {duck_type}) END)"
    )


def double_sql(col: str) -> str:
    t = stripped(col)
    return (
        f"(CASE WHEN lower({t}) = 'nan' THEN CAST('NaN' AS DOUBLE) "
        f"WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def timestamp_sql(col: str) -> str:
    t = stripped(col)

    def part(i: int, default: str) -> str:
        return f"coalesce(nullif(regexp_extract({t}, '{_DATE}', {i}), ''), '{default}')"

    text = (
        f"{part(1, '1970')} || '-' || lpad({part(2, '1')}, 2, '0') || '-' || lpad({part(3, '1')}, 2, '0') || ' ' || "
        f"lpad({part(4, '0')}, 2, '0') || ':' || lpad({part(5, '0')}, 2, '0') || ':' || {part(6, '00')}"
    )
    return (
        f"(CASE WHEN regexp_matches({t}, '{_DATE}') "
        f"THEN timezone('UTC', TRY_CAST({text} AS TIMESTAMP)) END)"
    )


def cast_sql(col: str, type_name: str) -> str:
    if type_name in ("int", "bigint"):
        return int_sql(col, _DUCK_TYPES[type_name])
    if type_name == "double":
        return double_sql(col)
    return timestamp_sql(col)


def typed_select(table: str = "film_records", casts: dict[str, str] = TYPED_CASTS) -> str:
    """SELECT of the 20 catalogue columns with the lenient casts applied, in order."""
    cols = [f"{cast_sql(c, casts[c])} AS {c}" if c in casts else c for c in RAW_COLUMNS]
    return f"SELECT {', '.join(cols)} FROM {table}"
