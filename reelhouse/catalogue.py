"""The film catalogue's schema: raw columns, typed columns and list columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 20 raw catalogue columns, in the order the feed delivers them.
RAW_COLUMNS = (
    "budget",
    "genres",
    "homepage",
    "id",
    "keywords",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "status",
    "tagline",
    "title",
    "vote_average",
    "vote_count",
)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# Target type of each cast column in the typed (silver) layer.  revenue is a
# 32-bit int by default; pass a different map to widen it.
TYPED_CASTS = {
    "id": "int",
    "budget": "bigint",
    "runtime": "double",
    "revenue": "int",
    "release_date": "timestamp",
    "vote_average": "double",
    "vote_count": "int",
    "popularity": "double",
}

# The same map with revenue widened to 64 bits, so top-grossing films survive.
WIDE_REVENUE_CASTS = {**TYPED_CASTS, "revenue": "bigint"}


@dataclass(frozen=True)
class ListSpec:
    """A JSON list column: which key is the element id and what the outputs are called."""

    column: str
    id_key: str
    id_type: str
    id_out: str
    name_out: str

    @property
    def element_ddl(self) -> str:
        return f"struct<{self.id_key}:{self.id_type},name:string>"

    @property
    def array_ddl(self) -> str:
        return f"array<{self.element_ddl}>"


GENRES = ListSpec("genres", "id", "int", "genre_id", "genre_name")
KEYWORDS = ListSpec("keywords", "id", "int", "keyword_id", "keyword_name")
COMPANIES = ListSpec(
    "production_companies", "id", "int", "production_company_id", "production_company_name"
)
COUNTRIES = ListSpec(
    "production_countries", "iso_3166_1", "string", "production_country_id", "production_country_name"
)

LIST_SPECS = (GENRES, KEYWORDS, COMPANIES, COUNTRIES)
LIST_COLUMNS = tuple(s.column for s in LIST_SPECS)

# Non-list columns of the typed layer, in catalogue order (the wide table's prefix).
SCALAR_COLUMNS = tuple(c for c in RAW_COLUMNS if c not in LIST_COLUMNS)

# Release statuses a catalogue row may carry, as unanchored, case-sensitive patterns.
STATUS_PATTERNS = ("Post Production", "Released", "Rumored")
VOTE_RANGE = (0.0, 10.0)


def list_spec(column: str) -> ListSpec:
    for spec in LIST_SPECS:
        if spec.column == column:
            return spec
    raise KeyError(column)
