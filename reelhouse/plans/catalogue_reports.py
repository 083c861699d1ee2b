"""Catalogue analytics over film rows.

*Film rows* are typed catalogue rows with NULL ids dropped and, where row
multiplicity matters, exact repeats removed; differing versions of an id stay.
Lists are read by the library's list rule, elements with a NULL name are
skipped and a name repeated within one row counts once.  ``year`` is the UTC
year of release_date.

Counting distinct films per key is planned as an aggregation on (key, id)
followed by a count per key, both with map-side partial aggregation, so a hot
key (a company on a tenth of all rows) never gathers its raw rows in one task.
Top-k per group uses ``row_number`` filters, which Spark turns into a
per-partition group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.catalogue import COMPANIES, COUNTRIES, GENRES, KEYWORDS, RAW_COLUMNS, ListSpec
from reelhouse.functions.casts import utc_year
from reelhouse.functions.lists import element_names, parse_list
from reelhouse.operators.nested import flatten_list, surviving_films


def row_fingerprint(columns) -> Column:
    """SHA-256 of a row's full content (NULLs included), to tell exact repeats apart."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def film_rows(typed: DataFrame, dedupe: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Typed rows with an id and ``year``; exact repeats removed when ``dedupe``.

    Removing repeats matters only where a report sums or counts rows rather than
    distinct films.  With ``keep``, only those columns and a fingerprint of the
    whole row are shuffled for the deduplication, not every column's text.
    """
    rows = typed.where(F.col("id").isNotNull())
    if dedupe:
        full = [c for c in RAW_COLUMNS if c in typed.columns]
        if keep is None:
            rows = rows.dropDuplicates(full)
        else:
            rows = rows.select(*keep, row_fingerprint(full).alias("__row")).dropDuplicates().drop("__row")
    return rows.withColumn("year", utc_year("release_date"))


def names_of(spec: ListSpec) -> Column:
    """Distinct non-null element names of a row's list (empty when unreadable)."""
    return element_names(parse_list(spec))


def _explode_names(df: DataFrame, spec: ListSpec, out: str, *keep: str) -> DataFrame:
    return df.select(*keep, F.explode(names_of(spec)).alias(out))


def _distinct_films(pairs: DataFrame, keys: list[str], out: str = "films") -> DataFrame:
    """Distinct ids per key: dedupe (key, id), then count per key (both partially aggregated)."""
    return pairs.select(*keys, "id").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL (a NULL key is a group of its own)."""
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def _top_per_group(df: DataFrame, group: str, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


# --- per genre and year -------------------------------------------------------------------


def genre_year_summary(typed: DataFrame) -> DataFrame:
    """Per (year, genre): distinct films, film-row x genre pairs, mean popularity, total budget
    and revenue.

    Summed first per (year, genre, id), then per (year, genre), so a popular genre
    reaches its reducer as one partial row per film.
    """
    rows = film_rows(typed, keep=["id", "release_date", "popularity", "budget", "revenue", "genres"])
    pairs = _explode_names(rows, GENRES, "genre_name", "id", "year", "popularity", "budget", "revenue")
    per_film = pairs.groupBy("year", "genre_name", "id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("popularity").alias("pop_sum"),
        F.count("popularity").alias("pop_n"),
        F.sum("budget").alias("budget_sum"),
        F.sum("revenue").alias("revenue_sum"),
    )
    return per_film.groupBy("year", "genre_name").agg(
        F.count(F.lit(1)).alias("films"),
        F.sum("n").alias("row_count"),
        (F.sum("pop_sum") / F.sum("pop_n")).alias("avg_popularity"),
        F.sum("budget_sum").cast("bigint").alias("total_budget"),
        F.sum("revenue_sum").cast("bigint").alias("total_revenue"),
    )


def genre_vote_average(typed: DataFrame) -> DataFrame:
    """Vote-count-weighted mean rating per genre over rows with a usable vote."""
    rows = film_rows(typed, keep=["id", "release_date", "vote_average", "vote_count", "genres"]).where(
        F.col("vote_average").between(0.0, 10.0) & ~F.isnan("vote_average") & (F.col("vote_count") > 0)
    )
    pairs = _explode_names(rows, GENRES, "genre_name", "id", "vote_average", "vote_count")
    per_film = pairs.groupBy("genre_name", "id").agg(
        F.sum("vote_count").alias("v"), F.sum(F.col("vote_average") * F.col("vote_count")).alias("wv")
    )
    return per_film.groupBy("genre_name").agg(
        F.count(F.lit(1)).alias("films"),
        F.sum("v").cast("bigint").alias("votes"),
        (F.sum("wv") / F.sum("v")).alias("weighted_vote"),
    )


def decade_genre_share(typed: DataFrame) -> DataFrame:
    """Share of each decade's films (those with a genre) that carry each genre."""
    rows = film_rows(typed, dedupe=False).where(F.col("year").isNotNull())
    pairs = _explode_names(rows.withColumn("decade", (F.floor(F.col("year") / 10) * 10).cast("int")),
                           GENRES, "genre_name", "id", "decade")
    films = _distinct_films(pairs, ["decade", "genre_name"])
    base = _distinct_films(pairs, ["decade"], "base")
    return films.join(base, "decade").select(
        "decade", "genre_name", "films", (F.col("films") / F.col("base")).alias("share")
    )


# --- companies, countries, keywords ----------------------------------------------------------


def company_genre_counts(typed: DataFrame) -> DataFrame:
    """Distinct films per (company name, genre) occurring together on a film row."""
    rows = film_rows(typed, dedupe=False).select("id", names_of(COMPANIES).alias("cs"), names_of(GENRES).alias("gs"))
    pairs = rows.select("id", F.explode("cs").alias("production_company_name"), "gs").select(
        "id", "production_company_name", F.explode("gs").alias("genre_name")
    )
    return _distinct_films(pairs, ["production_company_name", "genre_name"])


def country_year_releases(typed: DataFrame) -> DataFrame:
    """Distinct films per (production country code, year)."""
    rows = film_rows(typed, dedupe=False)
    codes = F.filter(
        F.transform(parse_list(COUNTRIES), lambda e: F.struct(e.getField("iso_3166_1").alias("c"), e.getField("name").alias("n"))),
        lambda x: x.getField("n").isNotNull() & x.getField("c").isNotNull(),
    )
    pairs = rows.select("id", "year", F.explode(F.array_distinct(F.transform(codes, lambda x: x.getField("c")))).alias("production_country_id"))
    return _distinct_films(pairs, ["production_country_id", "year"])


def keyword_frequency(typed: DataFrame) -> DataFrame:
    """Distinct films per keyword name, with the keyword ids seen under that name."""
    rows = film_rows(typed, dedupe=False)
    elements = rows.select("id", F.explode(parse_list(KEYWORDS)).alias("k")).select(
        "id", F.col("k.name").alias("keyword_name"), F.col("k.id").alias("keyword_id")
    ).where(F.col("keyword_name").isNotNull())
    films = _distinct_films(elements, ["keyword_name"])
    ids = elements.where(F.col("keyword_id").isNotNull()).groupBy("keyword_name").agg(
        F.array_sort(F.collect_set("keyword_id")).alias("keyword_ids")
    )
    return films.join(ids, "keyword_name", "left").select(
        "keyword_name", "films", F.coalesce("keyword_ids", F.array().cast("array<int>")).alias("keyword_ids")
    )


def top_keywords_per_genre(typed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keywords carried by the most distinct films within each genre."""
    rows = film_rows(typed, dedupe=False).select("id", names_of(GENRES).alias("gs"), names_of(KEYWORDS).alias("ks"))
    pairs = rows.select("id", F.explode("gs").alias("genre_name"), "ks").select(
        "id", "genre_name", F.explode("ks").alias("keyword_name")
    )
    counts = _distinct_films(pairs, ["genre_name", "keyword_name"])
    top = _top_per_group(counts, "genre_name", [F.col("films").desc(), F.col("keyword_name").asc()], k)
    return top.select("genre_name", "rank", "keyword_name", "films")


def genre_pairs(typed: DataFrame) -> DataFrame:
    """Distinct films per unordered pair of different genre names on one film row."""
    rows = film_rows(typed, dedupe=False).select("id", names_of(GENRES).alias("gs"))
    pairs = F.flatten(
        F.transform("gs", lambda a: F.transform(F.filter("gs", lambda b: b > a), lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b"))))
    )
    exploded = rows.select("id", F.explode(pairs).alias("p")).select("id", "p.genre_a", "p.genre_b")
    return _distinct_films(exploded, ["genre_a", "genre_b"])


def company_country_reach(typed: DataFrame) -> DataFrame:
    """Per company name: distinct films and distinct country codes on those films."""
    rows = film_rows(typed, dedupe=False)
    codes = F.array_distinct(
        F.transform(
            F.filter(parse_list(COUNTRIES), lambda e: e.getField("name").isNotNull() & e.getField("iso_3166_1").isNotNull()),
            lambda e: e.getField("iso_3166_1"),
        )
    )
    exploded = rows.select("id", F.explode(names_of(COMPANIES)).alias("production_company_name"), F.coalesce(codes, F.array().cast("array<string>")).alias("codes"))
    films = _distinct_films(exploded, ["production_company_name"])
    reach = (
        exploded.select("production_company_name", F.explode("codes").alias("code"))
        .distinct()
        .groupBy("production_company_name")
        .agg(F.count(F.lit(1)).alias("countries"))
    )
    return films.join(reach, "production_company_name", "left").select(
        "production_company_name", "films", F.coalesce("countries", F.lit(0).cast("bigint")).alias("countries")
    )


def company_active_years(typed: DataFrame) -> DataFrame:
    """Per production company id: first and last year, distinct films, names used."""
    rows = film_rows(typed, dedupe=False)
    elements = rows.select("id", "year", F.explode(parse_list(COMPANIES)).alias("c")).select(
        "id", "year", F.col("c.id").alias("production_company_id"), F.col("c.name").alias("name")
    ).where(F.col("production_company_id").isNotNull() & F.col("name").isNotNull())
    per_film = elements.groupBy("production_company_id", "id").agg(
        F.min("year").alias("y0"), F.max("year").alias("y1"), F.collect_set("name").alias("ns")
    )
    years = per_film.groupBy("production_company_id").agg(
        F.min("y0").alias("first_year"), F.max("y1").alias("last_year"), F.count(F.lit(1)).alias("films")
    )
    names = (
        elements.select("production_company_id", "name").distinct()
        .groupBy("production_company_id")
        .agg(F.array_sort(F.collect_list("name")).alias("names"))
    )
    return years.join(names, "production_company_id").select(
        "production_company_id", "first_year", "last_year", "films", "names"
    )


def country_top_genre(typed: DataFrame) -> DataFrame:
    """The genre carried by the most distinct films in each production country name."""
    rows = film_rows(typed, dedupe=False).select("id", names_of(COUNTRIES).alias("ns"), names_of(GENRES).alias("gs"))
    pairs = rows.select("id", F.explode("ns").alias("production_country_name"), "gs").select(
        "id", "production_country_name", F.explode("gs").alias("genre_name")
    )
    counts = _distinct_films(pairs, ["production_country_name", "genre_name"])
    top = _top_per_group(counts, "production_country_name", [F.col("films").desc(), F.col("genre_name").asc()], 1)
    return top.select("production_country_name", "genre_name", "films")


# --- money --------------------------------------------------------------------------------


def company_profit_by_year(typed: DataFrame) -> DataFrame:
    """Per (year, company name): distinct films and total revenue minus total budget."""
    rows = film_rows(typed, dedupe=False).where((F.col("budget") > 0) & F.col("revenue").isNotNull())
    tuples = _explode_names(rows, COMPANIES, "production_company_name", "id", "budget", "revenue", "year").distinct()
    per_film = tuples.groupBy("year", "production_company_name", "id").agg(
        F.sum("revenue").alias("r"), F.sum("budget").alias("b")
    )
    return per_film.groupBy("year", "production_company_name").agg(
        F.count(F.lit(1)).alias("films"),
        (F.sum("r") - F.sum("b")).cast("bigint").alias("total_profit"),
    )


def top_profit_films_per_genre(typed: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most profitable films of each genre (each film's best row per genre)."""
    rows = film_rows(typed, dedupe=False).where((F.col("budget") > 0) & F.col("revenue").isNotNull())
    pairs = _explode_names(
        rows.withColumn("profit", F.col("revenue").cast("bigint") - F.col("budget")),
        GENRES, "genre_name", "id", "original_title", "profit",
    )
    best = pairs.groupBy("genre_name", "id").agg(
        F.min(F.struct((-F.col("profit")).alias("neg"), F.col("original_title").isNull().alias("t_null"),
                       F.col("original_title").alias("t"))).alias("b")
    ).select("genre_name", "id", F.col("b.t").alias("original_title"), (-F.col("b.neg")).alias("profit"))
    top = _top_per_group(best, "genre_name", [F.col("profit").desc(), F.col("id").asc()], k)
    return top.select("genre_name", "rank", "id", "original_title", "profit")


def revenue_budget_fit_by_genre(typed: DataFrame) -> DataFrame:
    """Per genre, least-squares line revenue = intercept + slope * budget.

    Uses Spark's numerically stable co-moment aggregates (``covar_pop``,
    ``var_pop``), which merge partial states, instead of raw sums of squares that
    lose precision at budget scales.
    """
    rows = film_rows(typed, dedupe=False).where((F.col("budget") > 0) & (F.col("revenue") > 0))
    tuples = _explode_names(rows, GENRES, "genre_name", "id", "budget", "revenue").distinct()
    x = F.col("budget").cast("double")
    y = F.col("revenue").cast("double")
    stats = tuples.groupBy("genre_name").agg(
        F.count(F.lit(1)).alias("films"),
        F.covar_pop(x, y).alias("cxy"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.min(x).alias("x0"),
        F.max(x).alias("x1"),
    )
    fit = (F.col("x0") != F.col("x1")) & (F.col("vx") > 0)
    slope = F.when(fit, F.col("cxy") / F.col("vx"))
    return stats.select(
        "genre_name",
        "films",
        slope.alias("slope"),
        F.when(fit, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(fit & (F.col("vy") > 0), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
    )


# --- exact quantiles ----------------------------------------------------------------------


def _nearest_rank(values: DataFrame, group: str, value: str, fractions: dict[str, float], buckets_per_doubling: int = 16) -> DataFrame:
    """Exact nearest-rank quantiles of ``value`` per ``group``, without sorting a whole group.

    Values are counted per (group, value), then per (group, log-scale bucket).  The
    small bucket table locates the bucket holding each target rank; only that
    bucket's distinct values are ordered to find the exact value.  A hot group is
    thus split across its buckets.
    """
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("c"))
    bucket = F.floor(F.log2(F.greatest(F.col(value).cast("double"), F.lit(1.0))) * buckets_per_doubling).cast("int")
    counts = counts.withColumn("bucket", F.when(F.col(value) > 0, bucket).otherwise(F.lit(-1)))
    per_bucket = counts.groupBy(group, "bucket").agg(F.sum("c").alias("bc"))
    wb = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_bucket = per_bucket.withColumn("cum", F.sum("bc").over(wb)).withColumn(
        "n", F.sum("bc").over(Window.partitionBy(group))
    )
    out = per_bucket.select(group, "n").distinct()
    for name, q in fractions.items():
        target = F.ceil(F.col("n") * F.lit(q)).cast("bigint")
        hit = per_bucket.where((F.col("cum") >= target) & (F.col("cum") - F.col("bc") < target)).select(
            group, "bucket", (target - (F.col("cum") - F.col("bc"))).alias("r")
        )
        cand = join_null_safe(counts, hit, [group, "bucket"])
        wv = Window.partitionBy(group, "bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        found = (
            cand.withColumn("vc", F.sum("c").over(wv))
            .where((F.col("vc") >= F.col("r")) & (F.col("vc") - F.col("c") < F.col("r")))
            .select(group, F.col(value).alias(name))
        )
        out = join_null_safe(out, found, [group], "left")
    return out


def budget_quantiles_by_year(typed: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile budget per year over distinct
    (id, budget, year) with a positive budget."""
    triples = film_rows(typed, dedupe=False).where(F.col("budget") > 0).select("id", "budget", "year").distinct()
    q = _nearest_rank(triples, "year", "budget", {"median_budget": 0.5, "p90_budget": 0.9})
    return q.select("year", F.col("n").cast("bigint").alias("films"), "median_budget", "p90_budget")


# --- duplicates and approximate reports ----------------------------------------------------


def title_key(c: str = "title") -> Column:
    """Title lower-cased, trimmed, with inner runs of white space made one space."""
    return F.regexp_replace(F.regexp_replace(F.lower(F.col(c)), r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")


def duplicate_title_candidates(typed: DataFrame) -> DataFrame:
    """Distinct ids sharing a normalized title and release year (two or more)."""
    rows = typed.where(F.col("id").isNotNull() & F.col("title").isNotNull() & F.col("release_date").isNotNull())
    keyed = rows.select(title_key().alias("title_key"), utc_year("release_date").alias("release_year"), "id").distinct()
    groups = keyed.groupBy("title_key", "release_year").agg(
        F.count(F.lit(1)).alias("films"), F.array_sort(F.collect_list("id")).alias("ids")
    )
    return groups.where(F.col("films") >= 2).select("title_key", "release_year", "ids", "films")


def approx_movies_by_company(typed: DataFrame, lg_k: int = 14) -> DataFrame:
    """movies_by_company's groups with an estimate of distinct films from HyperLogLog sketches.

    Tasks pass on one sketch per company.  It lists a small company's films and grows to at most
    ``2 ** lg_k`` registers, with a standard error of about 0.8 % at 14, for a large one.  A NULL id
    counts as one more value, as in the exact report.
    """
    pairs = flatten_list(surviving_films(typed).select("id", COMPANIES.column), COMPANIES)
    return pairs.groupBy("production_company_name").agg(
        (F.hll_sketch_estimate(F.hll_sketch_agg("id", F.lit(lg_k))) + F.when(F.count_if(F.col("id").isNull()) > 0, 1).otherwise(0))
        .cast("bigint").alias("approx_count_movies")
    )


def approx_budget_quantiles_by_year(typed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile budget per year from a mergeable quantile summary.

    ``percentile_approx`` returns values that occur in the data with a rank error of
    at most ``n / accuracy``.
    """
    triples = film_rows(typed, dedupe=False).where(F.col("budget") > 0).select("id", "budget", "year").distinct()
    q = triples.groupBy("year").agg(
        F.count(F.lit(1)).alias("films"),
        F.percentile_approx("budget", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("year", "films", F.col("q")[0].alias("median_budget"), F.col("q")[1].alias("p90_budget"))


def approx_keywords_per_genre(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keyword names per genre (HyperLogLog++)."""
    rows = film_rows(typed, dedupe=False).select(names_of(GENRES).alias("gs"), names_of(KEYWORDS).alias("ks"))
    pairs = rows.where(F.size("ks") > 0).select(F.explode("gs").alias("genre_name"), "ks").select(
        "genre_name", F.explode("ks").alias("keyword_name")
    )
    return pairs.groupBy("genre_name").agg(F.approx_count_distinct("keyword_name", rsd).alias("approx_keywords"))


def approx_top_keywords(typed: DataFrame, share: float = 0.01) -> DataFrame:
    """Keywords on at least ``share`` of all (film row, keyword) occurrences, with their counts.

    Counts are summed with map-side partial aggregation (one counter per keyword
    per task), which makes them exact and so within any approximation bound.  The
    total is the sum of these counts, a one-row aggregate joined on a constant key.
    """
    rows = film_rows(typed, keep=["id", "release_date", "keywords"]).select(names_of(KEYWORDS).alias("ks"))
    occurrences = rows.select(F.explode("ks").alias("keyword_name"))
    counts = occurrences.groupBy("keyword_name").agg(F.count(F.lit(1)).alias("approx_occurrences"))
    total = counts.agg(F.sum("approx_occurrences").alias("total")).withColumn("_k", F.lit(1))
    return (
        counts.withColumn("_k", F.lit(1))
        .join(total, "_k")
        .where(F.col("approx_occurrences") >= F.col("total") * F.lit(share))
        .select("keyword_name", "approx_occurrences")
    )
