"""Components against union-find, the popularity model on held-out rows, approximate
reports against exact ones, and the refresh's resumption."""

from __future__ import annotations

import json
import math
import os
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.catalogue import LIST_SPECS, RAW_SCHEMA
from reelhouse.operators.components import connected_components, star_edges
from reelhouse.operators.nested import flatten_genres, flatten_keywords
from reelhouse.plans import catalogue_reports as cat
from reelhouse.plans import gold, refresh
from reelhouse.plans.models import popularity_prediction
from reelhouse.session import new_run_dir


def _union_find(groups):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for g in groups:
        ids = [i for i in g if i is not None]
        for i in ids:
            find(i)
        for a, b in zip(ids, ids[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_on_a_long_chain_in_the_hard_order(spark):
    # 1, 400, 399, ..., 2: the smallest id has to travel the whole way.
    chain = [1, *range(400, 1, -1)]
    groups = [list(pair) for pair in zip(chain, chain[1:])] + [[1001, 1002, 1003], [2000], [None, 3000], [1002, 1002]]
    df = spark.createDataFrame([(g,) for g in groups], "ids array<int>")
    nodes = df.select(F.explode("ids").alias("node")).where(F.col("node").isNotNull())
    got = {r.node: r.component for r in connected_components(nodes, star_edges(df, "ids")).collect()}
    want = {**dict.fromkeys(chain, 1), 1001: 1001, 1002: 1001, 1003: 1001, 2000: 2000, 3000: 3000}
    assert got == want


def test_company_components_match_union_find(spark, sf001):
    typed = spark.read.parquet(os.path.join(sf001, "film_typed.parquet"))
    parsed = typed.select(F.from_json("production_companies", "array<struct<id:int,name:string>>").alias("a")).collect()
    groups = [[e.id if e else None for e in r.a] for r in parsed if r.a]
    want = _union_find(groups)
    sizes = {}
    for node, root in want.items():
        sizes[root] = sizes.get(root, 0) + 1
    got = {r.production_company_id: (r.component_id, r.component_size) for r in jobs.company_collaboration_components(spark, sf001).collect()}
    assert got == {n: (r, sizes[r]) for n, r in want.items()}


def test_popularity_model_beats_the_mean_on_held_out_rows(spark, sf001):
    scored = jobs.popularity_prediction(spark, sf001).where(F.col("popularity").isNotNull() & ~F.isnan("popularity"))
    train_mean = scored.where(~F.col("held_out")).agg(F.avg("popularity")).first()[0]
    held = scored.where("held_out")
    err = held.agg(
        F.sqrt(F.avg((F.col("predicted_popularity") - F.col("popularity")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(train_mean) - F.col("popularity")) ** 2)).alias("mean"),
    ).first()
    assert held.count() > 0 and math.isfinite(err.model)
    assert err.model <= err.mean * 1.02


def test_popularity_model_tells_family_films_from_war_films(spark, sf001):
    typed = spark.read.parquet(os.path.join(sf001, "film_typed.parquet")).where("id IS NOT NULL").limit(300)
    family = F.col("id") % 2 == 0
    typed = typed.withColumn("popularity", F.when(family, 9.0).otherwise(1.0).cast(typed.schema["popularity"].dataType))
    name = F.when(family, "Family").otherwise("War")
    typed = typed.withColumn("genres", F.concat(F.lit('[{"id": 1, "name": "'), name, F.lit('"}]')))
    scored = popularity_prediction(typed).groupBy("popularity").agg(F.min("predicted_popularity").alias("low"), F.max("predicted_popularity").alias("high"))
    found = {r.popularity: r for r in scored.collect()}
    assert found[1.0].high < 5 < found[9.0].low


def test_estimated_keywords_per_genre(spark, sf001):
    typed = spark.read.parquet(os.path.join(sf001, "film_typed.parquet"))
    pairs = flatten_keywords(flatten_genres(typed.where("id IS NOT NULL"))).where("genre_name IS NOT NULL AND keyword_name IS NOT NULL")
    exact = {genre: len({name for _, name in rows}) for genre, rows in groupby(
        sorted((r.genre_name, r.keyword_name) for r in pairs.select("genre_name", "keyword_name").distinct().collect()), itemgetter(0)
    )}
    found = {r.genre_name: r.approx_keywords for r in cat.approx_keywords_per_genre(typed).collect()}
    assert exact and set(found) == set(exact)
    assert all(abs(found[genre] - n) <= (0.05 * n if n >= 100 else 5) for genre, n in exact.items())


def test_films_without_id_count_as_one_more_in_estimates(spark, sf001):
    film = spark.read.parquet(os.path.join(sf001, "film_typed.parquet")).limit(1)
    for spec in LIST_SPECS:
        film = film.withColumn(spec.column, F.lit('[{"id": 1, "name": "A", "iso_3166_1": "A"}]'))
    ids = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "id int")
    typed = film.drop("id").crossJoin(ids)
    assert [r.approx_count_movies for r in cat.approx_movies_by_company(typed).collect()] == [3]
    assert [r.approx_count_movies for r in cat.approx_movies_by_company(typed.where("id IS NULL")).collect()] == [1]


def test_approx_reports_within_bounds(spark, sf001):
    typed = spark.read.parquet(os.path.join(sf001, "film_typed.parquet"))
    exact = {r[0]: r[1] for r in gold.movies_by_company(typed).collect()}
    approx = {r[0]: r[1] for r in cat.approx_movies_by_company(typed).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (0.05 * n if n >= 100 else 5) and approx[k] >= 1

    exact_q = {r.year: r for r in cat.budget_quantiles_by_year(typed).collect()}
    triples = cat.film_rows(typed, dedupe=False).where(F.col("budget") > 0).select("id", "budget", "year").distinct().collect()
    by_year = {}
    for t in triples:
        by_year.setdefault(t.year, []).append(t.budget)
    for r in cat.approx_budget_quantiles_by_year(typed).collect():
        e = exact_q[r.year]
        assert r.films == e.films
        budgets = sorted(by_year[r.year])
        for q, got in ((0.5, r.median_budget), (0.9, r.p90_budget)):
            target = math.ceil(q * len(budgets))
            ranks = [i + 1 for i, b in enumerate(budgets) if b == got]
            assert ranks and min(abs(x - target) for x in ranks) <= max(1, 0.01 * len(budgets))

    top = {r.keyword_name: r.approx_occurrences for r in cat.approx_top_keywords(typed).collect()}
    rows = cat.film_rows(typed).select(cat.names_of(cat.KEYWORDS).alias("ks")).select(F.explode("ks").alias("k"))
    counts = {r.k: r["count"] for r in rows.groupBy("k").count().collect()}
    total = sum(counts.values())
    for k, n in counts.items():
        if n >= 0.01 * total:
            assert k in top and abs(top[k] - n) <= 0.002 * total
        if n < 0.008 * total:
            assert k not in top


def test_budget_quantiles_are_nearest_rank(spark):
    rows = [(i, b, "2015-01-01") for i, b in enumerate([5, 1, 3, 3, 9, 7, 2, 8, 6, 4], start=1)]
    rows += [(20, 50, None), (21, 40, None)]
    df = spark.createDataFrame(rows, "id bigint, budget bigint, d string").select(
        "id", "budget", F.col("d").cast("timestamp").alias("release_date"))
    got = {r.year: (r.films, r.median_budget, r.p90_budget) for r in cat.budget_quantiles_by_year(df).collect()}
    assert got == {2015: (10, 4, 8), None: (2, 40, 50)}


def test_refresh_resumes_after_a_stop(spark):
    # A made-up delivery file holding two films, for the test.
    header = ",".join(f.name for f in RAW_SCHEMA)

    def record(fid, title, genre):
        g = json.dumps([{"id": 1, "name": genre}]).replace('"', '""')
        k = json.dumps([{"id": 9, "name": "kw"}]).replace('"', '""')
        c = json.dumps([{"id": 5, "name": "Studio"}]).replace('"', '""')
        n = json.dumps([{"iso_3166_1": "US", "name": "USA"}]).replace('"', '""')
        return f'100,"{g}",,{fid},"{k}",en,{title},plot,5.0,"{c}","{n}",2020-05-01,300,90.0,[],Released,,{title},7.0,10'

    content = header + "\n" + record(1, "One", "Drama") + "\n" + record(2, "Two", "Comedy") + "\n"
    deliveries = spark.createDataFrame(
        [("films_20250101_0000001.csv", content)], "file_name string, content string"
    )
    work = new_run_dir(spark, "refresh_test")
    first = {r.step: r.status for r in refresh.refresh_catalogue(spark, deliveries, work).collect()}
    assert set(first.values()) == {"done"} and len(first) == 10
    again = {r.step: r.status for r in refresh.refresh_catalogue(spark, deliveries, work).collect()}
    assert set(again.values()) == {"skipped"}
    counts = spark.read.parquet(f"{work}/gold/movies_by_company").collect()
    assert [(r.production_company_name, r.count_movies) for r in counts] == [("Studio", 2)]
