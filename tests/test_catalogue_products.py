"""Histories, merged and published catalogues, keyword jobs and suggestions, against brute-force versions.

All film data here is made up for the tests or comes from the test tables.
"""

from __future__ import annotations

import itertools
import json
import os
import random
import threading
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelhouse import jobs
from reelhouse.catalogue import LIST_SPECS, RAW_COLUMNS
from reelhouse.operators.quality import QualityGateError
from reelhouse.plans import keywords, suggestion
from reelhouse.plans.history import CELLS
from reelhouse.session import new_run_dir
from reelhouse.sources import versions

from test_deliveries_and_layers import _cells, _lenient_id, _parse


@pytest.fixture(scope="module")
def deliveries(sf001) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(sf001, "csv_deliveries.parquet")).sort_values(["delivered_at", "file_name"])


@pytest.fixture(scope="module")
def growing(spark, sf001, deliveries, tmp_path_factory) -> list[str]:
    """Folders whose deliveries grow, in the order in which the files arrived."""
    table, names = spark.read.parquet(f"{sf001}/csv_deliveries.parquet"), deliveries["file_name"].tolist()
    folders = []
    for n in (len(names) // 3, len(names) - 1, len(names)):
        folders.append(str(tmp_path_factory.mktemp("deliveries")))
        table.where(F.col("file_name").isin(names[:n])).write.parquet(f"{folders[-1]}/csv_deliveries.parquet")
    return folders


def test_film_history_matches_brute_force(spark, sf001, deliveries):
    place = RAW_COLUMNS.index("id")
    versions_of = defaultdict(list)
    for name, at, content in zip(deliveries.file_name, deliveries.delivered_at, deliveries.content):
        last = {_lenient_id(cells[place]): cells[:place] + cells[place + 1 :] for cells in map(_cells, _parse(content))}
        for film, cells in last.items():
            if film is not None and (not versions_of[film] or versions_of[film][-1][0] != cells):
                versions_of[film].append((cells, name, at))
    got = defaultdict(list)
    for r in jobs.film_history(spark, sf001).orderBy("id", "version").collect():
        got[r.id].append((tuple(r[c] for c in CELLS), r.file_name, r.version, r.valid_from, r.valid_to))
    assert {film: [v[:2] for v in own] for film, own in got.items()} == {f: [v[:2] for v in own] for f, own in versions_of.items()}
    for own in got.values():
        assert [v[2] for v in own] == list(range(1, len(own) + 1))
        assert [v[4] for v in own] == [v[3] for v in own[1:]] + [None]


@pytest.mark.parametrize("job", [jobs.film_history, jobs.catalogue_upsert, jobs.current_clean_catalogue])
def test_merging_new_files_equals_one_build(spark, growing, job):
    folder = new_run_dir(spark, "merging")
    for tables in [*growing, growing[-1]]:
        merged = job(spark, tables, folder=folder).collect()
    assert sorted(map(str, merged)) == sorted(map(str, job(spark, growing[-1]).collect()))


def test_late_file_rebuilds_the_history(spark, growing, deliveries, tmp_path):
    folder = new_run_dir(spark, "late")
    late = spark.read.parquet(f"{growing[-1]}/csv_deliveries.parquet").where(F.col("file_name") != deliveries["file_name"].iloc[0])
    late.write.parquet(f"{tmp_path}/csv_deliveries.parquet")
    jobs.film_history(spark, str(tmp_path), folder=folder)
    found = jobs.film_history(spark, growing[-1], folder=folder).collect()
    assert sorted(map(str, found)) == sorted(map(str, jobs.film_history(spark, growing[-1]).collect()))


def test_clean_catalogue_survives_a_stop_between_any_two_writes(spark, growing, monkeypatch):
    write, folder = versions.write_layer, new_run_dir(spark, "stops")
    jobs.current_clean_catalogue(spark, growing[0], folder=folder)
    before = jobs.current_clean_catalogue(spark, growing[0]).count()
    want = sorted(map(str, jobs.current_clean_catalogue(spark, growing[1]).collect()))
    clean = versions.VersionedTables(spark, f"{folder}/clean")
    for stop in itertools.count():
        left = iter(range(stop))

        def stopping(*args):
            if next(left, None) is None:
                raise KeyboardInterrupt
            write(*args)

        monkeypatch.setattr(versions, "write_layer", stopping)
        try:
            jobs.current_clean_catalogue(spark, growing[1], folder=folder)
            break
        except KeyboardInterrupt:
            assert clean.read("catalogue").count() == before
    monkeypatch.undo()
    assert stop > 3
    assert sorted(map(str, clean.read("catalogue").collect())) == want
    ids = [r.id for t in ("catalogue", "quarantine") for r in clean.read(t).select("id").collect()]
    assert len(ids) == len(set(ids)) and set(ids) == {r.id for r in jobs.catalogue_upsert(spark, growing[1]).collect()}


def test_star_schema_links_find_their_film_and_member(spark, sf001):
    folder = new_run_dir(spark, "star")
    got = {tuple(r) for r in jobs.catalogue_star_schema(spark, sf001, folder=folder).collect()}
    films = jobs.catalogue_upsert(spark, sf001)
    names, links = defaultdict(Counter), set()
    for spec in LIST_SPECS:
        cells = films.select("id", F.from_json(spec.column, spec.array_ddl).alias("own")).where("own IS NOT NULL").collect()
        for film, own in cells:
            pairs = {(None, None) if e is None else (e[0], e[1]) for e in own}
            for member, name in pairs:
                if member is not None:
                    links.add((spec.column, film, str(member)))
                    names[spec.column, str(member)][name] += name is not None
    elected = {key: min(((-n, name) for name, n in own.items() if name is not None), default=(0, None))[1] for key, own in names.items()}
    assert got == {(*link, elected[link[0], link[2]]) for link in links}
    star = versions.VersionedTables(spark, f"{folder}/star")
    assert star.read("films").count() == films.count()
    for spec in LIST_SPECS:
        link = star.read(f"link_{spec.column}")
        assert link.join(star.read(f"dim_{spec.column}"), "member_id").join(star.read("films").selectExpr("id AS film_id"), "film_id").count() == link.count()


def _films(spark, sets: dict[int, set[str]]):
    cells = [(film, json.dumps([{"id": 1, "name": name} for name in own])) for film, own in sets.items()]
    return spark.createDataFrame([*cells, *cells[:3], (None, cells[0][1]), (10**6, None)], "id long, keywords string")


@pytest.mark.parametrize("frequent", [0, 4, 500])
def test_similar_films_match_all_pairs(spark, frequent):
    random.seed(1)
    sets = {i: {f"k{int(random.paretovariate(0.7))}" for _ in range(random.randint(1, 6))} for i in range(250)}
    want = []
    for a, own in sets.items():
        scored = sorted((-len(own & other) / len(own | other), b) for b, other in sets.items() if b != a and own & other)
        want += [(a, rank, b, -s) for rank, (s, b) in enumerate(scored[:5], 1)]
    assert sorted(map(tuple, keywords.similar_films(_films(spark, sets), frequent=frequent).collect())) == want


def test_similar_films_are_found_in_time_where_all_keywords_are_frequent(spark):
    rng = np.random.default_rng(3)
    words = np.argsort(rng.random((30_000, 60)), axis=1)[:, :6]
    holds = np.zeros((30_000, 60), dtype=np.int64)
    np.put_along_axis(holds, words, 1, axis=1)
    films = _films(spark, {i: {f"k{word}" for word in own} for i, own in enumerate(words.tolist())})
    limit = threading.Timer(200, spark.sparkContext.cancelAllJobs)  # comparing all that share a keyword takes far longer
    limit.start()
    try:
        got = keywords.similar_films(films).where("id % 1000 = 0").orderBy("id", "rank").collect()
    finally:
        limit.cancel()
    want = []
    for film in range(0, 30_000, 1000):
        shared = holds @ holds[film]
        similarity = shared / (12 - shared)
        similarity[film] = -1
        want += [(film, rank, other, similarity[other]) for rank, other in enumerate(np.argsort(-similarity, kind="stable")[:5].tolist(), 1)]
    assert [tuple(row) for row in got if row.id < 30_000] == want


def test_keyword_associations_match_all_groups(spark):
    random.seed(2)
    sets = {i: {random.choice("abcdefgh") for _ in range(random.randint(1, 5))} for i in range(210)}
    sets[500] = {f"only here {i}" for i in range(300)} | {"a"}  # must not cost 2**300 groups
    least = -(-len(sets) * 10 // 100)
    held = Counter(group for own in sets.values() for n in (1, 2, 3, 4) for group in itertools.combinations(sorted(own)[:9], n))
    want = {}
    for group, films in held.items():
        if len(group) > 1 and films >= least:
            for name in group:
                rest = tuple(x for x in group if x != name)
                want[rest, name] = films, films / held[rest], films / held[rest] / (held[name,] / len(sets))
    got = {(tuple(r.antecedent), r.consequent): (r.films, r.confidence, r.lift) for r in keywords.keyword_associations(_films(spark, sets), percent=10).collect()}
    assert got.keys() == want.keys() and want
    assert all(got[key] == pytest.approx(want[key]) for key in want)
    assert keywords.keyword_associations(_films(spark, sets).limit(0)).count() == 0


def test_suggested_genres_beat_the_most_frequent_one(spark):
    random.seed(3)
    telling, rows = {"Drama": ["tears", "mother"], "Horror": ["crypt", "blood"], "Western": ["saddle", "sheriff"]}, []
    for i in range(900):
        genres = random.sample(list(telling), k=random.choice((1, 1, 2))) if i % 3 else ["Drama"]
        words = [random.choice(telling[name]) if random.random() < 0.4 else f"w{random.randint(0, 300)}" for name in genres * 8]
        rows.append((i, json.dumps([{"id": 1, "name": name} for name in genres]), words[0], " ".join(words), None))
    frame = spark.createDataFrame(rows, "id long, genres string, title string, overview string, keywords string")
    films, withheld = suggestion.film_words(frame), F.col("id") % 4 == 0
    found = suggestion.suggest_genres(films.where(withheld), films.where(~withheld)).join(films, "id").collect()
    assert sum(r.genre_name in r.genre_names for r in found) > 0.75 * len(found) > sum("Drama" in r.genre_names for r in found)
    assert all(0 <= r.score <= 1 for r in found)


def test_every_film_without_a_genre_gets_a_suggestion(spark):
    rows = [(1, "[]", None, None, None), (2, '[{"id": 1, "name": "Noir"}]', "A case", None, "[]"), (None, None, "x", "y", None), (3, None, "Case", "", "junk")]
    frame = spark.createDataFrame(rows + rows[:1], "id long, genres string, title string, overview string, keywords string")
    assert sorted((r.id, r.genre_name) for r in suggestion.genre_suggestion(frame).collect()) == [(1, "Noir"), (3, "Noir")]
    assert suggestion.genre_suggestion(frame.where("id <> 2")).count() == 0


@pytest.mark.parametrize("layer", ["typed", "nested", "wide"])
def test_layers_are_published_behind_the_gate(spark, sf0001, tmp_path, layer):
    job, folder = getattr(jobs, f"silver_{layer}_layer"), new_run_dir(spark, "gate")
    records = spark.read.parquet(f"{sf0001}/film_records.parquet")
    good = records.where("status = 'Released' AND vote_average RLIKE '^[0-9][.]?[0-9]*$' AND id RLIKE '^[0-9]+$'").dropDuplicates(["id"])
    good.write.parquet(f"{tmp_path}/film_records.parquet")
    published = job(spark, str(tmp_path), publish_to=folder, fail=True).count()
    assert published and spark.read.parquet(f"{folder}/{layer}").count() == published
    # Dirty rows come back, but what was published stays; the failed rules are on record.
    assert job(spark, sf0001, publish_to=folder).count() != published
    assert spark.read.parquet(f"{folder}/{layer}").count() == published
    assert spark.read.parquet(f"{folder}/rules").where("NOT success").count() > 0
    with pytest.raises(QualityGateError):
        job(spark, sf0001, publish_to=folder, fail=True)


@pytest.mark.parametrize("check", ["not_null", "unique", "matches_any", "between", "rules", "file_count"])
def test_checks_record_their_result_and_then_fail(spark, sf001, check):
    if check == "file_count":
        assert jobs.check_file_count(spark, sf001, fail=True).first().success
        with pytest.raises(QualityGateError):
            jobs.check_file_count(spark, sf001, expected=10**6, fail=True)
        return
    job, folder = getattr(jobs, "quality_gate" if check == "rules" else f"check_{check}"), new_run_dir(spark, "checks")
    with pytest.raises(QualityGateError):
        job(spark, sf001, record_to=folder, fail=True)
    assert spark.read.parquet(f"{folder}/{check}").where("NOT success").count() > 0


@pytest.mark.parametrize("stream, batch", [("bronze_stream_ingest", "bronze_ingest"), ("stream_company_counts", "stream_company_counts"), ("stream_latest_film_state", "catalogue_upsert")])
def test_streams_go_on_where_they_stopped(spark, growing, tmp_path, stream, batch):
    folder, table = new_run_dir(spark, "streams"), spark.read.parquet(f"{growing[-1]}/csv_deliveries.parquet")
    for part in range(3):
        table.where(F.crc32("file_name") % 3 == part).write.mode("append").parquet(f"{tmp_path}/csv_deliveries.parquet")
        found = getattr(jobs, stream)(spark, str(tmp_path), folder=folder)
    want = getattr(jobs, batch)(spark, growing[-1])
    assert sorted(map(str, found.select(want.columns).collect())) == sorted(map(str, want.collect()))
