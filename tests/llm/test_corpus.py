"""Operators that compare rows with one another, against brute-force versions on small made-up tables."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import line_dedup, neighbours, packing, queries, simhash, suffix_array, suffix_dedup, url_rules

TEXTS = "doc_id long, text string, key int, row string"  # the last two clash with names used inside


def _documents(spark, rows):
    return spark.createDataFrame([(*row, 7, "x") for row in rows], TEXTS)


def test_suffix_array_matches_sorting():
    random.seed(1)
    for _ in range(1500):
        symbols = [random.randint(0, random.choice((1, 2, 5))) for _ in range(random.randint(0, 40))]
        order = suffix_array.suffix_array(symbols)
        assert order == sorted(range(len(symbols)), key=lambda i: symbols[i:])


@pytest.mark.parametrize("many", [500, 1])
def test_repeated_bytes_match_brute_force(spark, monkeypatch, many):
    monkeypatch.setattr(suffix_dedup, "MANY", many)
    random.seed(2)
    passages = ["".join(random.choices("abcdé f", k=random.randint(80, 250))) for _ in range(6)]
    rows = [(i, "".join(random.choice(passages)[random.randint(0, 40) :] for _ in range(random.randint(0, 4)))) for i in range(30)]
    rows += [(90, None), (91, ""), (92, "a" * 400), (93, "x" + "a" * 150), (None, passages[0])]
    seen, want = set(), {}
    for key, text in rows[:-1]:
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone |= set(range(i, i + 100))
            seen.add(data[i : i + 100])
        want[key] = bytes(b for i, b in enumerate(data) if i not in gone)
    got = {r.doc_id: bytes(r.kept) for r in suffix_dedup.without_repeats(_documents(spark, rows)).collect()}
    assert got.pop(None) == passages[0].encode()
    assert got == want


def test_frequent_string_in_unlike_texts_costs_no_row_per_window(spark, monkeypatch):
    rows_of = {}

    class Counting(suffix_dedup.RunTables):
        def store(self, name, df):
            table = super().store(name, df)
            rows_of[name] = table.count()
            return table

    monkeypatch.setattr(suffix_dedup, "MANY", 50)
    monkeypatch.setattr(suffix_dedup, "RunTables", Counting)
    random.seed(6)
    letters = ["".join(random.choices("abcdefghijklmnop", k=100)) for _ in range(801)]  # made up for this test
    rows = [(i, letters[i] + letters[-1][:60] + letters[400 + i]) for i in range(400)]
    assert all(not r.removed for r in suffix_dedup.without_repeats(_documents(spark, rows)).collect())
    assert rows_of["surroundings"] >= 100
    assert max(rows_of.values()) <= 2 * rows_of["marks"]


def test_repeated_lines_match_brute_force(spark):
    random.seed(3)
    lines = ["a" * 30, "b" * 30, "é" * 60, "c" * 49, "d" * 50, "short", "x", "y", ""]
    rows = [(i, "\n".join(random.choice(lines[random.choice((0, 5)) :]) for _ in range(random.randint(0, 25)))) for i in range(60)]
    rows += [(90, None), (None, "é" * 60)]
    seen, want = set(), {None: ("é" * 60, 0), 90: (None, 0)}
    for key, text in rows[:-2]:
        own, gone = text.split("\n"), set()
        for i in range(len(own)):
            runs = {j: "\n".join(own[i:j]) for j in range(i + 1, len(own) + 1)}
            gone |= {k for j, run in runs.items() if len(run) >= 50 and run in seen for k in range(i, j)}
            seen |= set(runs.values())
        want[key] = "\n".join(line for i, line in enumerate(own) if i not in gone), len(gone)
    left = line_dedup.delete_repeated_lines(_documents(spark, rows))
    assert {r.doc_id: (r.text, r.lines_removed) for r in left.collect()} == want
    assert left.columns == ["doc_id", "text", "key", "row", "lines_removed"]


def test_single_long_lines_and_runs_of_short_lines_are_repeats(spark):
    passage, verse = "one long line " * 20, "\n".join(f"line {i}" for i in range(12))
    rows = [(1, f"a\n{passage}\nb"), (2, f"c\n{passage}\nd"), (3, passage), (4, f"e\n{verse}\nf"), (5, f"g\n{verse}\nh")]
    left = {r.doc_id: r.text for r in line_dedup.delete_repeated_lines(_documents(spark, rows)).collect()}
    assert left == {1: rows[0][1], 2: "c\nd", 3: "", 4: rows[3][1], 5: "g\nh"}


def test_long_line_after_short_ones_and_clashing_names(spark):
    import corpus_pipeline

    long = "some words " * 450_000
    rows = [(1, "\n" * 49 + long), (2, "x\n" + long), (3, "y")]
    frame = _documents(spark, rows).withColumn("lines_removed", F.lit(9))
    left = line_dedup.delete_repeated_lines(frame, removed_as="gone").collect()
    assert {r.doc_id: (len(r.text), r.lines_removed, r.gone) for r in left} == {1: (len(long) + 49, 9, 0), 2: (1, 9, 1), 3: (1, 9, 0)}
    # The second document is a near copy of the first, so the pipeline keeps no scrap of it.
    left = corpus_pipeline.drop_repeated_lines(spark, frame, "").collect()
    assert {r.doc_id: (len(r.text), r.lines_removed) for r in left} == {1: (len(long) + 49, 9), 3: (1, 9)}


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_fingerprint_links_match_all_pairs(spark, distance):
    random.seed(4)
    values = {random.getrandbits(64) for _ in range(40)}
    for value in list(values):
        values |= {value ^ sum(1 << b for b in random.sample(range(64), n)) for n in (1, 2, 3, 4)}
    signed = sorted(value - (value >> 63 << 64) for value in values)
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance}
    frame = spark.createDataFrame([(value,) for value in [*signed, *signed[:5]]], "fingerprint long")
    assert {tuple(r) for r in simhash.fingerprint_links(frame, distance).collect()} == want


def test_near_duplicates_group_copies_and_empty_texts(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text), (3, text.upper()), (9, text), (4, None), (8, " \n"), (7, "something else entirely")]
    found = {r.doc_id: r.component for r in simhash.near_duplicates(_documents(spark, rows)).collect()}
    assert found == {5: 3, 3: 3, 9: 3, 4: 4, 8: 4, 7: 7}
    assert simhash.near_duplicates(_documents(spark, [])).count() == 0


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    import corpus_pipeline

    one, two, three, four = (" ".join(f"{name}{i}" for i in range(300)) for name in ("one", "two", "three", "four"))
    rows = [(1, one), (1, one), (1, one), (2, one.upper()), (2, two), (None, three), (None, three.upper()), (None, four), (7, four), (1, "other words")]
    kept = corpus_pipeline.drop_near_duplicates(spark, _documents(spark, rows), "")
    found = sorted(((r.doc_id or 0, r.text.lower()) for r in kept.collect()))
    assert found == sorted([(1, one), (2, two), (0, three), (7, four), (1, "other words")])
    assert {(r.key, r.row) for r in kept.collect()} == {(7, "x")} and kept.columns == ["doc_id", "text", "key", "row"]


def test_neighbours_find_nine_tenths_and_order_ties(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(900, 24)) * random.uniform(0.5, 2, size=(900, 1))
    vectors[100:130] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None] * 24), (None, [1.0] * 24)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0, block=300, queries_at_once=30).collect()
    hits = 0
    for query in range(0, 900, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        best = [int(i) for i in np.lexsort((np.arange(900), -scores)) if i != query][:20]
        own = sorted((r.rank, r.vec_id) for r in found if r.query_id == query)
        assert [rank for rank, _ in own] == list(range(1, 21))
        hits += len(set(best) & {key for _, key in own})
    assert hits >= 0.9 * 45 * 20
    assert all(r.vec_id < 2000 and r.query_id < 2000 for r in found)


def test_repeated_vector_ids_count_once(spark):
    random = np.random.default_rng(6)
    vectors = random.normal(size=(40, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows + rows[:10] * 3, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, F.col("vec_id") < 3).collect()
    for query in range(3):
        own = [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)]
        scores = vectors @ vectors[query]
        assert own == [int(i) for i in np.argsort(-scores) if i != query][:20]


def test_best_fit_takes_the_tightest_open_sequence():
    random.seed(6)
    sizes = np.array([random.randint(1, 100) for _ in range(500)])
    sequence, offset = packing.best_fit(sizes, 100)
    left: list[int] = []
    for i in np.argsort(-sizes, kind="stable"):
        fitting = [room for room in left if room >= sizes[i]]
        room = min(fitting, default=100)
        if fitting:
            left.remove(room)
        assert offset[i] == 100 - room
        left.append(room - sizes[i])
    for number in range(sequence.max() + 1):
        own = sorted(zip(offset[sequence == number], sizes[sequence == number]))
        assert all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and own[0][0] == 0 and sum(own[-1]) <= 100


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public vocabulary files")
def test_packed_sequences_hold_every_text(spark):
    texts = [f"text {i} " * (i * 37 % 900) for i in range(40)] + ["twice", "twice", None]
    rows = queries.packed(_documents(spark, [(i if i % 5 else None, text) for i, text in enumerate(texts)])).collect()
    sequences: dict[int, dict[int, list[int]]] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, {})[r.offset] = np.frombuffer(r.ids, "<u4").tolist()
    for parts in sequences.values():
        ends = [offset + len(ids) for offset, ids in sorted(parts.items())]
        assert sorted(parts) == [0, *ends[:-1]] and ends[-1] <= packing.LENGTH
    encode = packing.tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).encode_ordinary
    want = [[*encode(text or ""), packing.END] for text in texts]
    assert sum(len(ids) for parts in sequences.values() for ids in parts.values()) == sum(map(len, want))
    pieces = {(r.doc_id, r.start): np.frombuffer(r.ids, "<u4").tolist() for r in rows if r.doc_id is not None}
    for i, ids in enumerate(want):
        if i % 5:
            assert sum((part for (key, _), part in sorted(pieces.items()) if key == i), []) == ids


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public vocabulary files")
def test_long_white_space_is_packed():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    short, long = ("a" + " " * n + "b" for n in (150_000, 1_200_000))
    assert packing.token_ids(short, path) == packing.tokenizer(path).encode_ordinary(short)
    assert len(packing.token_ids(long, path)) > 3


def test_packing_in_groups_gives_each_its_own_sequences(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        rows = packing.pack(spark.range(1000).selectExpr("id", "id % 90 + 1 AS length"), length=100, held_bytes=1).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    used: dict[int, list[tuple[int, int]]] = {}
    for r in rows:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert len(rows) == 1000
    for parts in map(sorted, used.values()):
        assert parts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and sum(parts[-1]) <= 100


def test_site_rules_and_mined_rules(spark):
    cases = {
        "https://a.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/"), "HTTP://B.NET/x?y=/": ("b.net", "/x", "net/"),
        "http://c.net": ("c.net", "", None), "http://x.org/fr/#a": ("x.org", "/fr/", "org/fr/"), "no scheme": ("", "", None), None: ("", "", None),
    }
    frame = spark.createDataFrame([(url,) for url in cases], "url string")
    parts = frame.select("url", url_rules.host_of(F.col("url")).alias("host"), url_rules.path_of(F.col("url")).alias("path"))
    ruled = parts.withColumn("rule", url_rules.site_rule(F.col("host"), F.col("path"), queries.SITE_RULES))
    assert {r.url: (r.host, r.path, r.rule) for r in ruled.collect()} == cases

    judged = [(f"http://s{i}.com/ads/{i}", "block") for i in range(40)] + [(f"http://s{i}.com/news/{i}", "allow") for i in range(40)]
    judged += [("http://new.com/ads/1", None), ("http://new.com/news/1", None), ("http://new.org/", None), (None, None)]
    frame = spark.createDataFrame(judged, "url string, verdict string")
    rules = url_rules.mine_rules(frame, support=0.1)
    rows = frame.where("verdict IS NULL").select("url", url_rules.mined_verdict(F.col("url"), rules).alias("v")).collect()
    assert {r.url: r.v for r in rows} == {"http://new.com/ads/1": "block", "http://new.com/news/1": "allow", "http://new.org/": None, None: None}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public vocabulary files")
def test_pipeline_keeps_clean_documents_and_drops_copies(spark, sf0001):
    import corpus_pipeline

    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, sf0001)
        assert kept.columns == documents.columns, name
        assert kept.count() > 0.8 * documents.count(), name
    pieces = corpus_pipeline.run(spark, sf0001)
    used = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert used.where("n > 2048 OR n != end").count() == 0


def test_urls_with_many_parameters_are_mined(spark):
    names = "&".join(f"p{i}=1" for i in range(40))
    rows = [(f"http://a{i}.com/x?{names}", "block") for i in range(30)] + [(f"http://b{i}.com/x?p1=2", "allow") for i in range(60)]
    frame = spark.createDataFrame([*rows, (f"http://c.com/?{names}&z=1", None)], "url string, verdict string")
    rules = url_rules.mine_rules(frame, support=0.1)
    found = frame.where("verdict IS NULL").select(url_rules.mined_verdict(F.col("url"), rules).alias("v")).first()
    assert found.v == "block"
