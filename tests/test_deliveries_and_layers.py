"""Delivery parsing, upserts, layers and the quality gate against brute-force versions."""

from __future__ import annotations

import csv
import io
import os
from collections import Counter

import pandas as pd
import pytest

from reelhouse import jobs
from reelhouse.catalogue import RAW_COLUMNS
from reelhouse.operators.quality import QualityGateError
from reelhouse.plans.layers import publish_gated, typed_rows
from reelhouse.session import new_run_dir
from reelhouse.sources.layers import check_file_count, file_manifest, write_layer


def _parse(content: str) -> list[list[str]]:
    rows = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
    return rows[1:]


def _cells(row: list[str]) -> tuple:
    padded = (row + [""] * 20)[:20]
    return tuple(c if c != "" else None for c in padded)


@pytest.fixture(scope="module")
def deliveries(sf001) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(sf001, "csv_deliveries.parquet"))


def test_bronze_ingest_is_union_of_all_records(spark, sf001, deliveries):
    want = Counter(_cells(r) for content in deliveries.content for r in _parse(content))
    got = Counter(tuple(r) for r in jobs.bronze_ingest(spark, sf001).select(*RAW_COLUMNS).collect())
    assert got == want


def test_delivery_row_counts(spark, sf001, deliveries):
    got = {r.file_name: (r.records, r.short_records, r.long_records, r.null_ids) for r in jobs.delivery_row_counts(spark, sf001).collect()}
    for name, content in zip(deliveries.file_name, deliveries.content):
        recs = _parse(content)
        want = (len(recs), sum(len(r) < 20 for r in recs), sum(len(r) > 20 for r in recs),
                sum(len(r) < 4 or r[3] == "" for r in recs))
        assert got[name] == want, name


def _lenient_id(text):
    import re

    if text is None:
        return None
    t = text.strip()
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t):
        return None
    whole = re.match(r"[+-]?[0-9]*", t).group(0)
    value = int(whole) if whole not in ("", "+", "-") else 0
    return value if -(2**31) <= value < 2**31 else None


def test_catalogue_upsert_keeps_latest_delivered_version(spark, sf001, deliveries):
    best = {}
    for name, at, content in zip(deliveries.file_name, deliveries.delivered_at, deliveries.content):
        for i, rec in enumerate(_parse(content), start=1):
            cells = _cells(rec)
            fid = _lenient_id(cells[3])
            if fid is None:
                continue
            key = (pd.Timestamp(at), name, i)
            if fid not in best or key > best[fid][0]:
                best[fid] = (key, cells)
    got = {r.id: r for r in jobs.catalogue_upsert(spark, sf001).collect()}
    assert set(got) == set(best)
    for fid, ((_, name, _), cells) in best.items():
        row = got[fid]
        assert row.file_name == name
        assert tuple(row[c] for c in RAW_COLUMNS if c != "id") == tuple(v for c, v in zip(RAW_COLUMNS, cells) if c != "id")


def test_stream_latest_film_state_equals_batch_upsert(spark, sf001):
    batch = {tuple(r) for r in jobs.catalogue_upsert(spark, sf001).collect()}
    stream = {tuple(r) for r in jobs.stream_latest_film_state(spark, sf001).collect()}
    assert stream == batch


def test_bronze_stream_equals_batch_ingest(spark, sf001):
    batch = Counter(tuple(r) for r in jobs.bronze_ingest(spark, sf001).collect())
    stream = Counter(tuple(r) for r in jobs.bronze_stream_ingest(spark, sf001).drop("file_name").collect())
    assert stream == batch


def test_stream_reports_equal_batch_reports(spark, sf001):
    assert sorted(map(tuple, jobs.stream_movies_by_year(spark, sf001).collect()), key=str) == sorted(
        map(tuple, jobs.movies_by_year(spark, sf001).collect()), key=str
    )
    bronze = jobs.bronze_ingest(spark, sf001)
    from reelhouse.plans import gold
    from reelhouse.operators.quality import rule_table

    typed = typed_rows(bronze)
    assert sorted(map(tuple, jobs.stream_company_counts(spark, sf001).collect()), key=str) == sorted(
        map(tuple, gold.movies_by_company(typed).collect()), key=str
    )
    assert sorted(map(tuple, jobs.stream_quality_counts(spark, sf001).collect())) == sorted(
        map(tuple, rule_table(typed).collect())
    )


def test_stream_deliveries_per_day(spark, sf001, deliveries):
    want = Counter()
    files = Counter()
    for at, content in zip(deliveries.delivered_at, deliveries.content):
        day = pd.Timestamp(at).tz_convert("UTC").date() if pd.Timestamp(at).tzinfo else pd.Timestamp(at).date()
        want[day] += len(_parse(content))
        files[day] += 1
    got = {r.delivery_day: (r.files, r.records) for r in jobs.stream_deliveries_per_day(spark, sf001).collect()}
    assert got == {d: (files[d], want[d]) for d in want}


def test_layer_manifest_laws(spark, sf001):
    rows = jobs.layer_file_manifest(spark, sf001).collect()
    assert rows and len({r.path for r in rows}) == len(rows)
    assert all(r.path.endswith(".parquet") and r.length > 0 for r in rows)
    back = spark.read.parquet(*[r.path for r in rows])
    typed = spark.read.parquet(os.path.join(sf001, "film_typed.parquet"))
    assert back.schema == typed.schema
    assert back.exceptAll(typed).count() == 0 and typed.exceptAll(back).count() == 0


def test_rewrite_replaces_layer(spark, sf001):
    path = f"{new_run_dir(spark, 'rewrite')}/layer"
    typed = spark.read.parquet(os.path.join(sf001, "film_typed.parquet"))
    write_layer(typed, path)
    write_layer(typed, path)
    assert spark.read.parquet(path).count() == typed.count()
    assert check_file_count(spark, path).first().success
    assert file_manifest(spark, path).count() >= 1


def _exists(spark, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def test_gate_blocks_publishing_on_dirty_rows(spark, sf001):
    run = new_run_dir(spark, "gate")
    typed = typed_rows(spark.read.parquet(os.path.join(sf001, "film_records.parquet")))
    with pytest.raises(QualityGateError) as err:
        publish_gated(spark, typed, f"{run}/typed", f"{run}/rules")
    assert {r["rule"] for r in err.value.rows} == {"not_null", "unique", "matches_any", "between"}
    assert spark.read.parquet(f"{run}/rules").count() == 4
    assert not _exists(spark, f"{run}/typed")


def test_gate_publishes_clean_rows(spark, sf001):
    run = new_run_dir(spark, "gate_clean")
    clean = jobs.silver_clean_layer(spark, sf001)
    rows = publish_gated(spark, clean, f"{run}/typed", f"{run}/rules")
    assert all(r["success"] for r in rows)
    assert spark.read.parquet(f"{run}/typed").count() == clean.count()


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    from reelhouse import jobs

    folder = tmp_path / "film_typed.parquet"
    spark.read.parquet(f"{sf0001}/film_typed.parquet").repartition(3).write.parquet(str(folder))
    streamed = jobs.stream_movies_by_year(spark, str(tmp_path)).collect()
    assert streamed and sorted(streamed) == sorted(jobs.movies_by_year(spark, str(tmp_path)).select(*streamed[0].__fields__).collect())
