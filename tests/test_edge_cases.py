"""Edge cases of the lenient casts, the list rule, the flatten shapes and CSV records."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelhouse.catalogue import GENRES, KEYWORDS
from reelhouse.functions.casts import lenient_double, lenient_integer, utc_timestamp, utc_year
from reelhouse.operators.nested import flatten_list
from reelhouse.sources.deliveries import delivery_records, record_counts

INT_CASES = [
    ("42", 42), (" 42 ", 42), ("12.7", 12), ("-12.7", -12), ("12.", 12), (".5", 0), ("+5", 5),
    ("1e3", None), ("3000000000", None), ("", None), ("abc", None), ("NaN", None), ("tt0000042", None), (None, None),
]


def test_lenient_integer(spark):
    df = spark.createDataFrame(INT_CASES, "t string, want int")
    got = df.select("want", lenient_integer("t", "int").alias("got")).collect()
    assert all(r.want == r.got for r in got), got


def test_lenient_double(spark):
    df = spark.createDataFrame([("12.7",), ("1.2e+07",), ("NaN",), ("N/A",), (" 3 ",)], "t string")
    got = [r[0] for r in df.select(lenient_double("t")).collect()]
    assert got[0] == 12.7 and got[1] == 1.2e7 and got[2] != got[2] and got[3] is None and got[4] == 3.0


def test_utc_timestamp_and_year(spark):
    cases = ["2015-06-01", "2015-6-1", "2015", "2015-06-01 10:00:00", "2015-02-30", "06/01/2015", "", None]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [tuple(r) for r in df.select(utc_timestamp("t").alias("ts")).select("ts", utc_year("ts")).collect()]
    assert got[0] == (dt.datetime(2015, 6, 1), 2015)
    assert got[1] == (dt.datetime(2015, 6, 1), 2015)
    assert got[2] == (dt.datetime(2015, 1, 1), 2015)
    assert got[3] == (dt.datetime(2015, 6, 1, 10), 2015)
    assert all(r == (None, None) for r in got[4:])


LIST_CASES = [
    ('[{"id": 28, "name": "Action"}, {"id": 12, "name": "Adventure"}]', [(28, "Action"), (12, "Adventure")]),
    ('[{"name": "Drama", "id": 1}]', [(1, "Drama")]),
    ('{"name": "Drama", "id": 1}', [(1, "Drama")]),
    ("[{'id': 10, 'name': 'Family'}]", [(10, "Family")]),
    ('[{"id": 2, "name": "Comedy", "source": "feed-b"}]', [(2, "Comedy")]),
    ('[{"ID": 15, "Name": "Music"}]', [(None, None)]),
    ('[{"id": "4", "name": "Action"}]', [(None, "Action")]),
    ("[null]", [(None, None)]),
    ("[]", []),
    ('[{"id": 1, "name": "Trunc', []),
    ("Action|Drama", []),
    (None, []),
    ('[{"id": 1, "name": "Dup"}, {"id": 1, "name": "Dup"}]', [(1, "Dup"), (1, "Dup")]),
]


@pytest.mark.parametrize("cell,want", LIST_CASES)
def test_list_rule(spark, cell, want):
    df = spark.createDataFrame([(7, cell)], "id int, genres string")
    got = [(r.genre_id, r.genre_name) for r in flatten_list(df, GENRES).collect()]
    assert got == want


def test_flatten_keeps_repeats_and_drops_films_without_elements(spark):
    listed = '[{"id": 9, "name": "harbour"}, null, {"id": 9, "name": "harbour"}, {"id": 4}]'
    films = [(50, listed), (50, listed), (51, "[]"), (52, None), (None, '[{"id": 1, "name": "tide"}]')]
    got = flatten_list(spark.createDataFrame(films, "id int, keywords string"), KEYWORDS).collect()
    each = [(50, 9, "harbour"), (50, 9, "harbour"), (50, 4, None), (50, None, None)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, [*each, *each, (None, 1, "tide")]))


def test_casts_reject_what_only_looks_like_a_value(spark):
    doubles = spark.createDataFrame([("12d",), ("0x1p3",), ("Infinity",), ("-inf",), ("1e3f",)], "t string")
    assert [r[0] for r in doubles.select(lenient_double("t")).collect()] == [None] * 5
    dates = ["2015-03-04 10:00:00+05:00", "12015-03-04", "2015-03-04T10:00:00Z", "+2015", "2015-03-04 10:00 CET"]
    frame = spark.createDataFrame([(t,) for t in dates], "t string")
    assert [r[0] for r in frame.select(utc_timestamp("t")).collect()] == [None] * 5


# A made-up delivery file for the test: quoted commas, doubled quotes, an inner
# newline, an empty quoted cell, a short record and a long record.
DELIVERY = (
    "BUDGET,GENRES,x,ID,rest\n"
    '100,"[{""id"": 1, ""name"": ""Drama""}]",,42,kw,en,T,"Line one, with comma\nline ""two""",1.5,'
    "c,n,2015-06-01,300,90.0,[],Released,,T,6.5,10\n"
    ' 7 ,"",,,\n'
    "1,2,3,4,5,6,7,8,9,10,11,12,13,14,15,16,17,18,19,20,21,22\n"
)


def test_delivery_records(spark):
    deliveries = spark.createDataFrame(
        [("films_20250101_0000001.csv", dt.datetime(2025, 1, 1), DELIVERY)], "file_name string, delivered_at timestamp, content string"
    )
    recs = delivery_records(deliveries).orderBy("record_no").collect()
    assert len(recs) == 3
    first = recs[0]
    assert first.budget == "100" and first.id == "42" and first.homepage is None
    assert first.genres == '[{"id": 1, "name": "Drama"}]'
    assert first.overview == 'Line one, with comma\nline "two"'
    assert first.vote_count == "10"
    assert recs[1].budget == " 7 " and recs[1].genres is None and recs[1].vote_count is None
    assert recs[2].vote_count == "20"
    counts = record_counts(deliveries).collect()[0]
    assert (counts.records, counts.short_records, counts.long_records, counts.null_ids) == (3, 1, 1, 1)


def test_header_only_file_counts_zero(spark):
    deliveries = spark.createDataFrame(
        [("films_20250101_0000002.csv", dt.datetime(2025, 1, 1), "a,b,c\n")], "file_name string, delivered_at timestamp, content string"
    )
    row = record_counts(deliveries).collect()[0]
    assert (row.records, row.short_records, row.long_records, row.null_ids) == (0, 0, 0, 0)
    assert delivery_records(deliveries).count() == 0


def test_no_python_in_typed_reports(spark):
    df = spark.createDataFrame([("1",)], "t string").select(lenient_integer("t"), F.lit(1))
    assert "Python" not in df._jdf.queryExecution().executedPlan().toString()
