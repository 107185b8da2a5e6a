"""Records that are not valid JSON survive landing, next to their neighbours.  The records are made up for the tests."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from feedline.functions import jsonx
from feedline.operators.pages import flatten_pages
from feedline.plans import landing_jobs
from feedline.session import work_dir
from feedline.sinks import objects
from feedline.sinks.landing import land_partitioned, read_landed
from feedline.sources.tables import read_if_present

VALID = ['{"a":1}', ' {"a":[1]} \n', "[1,2]", "12", '"x"', "null", "[]", "{}"]
INVALID = ['{"a":1}{"b":2}', "123 abc", '{"a":', "", " ", "1,2", "1],[2", '1},"w":{', '1,"w":2', "{'a'", None]


def test_valid_text_is_exactly_one_value(spark):
    rows = spark.createDataFrame([(t,) for t in VALID + INVALID], "t string").select("t", jsonx.is_valid("t").alias("ok"))
    assert {r["t"]: r["ok"] for r in rows.collect()} == {**dict.fromkeys(VALID, True), **dict.fromkeys(INVALID, False)}


RECORDS = ['{"id":"1"}', "null", '"text"', '{"id":"2","properties":{"email":', '{"a":1}{"b":2}', '{"id":"4"}']


def test_landed_records_read_back(spark, scratch):
    rows = spark.createDataFrame(list(enumerate(RECORDS)), "id long, record string")
    land_partitioned(rows, scratch, "20240101_000000", datetime(2024, 1, 1, tzinfo=timezone.utc))
    back = read_landed(spark, scratch, "id BIGINT, record STRING")
    assert [r["record"] for r in back.orderBy("id").collect()] == RECORDS


def test_page_fetched_twice_with_one_body_is_kept(spark):
    body, other = '{"results":[{"id":"1"}]}', '{"results":[]}'
    pages = spark.createDataFrame(
        [("r", 0, 1, "2024-01-01", body), ("r", 0, 1, "2024-01-02", body), ("r", 0, 2, "2024-01-01", body),
         ("r", 0, 2, "2024-01-01", other)], "run_id string, slice_id int, page_number int, fetched_at string, body string")
    records, _ = flatten_pages(pages.withColumn("fetched_at", F.to_timestamp("fetched_at")))
    assert [(r["page_number"], r["id"]) for r in records.collect()] == [(1, "1")]


def test_unreadable_is_not_missing(spark, scratch):
    assert read_if_present(lambda: spark.read.parquet(f"{scratch}/none")) is None
    with pytest.raises(Exception, match="(?i)schema"):
        read_if_present(lambda: spark.read.parquet(scratch))


def test_runs_are_compared_by_value_where_their_texts_differ(spark):
    landed = {"same": ['{"a": 1}', "no json", None], "broken": ['{"a":\n1}', "x\ny"], "spaced": ['{"a": 1, "b": 2}', "[1]"],
              "other": ['{"a": 1}'], "fewer": ["1", "1"], "line": ["x\ny"], "gone": ["1"]}
    read = {"same": ["no json", '{"a": 1}', "null"], "broken": ["x\ny", '{"a": 1}'], "spaced": ["[1]", '{"b":2,"a":1}'],
            "other": ['{"a": 2}'], "fewer": ["1"], "line": ["x y"]}
    batch, back = (spark.createDataFrame([(run, r) for run, rs in rows.items() for r in rs], "run_id string, record string")
                   for rows in (landed, read))
    assert {r["run_id"]: (r["read_count"], r["intact"]) for r in landing_jobs.compare_runs(batch, back).collect()} == {
        "same": (3, True), "broken": (2, True), "spaced": (2, True), "other": (1, False), "fewer": (1, False),
        "line": (1, False), "gone": (None, None)}


def test_landed_rows_are_compared_by_value_where_their_texts_differ(spark):
    source = [(1, '{"a":1}'), (1, '{"a":1}'), (2, '{"a":1,"b":2}'), (3, '{"a":1}'), (4, "no json"), (5, "1"), (5, "2"), (None, "1"), (7, None)]
    landed = [(1, '{"a":1}'), (1, '{ "a": 1 }'), (1, '{"a":2}'), (2, '{"b":2, "a":1}'), (2, '{"b":2, "a":1}'), (3, None), (4, "no json"),
              (5, "1"), (6, "1"), (None, "1"), (7, None)]
    left, right = (spark.createDataFrame(rows, "version_id long, record string") for rows in (landed, source))
    work_dir(spark)
    found = landing_jobs.with_record_intact(left, right, keep=("version_id",)).collect()
    assert sorted((r["version_id"] or 0, r["record_intact"]) for r in found) == [
        (0, False), (1, False), (1, True), (1, True), (2, True), (2, True), (3, False), (4, True), (5, False), (6, False), (7, True)]


def test_landed_rows_of_equal_text_are_read_once(spark):
    rows = spark.createDataFrame([(1, '{"a":1}'), (1, '{"a":1}')], "version_id long, record string")
    work_dir(spark)
    found = landing_jobs.with_record_intact(rows, rows, keep=("version_id",))
    assert "Join" not in found._jdf.queryExecution().toString() and [r["record_intact"] for r in found.collect()] == [True, True]
