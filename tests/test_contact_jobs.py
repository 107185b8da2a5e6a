import json
import os

import pytest

from feedline.operators.erasure import without_contacts
from feedline.operators.lifecycle import survivors
from feedline.operators.snapshot import merge, read_current
NOTICES = "event_id BIGINT, id STRING, kind STRING, occurred_ms BIGINT, merged_into STRING"
VERSIONS = "id STRING, version_id BIGINT, modified_ms BIGINT, record STRING"


def test_merges_are_followed_to_the_survivor_and_circles_have_none(spark):
    # Made-up merges: a chain of 37, a circle with a tail, and a merge into itself.
    chain = [(n, f"c{n}", "merged", 0, f"c{n + 1}") for n in range(37)]
    circle = [(100, "x", "merged", 0, "y"), (101, "y", "merged", 0, "x"), (102, "tail", "merged", 0, "x"),
              (103, "self", "merged", 0, "self")]
    got = {r["id"]: (r["survivor_id"], r["merges"])
           for r in survivors(spark.createDataFrame(chain + circle + chain, NOTICES)).collect()}
    assert got == {f"c{n}": ("c37", 37 - n) for n in range(37)} | dict.fromkeys(("x", "y", "tail"), (None, None))


def test_small_merges_do_not_rewrite_the_table(spark, scratch):
    batch = lambda ids, at: spark.createDataFrame([(str(i), at, at, "{}") for i in ids], VERSIONS)
    state = merge(spark, scratch, batch(range(100), 1))
    first = state.parts[0]
    for at in range(2, 20):
        state = merge(spark, scratch, batch([at], at), state)
        assert state.parts[0] == first and len(state.parts) <= 17
    assert {r["id"]: r["version_id"] for r in read_current(spark, scratch).collect()} == {
        str(i): i if 2 <= i < 20 else 1 for i in range(100)}
    assert len(merge(spark, scratch, batch(range(100), 30)).parts) == 1


def test_removed_contacts_stay_away_in_any_order_of_batches(spark, scratch):
    versions = spark.createDataFrame([(i, n, n, "{}") for i in "abcd" for n in (1, 9)], VERSIONS)
    notices = spark.createDataFrame([(1, "a", "erased", 5, None), (2, "b", "archived", 5, None), (3, "c", "archived", 5, None),
                                     (4, "c", "restored", 5, None), (5, "d", "renamed", 5, None)], NOTICES)
    for n, steps in enumerate([(versions, None), (None, notices)], 1):
        root = f"{scratch}/{n}"
        for batch, told in (steps, (versions, notices), steps):
            merge(spark, root, batch, notices=told)
        assert sorted((r["id"], r["version_id"]) for r in read_current(spark, root).collect()) == [("c", 9), ("d", 9)]


def test_cleaned_objects_keep_other_records_and_correct_their_counts(spark):
    # A made-up landed object; one record is text that is no object.
    records = [{"id": "1", "n": 1.5, "t": "é\"\\"}, {"id": "2"}, "loose", {"id": 2, "x": None}, {"id": "3", "deep": [{"a": {}}]}]
    content = json.dumps({"metadata": {"record_count": 5, "run_id": "r"}, "records": records, "more": [1]}, indent=1)
    files = spark.createDataFrame([("p", len(content), None, {"record_count": "5", "source": "s"}, content)],
                                  "file_path STRING, size_bytes BIGINT, last_modified TIMESTAMP, "
                                  "object_metadata MAP<STRING,STRING>, content STRING")
    erased = spark.createDataFrame([("2",), ("2",), ("9",)], "id STRING")
    once = without_contacts(files, erased)
    row = once.first()
    assert json.loads(row["content"]) == {"metadata": {"record_count": 3, "run_id": "r"}, "more": [1],
                                          "records": [records[0], records[2], records[4]]}
    assert (row["removed"], row["remaining"], row["meta_count"]) == (2, 3, 3)
    assert row["object_metadata"] == {"record_count": "3", "source": "s"}
    again = without_contacts(once.select(*files.columns), erased).first()
    assert (again["action"], again["removed"], again["content"]) == ("kept", 0, row["content"])
