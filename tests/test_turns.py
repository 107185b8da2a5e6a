"""Turns of concurrent runs, and runs that fail, on a made-up feed."""

import os
from datetime import timedelta

from feedline.plans import runs as R
from feedline.sinks import claims
from feedline.sinks.landing import utc

CLOCK = utc("2024-03-01T00:00:00Z")


def feed(spark):
    return R.versions_between(spark.range(20).selectExpr("id AS version_id", "string(id) AS id", "id AS modified_ms", "'{}' AS record"))


def test_one_turn_at_a_time(spark, scratch):
    first = claims.take(spark, scratch, "s", "contacts")
    assert first and claims.take(spark, scratch, "s", "contacts") is None
    assert claims.take(spark, scratch, "s", "deals")
    claims.finish(spark, first)
    second = claims.take(spark, scratch, "s", "contacts")
    assert second.number == 2 and claims.holds(spark, second) and not claims.holds(spark, first)
    # A dead run's turn expires.
    assert claims.take(spark, scratch, "s", "contacts", timedelta(0)).number == 3
    assert not claims.holds(spark, second)


def test_a_run_that_was_taken_over_does_not_commit(spark, scratch):
    store = R.FeedStore.under(scratch).create(spark)
    slow = R.plan_run(spark, store, CLOCK)

    def taken_over(since_ms, until_ms):
        assert claims.take(spark, store.claims, slow.source, slow.object, timedelta(0))
        return feed(spark)(since_ms, until_ms)

    result = R.execute_run(spark, store, slow, taken_over)
    assert result.status == "Failed" and "took over" in result.error
    assert R.read_trusted(spark, store).isEmpty()


def test_a_failed_run_can_be_repeated_under_its_id(spark, scratch):
    store = R.FeedStore.under(scratch).create(spark)

    def broken(since_ms, until_ms):
        raise RuntimeError("made up")

    assert R.execute_run(spark, store, R.plan_run(spark, store, CLOCK), broken).status == "Failed"
    assert R.execute_run(spark, store, R.plan_run(spark, store, CLOCK), feed(spark)).status == "Success"
    assert R.incremental_run(spark, store, feed(spark), CLOCK).error == "run id 20240301_000000 is already committed"


def test_the_manifest_lists_every_file_with_its_count(spark, scratch):
    store = R.FeedStore.under(scratch).create(spark)
    rows = feed(spark)(None, 1000).repartition(3)
    assert R.incremental_run(spark, store, rows, CLOCK).records_extracted == 20
    listed = {r["file_path"].removeprefix("file:"): r["record_count"] for r in spark.read.parquet(store.manifest).collect()}
    counted = {}
    for path in listed:
        with open(path) as lines:
            counted[path] = sum(1 for _ in lines)
    assert listed == counted and sum(counted.values()) == 20
    folder = os.path.dirname(next(iter(listed)))
    assert {f for f in os.listdir(folder) if f.startswith("part-")} == {os.path.basename(p) for p in listed}
