import os

import pytest
from pyspark.sql import functions as F

from feedline.plans import runs as R
from feedline.plans import stream_jobs
from feedline.streaming import jobs as S
from tests.oracle import assert_same, reference_sql

CASES = [
    ("incremental_stream", stream_jobs.incremental_stream),
    ("stream_hourly_change_counts", stream_jobs.stream_hourly_change_counts),
    ("stream_late_version_report", stream_jobs.stream_late_version_report),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, job):
    tables = os.path.join(data_root, folder)
    assert_same(job(spark, tables), reference_sql(name), tables)


def test_an_hour_is_written_once_when_it_is_final(spark, scratch):
    """Made-up versions, one file per batch: hour 0 gets a late row in time, and closes once hour 9 has been seen."""
    hour, first = 3_600_000, 473_400
    closed = []
    for rows in ([(1, 0), (2, 0), (3, 2)], [(1, 0), (4, 0), (5, 4)], [(6, 9)], [(7, 12)]):
        spark.createDataFrame([(v, str(v % 2), (first + h) * hour) for v, h in rows], "version_id long, id string, modified_ms long").select(
            "*", F.timestamp_millis("modified_ms").alias("visible_at"), F.lit("{}").alias("record")).coalesce(1).write.mode(
            "append").parquet(f"{scratch}/feed")
        S.hourly_change_counts(spark, f"{scratch}/feed", f"{scratch}/out", f"{scratch}/checkpoint")
        closed.append(sorted((int(r["hour_start"].timestamp()) // 3600 - first, r["kind"], r["count"])
                             for r in S.closed_hours(spark, f"{scratch}/out").collect()))
    assert closed[:2] == [[], []] and closed[2] == [(0, "c", 2), (0, "v", 3), (2, "c", 1), (2, "v", 1)]
    assert closed[3] == sorted([*closed[2], (4, "c", 1), (4, "v", 1)])
    counts = S.read_hourly_counts(spark, f"{scratch}/out", f"{scratch}/checkpoint").collect()
    assert sorted((int(r["hour_start"].timestamp()) // 3600 - first, r["versions"], r["contacts"]) for r in counts) == [
        (0, 3, 2), (2, 1, 1), (4, 1, 1), (9, 1, 1), (12, 1, 1)]


def test_late_versions_do_not_depend_on_batches(spark, scratch):
    """Made-up versions in several files: rows of one instant in two of them, and a version delivered again."""
    files = [[(1, 500, 1), (2, 900, 2)], [(3, 100, 2), (4, 600, 3), (1, 500, 1)], [(5, 950, 3), (6, 940, 4), (2, 900, 2)]]
    for n, rows in enumerate(files):
        spark.createDataFrame(rows, "version_id long, modified_ms long, second int").select(
            "version_id", F.lit("c").alias("id"), "modified_ms", F.timestamp_seconds("second").alias("visible_at"),
            F.lit("{}").alias("record")).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        S.late_version_report(spark, f"{scratch}/feed", f"{scratch}/out", f"{scratch}/checkpoint")
    found = S.read_late_versions(spark, f"{scratch}/out").select("version_id", "behind_ms").collect()
    assert sorted(map(tuple, found)) == [(3, 400), (4, 300), (6, 10)]


def test_late_files_and_new_streams_lose_nothing(spark, scratch):
    # Made-up versions: the second file holds one as old as the last one seen, and an older one.
    def arrive(*versions):
        rows = [(v, str(v), hour, f'{{"id":"{v}"}}') for v, hour in versions]
        spark.createDataFrame(rows, "version_id long, id string, hour int, record string").select(
            "version_id", "id", F.lit(0).cast("long").alias("modified_ms"),
            F.make_timestamp(*map(F.lit, (2024, 1, 1)), "hour", F.lit(0), F.lit(0)).alias("visible_at"), "record",
        ).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")

    def landed():
        return sorted(r["version_id"] for r in R.read_trusted(spark, store).collect())

    store = R.FeedStore.under(scratch).create(spark)
    arrive((1, 5), (2, 6))
    S.land_change_feed(spark, f"{scratch}/feed", store, f"{scratch}/first")
    arrive((3, 6), (4, 1))
    S.land_change_feed(spark, f"{scratch}/feed", store, f"{scratch}/first")
    assert landed() == [1, 2, 3, 4]
    arrive((5, 2))  # an old version alone in its batch must not move the watermark back
    S.land_change_feed(spark, f"{scratch}/feed", store, f"{scratch}/first")
    assert R.feed_watermark(spark, store) == ("incremental", 1704088800000)
    S.land_change_feed(spark, f"{scratch}/feed", store, f"{scratch}/second")
    assert landed() == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
