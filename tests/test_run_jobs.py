import os

import pytest

from feedline.plans import landing_jobs, run_jobs
from tests.oracle import assert_same, duck, reference_sql

CASES = [
    ("multi_feed_incremental", run_jobs.multi_feed_incremental, ()),
    ("contact_snapshot_merge", run_jobs.contact_snapshot_merge, ()),
    ("late_arrival_audit", run_jobs.late_arrival_audit, ()),
    ("lookback_rescan", run_jobs.lookback_rescan, ()),
    ("next_run_backlog", run_jobs.next_run_backlog, ()),
    ("land_local", landing_jobs.land_local, ("record",)),
    ("land_partitioned", landing_jobs.land_partitioned_job, ()),
    ("backfill_range", landing_jobs.backfill_range, ()),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,json_cols", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, job, json_cols):
    tables = os.path.join(data_root, folder)
    assert_same(job(spark, tables), reference_sql(name), tables, json_cols)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_run_lands_the_interval_since_the_feed_watermark(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    want = duck(reference_sql("multi_feed_incremental"), tables)
    want = want[want["object"] == "contacts"].iloc[0]
    got = run_jobs.incremental_run(spark, tables).collect()
    assert len(got) == 1
    row = got[0]
    assert (row["source"], row["run_id"], row["status"]) == ("crmhub", "20240401_000000", want["status"])
    assert row["records_extracted"] == want["records_extracted"]
    assert row["since_ms"] == want["since_ms"]
    assert row["until_ms"] == 1711929600000
    assert row["path"].endswith("year=2024/month=04/day=01/run_id=20240401_000000")


def test_empty_windows_write_no_files_and_no_ledger_rows(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    rows = {r["k"]: r for r in run_jobs.skip_empty_batch(spark, tables).collect()}
    want = duck(
        "SELECT k, count(modified_ms) AS n FROM range(10) t(k) LEFT JOIN contact_versions ON modified_ms >= "
        "1711497600000 + k * 86400000 AND modified_ms < 1711584000000 + k * 86400000 GROUP BY k", tables)
    for k, n in zip(want["k"], want["n"]):
        r = rows[int(k)]
        assert r["status"] == "Success"
        assert r["records_extracted"] == n
        assert (r["files_written"] > 0) == (n > 0)
        assert r["ledger_rows"] == (1 if n else 0)
    assert any(r["records_extracted"] == 0 for r in rows.values())


def test_snapshot_merge_ignores_order_and_replays(spark, data_root):
    from pyspark.sql import functions as F

    from feedline.operators.snapshot import merge, read_current
    from feedline.session import fresh_dir
    from feedline.sources.tables import load

    versions = load(spark, os.path.join(data_root, "odd"), "contact_versions").select(
        "id", "version_id", "modified_ms", "record")
    cut = 1707955200000  # 2024-02-15
    older = versions.where(F.col("modified_ms") < cut)
    newer = versions.where(F.col("modified_ms") >= cut)
    in_order, reversed_replayed = fresh_dir(spark, "merge_a"), fresh_dir(spark, "merge_b")
    merge(spark, in_order, older)
    merge(spark, in_order, newer)
    for batch in (newer, older, newer, older):
        merge(spark, reversed_replayed, batch)

    def rows(root):
        return sorted(tuple(r) for r in read_current(spark, root).select("id", "version_id", "modified_ms").collect())

    assert rows(in_order) == rows(reversed_replayed)
    assert len(rows(in_order)) == versions.where(F.col("modified_ms").isNotNull()).select("id").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_next_run_backlog_counts_what_the_run_extracts(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    plan = run_jobs.next_run_backlog(spark, tables).first()
    run = run_jobs.incremental_run(spark, tables).first()
    assert plan["pending_records"] == run["records_extracted"]
    assert plan["watermark_ms"] == run["since_ms"]
    assert plan["search_requests"] == max(1, -(-plan["pending_records"] // 100))


@pytest.mark.parametrize("case,state", [("no_success_row", "full_load"), ("unusable_watermark", "unreadable")])
def test_next_run_backlog_without_a_usable_watermark(spark, data_root, tmp_path, case, state):
    source = os.path.join(data_root, "sf0.001", "contact_versions.parquet")
    spark.read.parquet(source).write.parquet(str(tmp_path / "contact_versions.parquet"))
    # Made-up ledger rows for the test.
    rows = [("CrmHub ", "contacts", "20240301_000000", None, None, "Failed", 0, None, "boom"),
            ("crmhub", "companies", "20240301_000000", "2024-03-01T00:00:00Z", None, "Success", 3, None, None)]
    if case == "unusable_watermark":
        rows.append(("crmhub", "contacts", "20240302_000000", "yesterday", None, "Success", 5, None, None))
    ledger = "source STRING, object STRING, run_id STRING, last_extracted_at STRING, watermark_ms BIGINT, " \
             "last_run_status STRING, records_extracted BIGINT, batch_id BIGINT, error STRING"
    spark.createDataFrame(rows, ledger).write.parquet(str(tmp_path / "run_ledger.parquet"))
    tables = str(tmp_path)
    got = run_jobs.next_run_backlog(spark, tables).first()
    want = duck(reference_sql("next_run_backlog"), tables).iloc[0]
    assert got["state"] == want["state"] == state
    assert got["watermark_ms"] is None and got["staleness_ms"] is None
    if state == "full_load":
        assert got["pending_records"] == want["pending_records"] > 0
        assert got["search_requests"] == want["search_requests"]
        assert got["oldest_pending_ms"] == want["oldest_pending_ms"]
    else:
        assert got["pending_records"] is None and got["search_requests"] is None
