import os

import pytest
from pyspark.sql import functions as F

from feedline.plans import landing_jobs, page_jobs, version_jobs
from tests.oracle import assert_same, duck, reference_sql

CASES = [
    ("full_load_fallback", version_jobs.full_load_fallback, ()),
    ("json_encode", version_jobs.json_encode, ("json",)),
    ("schema_drift_report", version_jobs.schema_drift_report, ()),
    ("scan_chain_audit", page_jobs.scan_chain_audit, ()),
]


ENVELOPE_RECORDS = """
WITH d AS (SELECT DISTINCT * FROM search_pages),
ok AS (SELECT * FROM d WHERE json_valid(body) AND json_type(body, '$.results') = 'ARRAY'),
e AS (SELECT run_id, body, unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS pos FROM ok),
run_at AS (SELECT run_id, max(fetched_at) AS ts FROM d GROUP BY run_id)
SELECT e.run_id,
       strftime(timezone('UTC', run_at.ts), '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN epoch_us(run_at.ts) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(run_at.ts) % 1000000 AS VARCHAR), 6, '0')
               ELSE '' END || '+00:00' AS extracted_at,
       CAST(json_extract(body, '$.results[' || pos || ']') AS VARCHAR) AS record
FROM e JOIN run_at USING (run_id)
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_envelope_pack_keeps_every_record_once_in_run_order(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    packed = page_jobs.envelope_pack(spark, tables, max_records=37)
    assert_same(packed.select("run_id", "extracted_at", "record"), ENVELOPE_RECORDS, tables, ("record",))
    per_run = packed.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), F.min("seq").alias("lo"),
                                           F.max("seq").alias("hi"), F.count_distinct("seq").alias("k"))
    assert per_run.where((F.col("lo") != 0) | (F.col("hi") != F.col("n") - 1) | (F.col("k") != F.col("n"))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_lag_percentiles_are_within_one_percent_of_the_exact_rank(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    lags = duck("""WITH v AS (SELECT DISTINCT version_id, modified_ms, visible_at FROM contact_versions
                              WHERE modified_ms IS NOT NULL)
                   SELECT CAST(date_trunc('week', make_timestamp(modified_ms * 1000)) AS DATE) AS week_start,
                          epoch_us(visible_at) // 1000 - modified_ms AS lag FROM v""", tables)
    lags["week_start"] = lags["week_start"].map(lambda d: d.date() if hasattr(d, "date") else d)
    got = version_jobs.ingestion_lag_percentiles(spark, tables).toPandas()
    for _, row in got.iterrows():
        week = sorted(lags[lags["week_start"] == row["week_start"]]["lag"])
        n = len(week)
        assert row["versions"] == n
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            exact_rank = max(1, -(-int(q * n * 1000) // 1000))
            lo = week.index(row[col]) + 1 if row[col] in week else None
            hi = n - week[::-1].index(row[col]) if row[col] in week else None
            assert lo is not None
            assert lo - 0.01 * n - 1 <= exact_rank <= hi + 0.01 * n + 1, (row["week_start"], col)
    assert len(got) == lags["week_start"].nunique()


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approx_distinct_contacts_within_five_percent(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    want = duck(reference_sql("approx_distinct_contacts"), tables)
    want["week_start"] = want["week_start"].map(lambda d: d.date() if hasattr(d, "date") else d)
    want = want.set_index("week_start")
    got = version_jobs.approx_distinct_contacts(spark, tables).toPandas().set_index("week_start")
    assert sorted(got.index) == sorted(want.index)
    for week, row in got.iterrows():
        assert row["rows"] == want.loc[week, "rows"]
        assert abs(row["approx_contacts"] - want.loc[week, "approx_contacts"]) <= 0.05 * want.loc[week, "approx_contacts"]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_slice_plan_is_contiguous_complete_and_balanced(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    lo, hi = 1704067200000, 1711929600000
    got = version_jobs.slice_plan_quantiles(spark, tables).orderBy("slice_id").collect()
    assert [r["slice_id"] for r in got] == list(range(16))
    assert got[0]["lo_ms"] == lo and got[-1]["hi_ms"] == hi
    assert all(got[i]["hi_ms"] == got[i + 1]["lo_ms"] for i in range(15))
    counts = duck(f"SELECT modified_ms FROM contact_versions WHERE modified_ms >= {lo} AND modified_ms < {hi}", tables)
    values = counts["modified_ms"]
    total = len(values)
    assert sum(r["rows"] for r in got) == total
    biggest_value = values.value_counts().max()
    for r in got:
        assert r["rows"] == ((values >= r["lo_ms"]) & (values < r["hi_ms"])).sum()
        if biggest_value <= total / 16:
            assert abs(r["rows"] - total / 16) <= 0.02 * total


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_slice_balance_counts_both_plans_like_a_brute_force_count(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    lo, hi = 1704067200000, 1711929600000
    got = version_jobs.scan_slice_balance(spark, tables).orderBy("plan", "slice_id").collect()
    values = duck(f"SELECT modified_ms FROM contact_versions WHERE modified_ms >= {lo} AND modified_ms < {hi}",
                  tables)["modified_ms"]
    total = len(values)
    plans = {p: [r for r in got if r["plan"] == p] for p in ("quantile", "equal_width")}
    width = [lo + (hi - lo) * i // 16 for i in range(17)]
    assert [(r["lo_ms"], r["hi_ms"]) for r in plans["equal_width"]] == list(zip(width[:-1], width[1:]))
    quantile = {(r["slice_id"], r["lo_ms"], r["hi_ms"], r["rows"])
                for r in version_jobs.slice_plan_quantiles(spark, tables).collect()}
    assert {(r["slice_id"], r["lo_ms"], r["hi_ms"], r["rows"]) for r in plans["quantile"]} == quantile
    for rows in plans.values():
        assert [r["slice_id"] for r in rows] == list(range(16))
        assert sum(r["rows"] for r in rows) == total
        for r in rows:
            assert r["rows"] == ((values >= r["lo_ms"]) & (values < r["hi_ms"])).sum()
            if total:
                assert r["load"] == pytest.approx(r["rows"] * 16 / total)
            else:
                assert r["load"] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tagged_landing_matches_its_runs(spark, data_root, folder):
    """How many objects a run needs depends on the cluster; everything else is fixed."""
    tables = os.path.join(data_root, folder)
    found = landing_jobs.tagged_envelope_landing(spark, tables)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet [modified_ms") == 1  # only for runs that must be compared by value
    assert found.where("objects < 1").isEmpty()
    assert_same(found.drop("objects"), reference_sql("tagged_envelope_landing"), tables)
