import os

import pytest

from feedline.plans import landing_jobs, version_jobs

CASES = [
    ("project_properties", version_jobs.project_properties_job),
    ("incremental_filter", version_jobs.incremental_filter_job),
    ("sort_by_modified", version_jobs.sort_by_modified),
    ("paginate", version_jobs.paginate),
    ("dedupe_versions", version_jobs.dedupe_versions),
    ("hot_contact_topk", version_jobs.hot_contact_topk),
    ("change_volume_by_day", version_jobs.change_volume_by_day),
    ("email_normalize", version_jobs.email_normalize),
    ("property_fill_rates", version_jobs.property_fill_rates),
    ("scd2_contact_history", version_jobs.scd2_contact_history),
    ("property_change_diff", version_jobs.property_change_diff),
    ("record_validation_quarantine", version_jobs.record_validation_quarantine),
    ("entry_minimum_slice", landing_jobs.entry_minimum_slice),
]


def test_validation_of_nothing_but_good_records(spark, tmp_path):
    # One made-up contact version.
    record = '{"id": "7", "properties": {"lastmodifieddate": "1970-01-01T00:00:01Z"}}'
    spark.createDataFrame([(1, "7", 1000, record)], "version_id BIGINT, id STRING, modified_ms BIGINT, record STRING").write.parquet(
        str(tmp_path / "contact_versions.parquet"))
    assert [tuple(r) for r in version_jobs.record_validation_quarantine(spark, str(tmp_path)).collect()] == [(1, "7", None)]
