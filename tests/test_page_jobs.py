import os

import pytest

from feedline.plans import page_jobs
from tests.oracle import assert_same, reference_sql

CASES = [
    ("json_extract", page_jobs.json_extract, ()),
    ("record_count", page_jobs.record_count, ()),
    ("page_progress", page_jobs.page_progress, ()),
    ("page_chain_cutoff", page_jobs.page_chain_cutoff, ()),
    ("corrupt_page_quarantine", page_jobs.corrupt_page_quarantine, ()),
    ("page_flatten", page_jobs.page_flatten, ("record",)),
    ("append_batches", page_jobs.append_batches, ()),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,json_cols", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, job, json_cols):
    tables = os.path.join(data_root, folder)
    assert_same(job(spark, tables), reference_sql(name), tables, json_cols)
