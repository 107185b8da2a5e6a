"""Fixed names and defaults of the contact feed."""

from __future__ import annotations

# The contact properties a search requests, in request order.
CONTACT_PROPERTIES = [
    "email",
    "firstname",
    "lastname",
    "phone",
    "office",
    "student_status",
    "counsellor",
    "country",
    "lead_source",
    "country_of_passport",
    "interested_destination",
]

# Sort and filter key of the search service (not among the requested properties).
MODIFIED_PROPERTY = "lastmodifieddate"

# Expected record layout beyond the requested properties.
EXPECTED_MEMBERS = ["id", "properties", "createdAt", "updatedAt", "archived"]
EXPECTED_EXTRA_PROPERTIES = ["createdate", "object_id", "lastmodifieddate"]

PAGE_SIZE = 100
MAX_ATTEMPTS = 3
SOURCE_LABEL = "crmhub"
OBJECT_NAME = "contacts"
REMOTE_PREFIX = "raw/crmhub"
LOCAL_PREFIX = "z_test_data"

LEDGER_COLUMNS = [
    "source", "object", "run_id", "last_extracted_at", "watermark_ms",
    "last_run_status", "records_extracted", "batch_id", "error",
]
LEDGER_SCHEMA = (
    "source STRING, object STRING, run_id STRING, last_extracted_at STRING, "
    "watermark_ms BIGINT, last_run_status STRING, records_extracted BIGINT, "
    "batch_id BIGINT, error STRING"
)
