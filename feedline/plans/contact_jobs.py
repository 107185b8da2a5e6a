"""Jobs over contacts as the CRM knows them: removals, merges, conversion and enrolment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.operators import enrolment
from feedline.operators.lifecycle import versions_by_survivor
from feedline.operators.records import properties_struct
from feedline.operators.snapshot import merge, read_current
from feedline.session import fresh_dir
from feedline.sinks.landing import epoch_ms, utc
from feedline.sources.tables import load

DAY_MS = 86_400_000


def contact_deletion_sync(spark: SparkSession, tables: str, batch_days: int = 28) -> DataFrame:
    """The current contacts table after all versions and lifecycle notices, merged batch by batch.

    Contacts that were archived, erased or merged away are left out; a
    restored one is back with its latest version.  Only periods that have rows
    are merged.
    """
    versions = load(spark, tables, "contact_versions").select("id", "version_id", "modified_ms", "record").where(
        F.col("modified_ms").isNotNull())
    notices = load(spark, tables, "contact_lifecycle")
    span = batch_days * DAY_MS
    period = lambda ms: F.floor(F.col(ms) / span).alias("period")
    root, current = fresh_dir(spark, "contact_deletion_sync"), None
    for row in versions.select(period("modified_ms")).union(notices.select(period("occurred_ms"))).distinct().orderBy(
            "period").collect():
        lo = row["period"] * span
        within = lambda ms: (F.col(ms) >= lo) & (F.col(ms) < lo + span)
        current = merge(spark, root, versions.where(within("modified_ms")), current, notices.where(within("occurred_ms")))
    return read_current(spark, root).select(
        "id", "version_id", "modified_ms", properties_struct(F.col("record"), ["email"])["email"].alias("email"))


def merged_contact_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every contact version under the id of the contact that survives after merges."""
    return versions_by_survivor(load(spark, tables, "contact_versions"), load(spark, tables, "contact_lifecycle"))


def lead_source_conversion(spark: SparkSession, tables: str) -> DataFrame:
    """How many contacts of each lead source enrol, and how long it takes them."""
    return enrolment.lead_source_conversion(load(spark, tables, "contact_versions"))


def weekly_status_counts(spark: SparkSession, tables: str, first_end: str = "2024-01-08T00:00:00Z",
                         weeks: int = 13) -> DataFrame:
    """Contacts per office and student status at the end of each week, Mondays at midnight UTC."""
    return enrolment.weekly_status_counts(load(spark, tables, "contact_versions"), epoch_ms(utc(first_end)), weeks)
