"""Enrolment reports over the contact change feed: conversion by lead source, status counts by week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedline.functions.text import strip_blanks
from feedline.functions.timefmt import MS_PER_DAY, utc_date_of_ms
from feedline.operators.ordering import with_position
from feedline.operators.records import properties_struct

ENROLLED = "enrolled"


def _labels(record: Column, *names: str) -> list[Column]:
    """Properties trimmed and lower-cased; missing, null or blank is null."""
    props = properties_struct(record, list(names))
    return [F.nullif(F.lower(strip_blanks(props[n])), F.lit("")).alias(n) for n in names]


def lead_source_conversion(versions: DataFrame) -> DataFrame:
    """Per lead source: contacts, how many enrolled, and the median days from first sight to enrolment.

    A contact belongs to the first lead source that any of its versions
    names, and is enrolled once any version says so.  The median is exact:
    contacts take global positions by lead source and duration, and only the
    one or two in the middle are averaged, so a lead source of any size needs
    no single task.
    """
    v = versions.where(F.col("modified_ms").isNotNull()).select(
        "id", "modified_ms", "version_id", *_labels(F.col("record"), "lead_source", "student_status"))
    named = F.when(F.col("lead_source").isNotNull(), F.struct("modified_ms", "version_id", "lead_source"))
    first_enrolled = F.min(F.when(F.col("student_status") == ENROLLED, F.col("modified_ms")))
    contacts = v.groupBy("id").agg(
        F.min(named).alias("_named"), (first_enrolled - F.min("modified_ms")).alias("took_ms")).select(
        F.coalesce("_named.lead_source", F.lit("")).alias("key"), "took_ms")
    placed = with_position(contacts, ["key", F.col("took_ms").asc_nulls_last()])
    totals = placed.groupBy("key").agg(F.count(F.lit(1)).alias("contacts"), F.count("took_ms").alias("enrolled"),
                                       F.min("pos").alias("_first"))
    rank = F.col("pos") - F.col("_first")
    middle = placed.join(totals, "key").where(
        F.col("took_ms").isNotNull() & rank.between(F.floor((F.col("enrolled") - 1) / 2), F.floor(F.col("enrolled") / 2)))
    medians = middle.groupBy("key").agg((F.avg("took_ms") / MS_PER_DAY).alias("median_days"))
    return totals.join(medians, "key", "left").select(
        F.nullif("key", F.lit("")).alias("lead_source"), "contacts", "enrolled",
        (F.col("enrolled") / F.col("contacts")).alias("conversion_rate"), "median_days")


def weekly_status_counts(versions: DataFrame, first_end_ms: int, weeks: int) -> DataFrame:
    """Contacts per office and student status as they stood at the end of each of ``weeks`` weeks.

    A contact's last version of a week counts from that week's end until the
    end of the next week that has one, so each contact adds one entry and one
    exit per week it changed in.  The running balance of these few numbers per
    office, status and week gives the counts; no contact is repeated per week.
    """
    span = 7 * MS_PER_DAY
    week = F.greatest(F.lit(0), F.floor((F.col("modified_ms") - (first_end_ms - span)) / span)).cast("int")
    v = versions.where(F.col("modified_ms") < first_end_ms + (weeks - 1) * span).select(
        "id", week.alias("week"), "modified_ms", "version_id", *_labels(F.col("record"), "office", "student_status"))
    last = v.groupBy("id", "week").agg(
        F.max(F.struct("modified_ms", "version_id", "office", "student_status")).alias("_v")).select(
        "id", "week", "_v.office", "_v.student_status")
    # At most one row per contact and week is left, so a contact's window is short.
    until = F.lead("week").over(Window.partitionBy("id").orderBy("week"))
    moves = last.withColumn("until", until).select("office", "student_status", F.explode(F.array(
        F.struct(F.col("week"), F.lit(1).alias("change")),
        F.struct(F.col("until").alias("week"), F.lit(-1).alias("change")))).alias("m"))
    balance = moves.where(F.col("m.week").isNotNull()).groupBy("office", "student_status", "m.week").agg(
        F.sum("m.change").alias("change"))
    ends = F.explode(F.sequence(F.col("week"), F.lit(weeks - 1))).alias("week")
    counts = balance.select("office", "student_status", "change", ends).groupBy("week", "office", "student_status").agg(
        F.sum("change").alias("contacts")).where(F.col("contacts") > 0)
    return counts.select(utc_date_of_ms(F.lit(first_end_ms) + F.col("week").cast("long") * span).alias("week_end"),
                         "office", "student_status", "contacts")
