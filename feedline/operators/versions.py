"""Operators over the contact change feed (one row per delivered version).

A version may be delivered more than once; copies repeat the whole row.  All
per-contact work goes through partial (map-side) aggregation or position
joins, so a contact holding a large share of all versions does not end up in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedline.functions import jsonx
from feedline.functions.text import strip_blanks
from feedline.functions.timefmt import iso_to_epoch_ms, utc_date_of_ms, utc_date_of_ts
from feedline.layout import CONTACT_PROPERTIES, EXPECTED_EXTRA_PROPERTIES, EXPECTED_MEMBERS
from feedline.operators.ordering import rank_within, with_neighbours, with_position
from feedline.operators.records import properties_struct


def dedupe_versions(df: DataFrame) -> DataFrame:
    """One row per version_id with its columns and the number of delivered copies."""
    return df.groupBy("version_id").agg(
        F.any_value("id").alias("id"),
        F.any_value("modified_ms").alias("modified_ms"),
        F.any_value("visible_at").alias("visible_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def distinct_versions(df: DataFrame, *cols: str) -> DataFrame:
    """One row per version_id carrying the named columns (copies are identical)."""
    return df.groupBy("version_id").agg(*[F.any_value(c).alias(c) for c in cols])


def latest_per_contact(df: DataFrame, carry) -> DataFrame:
    """Per id, the version with the largest modified_ms (ties: largest version_id).

    Rows with null modified_ms never win.  ``carry`` columns of the winner are
    returned; the max over a struct is a partial aggregate, so a hot id is
    reduced map-side.
    """
    carry = list(carry)
    key = F.struct(F.col("modified_ms"), F.col("version_id"), *[F.col(c) for c in carry])
    return (df.where(F.col("modified_ms").isNotNull())
            .groupBy("id").agg(F.max(key).alias("_w"))
            .select("id", "_w.modified_ms", "_w.version_id", *[F.col(f"_w.{c}").alias(c) for c in carry]))


def with_properties(df: DataFrame, names=CONTACT_PROPERTIES, record_col: str = "record") -> DataFrame:
    props = properties_struct(F.col(record_col), names)
    return df.select("*", *[props.getField(p).alias(p) for p in names])


def property_fill_rates(versions: DataFrame, names=CONTACT_PROPERTIES) -> DataFrame:
    """Fill rate of each property over the current state of every contact."""
    current = latest_per_contact(with_properties(versions.select("id", "modified_ms", "version_id", "record"), names), names)
    stacked = current.select(F.explode(F.array(*[
        F.struct(F.lit(p).alias("property"), F.col(p).alias("value")) for p in names])).alias("s")).select("s.*")
    trimmed = strip_blanks(F.col("value"))
    return stacked.groupBy("property").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count(F.when(F.col("value").isNotNull() & (trimmed != ""), 1)).alias("filled"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_or_missing"),
        F.count(F.when(F.col("value").isNotNull() & (trimmed == ""), 1)).alias("blank"),
    ).withColumn("fill_rate", F.col("filled") / F.col("contacts"))


def scd2_history(versions: DataFrame) -> DataFrame:
    """Validity intervals: each version valid from its modified time until the next version's."""
    v = distinct_versions(versions.where(F.col("modified_ms").isNotNull()), "id", "modified_ms")
    p = with_position(v, ["id", "modified_ms", "version_id"])
    p = with_neighbours(p, ["id", "modified_ms"], prev=False, nxt=True)
    same_next = F.coalesce(F.col("next_id") == F.col("id"), F.lit(False))
    p = rank_within(p, "id", name="seq")
    return p.select(
        "id", "version_id",
        F.col("modified_ms").alias("valid_from_ms"),
        F.when(same_next, F.col("next_modified_ms")).alias("valid_to_ms"),
        (~same_next).alias("is_current"),
        F.col("seq").cast("int").alias("seq"),
    )


def property_change_diff(versions: DataFrame, names=CONTACT_PROPERTIES) -> DataFrame:
    """Per version after a contact's first, each property whose stored text changed."""
    narrow = with_properties(versions.where(F.col("modified_ms").isNotNull())
                             .select("version_id", "id", "modified_ms", "record"), names).drop("record")
    v = distinct_versions(narrow, "id", "modified_ms", *names)
    p = with_position(v, ["id", "modified_ms", "version_id"])
    p = with_neighbours(p, ["id", *names], prev=True)
    p = p.where(F.col("prev_id") == F.col("id"))
    changes = F.array(*[
        F.when(~F.col(n).eqNullSafe(F.col(f"prev_{n}")),
               F.struct(F.lit(n).alias("property"), F.col(f"prev_{n}").alias("old_value"), F.col(n).alias("new_value")))
        for n in names])
    return (p.select("id", "version_id", F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("c"))
            .select("id", "version_id", "c.property", "c.old_value", "c.new_value"))


def normalize_emails(versions: DataFrame) -> DataFrame:
    from feedline.functions.text import email_is_valid, normalize_email
    raw = properties_struct(F.col("record"), ["email"]).getField("email")
    out = distinct_versions(versions.select("version_id", "id", raw.alias("email_raw")), "id", "email_raw")
    out = out.withColumn("email", normalize_email("email_raw"))
    return out.withColumn("valid", email_is_valid("email"))


def validation_reasons(versions: DataFrame) -> DataFrame:
    """First failing check of each delivered row, or null when its record can be trusted."""
    v = versions.select("version_id", "id", "modified_ms", "record").withColumn("_v", jsonx.parse("record"))
    props = jsonx.get_variant("_v", "$.properties")
    lm = jsonx.get_variant("_v", "$.properties.lastmodifieddate")
    lm_text = F.try_variant_get(lm, "$", "string")
    reason = (
        F.when(~jsonx.is_object(F.col("_v")), "bad_json")
        .when(~F.coalesce(jsonx.text_of("_v", "$.id") == F.col("id"), F.lit(False)), "id_mismatch")
        .when(~jsonx.is_object(props), "no_properties")
        .when(F.col("modified_ms").isNull() | lm.isNull() | F.is_variant_null(lm), "no_modified")
        .when(~F.coalesce(iso_to_epoch_ms(lm_text) == F.col("modified_ms"), F.lit(False)), "modified_mismatch")
    )
    # Copies of a version are identical, so the reason is decided per delivered
    # row; callers de-duplicate only the narrow result.
    return v.select("version_id", "id", "modified_ms", "record", reason.alias("reason"))


def schema_drift(versions: DataFrame) -> DataFrame:
    """Unexpected top-level members and properties, with how many versions and contacts carry them."""
    # Repeated deliveries need no de-duplication: versions and contacts are counted distinct.
    v = versions.select("version_id", "id", "record").withColumn("_v", jsonx.parse("record"))
    v = v.where(jsonx.is_object(F.col("_v")))
    members = F.try_variant_get(F.col("_v"), "$", "map<string,variant>")
    props = F.try_variant_get(F.col("_v"), "$.properties", "map<string,variant>")
    expected_m = F.array(*[F.lit(x) for x in EXPECTED_MEMBERS])
    expected_p = F.array(*[F.lit(x) for x in CONTACT_PROPERTIES + EXPECTED_EXTRA_PROPERTIES])
    m = v.select("version_id", "id", F.lit("member").alias("level"), F.explode(members).alias("name", "value")) \
        .where(~F.array_contains(expected_m, F.col("name")))
    p = v.select("version_id", "id", F.lit("property").alias("level"), F.explode(props).alias("name", "value")) \
        .where(~F.array_contains(expected_p, F.col("name")))
    both = m.unionByName(p)
    return both.groupBy("level", "name").agg(
        F.countDistinct("version_id").alias("versions"),
        F.countDistinct("id").alias("contacts"),
        F.max(F.length(F.to_json(F.col("value")))).cast("long").alias("max_chars"),
    )


def change_volume_by_day(versions: DataFrame) -> DataFrame:
    """Daily volume by modification date: rows, versions, contacts, repeats and late deliveries."""
    per_version = versions.groupBy("version_id").agg(
        F.any_value("id").alias("id"), F.any_value("modified_ms").alias("modified_ms"),
        F.any_value("visible_at").alias("visible_at"), F.count(F.lit(1)).alias("copies"))
    day = utc_date_of_ms(F.col("modified_ms"))
    late = utc_date_of_ts(F.col("visible_at")) > day
    return per_version.groupBy(day.alias("day")).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.countDistinct("id").alias("contacts"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated"),
        F.count(F.when(late, 1)).alias("late"),
    )


def week_start(ms: Column) -> Column:
    """Monday (UTC) of the ISO week holding an epoch-ms instant."""
    d = utc_date_of_ms(ms)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def ingestion_lag_percentiles(versions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    v = distinct_versions(versions.where(F.col("modified_ms").isNotNull()), "modified_ms", "visible_at")
    lag = F.unix_millis(F.col("visible_at")) - F.col("modified_ms")
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    return v.groupBy(week_start(F.col("modified_ms")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("versions"), q.alias("_q")
    ).select("week_start", "versions", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
             F.col("_q")[2].alias("p99_ms"))


def approx_distinct_contacts(versions: DataFrame, rsd: float = 0.01) -> DataFrame:
    v = versions.where(F.col("modified_ms").isNotNull())
    return v.groupBy(week_start(F.col("modified_ms")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", rsd).cast("double").alias("approx_contacts"),
    )


def hot_contacts(versions: DataFrame, k: int = 20) -> DataFrame:
    """The k contacts with most distinct versions, with their share of all versions."""
    per_id = versions.select("id", "version_id").distinct().groupBy("id").agg(F.count(F.lit(1)).alias("versions"))
    total = versions.select(F.count_distinct("version_id")).scalar()
    top = per_id.orderBy(F.col("versions").desc(), F.col("id").asc()).limit(k)
    w = Window.orderBy(F.col("versions").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "versions",
                      (F.col("versions") / total).alias("share"))


def _in_interval(versions: DataFrame, lo_ms: int, hi_ms: int) -> DataFrame:
    return versions.where(F.col("modified_ms").isNotNull() & (F.col("modified_ms") >= lo_ms)
                          & (F.col("modified_ms") < hi_ms)).select("modified_ms")


def _quantile_bounds(rows: DataFrame, lo_ms: int, hi_ms: int, n: int, accuracy: int) -> list:
    """n + 1 slice boundaries from approximate quantiles of modified_ms (a mergeable sketch).

    The result is a bounded list of n + 1 numbers, so it is collected and
    inlined into later plans as a literal.
    """
    probs = [i / n for i in range(1, n)]
    q = rows.select(F.percentile_approx("modified_ms", probs, accuracy).alias("q")).first()["q"] or []
    inner = [min(max(int(x), lo_ms), hi_ms) for x in q] if q else [lo_ms] * (n - 1)
    return [lo_ms, *inner, hi_ms]


def _slice_of(bounds: list):
    """Index of the half-open slice holding modified_ms: a bounded search over n + 1 literals."""
    b = F.array(*[F.lit(x).cast("long") for x in bounds])
    return F.size(F.filter(b, lambda x: x <= F.col("modified_ms"))) - 1


def _slices_with_counts(spark, bounds: list, counts: DataFrame) -> DataFrame:
    """One row per slice, zero-count slices included, with its boundaries and row count."""
    n = len(bounds) - 1
    b = F.array(*[F.lit(x).cast("long") for x in bounds])
    ids = spark.range(n).select(F.col("id").cast("int").alias("slice_id"))
    return (ids.join(counts, "slice_id", "left")
            .select("slice_id", F.element_at(b, F.col("slice_id") + 1).alias("lo_ms"),
                    F.element_at(b, F.col("slice_id") + 2).alias("hi_ms"),
                    F.coalesce(F.col("rows"), F.lit(0)).alias("rows")))


def slice_plan(versions: DataFrame, lo_ms: int, hi_ms: int, n: int = 16, accuracy: int = 100_000) -> DataFrame:
    """Cut ``[lo, hi)`` into n contiguous half-open slices of about equal row counts.

    Boundaries are approximate quantiles of modified_ms; rows are then
    counted per slice exactly.
    """
    rows = _in_interval(versions, lo_ms, hi_ms)
    bounds = _quantile_bounds(rows, lo_ms, hi_ms, n, accuracy)
    counts = rows.groupBy(_slice_of(bounds).alias("slice_id")).agg(F.count(F.lit(1)).alias("rows"))
    return _slices_with_counts(versions.sparkSession, bounds, counts)


def equal_width_bounds(lo_ms: int, hi_ms: int, n: int) -> list:
    """n + 1 boundaries cutting ``[lo, hi)`` into n slices of equal length (integer milliseconds)."""
    return [lo_ms + (hi_ms - lo_ms) * i // n for i in range(n + 1)]


def slice_balance(versions: DataFrame, lo_ms: int, hi_ms: int, n: int = 16, accuracy: int = 100_000) -> DataFrame:
    """Rows per slice of ``[lo, hi)`` under the quantile plan and under equal-width slices.

    Shows how evenly each plan spreads a parallel scan: ``load`` is a
    slice's rows over the even share total / n, so the largest load is how
    much longer the slowest scan task runs than a perfectly balanced one.
    Both plans are counted in one pass over the rows: a partial aggregate
    on (quantile slice, equal-width slice) pairs, at most n * n groups, is
    then summed per plan.
    """
    spark = versions.sparkSession
    rows = _in_interval(versions, lo_ms, hi_ms)
    q_bounds = _quantile_bounds(rows, lo_ms, hi_ms, n, accuracy)
    w_bounds = equal_width_bounds(lo_ms, hi_ms, n)
    pairs = rows.groupBy(_slice_of(q_bounds).alias("_q"), _slice_of(w_bounds).alias("_w")).agg(
        F.count(F.lit(1)).alias("_n"))
    per_plan = []
    for plan, key, bounds in (("quantile", "_q", q_bounds), ("equal_width", "_w", w_bounds)):
        counts = pairs.groupBy(F.col(key).alias("slice_id")).agg(F.sum("_n").alias("rows"))
        per_plan.append(_slices_with_counts(spark, bounds, counts).select(F.lit(plan).alias("plan"), "*"))
    out = per_plan[0].unionByName(per_plan[1])
    total = F.sum("rows").over(Window.partitionBy("plan"))
    load = F.when(total > 0, F.col("rows") * F.lit(n) / total)
    return out.select("plan", "slice_id", "lo_ms", "hi_ms", F.col("rows").cast("long").alias("rows"),
                      load.cast("double").alias("load"))


def late_arrivals(versions: DataFrame, first_clock_ms: int, end_ms: int, day_ms: int = 86_400_000) -> DataFrame:
    """Versions that daily runs at UTC midnights would miss because they became visible too late.

    A run with clock C reads versions visible before C and modified in
    ``[previous clock, C)``; so a version is read only by the first clock
    after its modified time, ``max(first_clock, next midnight)``, and is missed
    when it became visible at or after that clock.  Versions modified at or
    after ``end_ms`` are not judged.  This is per-row arithmetic: no join with
    the run schedule.
    """
    v = distinct_versions(versions.where(F.col("modified_ms").isNotNull() & (F.col("modified_ms") < end_ms)),
                          "id", "modified_ms", "visible_at")
    next_midnight = (F.floor(F.col("modified_ms") / day_ms) + 1) * day_ms
    clock = F.greatest(next_midnight.cast("long"), F.lit(first_clock_ms).cast("long"))
    missed = F.unix_micros("visible_at") >= clock * 1000
    return v.where(missed).select("version_id", "id", "modified_ms", "visible_at",
                                  (F.unix_millis("visible_at") - F.col("modified_ms")).alias("lag_ms"))


def lookback_reads(versions: DataFrame, start_ms: int, runs: int, lookback_ms: int,
                   day_ms: int = 86_400_000) -> DataFrame:
    """How many of ``runs`` daily runs with a lookback read each version.

    Run k (1..runs) has clock ``C_k = start + k days`` and reads versions
    visible before ``C_k`` and modified in ``[C_{k-1} - lookback, C_k)``; the
    first run reads from ``start``.  The runs reading a version form one
    contiguous range of k, found from its modified and visible times alone.
    """
    end_ms = start_ms + runs * day_ms
    v = distinct_versions(versions.where(F.col("modified_ms").isNotNull() & (F.col("modified_ms") < end_ms)),
                          "modified_ms", "visible_at")
    m = F.col("modified_ms")
    k_from_modified = F.floor((m - start_ms) / day_ms) + 1
    k_to = F.least(F.floor((m + lookback_ms - start_ms) / day_ms) + 1, F.lit(runs))
    k_from_visible = F.floor((F.unix_micros("visible_at") - start_ms * 1000) / (day_ms * 1000)) + 1
    k_from = F.greatest(k_from_modified, k_from_visible, F.lit(1))
    reads = F.when(m < start_ms, F.lit(0)).otherwise(F.greatest(k_to - k_from + 1, F.lit(0))).cast("int")
    return v.select("version_id", reads.alias("reads")).withColumn("caught", F.col("reads") > 0)
