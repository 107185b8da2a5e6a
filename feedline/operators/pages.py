"""Operators over captured search response pages.

A page row is ``(run_id, slice_id, page_number, fetched_at, body)``; a scan
chain is one ``(run_id, slice_id)``.  Bodies are parsed once into VARIANT and
reduced to narrow per-page facts (validity, result count, cursor) before any
window, so chain-ordered windows only sort small rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedline.functions import jsonx
from feedline.functions.timefmt import iso_to_epoch_ms
from feedline.layout import MODIFIED_PROPERTY
from feedline.operators.ordering import rank_within, running_sum_before, with_neighbours, with_position

CHAIN = ["run_id", "slice_id"]


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Pages captured twice (identical rows) count once."""
    return pages.dropDuplicates()


def whole_number(member: Column) -> Column:
    """A JSON number member as BIGINT when it has no fractional part, else null."""
    s = F.schema_of_variant(member)
    numeric = s.startswith("BIGINT") | s.startswith("INT") | s.startswith("DECIMAL") | s.startswith("DOUBLE") \
        | s.startswith("FLOAT") | s.startswith("SMALLINT") | s.startswith("TINYINT")
    d = F.try_variant_get(member, "$", "double")
    return F.when(numeric & (F.floor(d) == d), F.try_variant_get(member, "$", "bigint"))


def page_facts(pages: DataFrame) -> DataFrame:
    """Per page: valid, body kind, the results array, its length, the next cursor and total."""
    v = jsonx.parse(F.col("body"))
    valid = jsonx.is_valid(F.col("body"))
    out = pages.withColumn("_v", F.when(valid, v)).withColumn("valid", valid)
    results_member = jsonx.get_variant("_v", "$.results")
    results = jsonx.array_of("_v", "$.results")
    return out.select(
        "*",
        jsonx.text_kind(F.col("body")).alias("body_kind"),
        results.alias("results"),
        F.size(results).alias("_size"),
        jsonx.is_object(results_member).alias("results_is_object"),
        jsonx.scalar_text("_v", "$.paging.next.after").alias("after"),
        whole_number(jsonx.get_variant("_v", "$.total")).alias("total"),
    ).withColumn("n_results", F.when(F.col("results").isNotNull(), F.size("results")))


def usable_cursor(after: Column) -> Column:
    return after.isNotNull() & (after != "")


def is_stop_page(facts: DataFrame) -> Column:
    """A page ends its chain: invalid body, no records, or no usable next cursor."""
    return (~F.col("valid")) | (F.coalesce(F.col("n_results"), F.lit(0)) == 0) | ~usable_cursor(F.col("after"))


def json_extract(pages: DataFrame) -> DataFrame:
    f = page_facts(distinct_pages(pages))
    first = F.when(F.col("n_results") > 0, F.col("results")[0])
    return f.select(
        *CHAIN, "page_number", "valid", "total", "after",
        F.col("n_results").cast("int").alias("n_results"),
        jsonx.scalar_text(first, "$.id").alias("first_id"),
        jsonx.scalar_text(first, "$.properties.email").alias("first_email"),
    )


def record_count(pages: DataFrame) -> DataFrame:
    """Records, valid pages and invalid pages per run."""
    f = page_facts(distinct_pages(pages))
    per_run = f.groupBy("run_id").agg(
        F.sum(F.when(F.col("valid"), F.coalesce(F.col("n_results"), F.lit(0)))).cast("long").alias("records"),
        F.count(F.when(F.col("valid"), 1)).alias("pages"),
        F.count(F.when(~F.col("valid"), 1)).alias("bad_pages"),
    )
    return per_run.where(F.col("pages") > 0)


def _before_in_chain(per_page: DataFrame, value: str, name: str) -> DataFrame:
    """Sum of ``value`` over the earlier page numbers of the same chain, per (chain, page_number).

    A distributed running sum over the whole page order minus each chain's
    starting total; the per-chain starts are a partial aggregate.
    """
    key = [*CHAIN, "page_number"]
    totals = running_sum_before(per_page.select(*key, value), key, value, "_g")
    start = totals.groupBy(*CHAIN).agg(F.min("_g").alias("_c0"))
    return totals.join(start, CHAIN).select(*key, (F.col("_g") - F.col("_c0")).alias(name))


def page_progress(pages: DataFrame) -> DataFrame:
    """Per distinct page row: its result count and the records of the earlier pages of its chain.

    Rows sharing a page number count separately for later pages and share
    their own value.
    """
    f = page_facts(distinct_pages(pages)).select(
        *CHAIN, "page_number", F.coalesce(F.when(F.col("valid"), F.col("n_results")), F.lit(0)).cast("long").alias("n_results"))
    per_page = f.groupBy(*CHAIN, "page_number").agg(F.sum("n_results").alias("_n"))
    before = _before_in_chain(per_page, "_n", "records_before")
    return f.join(before, [*CHAIN, "page_number"]).select(
        *CHAIN, "page_number", "n_results", F.col("records_before").cast("long").alias("records_before"))


def page_chain_cutoff(pages: DataFrame) -> DataFrame:
    """Per distinct page row: whether it ends its chain, and whether a scan would read it."""
    f = page_facts(distinct_pages(pages))
    f = f.select(*CHAIN, "page_number", is_stop_page(f).alias("is_stop"))
    per_page = f.groupBy(*CHAIN, "page_number").agg(F.sum(F.col("is_stop").cast("long")).alias("_stops"))
    before = _before_in_chain(per_page, "_stops", "_stops_before")
    return f.join(before, [*CHAIN, "page_number"]).select(
        *CHAIN, "page_number", "is_stop", (F.col("_stops_before") == 0).alias("kept"))


def corrupt_pages(pages: DataFrame) -> DataFrame:
    """Pages a scan must not take for empty: invalid JSON, a non-object body, or results as an object."""
    f = page_facts(distinct_pages(pages))
    reason = (F.when(~F.col("valid"), "invalid_json")
              .when(F.col("body_kind") != "object", "not_object")
              .when(F.col("results_is_object"), "results_object"))
    return f.select(*CHAIN, "page_number", reason.alias("reason")).where(F.col("reason").isNotNull())


def flatten_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, invalid pages): one row per results element, and the pages set aside.

    Positions holding two different bodies are dropped; invalid bodies are
    returned separately instead of being read as empty pages.
    """
    d = distinct_pages(pages)
    conflicted = d.groupBy(*CHAIN, "page_number").agg(F.min("body").alias("_low"), F.max("body").alias("_high"), F.count("body").alias("_n"),
        F.count(F.lit(1)).alias("_rows")).where("_low != _high or _n between 1 and _rows - 1")
    d = d.join(conflicted, [*CHAIN, "page_number"], "left_anti")
    # A page fetched twice with the same body is one page, as of its first fetch.
    d = d.groupBy(*CHAIN, "page_number", "body").agg(F.min("fetched_at").alias("fetched_at"))
    f = page_facts(d)
    invalid = f.where(~F.col("valid")).select(*CHAIN, "page_number", "fetched_at", "body")
    exploded = f.where(F.col("valid")).select(*CHAIN, "page_number", F.posexplode("results").alias("pos", "_r"))
    records = exploded.select(
        *CHAIN, "page_number", F.col("pos").cast("int").alias("pos"),
        jsonx.scalar_text("_r", "$.id").alias("id"),
        iso_to_epoch_ms(jsonx.text_of("_r", f"$.properties.{MODIFIED_PROPERTY}")).alias("modified_ms"),
        F.to_json("_r").alias("record"),
    )
    return records, invalid


def scan_chain_audit(pages: DataFrame) -> DataFrame:
    """Per chain: pages read under the cutoff rule, their records and the first problem met.

    A page number captured with several different bodies is read once per
    body: its records add up, it is corrupt if any body is not valid JSON, it
    ends the chain if any body is a stop page, and its cursor repeats if any
    of its cursors was also a cursor of the page before.  Reading goes on after
    a repeated cursor.  Pages are reduced
    to one narrow row per page number; positions, neighbours and the cutoff
    come from distributed orderings, so no chain is gathered into one task.
    """
    f = page_facts(pages.select(*CHAIN, "page_number", "body").distinct())
    f = f.select(*CHAIN, "page_number", "valid",
                 F.when(F.col("valid") & usable_cursor(F.col("after")), F.col("after")).alias("cursor"),
                 F.coalesce(F.when(F.col("valid"), F.col("n_results")), F.lit(0)).alias("n"),
                 is_stop_page(f).alias("stop"))
    per_page = f.groupBy(*CHAIN, "page_number").agg(
        F.count(F.lit(1)).alias("bodies"),
        F.bool_and("valid").alias("valid"),
        F.sum("n").alias("n"),
        F.bool_or("stop").alias("stop"),
        F.collect_set("cursor").alias("cursors"),
    )
    p = rank_within(with_position(per_page, [*CHAIN, "page_number"], name="_pos"), CHAIN, pos="_pos", name="_rank")
    p = with_neighbours(p, [*CHAIN, "page_number", "cursors"], pos="_pos", prev=True)
    same_chain = F.coalesce((F.col("prev_run_id") == F.col("run_id")) & (F.col("prev_slice_id") == F.col("slice_id")),
                            F.lit(False))
    repeated = same_chain & F.coalesce((F.col("prev_page_number") == F.col("page_number") - 1)
                                       & F.arrays_overlap(F.col("cursors"), F.col("prev_cursors")), F.lit(False))
    p = p.withColumn("repeated", repeated).withColumn("gap_here", F.col("page_number") != F.col("_rank"))
    ended = ~F.col("valid") | F.col("stop") | F.col("gap_here")
    p = p.withColumn("_ended", ended.cast("long"))
    blocked = _before_in_chain(p, "_ended", "_ended_before")
    p = p.join(blocked, [*CHAIN, "page_number"]).withColumn(
        "read", (F.col("_ended_before") == 0) & ~F.col("gap_here"))
    last = F.max_by(F.struct("valid", "stop"), F.when(F.col("read"), F.col("page_number")))
    problem = F.when(F.col("read") & (~F.col("valid") | F.col("repeated")), F.col("page_number"))
    per_chain = p.groupBy(*CHAIN).agg(
        F.sum(F.when(F.col("read"), F.col("bodies"))).cast("int").alias("pages_read"),
        F.sum(F.when(F.col("read"), F.col("n"))).cast("long").alias("records"),
        last.alias("_last"),
        F.min_by("valid", problem).alias("_repeats"),
    )
    status = (F.when(F.col("_last").isNull(), "gap")
              .when(F.col("_repeats"), "repeated_cursor")
              .when(~F.col("_last.valid"), "corrupt")
              .when(F.col("_last.stop"), "ok")
              .otherwise("gap"))
    return per_chain.select(*CHAIN, F.coalesce("pages_read", F.lit(0)).alias("pages_read"),
                            F.coalesce("records", F.lit(0)).alias("records"), status.alias("status"))


def ordered_records(pages: DataFrame) -> DataFrame:
    """Every results element of the valid distinct pages with its 0-based order in its run.

    The order is (slice_id, page_number, index); pages captured with two
    different bodies are ordered by a hash of the body.  A page's offset is
    the running total of result counts over earlier pages (a distributed
    running sum over narrow page rows) minus its run's first total, so no
    window or task ever holds a whole run.
    """
    f = page_facts(distinct_pages(pages)).where(F.col("valid"))
    f = f.withColumn("_h", F.xxhash64("body")).withColumn("_n", F.coalesce(F.col("n_results"), F.lit(0)).cast("long"))
    key = ["run_id", "slice_id", "page_number", "_h"]
    totals = running_sum_before(f.select(*key, "_n"), key, "_n", "_g")
    run_start = totals.groupBy("run_id").agg(F.min("_g").alias("_r0"))
    offsets = totals.join(run_start, "run_id").select(*key, (F.col("_g") - F.col("_r0")).alias("_off"))
    joined = f.join(offsets, key)
    return joined.select("run_id", "_off", F.posexplode("results").alias("pos", "_r")).select(
        "run_id", (F.col("_off") + F.col("pos")).alias("seq"), F.to_json("_r").alias("record"))


def run_extracted_at(pages: DataFrame) -> DataFrame:
    return distinct_pages(pages).groupBy("run_id").agg(F.max("fetched_at").alias("extracted_ts"))
