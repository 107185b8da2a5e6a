"""Operators over search requests and the HTTP transport log.

``search_request_bodies`` builds the JSON body the scan sends.  ``replay_fetch``
re-runs the fetch rules (rate-limit wait, bounded retry) over each request's
logged POSTs; the rules are a fold over at most six POSTs, evaluated with the
``aggregate`` higher-order function so it stays inside the JVM.
``walk_chains`` follows cursors from request to response to next request,
by doubling reachability so that no chain is walked in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedline.functions import jsonx
from feedline.functions.text import retry_after_seconds
from feedline.functions.timefmt import iso_to_epoch_ms, utc_date_of_ts
from feedline.layout import CONTACT_PROPERTIES, MAX_ATTEMPTS, MODIFIED_PROPERTY, PAGE_SIZE
from feedline.session import work_dir

# POSTs one request can use: every attempt may be a 429 followed by one re-POST.
MAX_POSTS = 2 * MAX_ATTEMPTS


def search_request_bodies(requests: DataFrame, properties=CONTACT_PROPERTIES) -> DataFrame:
    """``request_id, body, error``: the search body of each request.

    Properties, limit and sort are always present; the watermark filter and
    the cursor only when set.  A malformed watermark gives no body and
    ``error = 'bad_watermark'``.
    """
    text = F.col("last_extracted_at")
    has_wm = text.isNotNull() & (text != "")
    wm = iso_to_epoch_ms(text)
    bad = has_wm & wm.isNull()
    after = F.col("after")
    filters = F.array(F.struct(F.array(F.struct(
        F.lit(MODIFIED_PROPERTY).alias("propertyName"), F.lit("GTE").alias("operator"),
        wm.cast("string").alias("value"))).alias("filters")))
    body = F.struct(
        F.array(*[F.lit(p) for p in properties]).alias("properties"),
        F.coalesce(F.col("page_size"), F.lit(PAGE_SIZE)).cast("int").alias("limit"),
        F.array(F.struct(F.lit(MODIFIED_PROPERTY).alias("propertyName"),
                         F.lit("ASCENDING").alias("direction"))).alias("sorts"),
        F.when(has_wm, filters).alias("filterGroups"),
        F.when(after.isNotNull() & (after != ""), after).alias("after"),
    )
    # to_json leaves out null members, so unset filter and cursor are absent, not null.
    return requests.select("request_id", F.when(~bad, F.to_json(body)).alias("body"),
                           F.when(bad, F.lit("bad_watermark")).alias("error"))


def _post_ok(status: Column, body: Column) -> Column:
    return F.coalesce(status.between(200, 299), F.lit(False)) & F.coalesce(jsonx.text_kind(body) == "object", F.lit(False))


def _first_posts(log: DataFrame) -> DataFrame:
    """Per request, its first ``MAX_POSTS`` distinct post numbers with one row each and a conflict flag.

    Only the narrow ``(request_id, post_number)`` keys are ranked, and every
    task passes on no more than ``MAX_POSTS`` of them per request, so a huge
    retry log is never sorted in one place.  The log rows of the kept posts
    are then joined back and collapsed; identical rows count once, different
    ones are a conflict.
    """
    w = Window.partitionBy("request_id").orderBy("post_number")
    first = log.select("request_id", "post_number").distinct().select("*", F.row_number().over(w).alias("_k")).where(
        F.col("_k") <= MAX_POSTS)
    rest = [c for c in log.columns if c not in ("request_id", "post_number")]
    return log.join(first, ["request_id", "post_number"]).groupBy("request_id", "post_number", "_k").agg(
        F.count_distinct(F.struct(*rest)).alias("_variants"),
        F.any_value(F.struct("status", "retry_after", "body")).alias("_row"),
    )


def replay_fetch(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Outcome, attempts, POSTs, rate-limit wait, final status and body of each logged request.

    An attempt is one POST; a 429 waits ``Retry-After`` (else 10 s) and
    POSTs once more, and that response ends the attempt.  An attempt
    succeeds on 2xx with a JSON-object body.  At most three attempts.
    """
    posts = _first_posts(log).select(
        "request_id",
        F.struct(
            F.col("post_number"),
            (F.col("_variants") > 1).alias("conflict"),
            F.col("_row.status").alias("status"),
            retry_after_seconds(F.col("_row.retry_after")).alias("wait"),
            _post_ok(F.col("_row.status"), F.col("_row.body")).alias("ok"),
            F.col("_row.body").alias("body"),
        ).alias("p"),
    )
    seqs = posts.groupBy("request_id").agg(F.array_sort(F.collect_list("p")).alias("posts"))

    init = F.struct(
        F.lit(None).cast("string").alias("outcome"),
        F.lit(0).alias("attempts"),
        F.lit(0).alias("posts"),
        F.lit(0).cast("long").alias("wait_s"),
        F.lit(None).cast("int").alias("final_status"),
        F.lit(None).cast("string").alias("body"),
        F.lit(False).alias("in_retry"),
    )

    longest = F.lit((1 << 63) - 1)

    def step(acc, p):
        done = acc["outcome"].isNotNull()
        starts = ~acc["in_retry"]
        attempts = F.when(starts, acc["attempts"] + 1).otherwise(acc["attempts"])
        throttled = starts & F.coalesce(p["status"] == 429, F.lit(False))
        waited = F.when(throttled & ~p["conflict"], p["wait"]).otherwise(F.lit(0).cast("long"))
        failed_out = attempts >= MAX_ATTEMPTS
        outcome = (F.when(p["conflict"], F.lit("conflict"))
                   .when(throttled, F.lit(None).cast("string"))
                   .when(p["ok"], F.lit("ok"))
                   .when(failed_out, F.lit("error")))
        moved = F.struct(
            outcome.alias("outcome"),
            F.when(p["conflict"], acc["attempts"]).otherwise(attempts).alias("attempts"),
            F.when(p["conflict"], acc["posts"]).otherwise(acc["posts"] + 1).alias("posts"),
            F.when(acc["wait_s"] > longest - waited, longest).otherwise(acc["wait_s"] + waited).alias("wait_s"),
            F.when(p["conflict"], acc["final_status"]).otherwise(p["status"]).alias("final_status"),
            F.when(~p["conflict"] & ~throttled & p["ok"], p["body"]).alias("body"),
            (throttled & ~p["conflict"]).alias("in_retry"),
        )
        return F.when(done, acc).otherwise(moved)

    folded = seqs.select("request_id", F.aggregate("posts", init, step).alias("r"))
    known = requests.select("request_id", F.lit(True).alias("_known")).dropDuplicates(["request_id"])
    out = folded.join(known, "request_id", "left")
    return out.select(
        "request_id",
        F.coalesce(F.col("r.outcome"), F.lit("incomplete")).alias("outcome"),
        F.col("r.attempts").cast("int").alias("attempts"),
        F.col("r.posts").cast("int").alias("posts"),
        F.col("r.wait_s").alias("wait_s"),
        F.col("r.final_status").cast("int").alias("final_status"),
        F.col("r.body").alias("body"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("in_requests"),
    )


def transport_health(log: DataFrame) -> DataFrame:
    """Daily POST counts by status class, with rate limiting, missing responses and bad bodies."""
    d = log.dropDuplicates()
    s = F.col("status")
    ok2xx = F.coalesce(s.between(200, 299), F.lit(False))
    valid = jsonx.is_valid(F.col("body"))
    return d.groupBy(utc_date_of_ts(F.col("sent_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(ok2xx & valid, 1)).alias("ok"),
        F.count(F.when(ok2xx & ~valid, 1)).alias("bad_body"),
        F.count(F.when(s == 429, 1)).alias("throttled"),
        F.count(F.when(s.between(400, 499) & (s != 429), 1)).alias("client_errors"),
        F.count(F.when(s.between(500, 599), 1)).alias("server_errors"),
        F.count(F.when(s.isNull(), 1)).alias("no_response"),
        F.count_distinct("request_id").alias("requests"),
    )


CHAIN = ["run_id", "slice_id"]


def chain_steps(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Narrow per-request facts for walking: chain, request_id, page_number, after and its response.

    The response is the body of the request's last logged 2xx POST that
    parses as JSON; only its result count and next cursor are kept.
    """
    d = log.dropDuplicates().where(F.coalesce(F.col("status").between(200, 299), F.lit(False))
                                   & jsonx.is_valid(F.col("body")))
    last = d.groupBy("request_id").agg(F.max_by("body", F.struct("post_number", "body")).alias("_resp"))
    v = jsonx.parse(F.col("_resp"))
    resp = last.select(
        "request_id",
        F.lit(True).alias("has_response"),
        F.coalesce(F.size(jsonx.array_of(v, "$.results")), F.lit(0)).cast("long").alias("n"),
        jsonx.scalar_text(v, "$.paging.next.after").alias("cursor"),
    )
    return requests.select(*CHAIN, "request_id", "page_number", "after").join(resp, "request_id", "left")


def walk_chains(requests: DataFrame, log: DataFrame) -> DataFrame:
    """One row per chain: requests visited, records seen and why the chain ended.

    The walk from a chain's first request visits exactly the requests
    reachable from it along "response cursor -> request with that ``after``".
    That set is built by doubling: each round joins the reached requests with
    a jump table (request -> the request 2^k steps on), and the table itself
    doubles by a self-join, so ``ceil(log2(longest chain))`` rounds suffice.
    Every join is keyed by request id, so a long chain is spread over all
    tasks.  The chain ends at the one reached request without a successor
    (its own stop reason), or in a cycle when there is none.  Each round is
    checkpointed to keep the plan short.
    """
    spark = requests.sparkSession
    work_dir(spark)
    facts = chain_steps(requests, log).select(
        *CHAIN, "request_id", "page_number", "after",
        F.coalesce("has_response", F.lit(False)).alias("has_response"),
        F.coalesce("n", F.lit(0)).alias("n"), "cursor")
    target = (facts.where(F.col("after").isNotNull())
              .groupBy(*CHAIN, F.col("after").alias("cursor")).agg(F.min("request_id").alias("next_id")))
    usable = F.col("cursor").isNotNull() & (F.col("cursor") != "")
    nodes = facts.join(target, [*CHAIN, "cursor"], "left").select(
        "request_id", *CHAIN, "page_number", "n",
        F.when(F.col("has_response") & usable & (F.col("n") > 0), F.col("next_id")).alias("next_id"),
        F.when(~F.col("has_response"), "no_response").when(F.col("n") == 0, "empty").when(~usable, "no_cursor")
        .when(F.col("next_id").isNull(), "missing_request").alias("stop_reason"),
    ).checkpoint(eager=True)

    starts = (nodes.where(F.col("page_number") == 1).groupBy(*CHAIN).agg(F.min("request_id").alias("start")))
    reached = starts.select(*CHAIN, F.col("start").alias("request_id"))
    jump = nodes.where(F.col("next_id").isNotNull()).select(
        F.col("request_id").alias("src"), F.col("next_id").alias("dst"))
    longest = nodes.groupBy(*CHAIN).count().agg(F.max("count")).first()[0] or 1
    for _ in range(max(1, (longest - 1).bit_length())):
        hop = reached.join(jump, reached["request_id"] == jump["src"]).select(*CHAIN, F.col("dst").alias("request_id"))
        reached = reached.unionByName(hop).distinct().checkpoint(eager=True)
        nxt = jump.alias("a").join(jump.alias("b"), F.col("a.dst") == F.col("b.src")).select(
            F.col("a.src").alias("src"), F.col("b.dst").alias("dst"))
        jump = nxt.checkpoint(eager=True)

    visited = reached.join(nodes.select("request_id", "n", "stop_reason"), "request_id")
    per_chain = visited.groupBy(*CHAIN).agg(
        F.count(F.lit(1)).cast("int").alias("steps"),
        F.sum("n").cast("long").alias("records"),
        F.max("stop_reason").alias("_stop"),
    )
    chains = facts.select(*CHAIN).distinct()
    out = chains.join(per_chain, CHAIN, "left")
    return out.select(
        *CHAIN, F.coalesce("steps", F.lit(0)).alias("steps"), F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.when(F.col("steps").isNull(), "missing_request").otherwise(F.coalesce("_stop", F.lit("cycle"))).alias("end_reason"))
