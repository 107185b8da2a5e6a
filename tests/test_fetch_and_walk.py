"""Retry rules of the fetcher and the log replay, and cursor-chain walks, on small scripted inputs."""

import json

import pytest

from feedline.operators import transport as X
from feedline.sources import search
from feedline.sources.ranges import Range

PAGE = '{"results": [], "total": 0}'

# Responses in order, and the expected (outcome, attempts, posts, rate-limit wait).
# Status None stands for a timeout; the bodies are made up for the test.
SCRIPTS = {
    "ok": ([(200, None, PAGE)], ("ok", 1, 1, 0)),
    "throttled_with_header": ([(429, "3", '{"status":"error"}'), (200, None, PAGE)], ("ok", 1, 2, 3)),
    "throttled_without_header": ([(429, None, "{}"), (200, None, PAGE)], ("ok", 1, 2, 10)),
    "server_error_timeout_ok": ([(500, None, "{}"), (None, None, None), (200, None, PAGE)], ("ok", 3, 3, 0)),
    "invalid_json_then_ok": ([(200, None, '{"results": ['), (200, None, PAGE)], ("ok", 2, 2, 0)),
    "unauthorised_three_times": ([(401, None, "{}")] * 3, ("error", 3, 3, 0)),
    "throttled_six_times": ([(429, None, "{}")] * 6, ("error", 3, 6, 30)),
    "unusable_retry_after": ([(429, "soon", "{}"), (200, None, PAGE)], ("ok", 1, 2, 10)),
    "log_ends_early": ([(500, None, "{}")], ("incomplete", 1, 1, 0)),
}


@pytest.mark.parametrize("name", [n for n in SCRIPTS if n != "log_ends_early"])
def test_fetch_with_retry_follows_the_rules(name):
    responses, (outcome, attempts, posts, wait) = SCRIPTS[name]
    queue = list(responses)
    sent, waits = [], []

    def transport(endpoint, payload):
        sent.append(payload)
        status, retry_after, body = queue.pop(0)
        return status, ({"Retry-After": retry_after} if retry_after else {}), body

    if outcome == "ok":
        assert search.fetch_with_retry(transport, "", {}, waits.append) == json.loads(PAGE)
    else:
        with pytest.raises(search.FetchFailed):
            search.fetch_with_retry(transport, "", {}, waits.append)
    assert len(sent) == posts
    # Besides the rate-limit waits, each failed attempt but the last backs off 2 s.
    assert sum(waits) == wait + 2 * (attempts - 1)


def test_replay_of_logged_posts_matches_the_rules(spark):
    rows, want = [], {}
    for name, (responses, expected) in SCRIPTS.items():
        for n, (status, retry_after, body) in enumerate(responses, 1):
            rows.append((name, n, status, retry_after, body))
        want[name] = expected
    rows.append(("ok", 1, 200, None, PAGE))  # a log line written twice counts once
    log = spark.createDataFrame(rows, "request_id STRING, post_number INT, status INT, retry_after STRING, body STRING")
    requests = spark.createDataFrame([("ok",)], "request_id STRING")
    got = {r["request_id"]: r for r in X.replay_fetch(log, requests).collect()}
    for name, (outcome, attempts, posts, wait) in want.items():
        r = got[name]
        assert (r["outcome"], r["attempts"], r["posts"], r["wait_s"]) == (outcome, attempts, posts, wait), name
    assert got["ok"]["in_requests"] and not got["throttled_six_times"]["in_requests"]
    assert got["ok"]["body"] == PAGE and got["unauthorised_three_times"]["body"] is None


def test_replay_flags_two_different_rows_for_one_post(spark):
    log = spark.createDataFrame([("r", 1, 500, None, "{}"), ("r", 2, 200, None, PAGE), ("r", 2, 503, None, "x")],
                                "request_id STRING, post_number INT, status INT, retry_after STRING, body STRING")
    r = X.replay_fetch(log, spark.createDataFrame([], "request_id STRING")).first()
    assert r["outcome"] == "conflict" and r["posts"] == 1


def test_replay_adds_up_huge_waits(spark):
    log = spark.createDataFrame([("r", 1, 429, "9" * 30, "{}"), ("r", 2, 500, None, "{}"), ("r", 3, 429, "5", "{}")],
                                "request_id STRING, post_number INT, status INT, retry_after STRING, body STRING")
    r = X.replay_fetch(log, spark.createDataFrame([], "request_id STRING")).first()
    assert (r["outcome"], r["posts"], r["wait_s"]) == ("incomplete", 3, (1 << 63) - 1)


def test_replay_of_a_request_with_a_huge_log_uses_its_first_posts_only(spark):
    # A made-up retry storm: one request logs thousands of posts with gaps in
    # their numbers, in scrambled order; only its first six posts count.
    hot = [("hot", 3 * n, 429, "1", "{}") for n in range(1, 4001)]
    hot = hot[2000:] + hot[:2000] + [("hot", 12001, 200, None, PAGE)]
    rows = hot + [("calm", 5, 500, None, "{}"), ("calm", 9, 200, None, PAGE)]
    log = spark.createDataFrame(rows, "request_id STRING, post_number INT, status INT, retry_after STRING, body STRING")
    no_requests = spark.createDataFrame([], "request_id STRING")
    got = {r["request_id"]: r for r in X.replay_fetch(log.repartition(7), no_requests).collect()}
    assert (got["hot"]["outcome"], got["hot"]["attempts"], got["hot"]["posts"], got["hot"]["wait_s"]) == \
        ("error", 3, 6, 3)
    assert got["hot"]["final_status"] == 429 and got["hot"]["body"] is None
    assert (got["calm"]["outcome"], got["calm"]["attempts"], got["calm"]["posts"]) == ("ok", 2, 2)


def _page(n, after=None, paging_null=False):
    body = {"results": [{"id": str(i)} for i in range(n)]}
    if paging_null:
        body["paging"] = None
    elif after is not None:
        body["paging"] = {"next": {"after": after}}
    return json.dumps(body)


def test_chain_walk_end_reasons(spark):
    # Made-up chains: (run, slice) -> list of (request_id, page_number, after, response body or None).
    chains = {
        ("a", 0): [("a1", 1, None, _page(2, "c1")), ("a2", 2, "c1", _page(1))],
        ("b", 0): [("b1", 1, None, _page(2, "c1")), ("b2", 2, "c1", _page(0, "c2"))],
        ("c", 0): [("c1", 1, None, _page(1, "x")), ("c2", 2, "x", _page(1, "x"))],
        ("d", 0): [("d1", 1, None, _page(1, "missing"))],
        ("e", 0): [("e1", 1, None, None)],
        ("f", 0): [("f1", 1, None, _page(1, "0")), ("f2", 2, "0", _page(1))],
        ("g", 0): [("g1", 1, None, _page(0))],
    }
    reqs, log = [], []
    for (run, sl), steps in chains.items():
        for rid, page, after, body in steps:
            reqs.append((rid, run, sl, page, after))
            if body is not None:
                log.append((rid, 1, 200, body))
    requests = spark.createDataFrame(reqs, "request_id STRING, run_id STRING, slice_id INT, page_number INT, after STRING")
    logs = spark.createDataFrame(log, "request_id STRING, post_number INT, status INT, body STRING")
    got = {(r["run_id"], r["slice_id"]): (r["steps"], r["records"], r["end_reason"])
           for r in X.walk_chains(requests, logs).collect()}
    assert got[("a", 0)] == (2, 3, "no_cursor")
    assert got[("b", 0)] == (2, 2, "empty")
    assert got[("c", 0)] == (2, 2, "cycle")
    assert got[("d", 0)] == (1, 1, "missing_request")
    assert got[("e", 0)] == (1, 0, "no_response")
    assert got[("f", 0)] == (2, 2, "no_cursor")
    assert got[("g", 0)] == (1, 0, "empty")


def test_slice_walk_fails_on_a_repeated_cursor():
    pages = [_page(1, "k"), _page(1, "k"), _page(1)]

    def transport(endpoint, payload):
        return 200, {}, pages.pop(0)

    with pytest.raises(search.RepeatedCursor):
        list(search.walk_ranges(transport, "", 0, [Range(None, None)], 100, ["email"], lambda s: None))


def test_slices_at_given_times_cover_the_interval_half_open():
    assert search.cut_at(0, None, [50, 10, 0]) == [[Range(0, 10)], [Range(10, 50)], [Range(50, None)]]
    assert search.cut_at(None, 100, [100, 70]) == [[Range(None, 70)], [Range(70, 100)]]
    assert search.cut_at(None, None, []) == [[Range(None, None)]]


def test_headers_are_read_in_any_case_and_odd_digits_are_no_number():
    answers = [(429, {"retry-after": "3"}, ""), (429, {"Retry-After": "\u00b2"}, ""), (200, {}, _page(1))]
    waits = []
    out = search.fetch_outcome(lambda endpoint, payload: answers.pop(0), "", {}, waits.append)
    assert out.page and waits[0] == 3 and out.posts == 3
    assert search.retry_after_seconds("\u00b2") == search.DEFAULT_RETRY_AFTER_S


def _walk_by_hand(folder):
    """Brute force: follow each chain's cursors one request at a time."""
    from tests.oracle import duck

    reqs = duck("SELECT request_id, run_id, slice_id, page_number, after FROM scan_requests", folder)
    logs = duck("""SELECT request_id, post_number, body FROM (SELECT DISTINCT * FROM transport_log)
                   WHERE status BETWEEN 200 AND 299 AND json_valid(body)""", folder)
    last = {}
    for r in logs.sort_values(["request_id", "post_number", "body"]).itertuples():
        last[r.request_id] = r.body
    out = {}
    for (run, sl), g in reqs.groupby(["run_id", "slice_id"]):
        g = g.sort_values("request_id")
        by_after = {}
        for r in g.itertuples():
            if r.after is not None and r.after == r.after and r.after not in by_after:
                by_after[r.after] = r.request_id
        firsts = g[g["page_number"] == 1]
        if firsts.empty:
            out[(run, sl)] = (0, 0, "missing_request")
            continue
        node, visited, records = firsts.iloc[0]["request_id"], set(), 0
        while True:
            visited.add(node)
            body = last.get(node)
            if body is None:
                reason = "no_response"
                break
            page = json.loads(body)
            results = page.get("results") if isinstance(page, dict) else None
            n = len(results) if isinstance(results, list) else 0
            records += n
            paging = page.get("paging") if isinstance(page, dict) else None
            nxt = paging.get("next") if isinstance(paging, dict) else None
            cursor = nxt.get("after") if isinstance(nxt, dict) else None
            if n == 0:
                reason = "empty"
                break
            if isinstance(cursor, (dict, list)) or cursor is None or cursor == "":
                reason = "no_cursor"
                break
            target = by_after.get(str(cursor) if not isinstance(cursor, bool) else json.dumps(cursor))
            if target is None:
                reason = "missing_request"
                break
            if target in visited:
                reason = "cycle"
                break
            node = target
        out[(run, sl)] = (len(visited), records, reason)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_chain_walk_matches_a_walk_by_hand(spark, data_root, folder):
    import os

    tables = os.path.join(data_root, folder)
    want = _walk_by_hand(tables)
    from feedline.sources.tables import load
    got = {(r["run_id"], r["slice_id"]): (r["steps"], r["records"], r["end_reason"])
           for r in X.walk_chains(load(spark, tables, "scan_requests"), load(spark, tables, "transport_log")).collect()}
    assert got == want
