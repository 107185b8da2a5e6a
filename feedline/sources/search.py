"""The paginated, cursor-driven contact search as a parallel Spark source, in batches and as a stream.

A search returns contacts sorted ascending by ``lastmodifieddate``, at most
``page_size`` per page, each page pointing to the next through an opaque
``paging.next.after`` cursor.  A cursor chain is serial, so parallelism comes
from slices, one task each.  The service tells how many contacts match a
search, and slices are cut so that each holds about as many (see
:mod:`feedline.sources.ranges`), even when most contacts were modified at once.

Services stop paging at some depth.  A chain that gets there starts again at
the last modified time it has seen, without the contacts already seen at that
instant; an instant with more contacts than that is divided by id.

Every request goes through :func:`fetch_with_retry`: a 429 waits
``Retry-After`` (10 s when missing or unusable) and posts once more within the
same attempt; any other failure (HTTP error, no response, a body that is not
a JSON object) is retried up to three attempts in total with exponential waits
clamped to 2–30 s.  A request that fails for good fails its task; Spark's task
retry replays the slice, and a slice that keeps failing fails the scan, so a
scan never returns a partial result.  A cursor seen twice in one chain also
fails the task, instead of looping.

Reading options of ``spark.read.format("crm_search")``:

* ``since_ms`` (absent means a full load) and ``until_ms`` (absent means up to
  the end): the half-open interval to read; ``slices`` (default 8): about how
  many slices to cut it into, or ``cuts``: at which times;
* ``max_matches``: how many matches of one search the service gives (absent
  means all);
* ``page_size`` (default 100), ``properties`` (comma-separated; the requested
  contact properties by default), ``endpoint``;
* ``transport``: ``module:function`` returning the transport for the given
  options (default: HTTPS with a bearer token read from the executor's
  environment variable named by ``token_env``); ``sleep``: ``module:function``
  used for waits (default ``time.sleep``);
* ``rate_limit_per_s``: the API's request limit shared by all slice tasks;
  each task paces its POSTs to ``floor(limit / slices)`` per second, so the
  tasks together never exceed it.  More slices than the limit are refused.

As a stream, the source polls the service once per trigger.  Its offset is the
time up to which contacts were read; a poll reads ``lookback_ms`` (default 0)
before that again, for contacts that became visible late.  ``now_ms`` sets the
clock of a poll.
"""

from __future__ import annotations

import importlib
import json
import os
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from itertools import groupby

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from feedline.layout import CONTACT_PROPERTIES, MAX_ATTEMPTS, MODIFIED_PROPERTY, PAGE_SIZE
from feedline.sources.ranges import Range, equal_slices, join_ranges

SEARCH_SCHEMA = "slice_id INT, page_number INT, pos INT, id STRING, modified_ms BIGINT, record STRING"
DEFAULT_RETRY_AFTER_S = 10
BACKOFF_MIN_S, BACKOFF_MAX_S = 2, 30
REQUEST_TIMEOUT_S = 30
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_record_text = json.JSONEncoder(ensure_ascii=False).encode

# A transport posts one JSON body and returns (status or None, headers, body text or None).
Transport = Callable[[str, dict], tuple]


class FetchFailed(RuntimeError):
    """A request failed for good after its attempts."""


class RepeatedCursor(RuntimeError):
    """A cursor came back twice in one chain."""


class PagingLimit(RuntimeError):
    """More contacts share their modified time and id than the service gives of one search."""


def retry_after_seconds(value) -> int:
    text = (value or "").strip()
    return int(text) if text.isascii() and text.isdigit() else DEFAULT_RETRY_AFTER_S


def _header(headers: dict | None, name: str):
    """Header names have no case."""
    return next((v for k, v in (headers or {}).items() if k.lower() == name.lower()), None)


def _json_object(body):
    if body is None:
        return None
    try:
        parsed = json.loads(body)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


@dataclass
class FetchOutcome:
    page: dict | None
    attempts: int
    posts: int
    wait_s: float
    status: int | None
    body: str | None


def fetch_outcome(transport: Transport, endpoint: str, payload: dict,
                  sleep: Callable[[float], None] = time.sleep, attempts: int = MAX_ATTEMPTS,
                  before_post: Callable[[], None] | None = None) -> FetchOutcome:
    """Send one request under the rate-limit wait and bounded retry, and say how it went.

    ``before_post`` runs before every POST (a pacer shared by a task's
    requests hooks in here).
    """
    posts, wait_s, status, body = 0, 0.0, None, None

    def send():
        nonlocal posts
        if before_post:
            before_post()
        posts += 1
        return transport(endpoint, payload)

    for attempt in range(1, attempts + 1):
        status, headers, body = send()
        if status == 429:
            w = retry_after_seconds(_header(headers, "Retry-After"))
            wait_s += w
            sleep(w)
            status, headers, body = send()
        page = _json_object(body) if status is not None and 200 <= status < 300 else None
        if page is not None:
            return FetchOutcome(page, attempt, posts, wait_s, status, body)
        if attempt < attempts:
            sleep(min(BACKOFF_MAX_S, max(BACKOFF_MIN_S, 2 ** (attempt - 1))))
    return FetchOutcome(None, attempts, posts, wait_s, status, body)


def fetch_with_retry(transport: Transport, endpoint: str, payload: dict,
                     sleep: Callable[[float], None] = time.sleep, attempts: int = MAX_ATTEMPTS,
                     before_post: Callable[[], None] | None = None) -> dict:
    """POST with the rate-limit wait and bounded retry; returns the decoded page."""
    out = fetch_outcome(transport, endpoint, payload, sleep, attempts, before_post)
    if out.page is None:
        last = f"status {out.status}" if out.status is not None else "no response"
        raise FetchFailed(f"request failed after {attempts} attempts: {last}")
    return out.page


def search_body(filters: list[dict], after: str | None, page_size: int, properties: list[str],
                direction: str = "ASCENDING") -> dict:
    """The search request: properties, limit and sort; filters and cursor only when set."""
    body = {
        "properties": list(properties),
        "limit": page_size,
        "sorts": [{"propertyName": MODIFIED_PROPERTY, "direction": direction}],
    }
    if filters:
        body["filterGroups"] = [{"filters": filters}]
    if after:
        body["after"] = after
    return body


def _modified_ms(record) -> int | None:
    """The record's ``lastmodifieddate`` as epoch ms (floor), or None when missing or unparseable."""
    text = (record.get("properties") or {}).get(MODIFIED_PROPERTY) if isinstance(record, dict) else None
    if not isinstance(text, str):
        return None
    try:
        instant = datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    delta = instant - EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1000 + delta.microseconds // 1000


def count_matches(transport: Transport, endpoint: str, part: Range, sleep: Callable[[float], None] = time.sleep,
                  before_post: Callable[[], None] | None = None) -> int:
    """How many contacts the service holds in a range."""
    page = fetch_with_retry(transport, endpoint, search_body(part.filters(), None, 1, [MODIFIED_PROPERTY]), sleep,
                            before_post=before_post)
    return int(page["total"])


def walk_ranges(transport: Transport, endpoint: str, slice_id: int, ranges: list[Range], page_size: int,
                properties: list[str], sleep: Callable[[float], None] = time.sleep,
                before_post: Callable[[], None] | None = None, depth: int | None = None) -> Iterator[tuple]:
    """Rows ``(slice_id, page_number, pos, id, modified_ms, record)`` of the contacts in a slice's ranges.

    ``depth`` is how many matches of one search the service gives.
    """
    props = list(dict.fromkeys([*properties, MODIFIED_PROPERTY]))
    reach = depth and depth // page_size * page_size
    page_number = 0
    todo: list[tuple[Range, frozenset]] = [(part, frozenset()) for part in reversed(ranges)]

    def divide(part: Range, known: frozenset) -> None:
        halves = part.halves()
        if halves is None:
            raise PagingLimit(f"over {reach} contacts of {part} can't be told apart")
        todo.extend((half, known) for half in reversed(halves))

    while todo:
        part, known = todo.pop()  # ``known`` are ids already read at the range's first instant
        # Contacts without a modified time match no filter; only an open range without filters brings them.
        filters = [] if part.lo_ms is None else part.filters()
        cursors: set[str] = set()
        after, read, last, at_last = None, 0, part.lo_ms, set(known)
        while True:
            page_number += 1
            page = fetch_with_retry(transport, endpoint, search_body(filters, after, page_size, props), sleep,
                                    before_post=before_post)
            results = page.get("results")
            if not isinstance(results, list) or not results:
                break
            if reach and after is None and part.one_instant and (page.get("total") or 0) > reach:
                divide(part, known)
                break
            ended = False
            for pos, record in enumerate(results):
                modified = _modified_ms(record)
                if part.hi_ms is not None and modified is not None and modified >= part.hi_ms:
                    ended = True
                    break
                rid = record.get("id") if isinstance(record, dict) else None
                rid = None if rid is None else str(rid)
                if modified is not None and modified != last:
                    last, at_last = modified, set()
                at_last.add(rid)
                if modified != part.lo_ms or rid not in known:
                    yield slice_id, page_number, pos, rid, modified, _record_text(record)
            cursor = ((page.get("paging") or {}).get("next") or {}).get("after")
            if ended or cursor is None or cursor == "":
                break
            if cursor in cursors:
                raise RepeatedCursor(f"cursor {cursor!r} repeated in slice {slice_id}")
            cursors.add(cursor)
            after = cursor
            read += len(results)
            if reach and read >= reach:
                if last is None:
                    raise PagingLimit(f"over {reach} contacts have no modified time")
                if part.one_instant:
                    divide(part, frozenset(at_last))
                elif last != part.lo_ms:
                    todo.append((replace(part, lo_ms=last), frozenset(at_last)))
                else:
                    if part.hi_ms is None or last + 1 < part.hi_ms:
                        todo.append((replace(part, lo_ms=last + 1), frozenset()))
                    todo.append((replace(part, hi_ms=last + 1), frozenset(at_last)))
                break


def http_transport(options: dict) -> Transport:
    """HTTPS JSON POST with a bearer token from the executor's environment."""
    import urllib.error
    import urllib.request

    token = os.environ.get(options.get("token_env", "CRM_API_TOKEN"), "")

    def post(endpoint: str, payload: dict):
        req = urllib.request.Request(endpoint, data=json.dumps(payload).encode(), method="POST", headers={
            "Authorization": f"Bearer {token}", "Content-Type": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=REQUEST_TIMEOUT_S) as resp:
                return resp.status, dict(resp.headers), resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, dict(err.headers or {}), err.read().decode("utf-8", "replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, {}, None

    return post


def _named(spec: str):
    module, _, attr = spec.partition(":")
    return getattr(importlib.import_module(module), attr)


def load_transport(options: dict) -> Transport:
    spec = options.get("transport")
    return _named(spec)(options) if spec else http_transport(options)


def load_sleep(options: dict) -> Callable[[float], None]:
    spec = options.get("sleep")
    return _named(spec) if spec else time.sleep


def cut_at(since_ms: int | None, until_ms: int | None, cuts: list[int]) -> list[list[Range]]:
    """Half-open slices ``[since, until)`` between given times; an end that is None is open."""
    inner = sorted({c for c in cuts if (since_ms is None or c > since_ms) and (until_ms is None or c < until_ms)})
    edges = [since_ms, *inner, until_ms]
    return [[Range(lo, hi)] for lo, hi in zip(edges, edges[1:])]


@dataclass
class SliceTask(InputPartition):
    slice_id: int
    ranges: list[Range]
    slices: int


class Searcher:
    """Plans and reads slices of one service; its options are those of the source."""

    def __init__(self, options: dict):
        self.options = dict(options)

    def _number(self, name: str) -> int | None:
        return int(self.options[name]) if self.options.get(name) else None

    def plan(self, since: int | None, until: int | None) -> list[SliceTask]:
        o = self.options
        slices = cut_at(since, until, [int(c) for c in o["cuts"].split(",")]) if o.get("cuts") else self._equal(since, until)
        if o.get("rate_limit_per_s") and len(slices) > int(o["rate_limit_per_s"]):
            raise ValueError(f"{len(slices)} slices can't share a limit of {o['rate_limit_per_s']} requests per second")
        return [SliceTask(i, ranges, len(slices)) for i, ranges in enumerate(slices)]

    def _equal(self, since: int | None, until: int | None) -> list[list[Range]]:
        o, slices = self.options, self._number("slices") or 8
        low = self._outermost("ASCENDING") if since is None else since
        high = until
        if until is None:
            last = self._outermost("DESCENDING")
            high = None if last is None else last + 1
        if slices == 1 or low is None or high is None or low >= high:
            return [[Range(since, until)]]
        transport, sleep = load_transport(o), load_sleep(o)
        found = equal_slices(lambda part: count_matches(transport, o.get("endpoint", ""), part, sleep), Range(low, high),
                             slices, self._number("page_size") or PAGE_SIZE)
        # What lies outside the times known so far belongs to the first and last slice.
        if since is None:
            found[0] = join_ranges([Range(None, low), *found[0]])
        if until is None:
            found[-1] = join_ranges([*found[-1], Range(high, None)])
        return found

    def _outermost(self, direction: str) -> int | None:
        """Modified time of the first contact that has one, in the order of ``direction``."""
        o = self.options
        body = search_body([], None, self._number("page_size") or PAGE_SIZE, [MODIFIED_PROPERTY], direction)
        page = fetch_with_retry(load_transport(o), o.get("endpoint", ""), body, load_sleep(o))
        return next((m for m in map(_modified_ms, page.get("results") or []) if m is not None), None)

    def read_slice(self, partition: SliceTask):
        """One Arrow batch per page."""
        import pyarrow as pa

        o = self.options
        props = o["properties"].split(",") if o.get("properties") else CONTACT_PROPERTIES
        sleep, pacer = load_sleep(o), None
        if o.get("rate_limit_per_s"):
            from feedline.sources.fetch import Pacer

            pacer = Pacer(int(o["rate_limit_per_s"]) // partition.slices, sleep=sleep)
        rows = walk_ranges(load_transport(o), o.get("endpoint", ""), partition.slice_id, partition.ranges,
                           self._number("page_size") or PAGE_SIZE, props, sleep, pacer, self._number("max_matches"))
        types = [pa.int32(), pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.string()]
        names = ["slice_id", "page_number", "pos", "id", "modified_ms", "record"]
        for _, page in groupby(rows, key=lambda row: row[1]):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*page), types)], names)


class SearchReader(Searcher, DataSourceReader):
    def partitions(self):
        return self.plan(self._number("since_ms"), self._number("until_ms"))

    def read(self, partition: SliceTask):
        return self.read_slice(partition)


class SearchStreamReader(Searcher, DataSourceStreamReader):
    """One poll per trigger; the offset is the time up to which contacts were read."""

    def initialOffset(self) -> dict:
        return {"until_ms": self._number("since_ms")}

    def latestOffset(self) -> dict:
        return {"until_ms": self._number("now_ms") or time.time_ns() // 1_000_000}

    def partitions(self, start: dict, end: dict):
        since = start["until_ms"]
        return self.plan(None if since is None else since - (self._number("lookback_ms") or 0), end["until_ms"])

    def read(self, partition: SliceTask):
        return self.read_slice(partition)


class SearchSource(DataSource):
    """``spark.read.format("crm_search")``: contacts modified since a watermark, read in parallel slices."""

    @classmethod
    def name(cls) -> str:
        return "crm_search"

    def schema(self) -> str:
        return SEARCH_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return SearchReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return SearchStreamReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(SearchSource)


def batches(spark, **options) -> Callable:
    """Batch provider for runs: the contacts modified in ``[since_ms, until_ms)``, read from the service.

    ``options`` are those of the source; a null ``since_ms`` is a full load.
    """
    register(spark)

    def provide(since_ms: int | None, until_ms: int):
        reader = spark.read.format("crm_search").options(**options).option("until_ms", until_ms)
        if since_ms is not None:
            reader = reader.option("since_ms", since_ms)
        return reader.load().select("id", "modified_ms", "record")

    return provide
