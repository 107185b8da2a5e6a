"""Sending a table of search requests in parallel under one shared rate limit.

The API allows ``limit_per_s`` requests per second for all callers together.
Requests are spread over at most ``tasks`` tasks, and each task paces its
POSTs to ``floor(limit_per_s / tasks)`` per second, evenly spaced: any
one-second window then holds at most that many POSTs of a task, so all tasks
together never exceed the limit, whenever each of them starts.  Retries and
re-POSTs after a 429 go through the same pacer.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.sources import search

RESPONSE_SCHEMA = (
    "request_id STRING, task INT, outcome STRING, attempts INT, posts INT, wait_s DOUBLE, status INT, "
    "first_post_s DOUBLE, body STRING"
)


class Pacer:
    """Evenly spaced POSTs: at most ``per_second`` in any one-second window."""

    def __init__(self, per_second: int, clock: Callable[[], float] = time.monotonic,
                 sleep: Callable[[float], None] = time.sleep):
        if per_second < 1:
            raise ValueError("a task needs a budget of at least one request per second")
        self.spacing = 1.0 / per_second
        self.clock, self.sleep = clock, sleep
        self.next_at: float | None = None
        self.sent: list[float] = []

    def __call__(self) -> None:
        now = self.clock()
        if self.next_at is not None and now < self.next_at:
            self.sleep(self.next_at - now)
            now = self.clock()
        self.sent.append(now)
        self.next_at = now + self.spacing


def task_budget(limit_per_s: int, tasks: int) -> tuple[int, int]:
    """(tasks, requests per second per task) so that all tasks together stay within the limit."""
    tasks = max(1, min(tasks, limit_per_s))
    return tasks, limit_per_s // tasks


def fetch_requests(requests: DataFrame, limit_per_s: int, tasks: int, options: dict,
                   clock_spec: str | None = None) -> DataFrame:
    """Responses for ``(request_id, body)`` rows, sent under the shared rate limit.

    ``options`` choose the transport and the sleep function as for the
    search source (``transport``, ``sleep``, ``endpoint``); ``clock_spec``
    (``module:function`` returning a clock) replaces the monotonic clock.
    """
    tasks, per_task = task_budget(limit_per_s, tasks)
    opts = dict(options)

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import json

        from pyspark import TaskContext

        transport = search.load_transport(opts)
        sleep = search.load_sleep(opts)
        clock = search._named(clock_spec)(opts) if clock_spec else time.monotonic
        task = TaskContext.get().partitionId() if TaskContext.get() else 0
        if clock_spec and hasattr(clock, "attach"):
            sleep = clock.attach(sleep)
        pacer = Pacer(per_task, clock, sleep)
        for pdf in batches:
            out = []
            for rid, body in zip(pdf["request_id"], pdf["body"]):
                first = len(pacer.sent)
                res = search.fetch_outcome(transport, opts.get("endpoint", ""), json.loads(body), sleep,
                                           before_post=pacer)
                outcome = "ok" if res.page is not None else "error"
                out.append((rid, task, outcome, res.attempts, res.posts, res.wait_s, res.status,
                            pacer.sent[first] if len(pacer.sent) > first else None, res.body))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in RESPONSE_SCHEMA.split(", ")])

    ready = requests.where(F.col("body").isNotNull()).select("request_id", "body")
    return ready.repartition(tasks, "request_id").mapInPandas(send, RESPONSE_SCHEMA)
