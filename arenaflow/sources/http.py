"""Fetch API requests on the executors, with retries.

Each request is tried up to ``tries`` times; only status 200 is success.
Any other status, or an exception raised by the transport (a connection
error, a timeout), counts as a failed attempt and is followed by a wait of
``wait_s`` seconds, except after the last attempt. Every attempt is
recorded as ``{status, error}``.

Requests are spread over ``concurrency`` partitions, which caps the number
of requests in flight. The responses are written once by the caller: a
fetch is a side effect and must not rerun on every action.
"""

from __future__ import annotations

import datetime as _dt
import time
import urllib.error
import urllib.request

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow.session import ship_with_tasks, shuffle_partitions
from arenaflow.sources.tables import SCHEMAS

RESPONSE_SCHEMA = SCHEMAS["api_responses"]
DEFAULT_TRIES = 3
DEFAULT_WAIT_S = 5.0


class HttpTransport:
    """GET a url; returns ``(status, body text)``. Connection errors raise."""

    def __init__(self, timeout_s: float = 30.0):
        self.timeout_s = timeout_s

    def __call__(self, url: str, attempt: int) -> tuple[int, str | None]:
        try:
            with urllib.request.urlopen(url, timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace") if err.fp else None


class WallClock:
    """Real time: UTC wall clock and real sleeps."""

    def now(self) -> _dt.datetime:
        return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)

    def sleep(self, seconds: float) -> None:
        time.sleep(seconds)


def fetch_one(url: str, transport, clock, tries: int, wait_s: float):
    """Fetch one url: ``(ok, body, attempts, start, end)``."""
    attempts: list[dict] = []
    ok, body = False, None
    start = clock.now()
    for k in range(tries):
        try:
            status, text = transport(url, k)
            attempts.append({"status": int(status), "error": None})
            body = text
            if status == 200:
                ok = True
                break
        except Exception as exc:
            attempts.append({"status": None, "error": f"{type(exc).__name__}: {exc}"})
            body = None
        if k < tries - 1:
            clock.sleep(wait_s)
    return ok, body, attempts, start, clock.now()


def _fetcher(transport, clock, tries: int, wait_s: float):
    def fetch_partition(batches):
        for pdf in batches:
            results = [fetch_one(u, transport, clock, tries, wait_s) for u in pdf["url"]]
            yield pd.DataFrame({
                "job_uid": pdf["job_uid"], "table_name": pdf["table_name"], "parent_id": pdf["parent_id"],
                "url": pdf["url"],
                "ok": [r[0] for r in results], "body": [r[1] for r in results], "attempts": [r[2] for r in results],
                "start_time": [r[3] for r in results], "end_time": [r[4] for r in results],
            })

    return fetch_partition


def fetch_with_retry(requests: DataFrame, job_uid: str, transport=None, clock=None, tries: int = DEFAULT_TRIES,
                     wait_s: float = DEFAULT_WAIT_S, concurrency: int | None = None) -> DataFrame:
    """One response row per request (``table_name, parent_id, url``), fetched on the executors."""
    if tries < 1:
        raise ValueError("tries must be at least 1")
    ship_with_tasks(__name__)
    n = concurrency or shuffle_partitions(requests.sparkSession)
    spread = requests.select(F.lit(job_uid).alias("job_uid"), "table_name", F.col("parent_id").cast("bigint"), "url").repartition(n, "url")
    fn = _fetcher(transport or HttpTransport(), clock or WallClock(), tries, wait_s)
    return spread.mapInPandas(fn, RESPONSE_SCHEMA)
