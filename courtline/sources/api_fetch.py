"""Paging through the statistics API from executors, within a request budget.

A run first probes the page count; ``plan_requests`` turns each probed run
into one request row per page with ``sequence`` and ``explode``, so the page
list is built on the executors, not in a driver loop. ``fetch_pages`` spreads
the requests over ``partitions`` tasks with ``mapInPandas``; each task paces
its requests to its share of the global budget (requests per minute divided
by the number of tasks), retries rate-limit and server errors with backoff up
to ``max_attempts``, and emits one response row per request in the shape of
the landed ``api_pages`` table. A task that is retried after an executor loss
re-fetches only its own pages.

``replay_pages`` answers requests from recorded responses instead, with joins,
for runs that must be reproduced without network access.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.plans.bronze import parse_envelopes

RESPONSE_SCHEMA = (
    "run_id bigint, endpoint string, season bigint, page bigint, per_page bigint, "
    "requested_at timestamp, status_code int, body string, attempts int"
)
RETRYABLE = {429, 500, 502, 503, 504}

Fetcher = Callable[[str, "int | None", int, int], tuple[int, "str | None"]]


class HttpFetcher:
    """GET ``<base>/<endpoint>?per_page=..&page=..[&seasons[]=..]``; returns (status, body)."""

    def __init__(self, base_url: str, timeout: float = 30.0):
        self.base_url = base_url.rstrip("/")
        self.timeout = timeout

    def __call__(self, endpoint: str, season, page: int, per_page: int):
        url = f"{self.base_url}/{endpoint}?per_page={per_page}&page={page}"
        if season is not None:
            url += f"&seasons[]={season}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace") if err.fp else None
        except (urllib.error.URLError, TimeoutError):
            return 503, None


def plan_requests(probes: DataFrame, first_page: int = 1) -> DataFrame:
    """One request row per page of each probed run, from ``first_page`` to the announced count.

    ``probes`` holds one probe response per run (``page`` NULL): its body
    announces ``meta.total_pages``. Runs whose probe did not parse plan nothing.
    """
    probed = parse_envelopes(probes).select(
        "run_id", "endpoint", "season", "per_page", F.col("doc.meta.total_pages").alias("total_pages")
    )
    return probed.filter(F.col("total_pages") >= F.lit(first_page)).select(
        "run_id", "endpoint", "season",
        F.explode(F.sequence(F.lit(first_page).cast("bigint"), F.col("total_pages"))).alias("page"),
        "per_page",
    )


def fetch_pages(
    requests: DataFrame,
    fetcher: Fetcher,
    *,
    requests_per_minute: float = 60.0,
    max_attempts: int = 3,
    backoff_seconds: float = 1.0,
    partitions: int | None = None,
) -> DataFrame:
    """Fetch every requested page on the executors; one response row per request."""
    tasks = partitions or requests.sparkSession.sparkContext.defaultParallelism
    interval = 60.0 * tasks / requests_per_minute if requests_per_minute > 0 else 0.0

    def run(batches):
        last = 0.0
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                season = None if pd.isna(r.season) else int(r.season)
                status, body, attempts = None, None, 0
                while attempts < max_attempts:
                    wait = last + interval - time.monotonic()
                    if wait > 0:
                        time.sleep(wait)
                    last = time.monotonic()
                    attempts += 1
                    requested_at = datetime.now(timezone.utc)
                    status, body = fetcher(r.endpoint, season, int(r.page), int(r.per_page))
                    if status not in RETRYABLE:
                        break
                    time.sleep(backoff_seconds * 2 ** (attempts - 1))
                out.append((r.run_id, r.endpoint, season, r.page, r.per_page, requested_at, status, body, attempts))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in RESPONSE_SCHEMA.split(", ")])

    return requests.repartition(tasks).mapInPandas(run, RESPONSE_SCHEMA)


def replay_pages(requests: DataFrame, recorded: DataFrame) -> DataFrame:
    """Answer requests from recorded responses: the first recorded success per page, if any.

    A page whose recordings all failed returns its last recorded failure and
    counts every recorded try as an attempt; a page
    never recorded returns status 404.
    """
    keyed = recorded.filter(F.col("page").isNotNull()).withColumn(
        "_ok", (F.col("status_code") == 200).cast("int")
    )
    best = keyed.groupBy("run_id", "page").agg(
        F.max_by(F.struct("requested_at", "status_code", "body"), F.struct("_ok", "requested_at")).alias("r"),
        F.count(F.lit(1)).alias("_tries"),
    )
    joined = requests.join(best, ["run_id", "page"], "left")
    return joined.select(
        "run_id", "endpoint", "season", "page", "per_page",
        F.col("r.requested_at").alias("requested_at"),
        F.coalesce(F.col("r.status_code"), F.lit(404)).alias("status_code"),
        F.col("r.body").alias("body"),
        F.coalesce(F.col("_tries"), F.lit(1)).cast("int").alias("attempts"),
    )
