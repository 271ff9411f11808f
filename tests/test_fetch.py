"""Fetching planned pages on executors, with retries, against an in-process fake API.

The API and its responses are made up for the test.
"""

import json

from pyspark.sql import functions as F

from courtline.sources.api_fetch import fetch_pages, plan_requests, replay_pages

SCHEMA = ("run_id bigint, endpoint string, season bigint, page bigint, per_page bigint, "
          "requested_at timestamp, status_code int, body string")


class FlakyApi:
    """Page 2 is rate limited on the first try of every task; other pages succeed."""

    def __init__(self):
        self.seen = set()

    def __call__(self, endpoint, season, page, per_page):
        if page == 2 and (endpoint, page) not in self.seen:
            self.seen.add((endpoint, page))
            return 429, "<html>slow down</html>"
        return 200, json.dumps({"data": [{"id": page * 100 + i} for i in range(per_page)]})


def probes(spark):
    return spark.createDataFrame(
        [(1, "stats", 2023, None, 2, None, 200, json.dumps({"data": [], "meta": {"total_pages": 3}}))], SCHEMA
    )


def test_plan_and_fetch_with_retry(spark):
    requests = plan_requests(probes(spark))
    assert sorted(r.page for r in requests.collect()) == [1, 2, 3]
    out = fetch_pages(requests, FlakyApi(), requests_per_minute=6000, backoff_seconds=0.01, partitions=2)
    rows = {r.page: r for r in out.collect()}
    assert all(r.status_code == 200 for r in rows.values())
    assert rows[2].attempts == 2 and rows[1].attempts == 1


def test_replay_prefers_recorded_success(spark):
    recorded = spark.createDataFrame(
        [
            (1, "stats", 2023, 1, 2, None, 503, None),
            (1, "stats", 2023, 1, 2, None, 200, '{"data": []}'),
            (1, "stats", 2023, 2, 2, None, 429, "<html></html>"),
        ],
        SCHEMA,
    ).withColumn("requested_at", F.current_timestamp())
    out = {r.page: r for r in replay_pages(plan_requests(probes(spark)), recorded).collect()}
    assert out[1].status_code == 200 and out[1].attempts == 2
    assert out[2].status_code == 429 and out[3].status_code == 404
