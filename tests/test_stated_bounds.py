"""Jobs without a single exact answer, checked against brute-force versions."""

import json

import pytest
from pyspark.sql import functions as F

from courtline import queries
from courtline.plans import reports, sql


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_approx_median_within_rank_bound(spark, root):
    active = queries.active_players(spark, root)
    approx = {r.game_season: r for r in reports.approx_median_per(active).collect()}
    exact = {r.game_season: r for r in reports.median_per_by_season(active).collect()}
    assert approx.keys() == exact.keys()
    regular = reports.regular_players(active).filter(F.col("per").isNotNull())
    for season, row in approx.items():
        assert row.players == exact[season].players
        values = sorted(r.per for r in regular.filter(F.col("game_season") == season).collect())
        if not values:
            assert row.median_per is None
            continue
        middle = (len(values) + 1) / 2
        positions = [i + 1 for i, v in enumerate(values) if v == row.median_per]
        assert positions and min(abs(p - middle) for p in positions) <= max(1, 0.01 * len(values))


def test_approx_distinct_players_bound(spark, root):
    current = queries.current_box_scores(spark, root)
    approx = {(r.game_season, r.team_id, r.team_full_name): r.players
              for r in reports.approx_distinct_players(current).collect()}
    exact = {(r.game_season, r.team_id, r.team_full_name): r.n for r in current.groupBy(
        "game_season", "team_id", "team_full_name").agg(F.countDistinct("player_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert approx[k] == n if n < 100 else abs(approx[k] - n) <= 0.05 * n


def test_preview_rows_come_from_current_view(spark, root):
    preview = queries.preview_rows(spark, root)
    assert preview.count() == 5
    current = queries.current_box_scores(spark, root)
    assert preview.exceptAll(current).count() == 0


def test_parse_stat_records_against_python_json(spark, root):
    pages = spark.read.parquet(f"{root}/api_pages.parquet").collect()
    expected = []
    for p in pages:
        if p.page is None or p.status_code != 200 or p.body is None or p.endpoint != "stats":
            continue
        try:
            doc = json.loads(p.body)
        except ValueError:
            continue
        if not isinstance(doc.get("data"), list):
            continue
        for rec in doc["data"]:
            expected.append((p.run_id, p.page, rec.get("id"), rec.get("pts"), rec.get("min"),
                             (rec.get("game") or {}).get("season")))
    got = [(r.run_id, r.page, r.id, r.pts, r.min, r.game.season if r.game else None)
           for r in queries.parse_stat_records(spark, root).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_season_report_sections(spark, root):
    report = queries.season_efficiency_report(spark, root)
    sections = {r.section for r in report.select("section").distinct().collect()}
    assert {"describe", "correlation", "team_vs_league"} <= sections
    assert report.filter("section = 'correlation'").count() == 64
    seasons_with_regulars = queries.median_per_by_season(spark, root).count()
    assert report.filter("section = 'median_per'").count() == 2 * seasons_with_regulars
