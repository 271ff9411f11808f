"""Landing paged API responses: landable pages, failures, reports and inferred fields.

The responses are made up for the test, including the broken ones.
"""

import json
from datetime import datetime, timezone

import pytest

from courtline.operators.flatten import ColumnNameClash
from courtline.plans import bronze, ingest
from boxscores import player_record, snapshots_df

SCHEMA = ("run_id bigint, endpoint string, season bigint, page bigint, per_page bigint, "
          "requested_at timestamp, status_code int, body string")


def at(sec):
    return datetime(2024, 1, 8, 23, 59, sec, tzinfo=timezone.utc)


def page(records, total=3):
    return json.dumps({"data": records, "meta": {"total_pages": total}})


REC = {"id": 1, "pts": 5, "min": " 12 ", "game": {"id": 7, "season": 2023}}


@pytest.fixture
def pages(spark):
    rows = [
        (1, "stats", 2023, None, 100, at(0), 200, page([REC])),
        (1, "stats", 2023, 0, 100, at(1), 200, page([REC])),
        (1, "stats", 2023, 1, 100, at(2), 200, page([REC, {"pts": 3, "id": 2, "plus_minus": -4}])),
        (1, "stats", 2023, 2, 100, at(3), 429, "<html>Too Many Requests</html>"),
        (1, "stats", 2023, 3, 100, at(4), 200, page([REC])[:25]),
        (2, "players", None, None, 100, at(5), 503, None),
        (2, "players", None, 1, 100, at(6), 200, page([{"id": 10, "first_name": "Ann", "team": None}], 1)),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_failed_pages(pages):
    got = sorted((r.run_id, r.page, r.reason) for r in bronze.failed_pages(pages).collect())
    assert got == [(1, 2, "http"), (1, 3, "unparsable"), (2, None, "http")]


def test_page_report(pages):
    rows = {r.run_id: r for r in bronze.page_fetch_report(pages).collect()}
    r1 = rows[1]
    assert (r1.total_pages, r1.pages_requested, r1.pages_ok, r1.pages_failed, r1.records) == (3, 4, 2, 2, 3)
    assert r1.missing_pages == [2, 3]
    assert rows[2].total_pages is None and rows[2].missing_pages == []


def test_landed_records_and_snapshot_names(spark, pages, tmp_path):
    records, failures = bronze.land_api_snapshots(pages, str(tmp_path / "bronze"))
    got = sorted((r.run_id, r.page, r.position, r.record_id, r.snapshot) for r in records.collect())
    assert got == [
        (1, 0, 0, 1, "stats-season2023-20240108.json"),
        (1, 1, 0, 1, "stats-season2023-20240108.json"),
        (1, 1, 1, 2, "stats-season2023-20240108.json"),
        (2, 1, 0, 10, "players-20240108.json"),
    ]
    assert failures.count() == 3
    written = spark.read.json(str(tmp_path / "bronze"))
    assert written.count() == 4
    bronze.land_api_snapshots(pages, str(tmp_path / "bronze"))
    assert spark.read.json(str(tmp_path / "bronze")).count() == 4


def test_declared_parse_keeps_text_and_ignores_extras(pages):
    rows = sorted(bronze.parse_stat_records(pages).collect(), key=lambda r: (r.page, r.id))
    assert rows[0].min == " 12 " and rows[0].game.id == 7 and rows[0].player is None
    assert "plus_minus" not in bronze.parse_stat_records(pages).columns
    players = bronze.parse_player_records(pages).collect()
    assert players[0].first_name == "Ann" and players[0].team is None


def test_inferred_union_keeps_added_field(spark, pages, tmp_path):
    out = bronze.union_inferred_records(pages, str(tmp_path / "inferred"))
    assert out.columns[-1] == "plus_minus"
    got = sorted((r.id, r.plus_minus) for r in out.collect())
    assert got == [(1, None), (1, None), (2, -4)]


def test_inferred_union_rejects_case_clash(spark, tmp_path):
    rows = [(1, "stats", 2023, 1, 100, at(1), 200, page([{"id": 1, "PTS": 3}]))]
    pages = spark.createDataFrame(rows, SCHEMA)
    with pytest.raises(ColumnNameClash):
        bronze.union_inferred_records(pages, str(tmp_path / "inferred"))


def test_route_landing_files(spark):
    listing = spark.createDataFrame(
        [
            ("landing/stats-season2023-20240108-f0.json", "stats-season2023-20240108-f0.json", 1, at(0)),
            ("landing/players-20240108-f0.json.tmp", "players-20240108-f0.json.tmp", 1, at(0)),
            ("landing/stats-season2022-20240108-f0.JSON", "stats-season2022-20240108-f0.JSON", 1, at(0)),
            ("landing/sub/stats-season2023-20240108-f0.json", "stats-season2023-20240108-f0.json", 1, at(0)),
            ("landing/season-player.json", "season-player.json", 1, at(0)),
            ("landing/sub/", None, 0, at(0)),
        ],
        "path string, file_name string, size_bytes bigint, modified_at timestamp",
    )
    got = sorted((r.file_name, r.dataset) for r in bronze.route_landing_files(listing).collect())
    assert got == [
        ("players-20240108-f0.json.tmp", "players"),
        ("season-player.json", "players"),
        ("season-player.json", "stats"),
        ("stats-season2023-20240108-f0.json", "stats"),
    ]


@pytest.mark.parametrize("rest", [" trailing", "}", "]", "]}", ", {}", '] , "x": 1}'])
def test_text_after_the_json_makes_a_page_unparsable(spark, rest):
    rows = [(1, "stats", 2023, 1, 100, at(0), 200, page([REC]) + rest), (1, "stats", 2023, 2, 100, at(0), 200, page([REC]) + " \n")]
    failed = bronze.failed_pages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.page, r.reason) for r in failed] == [(1, "unparsable")]


def test_the_last_run_of_a_day_replaces_its_snapshot(spark, tmp_path):
    rows = [
        (1, "stats", 2023, 1, 100, at(0), 200, page([{"id": 1}, {"id": 2}])),
        (2, "stats", 2023, 1, 100, at(9), 200, page([{"id": 1}, {"id": 2}, {"id": 3}])),
        (2, "stats", 2023, 2, 100, at(9), 500, None),
    ]
    root = str(tmp_path / "raw")
    records, _failed = bronze.land_api_snapshots(spark.createDataFrame(rows, SCHEMA), root)
    assert records.count() == 5
    assert sorted(json.loads(r.value)["id"] for r in spark.read.text(f"{root}/dataset=stats").collect()) == [1, 2, 3]
    assert [r.page for r in spark.read.parquet(f"{root}/_failed_pages").collect()] == [2]


def test_convertible_values_and_added_nested_fields_are_kept(spark, tmp_path):
    record = {"id": "12", "ast": 3.0, "reb": 3.5, "fg_pct": "0.5", "min": 7, "game": {"id": 7, "arena": "Hall"}, "team": None}
    one_page = spark.createDataFrame([(1, "stats", 2023, 1, 100, at(0), 200, page([record]))], SCHEMA)
    row = bronze.parse_stat_records(one_page).first()
    assert (row.id, row.ast, row.reb, row.fg_pct, row["min"], row.game.id, row.team) == (12, 3, None, 0.5, "7", 7, None)
    united = bronze.union_inferred_records(one_page, str(tmp_path / "records")).first()
    assert united.game.arena == "Hall" and united.game.id == 7 and united.plus_minus is None and united.ast == 3


def test_a_failed_rerun_keeps_the_snapshot_of_the_day(spark, tmp_path):
    rows = [(1, "stats", 2023, 1, 100, at(0), 200, page([{"id": 1}])), (2, "stats", 2023, 1, 100, at(9), 500, None)]
    root = str(tmp_path / "raw")
    bronze.land_api_snapshots(spark.createDataFrame(rows, SCHEMA), root)
    assert [r.id for r in bronze.read_snapshots(spark, root).collect()] == [1]
    bronze.land_api_snapshots(spark.createDataFrame(rows[1:], SCHEMA), root)
    assert [r.id for r in bronze.read_snapshots(spark, root).collect()] == [1]


@pytest.mark.parametrize("body", ["{'data': []}", '{"data": [NaN]}', '{"data": [Infinity]}'])
def test_bodies_that_are_no_json_are_unparsable(spark, body):
    failed = bronze.failed_pages(spark.createDataFrame([(1, "stats", 2023, 1, 100, at(0), 200, body)], SCHEMA)).collect()
    assert [r.reason for r in failed] == ["unparsable"]


def test_landed_files_are_read_like_pages(spark, pages, tmp_path):
    root = str(tmp_path / "raw")
    bronze.land_api_snapshots(pages, root)
    read = bronze.read_snapshots(spark, root)
    want = bronze.parse_stat_records(pages).drop("run_id", "page")
    assert read.select(*want.columns).exceptAll(want).count() == 0 and want.exceptAll(read.select(*want.columns)).count() == 0
    assert {(r.source_file, r.landed_at.second) for r in read.collect()} == {("stats-season2023-20240108.json", 4)}


def test_landing_to_history_from_files(spark, tmp_path):
    record = lambda number, pts: {"id": number, "pts": pts, "min": "20", "game": {"id": number, "season": 2023}, "player": {"id": 10}, "team": {"id": 1}}
    rows = [
        (1, "stats", 2023, 0, 100, at(1), 200, page([record(1, 5)])),
        (1, "stats", 2023, 1, 100, at(2), 200, page([record(1, 5), record(2, 6)])),
        (1, "stats", 2023, 2, 100, at(3), 503, None),
        (2, "stats", 2021, 1, 100, at(4), 200, page([record(3, 1), record(3, 2)])),  # one id, two versions: rejected
    ]
    players = snapshots_df(spark, [player_record(10, 2, "p.json", datetime(2024, 2, 1, tzinfo=timezone.utc))])
    landing, history = str(tmp_path / "raw"), str(tmp_path / "history")
    for _ in range(2):
        table = ingest.ingest_api_history(spark.createDataFrame(rows, SCHEMA), players, landing, history)
        assert sorted((r.id, r.pts, r.team_full_name_current, r.ingestion_date.second) for r in table.read().collect()) == [
            ("1", 5, "Beta Town Bears", 3), ("2", 6, "Beta Town Bears", 3)]
        assert {r.source_file: r.accepted for r in table.ledger().collect()} == {
            "stats-season2023-20240108.json": True, "stats-season2021-20240108.json": False}
    later = [(3, "stats", 2023, 1, 100, at(9), 200, page([record(1, 5), record(2, 7), record(4, 1)]))]
    table = ingest.ingest_api_history(spark.createDataFrame(later, SCHEMA), players, landing, history)
    assert sorted((r.id, r.pts) for r in table.read().collect()) == [("1", 5), ("2", 6), ("2", 7), ("4", 1)]
