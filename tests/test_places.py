"""Rows of a stored table are chosen by keys, and only keys are shuffled for it."""

from boxscores import golden
from courtline.plans import silver
from courtline.plans.history import HistoryTable


def test_a_load_finds_new_versions_by_their_keys(spark, tmp_path, monkeypatch):
    lines, snapshots = golden(spark)
    shuffled, find = [], silver.first_delivery

    def first_delivery(rows):
        shuffled.append(set(rows.columns))
        return find(rows)

    monkeypatch.setattr(silver, "first_delivery", first_delivery)
    table = HistoryTable(spark, str(tmp_path / "history"))
    table.load_files(lines, snapshots)
    assert len(shuffled) == 1 and not shuffled[0] & {"pts", "player_last_name", "game_date"}
    want = find(silver.accepted_rows(silver.hashed_batches(lines, snapshots))).select(*silver.HISTORY_NAMES)
    assert table.read().count() == want.count() == 6 and table.read().exceptAll(want).count() == 0
