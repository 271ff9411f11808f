"""Upsert and insert-new merges on season-partitioned Parquet tables."""

import pytest
from pyspark.sql import functions as F
from courtline.sources import storage


def rows(spark, data):
    return spark.createDataFrame(data, "source_key string, v int, game_season int")


def read(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path).select("source_key", "v", "game_season").collect())


def test_upsert_replaces_inserts_and_keeps(spark, tmp_path):
    path = str(tmp_path / "t")
    storage.upsert(spark, path, rows(spark, [("a|1", 1, 1), ("b|1", 2, 1), ("c|2", 3, 2)]))
    storage.upsert(spark, path, rows(spark, [("a|1", 10, 1), ("d|1", 4, 1)]))
    assert read(spark, path) == [("a|1", 10, 1), ("b|1", 2, 1), ("c|2", 3, 2), ("d|1", 4, 1)]
    storage.upsert(spark, path, rows(spark, [("a|1", 10, 1), ("d|1", 4, 1)]))
    assert read(spark, path) == [("a|1", 10, 1), ("b|1", 2, 1), ("c|2", 3, 2), ("d|1", 4, 1)]


def test_upsert_leaves_other_seasons_untouched(spark, tmp_path):
    path = str(tmp_path / "t")
    storage.upsert(spark, path, rows(spark, [("a|1", 1, 1), ("c|2", 3, 2)]))
    season2 = sorted(p.name for p in (tmp_path / "t" / "game_season=2").iterdir())
    storage.upsert(spark, path, rows(spark, [("a|1", 5, 1)]))
    assert sorted(p.name for p in (tmp_path / "t" / "game_season=2").iterdir()) == season2


def test_append_new_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "h")
    src = spark.createDataFrame([("h1", 1), ("h2", 1)], "hashed string, game_season int")
    first, _ = storage.append_new(spark, path, src)
    more = spark.createDataFrame([("h2", 1), ("h3", 2)], "hashed string, game_season int")
    second, _ = storage.append_new(spark, path, more)
    third, _ = storage.append_new(spark, path, more)
    assert (first.inserted, second.inserted, third.inserted) == (2, 1, 0)
    assert sorted(r.hashed for r in spark.read.parquet(path).collect()) == ["h1", "h2", "h3"]


def test_in_partitions_matches_null(spark):
    df = spark.createDataFrame([(1,), (None,), (2,)], "game_season int")
    assert df.filter(storage.in_partitions("game_season", [None, 2])).count() == 2
