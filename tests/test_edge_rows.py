"""Hand-made rows with results worked out by hand."""

from pyspark.sql import functions as F

from courtline import session
from courtline.functions.columns import minutes_played
from courtline.sources import storage
from courtline.sources.tables import stat_lines


def test_minutes_are_cut_not_rounded(spark):
    texts = ["34.9999999999", "34.5", "12", ".5", "-.5", "00", "", "34:12", None, " 7. "]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, min string")
    got = [r[0] for r in rows.orderBy("k").select(minutes_played("min")).collect()]
    assert got == [34, 34, 12, 0, 0, 0, None, None, None, 7]


def test_merges_write_into_a_table_created_without_rows(spark, tmp_path):
    rows = spark.createDataFrame([("a", 2023, 1), ("b", 2023, 2)], "source_key string, game_season long, v int")
    for name, merge in (
        ("append", lambda path, df: storage.append_new(spark, path, df, key="source_key")),
        ("upsert", lambda path, df: storage.upsert(spark, path, df)),
    ):
        path = str(tmp_path / name)
        merge(path, rows.limit(0))
        merge(path, rows)
        merge(path, rows)
        assert sorted(r.source_key for r in spark.read.parquet(path).collect()) == ["a", "b"]


def test_scans_are_not_shuffled(spark, data_dir):
    rows = stat_lines(spark, f"{data_dir}/sf0.001").where(F.col("min") == "")
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()


def test_work_folder_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert session.new_work_path(spark, "x").startswith(f"{configured}/courtline/x-")
