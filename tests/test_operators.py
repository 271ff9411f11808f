"""Flattening, minutes parsing, fingerprints and statistics on rows built here."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.columns import minutes_played
from courtline.operators import nearest
from courtline.operators.flatten import ColumnNameClash, flatten
from courtline.operators.stats import correlation_matrix, describe
from courtline.plans.silver import fingerprint


def test_flatten_any_depth_keeps_rows_and_arrays(spark):
    schema = T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("a", T.StructType([
            T.StructField("b", T.LongType()),
            T.StructField("c", T.StructType([T.StructField("d", T.StringType())])),
        ])),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ])
    df = spark.createDataFrame([(1, (2, ("x",)), ["p"]), (2, None, None), (2, None, None)], schema)
    out = flatten(df)
    assert out.columns == ["id", "a_b", "a_c_d", "tags"]
    assert out.count() == 3
    rows = sorted(out.collect(), key=lambda r: (r.id, r.a_b is None))
    assert rows[0].a_c_d == "x" and rows[0].tags == ["p"]
    assert rows[1].a_b is None and rows[1].a_c_d is None


def test_flatten_rejects_name_clash(spark):
    schema = T.StructType([
        T.StructField("a_b", T.LongType()),
        T.StructField("a", T.StructType([T.StructField("b", T.LongType())])),
    ])
    df = spark.createDataFrame([(1, (2,))], schema)
    with pytest.raises(ColumnNameClash):
        flatten(df)


def test_flatten_handles_dotted_names(spark):
    schema = T.StructType([T.StructField("x.y", T.StructType([T.StructField("z", T.LongType())]))])
    out = flatten(spark.createDataFrame([((5,),)], schema))
    assert out.columns == ["x.y_z"] and out.collect()[0][0] == 5


@pytest.mark.parametrize(
    "text, expected",
    [("34", 34), (" 7 ", 7), ("34.5", 34), ("00", 0), ("", None), ("0:00", None), ("34:12", None),
     (None, None), ("12.", 12), (".5", 0), ("abc", None), ("99999999999", None)],
)
def test_minutes_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "m string")
    assert df.select(minutes_played("m")).collect()[0][0] == expected


def test_fingerprint_skips_nulls_and_formats_values(spark):
    df = spark.createDataFrame([("a", None, "b")], "x string, y string, z string")
    got = df.select(fingerprint(["x", "y", "z"])).collect()[0][0]
    import hashlib

    assert got == hashlib.sha256(b"a|b").hexdigest()
    dec = spark.sql("select cast(0.5 as decimal(5,2)) d, true b, 12 i")
    got = dec.select(fingerprint(["d", "b", "i"])).collect()[0][0]
    assert got == hashlib.sha256(b"0.50|true|12").hexdigest()


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, None)], "x double, c double, y double")
    rows = {(r.x, r.y): r for r in correlation_matrix(df, ["x", "c", "y"]).collect()}
    assert len(rows) == 9
    assert rows[("x", "c")].r is None and rows[("c", "c")].r is None
    assert rows[("x", "y")].n == 2 and rows[("x", "y")].r == pytest.approx(1.0)
    assert rows[("y", "x")].r == rows[("x", "y")].r
    assert rows[("x", "x")].r == 1.0 and rows[("x", "x")].n == 3


def test_describe_is_typed(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (None,)], "v double")
    row = describe(df, ["v"]).collect()[0]
    assert (row.metric, row.n, row.mean, row["min"], row["max"]) == ("v", 2, 2.0, 1.0, 3.0)
    assert row.stddev == pytest.approx(2 ** 0.5)
    single = describe(df.filter(F.col("v") == 1.0), ["v"]).collect()[0]
    assert single.stddev is None


def test_nearest_rows_in_blocks_equal_a_full_comparison(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(g, str(n), float(rng.randrange(4)), float(rng.randrange(4)), 7.0) for g, size in ((1, 60), (2, 3), (3, 1)) for n in range(size)]
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 16)
    df = spark.createDataFrame(rows, "g int, id string, x double, y double, same double")
    scaled = nearest.standardised(df, "g", ["x", "y", "same"])
    points = {(r.g, r.id): (r.x, r.y, r.same) for r in scaled.collect()}
    for g in (1, 2):
        xs = [r[2] for r in rows if r[0] == g]
        assert points[g, "0"][0] == pytest.approx((xs[0] - statistics.mean(xs)) / statistics.stdev(xs) if len(set(xs)) > 1 else 0)
    assert all(p[2] == 0 for p in points.values()) and points[3, "0"] == (0, 0, 0)
    want = {}
    for (g, own), p in points.items():
        others = sorted((round(math.dist(p, q), 9), other) for (h, other), q in points.items() if h == g and other != own)
        want |= {(g, own, k): other for k, (_, other) in enumerate(others[:5], 1)}
    got = nearest.nearest_in_group(scaled, "g", "id", ["x", "y", "same"], 5).collect()
    assert {(r.g, r.id, r.position): r.similar_id for r in got} == want and len(got) == len(want)
    assert all(r.distance == pytest.approx(math.dist(points[r.g, r.id], points[r.g, r.similar_id])) for r in got)
