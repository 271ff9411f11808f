"""Statistical aggregates: profiles, correlation matrices, medians, distinct counts.

All of them are single aggregations over built-in functions, so they run with
map-side partial aggregation and never bring a table to the driver.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, as numbers.

    Unlike ``DataFrame.describe`` the values stay typed (doubles), one row per
    column named in ``metric``.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("metric"),
            F.col(f"{c}__n").alias("n"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__stddev").alias("stddev"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in columns
    ]
    return wide.select(F.inline(F.array(*rows)))


def pearson(x: Column, y: Column) -> tuple[Column, Column]:
    """Aggregates (n, r) over rows where both are non-NULL; r is NULL for n < 2 or no variance."""
    n = F.regr_count(y, x)
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return n, r


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson coefficients of every ordered pair of ``columns``, NULLs dropped pair by pair.

    Each row is expanded into its unordered pairs (x, y values side by side),
    and one aggregation per pair computes the count and the co-moments; with
    map-side combining every task sends one partial row per pair. The result is
    mirrored to one row per ordered pair, diagonal included, so r(x, y) and
    r(y, x) are the same number. A constant column gives NULL, not an error.
    """
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    expanded = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("i"), F.lit(j).alias("j"),
                        F.col(columns[i]).cast("double").alias("a"), F.col(columns[j]).cast("double").alias("b"),
                    )
                    for i, j in pairs
                ]
            )
        )
    )
    n, r = pearson(F.col("a"), F.col("b"))
    computed = expanded.groupBy("i", "j").agg(n.cast("bigint").alias("n"), r.alias("r"))
    # Pairs that no row reached (an empty input) still get a row, with n = 0.
    every_pair = df.sparkSession.createDataFrame(pairs, "i int, j int")
    per_pair = every_pair.join(computed, ["i", "j"], "left").select(
        "i", "j", F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("n"), "r"
    )
    names = F.array(*[F.lit(c) for c in columns])
    both = per_pair.select(
        F.inline(
            F.array(
                F.struct(F.col("i").alias("xi"), F.col("j").alias("yi"), "n", "r"),
                F.struct(F.col("j").alias("xi"), F.col("i").alias("yi"), "n", "r"),
            )
        )
    ).dropDuplicates(["xi", "yi"])
    diagonal_r = F.when(F.col("xi") == F.col("yi"), F.when(F.col("r").isNotNull(), F.lit(1.0))).otherwise(F.col("r"))
    return both.select(
        F.element_at(names, F.col("xi") + 1).alias("x"),
        F.element_at(names, F.col("yi") + 1).alias("y"),
        "n",
        diagonal_r.alias("r"),
    )


def group_median(df: DataFrame, by: list[str], value: str, count_name: str = "n") -> DataFrame:
    """Exact median of ``value`` per group (mean of the middle two for an even count).

    The exact median buffers each group's values; use it at grains whose groups
    stay bounded (one league-season of players), and ``group_approx_median``
    where groups grow with the data.
    """
    return df.groupBy(*by).agg(
        F.count(value).alias(count_name), F.median(value).cast("double").alias("median_" + value)
    )


def group_approx_median(
    df: DataFrame, by: list[str], value: str, count_name: str = "n", accuracy: int = 10000
) -> DataFrame:
    """Approximate median per group with bounded memory: rank error about n / ``accuracy``.

    The result is always one of the group's values. The count is exact.
    """
    return df.groupBy(*by).agg(
        F.count(value).alias(count_name),
        F.percentile_approx(value, 0.5, accuracy).cast("double").alias("median_" + value),
    )


def group_approx_distinct(df: DataFrame, by: list[str], value: str, name: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct count per group from a mergeable HLL sketch.

    The sketch counts small sets exactly (it keeps the individual hashes until
    it grows) and has a relative error near 1% beyond, in a few kilobytes per
    group whatever the data size.
    """
    return df.groupBy(*by).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_config_k)).cast("bigint").alias(name)
    )
