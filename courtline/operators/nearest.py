"""Nearest rows of the same group by several measures."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a group whose nearest ones are sought in one task, and rows of the group that are ruled out together.
BLOCK_ROWS = 16384
BOX_ROWS = 256
#: Places go by distances rounded to so many decimals.
DECIMALS = 9


def standardised(df: DataFrame, group: str, measures: list[str]) -> DataFrame:
    """``df`` with each measure less its group's mean, over the group's sample standard deviation; 0 where all are equal."""
    stats = df.groupBy(group).agg(*[f(m).alias(f"_{name}_{m}") for m in measures for name, f in (
        ("mean", F.avg), ("sd", F.stddev_samp), ("low", F.min), ("high", F.max))])
    scaled = lambda m: F.when(F.col(f"_low_{m}") == F.col(f"_high_{m}"), 0.0).otherwise((F.col(m) - F.col(f"_mean_{m}")) / F.col(f"_sd_{m}"))
    rest = [c for c in df.columns if c not in measures]
    return df.join(stats, group).select(*rest, *[scaled(m).alias(m) for m in measures])


def _boxes(points: np.ndarray, size: int) -> list[np.ndarray]:
    """Row numbers of ``points`` in boxes of at most ``size`` rows (more, if equal), halved along the widest side."""
    left, boxes = [np.arange(len(points))], []
    while left:
        rows = left.pop()
        width = np.ptp(points[rows], axis=0) if len(rows) > size else np.zeros(1)
        if not width.max() > 0:
            boxes.append(rows)
            continue
        half = len(rows) // 2
        rows = rows[np.argpartition(points[rows, width.argmax()], half)]
        left += [rows[:half], rows[half:]]
    return boxes


def _search(group: str, key: str, measures: list[str], k: int):
    def run(some: pd.DataFrame, every: pd.DataFrame) -> pd.DataFrame:
        every = every.sort_values(key, ignore_index=True)
        keys, points, count = every[key].to_numpy(), every[measures].to_numpy(float), min(k, len(every) - 1)
        if not len(some) or count < 1:
            return pd.DataFrame([], columns=[group, key, "position", f"similar_{key}", "distance"])
        # Every box holds more than k rows, so the closest one bounds the distance of the last place.
        boxes = _boxes(points, max(BOX_ROWS, 4 * (k + 1)))
        low, high = (np.array([f(points[rows], axis=0) for rows in boxes]) for f in (np.min, np.max))
        columns = np.ascontiguousarray(points.T)

        def distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
            return np.sqrt(np.add.reduce((columns[:, rows] - point[:, None]) ** 2, axis=0))

        found, season = [], some[group].iloc[0]
        places = np.searchsorted(keys, some[key].to_numpy())
        for own, point in zip(places, some[measures].to_numpy(float)):
            gaps = np.maximum(np.maximum(low - point, point - high), 0)
            away = np.sqrt((gaps**2).sum(axis=1))
            first = boxes[away.argmin()]
            bound = np.partition(distances(first[first != own], point), count - 1)[count - 1] + 2 * 10.0**-DECIMALS
            rows = np.concatenate([boxes[b] for b in np.flatnonzero(away <= bound * (1 + 1e-9))])
            rows = rows[rows != own]
            distance = distances(rows, point)
            near = distance <= bound
            rows, distance = rows[near], distance[near]
            best = np.lexsort((rows, distance.round(DECIMALS)))[:count]
            found += [(season, keys[own], place, keys[rows[n]], distance[n]) for place, n in enumerate(best, 1)]
        return pd.DataFrame(found, columns=[group, key, "position", f"similar_{key}", "distance"])

    return run


def nearest_in_group(df: DataFrame, group: str, key: str, measures: list[str], k: int) -> DataFrame:
    """For every row, the ``k`` other rows of its group at the smallest Euclidean distance (all others, if fewer).

    ``key`` is a text column, unique in a group. Places go by the distance rounded to nine decimals, then by
    ``key``. Large groups are dealt out in blocks of about ``BLOCK_ROWS`` rows, each of which
    meets the whole group; a task holds the measures of one group and passes over boxes of rows that lie too far off.
    """
    rows = df.select(group, key, *measures)
    blocks = rows.groupBy(group).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("_blocks"))
    dealt = rows.join(blocks, group)
    some = dealt.withColumn("_block", F.pmod(F.hash(key), "_blocks"))
    every = dealt.select(
        *[F.col(c).alias(c) for c in rows.columns], F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block"))
    kinds = dict(df.dtypes)
    schema = f"{group} {kinds[group]}, {key} string, position int, similar_{key} string, distance double"
    return some.groupBy(group, "_block").cogroup(every.groupBy(group, "_block")).applyInPandas(_search(group, key, measures, k), schema)
