"""Periods of validity: successive equal states of a key merged into one row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validity_periods(states: DataFrame, key: str, at: str, values: list[str]) -> DataFrame:
    """One row per ``key`` and run of equal ``values`` (NULL equals NULL) in order of ``at``.

    ``states`` holds at most one row per key and time. Times without a row for the
    key are skipped and end nothing. Returns ``key``, ``valid_from`` (the run's
    first time), ``valid_to`` (the start of the key's next run, NULL for the
    last) and ``values``. The result grows with the changes, not with the times.
    Both windows share one shuffle and one sort.
    """
    by_time = Window.partitionBy(key).orderBy(at)
    state = F.struct(*values)
    starts = states.withColumn("_starts", ~F.lag(state).over(by_time).eqNullSafe(state)).where("_starts")
    return starts.select(key, F.col(at).alias("valid_from"), F.lead(at).over(by_time).alias("valid_to"), *values)
