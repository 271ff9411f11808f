"""Joins that split hot keys themselves.

Adaptive execution splits a skewed join only when both inputs come straight from
a shuffle of stored rows. Where one side is an aggregation or a window, the large
side is dealt over ``SALTS`` parts of every key instead, and the small side,
with few rows per key, is repeated for each part. Join on the key and ``SALT``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
SALTS = 32


def dealt(df: DataFrame) -> DataFrame:
    """The large side: rows dealt in turn, so that copies of one row are spread, too."""
    return df.withColumn(SALT, (F.monotonically_increasing_id() % SALTS).cast("int"))


def repeated(df: DataFrame) -> DataFrame:
    """The small side: every row once for each part."""
    return df.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
