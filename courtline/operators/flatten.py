"""Struct flattening: nested records to flat parent_field columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ColumnNameClash(ValueError):
    """Two flattened leaves, or a leaf and a column, would share one name."""


def _leaves(prefix: tuple[str, ...], source: Column, dtype: T.DataType, sep: str):
    if isinstance(dtype, T.StructType):
        for field in dtype.fields:
            yield from _leaves(prefix + (field.name,), source.getField(field.name), field.dataType, sep)
    else:
        yield sep.join(prefix), source


def flatten_columns(schema: T.StructType, sep: str = "_") -> list[Column]:
    """The projection that expands every struct of ``schema`` into its leaves.

    Structs are expanded at any depth; arrays and maps pass through untouched.
    A NULL struct yields NULL in all its leaves. Field access goes through
    ``getField`` so names containing dots need no quoting. Names are compared
    case-insensitively, as Spark resolves them, and a clash raises.
    """
    out: list[Column] = []
    seen: dict[str, str] = {}
    for field in schema.fields:
        for name, expr in _leaves((field.name,), F.col(f"`{field.name}`"), field.dataType, sep):
            key = name.lower()
            if key in seen:
                raise ColumnNameClash(f"flattened column {name!r} clashes with {seen[key]!r}")
            seen[key] = name
            out.append(expr.alias(name))
    return out


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """Expand all struct columns of ``df`` into flat ``parent_child`` columns.

    One ``select``: Catalyst collapses it into the scan's projection, so only
    the leaves actually used downstream are read from Parquet.
    """
    return df.select(*flatten_columns(df.schema, sep))
