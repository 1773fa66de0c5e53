"""Distinct-value lists and deterministic representative rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_list(c: str | Column, sep: str, numeric: bool = False) -> Column:
    """Aggregate: sorted distinct non-NULL values joined by ``sep``; NULL when there are none.

    Text sorts by code point; with ``numeric`` the values sort as numbers and
    are then rendered as text.  Empty strings are values.  ``collect_set`` is
    partially aggregated on the map side, so each group ships only its
    distinct values through the shuffle.
    """
    col = F.col(c) if isinstance(c, str) else c
    values = F.array_sort(F.collect_set(col))
    if numeric:
        values = F.transform(values, lambda x: x.cast("string"))
    return F.when(F.size(values) > 0, F.array_join(values, sep))


def first_row_by(order: Sequence[str | Column], payload: Sequence[str], name: str = "_first") -> Column:
    """Aggregate: the whole ``payload`` of the row lowest by ``order``, NULLs last.

    This is the deterministic form of a loose ``GROUP BY``: every chosen
    column comes from one row.  It is a plain ``min`` over a struct, so it
    aggregates partially on the map side and never sorts a group; each order
    key is preceded by its NULL flag so that NULLs sort after all values.
    Extract fields with ``F.col(f"{name}.{field}")``.
    """
    fields: list[Column] = []
    for i, o in enumerate(order):
        col = F.col(o) if isinstance(o, str) else o
        fields.append(col.isNull().alias(f"_n{i}"))
        fields.append(col.alias(f"_o{i}"))
    fields.extend(F.col(p).alias(p) for p in payload)
    return F.min(F.struct(*fields)).alias(name)
