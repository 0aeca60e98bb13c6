"""Joins of many rows with a table of keys of which a few may hold most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

#: Keys with at least this share of all rows are looked up without a shuffle; there are at most 1 / HOT of them.
HOT = 1 / 1024


def _literal(value: object) -> Column:
    """A collected value as a constant column."""
    if isinstance(value, Row):
        return F.struct(*[_literal(v).alias(name) for name, v in value.asDict().items()])
    return F.lit(value)


def lookup(rows: DataFrame, table: DataFrame, key: str, count: str = "n") -> DataFrame:
    """Add the columns of ``table``, one row for each ``key``, to all ``rows`` with that key.

    ``count`` is the table's column with the number of ``rows`` of each key; it is dropped. Both inputs are
    read twice, so they should be stored. Rows with a null key are left out.
    """
    least = HOT * (table.agg(F.sum(count)).first()[0] or 0)
    hot = table.where(F.col(count) >= least)
    cold = table.where(F.col(count) < least)
    # so few keys are told apart by a filter, which takes no join over all rows
    names = [_literal(r[0]) for r in hot.select(key).where(F.col(key).isNotNull()).collect()]
    spread = rows.where(~F.col(key).isin(names)) if names else rows
    return rows.join(F.broadcast(hot), key).unionByName(spread.join(cold, key)).drop(count)
