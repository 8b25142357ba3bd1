"""Joins in which a few keys hold most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_weighted(rows: DataFrame, table: DataFrame, on: Sequence[str], weight: str, most: int) -> DataFrame:
    """Inner join of ``rows`` with a ``table`` that has each key once and, in ``weight``, how many rows have it.

    Keys that hold more than one in ``most`` of all rows are fewer than
    ``most``, however large the tables are. They are broadcast, so that their
    rows stay where they are; only the others are shuffled.
    """
    total = table.agg(F.sum(weight)).first()[0] or 0
    heavy = F.col(weight) * most > F.lit(total)
    few = F.broadcast(table.where(heavy))
    others = rows.join(few.select(*on), list(on), "left_anti").join(table.where(~heavy), list(on))
    return rows.join(few, list(on)).unionByName(others)
