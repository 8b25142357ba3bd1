"""A stored table that takes in changes and is merged when it is read.

Layout below the table's folder::

    change=<n>/     the rows of one change, each key once
    base=<n>/       the whole table after change n
    column=<n>/     a column added later: its name and type

A change writes its own rows only, however large the table is. Readers take
the latest base and the changes after it, and see a folder only once Spark
has committed it, so a job that stops half-way leaves the table as it was.
``compact`` writes a new base from time to time. Older files are never
rewritten: where they lack a column that was added later, it reads as null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .runs import append_run, read_runs, runs


class KeyedTable:
    """``merge`` gives one row for each key of its input. It must not matter
    in which order, or how often, rows are merged."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.folder, self.first_schema, self.merge = spark, folder, schema, merge

    def schema(self) -> T.StructType:
        """The first columns and those added since, in order."""
        added = [] if not runs(self.spark, self.folder, "column") else read_runs(self.spark, self.folder, "column").orderBy("column").collect()
        return T.StructType([*self.first_schema, *(T.StructField(r["name"], T.DataType.fromDDL(r["type"])) for r in added)])

    def add_column(self, name: str, kind: str) -> bool:
        """Add a nullable column, null on all stored rows. Returns False, and changes nothing, where it exists."""
        if name in self.schema().fieldNames():
            return False
        append_run(self.spark.createDataFrame([(name, kind)], "name string, type string"), self.folder, "column")
        return True

    def changes(self) -> list[int]:
        """Numbers of the changes since the latest base."""
        base = max(runs(self.spark, self.folder, "base"), default=-1)
        return [n for n in runs(self.spark, self.folder, "change") if n > base]

    def read(self) -> DataFrame:
        """The table as it stands, empty before the first change."""
        bases, changes, schema = runs(self.spark, self.folder, "base"), self.changes(), self.schema()
        paths = [f"{self.folder}/base={n}" for n in bases[-1:]] + [f"{self.folder}/change={n}" for n in changes]
        if not paths:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(*paths)
        return rows if len(paths) == 1 else self.merge(rows).select(*schema.fieldNames())

    def write(self, rows: DataFrame, number: int | None = None) -> int:
        """Take in ``rows`` as one change and return its number. Columns that
        they lack are null. A change that is written again under its own
        number replaces what a stopped job left there."""
        if number is None:
            number = max(runs(self.spark, self.folder, "change", complete=False), default=0) + 1
        names = self.schema().fieldNames()
        given = self.spark.createDataFrame([], self.schema()).unionByName(rows.select(*[n for n in names if n in rows.columns]), allowMissingColumns=True)
        self.merge(given).select(*names).write.mode("overwrite").parquet(f"{self.folder}/change={number}")
        return number

    def compact(self, most: int = 50) -> bool:
        """Write the merged table as the new base if more than ``most`` changes have come since the last."""
        changes = self.changes()
        if len(changes) <= most:
            return False
        self.read().write.mode("overwrite").parquet(f"{self.folder}/base={changes[-1]}")
        return True
