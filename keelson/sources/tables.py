"""Reading the stored tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``root/name.parquet``; floating NaN becomes null so that
    comparisons and aggregates treat it as missing."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(table_path(root, name))
    fixes = {
        f.name: F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType))
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    }
    return df.withColumns(fixes) if fixes else df


def written_at(spark: SparkSession, root: str, name: str) -> tuple:
    """Path, latest change and size of a stored table; differs after it was written anew."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return (str(path), max((f.getModificationTime() for f in files), default=0), sum(f.getLen() for f in files))


class Tables:
    """Lazy accessor: ``Tables(spark, root).bars`` reads ``bars.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
