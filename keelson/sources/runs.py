"""Numbered runs below one folder: logs that only grow, and table versions.

Run n is written to ``<folder>/<name>=n``. A run counts once its write is
committed, so a job that stopped half-way leaves no trace in what readers
see, and no run rewrites another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def runs(spark: SparkSession, folder: str, name: str, complete: bool = True) -> list[int]:
    """Numbers of the runs in ``folder``, rising; with ``complete`` only committed ones."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    top = path(folder)
    files = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(top):
        return []
    found = []
    for status in files.listStatus(top):
        label, _, number = status.getPath().getName().partition("=")
        if label == name and number.isdigit() and (not complete or files.exists(path(status.getPath(), "_SUCCESS"))):
            found.append(int(number))
    return sorted(found)


def append_run(rows: DataFrame, folder: str, name: str = "run_id") -> int:
    """Write ``rows`` as the next run and return its number, one above every number used before."""
    number = max(runs(rows.sparkSession, folder, name, complete=False), default=0) + 1
    rows.write.parquet(f"{folder}/{name}={number}")
    return number


def read_runs(spark: SparkSession, folder: str, name: str = "run_id") -> DataFrame:
    """The rows of all committed runs, with the run's number in the column ``name``. There must be one."""
    paths = [f"{folder}/{name}={n}" for n in runs(spark, folder, name)]
    return spark.read.option("basePath", folder).parquet(*paths)
