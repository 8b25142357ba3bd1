"""CSV exports as tables: encodings told apart, blank cells read as null."""

from __future__ import annotations

import csv

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def header(spark: SparkSession, path: str, fallback: str) -> str:
    """The first line of a file at or below ``path``."""
    top = spark.read.text(path).filter(F.col("_metadata.file_block_start") == 0).select(F.col("value").cast("binary")).first()
    if top is None:
        raise ValueError(f"{path} has no header")
    line = bytes(top["value"])
    try:
        return line.decode().removeprefix("\ufeff")
    except UnicodeDecodeError:
        return line.decode(fallback)


def decoded_lines(spark: SparkSession, path: str, fallback: str) -> DataFrame:
    """All lines, in no order, of the text files at or below ``path``, in the
    column ``line``. Each file is UTF-8, or else wholly in the encoding
    ``fallback``. Large files are read in splits, by many tasks."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"))
    encoding = F.when(F.every(F.is_valid_utf8("value")), "utf-8").otherwise(fallback)
    told = lines.join(lines.groupBy("file").agg(encoding.alias("encoding")), "file")

    # The encoding is an argument so that Spark decodes after the join, and only the lines that need it.
    @F.arrow_udf("string")
    def decode(values: pa.Array, encodings: pa.Array) -> pa.Array:
        try:
            return pa.array([v.decode(e) for v, e in zip(values.to_pylist(), encodings.to_pylist())], pa.string())
        except UnicodeDecodeError as e:
            raise ValueError(f"a file below {path} is neither UTF-8 nor {fallback}") from e

    plain = told.filter(F.col("encoding") == "utf-8").select(F.col("value").alias("line"))
    other = told.filter(F.col("encoding") != "utf-8").select(decode(F.col("value").cast("binary"), "encoding").alias("line"))
    return plain.unionByName(other)


def read_csv(spark: SparkSession, path: str, fallback: str = "cp949") -> DataFrame:
    """The rows of a CSV file, or of a folder of files with the same header,
    all columns as text. Blank cells are null. A cell cannot hold a line break."""
    top = header(spark, path, fallback)
    names = next(csv.reader([top]))
    lines = decoded_lines(spark, path, fallback).select(F.ltrim("line", F.lit("\ufeff")).alias("line"))
    rows = lines.filter((F.col("line") != top) & (F.col("line") != ""))
    cells = F.from_csv("line", ", ".join(f"`{n.replace('`', '``')}` string" for n in names))
    found = rows.select(cells.alias("_c")).select("_c.*")
    return found.select(*[F.when(F.trim(F.col(f"`{n}`")) != "", F.col(f"`{n}`")).alias(n) for n in names])


def read_file(spark: SparkSession, path: str) -> DataFrame:
    """A stored table by its suffix: Parquet, or CSV as text columns. Any other suffix is an error."""
    readers = {"parquet": spark.read.parquet, "csv": lambda p: read_csv(spark, p)}
    suffix = path.rstrip("/").rpartition(".")[2].lower()
    if suffix not in readers:
        raise ValueError(f"{path}: only {' and '.join(readers)} files can be read")
    return readers[suffix](path)
