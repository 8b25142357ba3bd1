"""Grow the document corpus from a stream of scraped records.

Landed record files are read with Structured Streaming. Every micro-batch
adds the records whose (source, url) is not in the corpus yet and ignores
the rest (insert-or-ignore): a stored record is never replaced. Inside a
batch the records of one new key collapse to one whole record, the
smallest by (id, event_id, date, text), so a key never mixes fields of
different records. Keys are matched exactly and null-safely.

The corpus only grows, so each batch appends just its new rows::

    corpus/batch=<batch id>/   records first seen in that batch

A batch writes only the folder named by its own id and reads only folders
of earlier batches that Spark committed (``_SUCCESS``). A batch replayed
after a stop overwrites its own half-written folder and sees the same
earlier corpus, so no key is stored twice. The stream checkpoint records
which files each batch read; a record landed again later finds its key
present and is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import relational as rel
from ..operators.corpus import ARTICLE_SCHEMA
from ..sources.runs import runs

MERGE_KEYS = ("source", "url")
MERGE_COLUMNS = ("source", "url", "id", "event_id", "date", "text")
CORPUS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in MERGE_COLUMNS])


def stored_corpus(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """All committed corpus rows (of batches below ``before`` if given)."""
    ids = [i for i in runs(spark, f"{table_dir}/corpus", "batch") if before is None or i < before]
    if not ids:
        return spark.createDataFrame([], CORPUS_SCHEMA)
    return spark.read.schema(CORPUS_SCHEMA).parquet(*[f"{table_dir}/corpus/batch={i}" for i in ids])


def new_records(batch: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """One whole record per key of ``batch`` whose key is not among
    ``existing_keys``."""
    recs = batch.select(*[F.col(c).cast("string").alias(c) for c in MERGE_COLUMNS])
    others = [c for c in MERGE_COLUMNS if c not in MERGE_KEYS]
    fresh = rel.first_per_key(recs, MERGE_KEYS, [F.col(c).asc_nulls_first() for c in others])
    seen = existing_keys.select(*[F.col(k).alias(f"_seen_{k}") for k in MERGE_KEYS])
    cond = [fresh[k].eqNullSafe(seen[f"_seen_{k}"]) for k in MERGE_KEYS]
    return fresh.join(seen, cond, "left_anti").select(*MERGE_COLUMNS)


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Apply one micro-batch: append its unseen keys as folder ``batch_id``."""
    existing = stored_corpus(spark, table_dir, before=batch_id)
    new_records(batch, existing).write.mode("overwrite").parquet(f"{table_dir}/corpus/batch={batch_id}")


def run_corpus_merge(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Process every record file landed so far (an available-now trigger)
    and return the corpus. Calling it again after a stop, or after more
    files land, continues from the checkpoint."""
    reader = spark.readStream.schema(ARTICLE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir)
    query = (stream.writeStream
             .foreachBatch(lambda batch, batch_id: merge_batch(spark, batch, batch_id, table_dir))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return stored_corpus(spark, table_dir)
