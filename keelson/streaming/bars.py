"""Keep the clean price table current from a stream of landed bars.

Landed bar files are read with Structured Streaming and every micro-batch
is upserted into the price table by (ticker, trade_date): the accepted row
with the latest ``loaded_at`` wins. That rule is associative and
commutative, so batch sizes and arrival order do not change the final
table, and a late correction replaces an earlier row while an older late
row never replaces a newer one. Rejected rows go to a quarantine folder
with their reason, exactly as in the batch load.

A micro-batch writes only folders named by its own id: its accepted rows as
one change of the price table (``sources.keyed_table``), however large the
table is, and its rejected rows below ``quarantine``. A batch replayed after a
stop overwrites its own half-written output, so no row is applied twice and
none is lost. The stream checkpoint records which files each batch read. Once
many changes have come together the table is written anew as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.markets import BAR_SCHEMA, tag_bar_load
from ..plans.prices import price_table
from ..sources.runs import runs


def quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """All rejected rows with their reason and the batch that carried them."""
    ids = runs(spark, f"{table_dir}/quarantine", "batch")
    paths = [f"{table_dir}/quarantine/batch={i}" for i in ids]
    schema = T.StructType(BAR_SCHEMA.fields + [T.StructField("reason", T.StringType()),
                                               T.StructField("batch", T.LongType())])
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{table_dir}/quarantine").parquet(*paths)


def upsert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, instruments: DataFrame,
                 table_dir: str) -> None:
    """Apply one micro-batch: quarantine its rejected rows and take the others
    into the price table as change ``batch_id``."""
    tagged = tag_bar_load(batch, instruments)
    tagged.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
        f"{table_dir}/quarantine/batch={batch_id}")
    price_table(spark, table_dir).write(tagged.filter(F.col("reason").isNull()), batch_id)
    price_table(spark, table_dir).compact()


def run_bars_upsert(spark: SparkSession, landing_dir: str, instruments: DataFrame, table_dir: str,
                    checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every bar file landed so far (an available-now trigger) and
    return the resulting price table. Calling it again after a stop, or
    after more files land, continues from the checkpoint."""
    reader = spark.readStream.schema(BAR_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(landing_dir)
    query = (stream.writeStream
             .foreachBatch(lambda batch, batch_id: upsert_batch(spark, batch, batch_id, instruments, table_dir))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return price_table(spark, table_dir).read()
