"""Shared pieces of the streaming jobs: sources, runs and exactly-once sinks.

Sources are the shop tables read with the file source (any folder or file
of Parquet files that grows by new files).  Sinks are written with
``foreachBatch`` into one folder per micro-batch id, overwritten on retry,
so a batch replayed after a failure or restart replaces its own output
instead of duplicating it.  Tables maintained by key (hourly totals, order
states, presence intervals) are kept as change logs: each batch writes the
new version of the keys it touched, and the current table is the latest
version per key.  The checkpoint folder records which batches committed, so
a restarted query continues where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopframe.plans.outputs import path_exists
from shopframe.sources.tables import SCHEMAS


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``base`` as a stream of new Parquet files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A glob matches both a single file and a folder of part files.
    return reader.parquet(f"{base.rstrip('/')}/{name}.parque[t]")


def batch_writer(path: str, prepare: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=<id>``."""
    def write(df: DataFrame, batch_id: int) -> None:
        out = prepare(df, batch_id) if prepare else df
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def run_until_caught_up(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                        output_mode: str = "append", name: str | None = None) -> None:
    """Process everything available now, in as many micro-batches as the source allows."""
    w = (stream.writeStream.foreachBatch(sink).outputMode(output_mode)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        w = w.queryName(name)
    w.start().awaitTermination()


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """All rows written by the batches under ``path`` (with their ``batch_id``)."""
    return spark.read.parquet(path)


def latest_per_key(log: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """Current table from a change log: the row of the last batch per key."""
    order_cols = [F.col("batch_id").desc()] + [F.col(c).desc() for c in (order or [])]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return (log.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .drop("_r", "batch_id"))


def earlier_batches(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """Rows with ``schema`` that batches before ``batch_id`` wrote under ``path``.

    A replayed batch sees exactly what it saw the first time.
    """
    with_id = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], with_id)
    return spark.read.schema(with_id).parquet(path).filter(F.col("batch_id") < batch_id)


def each_once(spark: SparkSession, path: str, key: str, at: str, handle: Callable[[DataFrame, int], None]):
    """A ``foreachBatch`` function passing every event to ``handle`` once, however late it comes.

    The ``key`` and time of handled events are kept under ``path``.  A resent
    copy carries the time of its original, so a batch is compared only with
    events from the stretch of time it covers itself; file statistics let
    Spark skip the others.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        events = batch.dropDuplicates([key]).persist()
        seen = earlier_batches(spark, path, events.select(key, at).schema, batch_id)
        first, last = events.agg(F.min(F.unix_micros(at)), F.max(F.unix_micros(at))).first()
        span = F.col(at).between(*(F.timestamp_micros(F.lit(t).cast("long")) for t in (first, last)))
        fresh = events.join(seen.filter(span | F.col(at).isNull()).select(key), key, "left_anti").persist()
        fresh.select(key, at).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        handle(fresh, batch_id)
        fresh.unpersist()
        events.unpersist()
    return sink
