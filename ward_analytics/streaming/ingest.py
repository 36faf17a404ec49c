"""Streaming ingest of bills and visits into stored tables.

The source is a folder that receives Parquet files in arrival order.  Copies
re-delivered anywhere later in the stream are removed by streaming
deduplication on the whole row; the file sink commits each micro-batch
exactly once through its metadata log, and the checkpoint records source
progress and deduplication state, so a restart neither loses nor repeats
rows.  Without a stated bound on delivery delay no watermark is applied and
a row is never dropped for arriving late.

Deduplication state holds every distinct row seen; on a cluster use the
RocksDB state store (``spark.sql.streaming.stateStore.providerClass``) so that
state lives on local disk of the executors rather than in their heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ward_analytics.functions.dates import event_time
from ward_analytics.schema import TABLES


def read_arrivals(spark: SparkSession, source_dir: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files arriving in ``source_dir``, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def start_ingest(spark: SparkSession, source_dir: str, table: str, table_dir: str,
                 checkpoint_dir: str, max_files_per_trigger: int | None = None,
                 available_now: bool = True, event_column: str | None = None,
                 allowed_lateness: str | None = None) -> StreamingQuery:
    """Start appending the distinct rows of a table's arrival stream to ``table_dir``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running.  Restart with the same ``checkpoint_dir``.

    By default no watermark is set and no row is ever dropped for lateness.
    For feeds where every row arrives within a known time behind the latest
    event time already seen, ``event_column`` and ``allowed_lateness`` set a
    watermark that lets copy-removal state for old event times be dropped; a
    copy of a row already behind the watermark is then dropped, which is right
    because its original was stored.  A row arriving later than that bound
    would be dropped too, so the option is only for such bounded feeds.
    """
    schema = TABLES[table].schema
    arrivals = read_arrivals(spark, source_dir, schema, max_files_per_trigger)
    if event_column and allowed_lateness:
        timed = (arrivals.withColumn("_event", event_time(F.col(event_column)))
                 .withWatermark("_event", allowed_lateness))
        distinct_rows = timed.dropDuplicates().drop("_event")
    else:
        distinct_rows = arrivals.dropDuplicates()
    writer = (distinct_rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir)
              .queryName(f"ingest_{table}_{abs(hash(checkpoint_dir)) % 10**8}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start(table_dir)


def ingest(spark: SparkSession, source_dir: str, table: str, table_dir: str,
           checkpoint_dir: str, max_files_per_trigger: int | None = None,
           event_column: str | None = None, allowed_lateness: str | None = None) -> DataFrame:
    """Ingest everything that has arrived, wait for it, and return the stored table."""
    start_ingest(spark, source_dir, table, table_dir, checkpoint_dir, max_files_per_trigger,
                 event_column=event_column, allowed_lateness=allowed_lateness).awaitTermination()
    return spark.read.schema(TABLES[table].schema).parquet(table_dir)
