"""Continuously maintained aggregates over the bill and visit streams.

Aggregates run in update mode: each micro-batch emits only the groups it
changed.  The sink is a changelog folder partitioned by batch id and written
with dynamic partition overwrite, so a micro-batch replayed after a failure
replaces its own rows instead of adding to them.  The current result is the
latest emitted row of each group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ward_analytics.functions.dates import event_time, from_event_time
from ward_analytics.functions.money import MONEY_TYPE, parse_money
from ward_analytics.schema import TABLES
from ward_analytics.streaming.ingest import read_arrivals

BATCH_COL = "_batch"


def _changelog_writer(out_dir: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COL, F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COL).parquet(out_dir))
    return write


def _start(agg: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool,
           name: str) -> StreamingQuery:
    writer = (agg.writeStream.outputMode("update").foreachBatch(_changelog_writer(out_dir))
              .option("checkpointLocation", checkpoint_dir)
              .queryName(f"{name}_{abs(hash(checkpoint_dir)) % 10**8}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def latest_result(spark: SparkSession, out_dir: str, keys: Sequence[str],
                  values: Sequence[str]) -> DataFrame:
    """The latest emitted row of each group of a changelog folder."""
    log = spark.read.parquet(out_dir)
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def monthly_billing_aggregate(bills: DataFrame) -> DataFrame:
    """Distinct bills and exact amount due per (year, month) of pay date, from a bill stream.

    Copies are removed on the whole row and no watermark is set, so late bills
    still update their month.
    """
    distinct_bills = bills.dropDuplicates()
    return (distinct_bills.where(F.col("paydate").isNotNull())
            .groupBy(F.year("paydate").alias("year"), F.month("paydate").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_bills"),
                 F.sum(parse_money(F.col("amt_due"))).cast(MONEY_TYPE).alias("total_amount")))


def start_monthly_billing(spark: SparkSession, source_dir: str, out_dir: str,
                          checkpoint_dir: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    bills = read_arrivals(spark, source_dir, TABLES["payment"].schema, max_files_per_trigger)
    return _start(monthly_billing_aggregate(bills), out_dir, checkpoint_dir, available_now,
                  "monthly_billing")


def monthly_billing(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the bill stream to the end of what has arrived; return year, month, n_bills, total_amount."""
    start_monthly_billing(spark, source_dir, out_dir, checkpoint_dir,
                          max_files_per_trigger).awaitTermination()
    return latest_result(spark, out_dir, ["year", "month"], ["n_bills", "total_amount"])


def daily_visit_reasons_aggregate(visits: DataFrame,
                                  allowed_lateness: str | None = None) -> DataFrame:
    """Distinct visits per (calendar day of visit, reason as stored) from a visit stream.

    By default no watermark is set, so a visit counts however late it arrives;
    copy-removal state then holds every distinct visit.  ``allowed_lateness``
    sets a watermark that trails the latest visit time seen, which bounds the
    state but drops visits arriving later than that behind the latest one, so
    it is only for feeds whose delay is bounded that way.
    """
    timed = (visits.where(F.col("rdate").isNotNull())
             .withColumn("_event", event_time(F.col("rdate"))))
    if allowed_lateness:
        timed = timed.withWatermark("_event", allowed_lateness)
    distinct_visits = timed.dropDuplicates()
    return (distinct_visits.groupBy(F.window("_event", "1 day").alias("w"), "descp")
            .agg(F.count(F.lit(1)).alias("n_visits"))
            .select(from_event_time(F.col("w.start")).alias("day"), "descp", "n_visits"))


def start_daily_visit_reasons(spark: SparkSession, source_dir: str, out_dir: str,
                              checkpoint_dir: str, max_files_per_trigger: int | None = None,
                              allowed_lateness: str | None = None,
                              available_now: bool = True) -> StreamingQuery:
    visits = read_arrivals(spark, source_dir, TABLES["record_info"].schema, max_files_per_trigger)
    return _start(daily_visit_reasons_aggregate(visits, allowed_lateness), out_dir,
                  checkpoint_dir, available_now, "daily_visit_reasons")


def daily_visit_reasons(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None,
                        allowed_lateness: str | None = None) -> DataFrame:
    """Run the visit stream to the end of what has arrived; return day, descp, n_visits."""
    start_daily_visit_reasons(spark, source_dir, out_dir, checkpoint_dir, max_files_per_trigger,
                              allowed_lateness).awaitTermination()
    return latest_result(spark, out_dir, ["day", "descp"], ["n_visits"])
