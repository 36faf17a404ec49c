"""Alert on doctors whose patients have stopped being billed.

Bills stream in.  The state is the latest bill time of every patient, with no limit on how late
a bill may arrive.  After each batch the latest bill of every doctor's patients
(outpatient assignments and attendances) is compared with the latest bill time seen at all; a
doctor is idle when it lies more than the quiet period before, or when there is no such bill.
A bill that arrives later ends the alert with its batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ward_analytics.schema import TABLES
from ward_analytics.sources.hospital import Hospital
from ward_analytics.streaming.ingest import read_arrivals

STATUS_SCHEMA = "doc_id string, last_bill timestamp_ntz, alert_at timestamp_ntz, idle boolean, batch long"


def doctor_links(h: Hospital) -> DataFrame:
    """Distinct (doc_id, patient) pairs from outpatient assignments and attendances."""
    return (h.class1_patient.select("doc_id", F.col("p1_id").alias("patient"))
            .unionByName(h.attends.select("doc_id", F.col("p2_id").alias("patient")))
            .where(F.col("doc_id").isNotNull() & F.col("patient").isNotNull()).distinct())


def latest_bills(bills: DataFrame) -> DataFrame:
    """The latest bill time per patient (``p1_id``, ``last_bill``), also over a stream."""
    return bills.groupBy("p1_id").agg(F.max("paydate").alias("last_bill"))


def doctor_status(h: Hospital, latest: DataFrame, quiet_days: int = 152) -> DataFrame:
    """Every doctor's latest bill, when the quiet period after it ends, and whether it has ended.

    A doctor without any bill is idle, with null times.
    """
    newest = latest.agg(F.max("last_bill")).first()[0]
    of_doctor = (latest.join(doctor_links(h), F.col("p1_id") == F.col("patient"))
                 .groupBy("doc_id").agg(F.max("last_bill").alias("last_bill")))
    alert_at = F.col("last_bill") + F.make_dt_interval(F.lit(quiet_days))
    return (h.doctor.select(F.col("id").alias("doc_id")).join(of_doctor, "doc_id", "left")
            .select("doc_id", "last_bill", alert_at.alias("alert_at"),
                    F.coalesce(alert_at < F.lit(newest).cast("timestamp_ntz"), F.col("last_bill").isNull()).alias("idle")))


def start_idle_doctor_alerts(spark: SparkSession, h: Hospital, source_dir: str, out_dir: str,
                             checkpoint_dir: str, quiet_days: int = 152,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Start writing every doctor's status after each batch to its own folder of ``out_dir``."""
    def write(latest: DataFrame, batch: int) -> None:
        latest = latest.persist()
        doctor_status(h, latest, quiet_days).write.mode("overwrite").parquet(f"{out_dir}/batch={batch}")
        latest.unpersist()

    bills = read_arrivals(spark, source_dir, TABLES["payment"].schema, max_files_per_trigger)
    writer = (latest_bills(bills).writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def run_idle_doctor_alerts(spark: SparkSession, h: Hospital, source_dir: str, out_dir: str,
                           checkpoint_dir: str, quiet_days: int = 152,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the arrived bills and return the doctors idle after them: doc_id, last_bill, alert_at."""
    start_idle_doctor_alerts(spark, h, source_dir, out_dir, checkpoint_dir, quiet_days,
                             max_files_per_trigger).awaitTermination()
    status = spark.read.schema(STATUS_SCHEMA).parquet(out_dir)
    newest = status.agg(F.max("batch")).first()[0]
    return status.where((F.col("batch") == F.lit(newest)) & F.col("idle")).select("doc_id", "last_bill", "alert_at")
