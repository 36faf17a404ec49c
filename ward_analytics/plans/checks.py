"""Integrity and quarantine reports on bills and their recordings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ward_analytics.functions.money import is_money
from ward_analytics.operators import integrity
from ward_analytics.schema import MONEY_COLUMNS, TABLES
from ward_analytics.sources.hospital import Hospital


def bills_missing_required(h: Hospital) -> DataFrame:
    """Bills with a null id or flag (the declared NOT NULL columns), all columns."""
    return integrity.check_not_null(h.payment, TABLES["payment"].not_null)


def bill_key_violations(h: Hospital) -> DataFrame:
    """Bill ids held by more than one row, and the null id: tran_id, n_rows."""
    return integrity.check_primary_key(h.payment, ["tran_id"])


def bills_of_unknown_patients(h: Hospital) -> DataFrame:
    """Bills whose patient is not a registered outpatient (null patient passes)."""
    return integrity.check_foreign_key(h.payment, "p1_id", h.class1_patient, "p1_id")


def over_wide_values(h: Hospital) -> DataFrame:
    """Text wider than declared in bills and recordings: table_name, column_name, value, n_rows."""
    return integrity.check_length(h.payment, TABLES["payment"].widths, "payment").unionByName(
        integrity.check_length(h.recording, TABLES["recording"].widths, "recording"))


def integrity_report(h: Hospital) -> DataFrame:
    """Violation counts of every declared constraint on bills and recordings, zeros included.

    Columns: table_name, check_name, column_names, n_violations.
    """
    pay, rec = TABLES["payment"], TABLES["recording"]
    parts = [
        integrity.count_violations("payment", h.payment, pay.not_null, pay.widths),
        integrity.count_violations("recording", h.recording, rec.not_null, rec.widths),
        integrity.count_key_violations("payment", h.payment, list(pay.key)),
        integrity.count_key_violations("recording", h.recording, list(rec.key)),
        integrity.count_fk_violations("recording", h.recording, "tran_id", h.payment, "tran_id"),
        integrity.count_fk_violations("recording", h.recording, "recep_id", h.receptionist, "id"),
        integrity.count_fk_violations("payment", h.payment, "p1_id", h.class1_patient, "p1_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def invalid_money_values(h: Hospital) -> DataFrame:
    """Non-null money text that is not a number: tran_id, column_name, value (one scan)."""
    flagged = F.array(*[
        F.when(~is_money(F.col(c)), F.struct(F.lit(c).alias("column_name"),
                                            F.col(c).alias("value")))
        for c in MONEY_COLUMNS
    ])
    any_bad = F.lit(False)
    for c in MONEY_COLUMNS:
        any_bad = any_bad | F.coalesce(~is_money(F.col(c)), F.lit(False))
    return (h.payment.where(any_bad).select("tran_id", F.explode(flagged).alias("v"))
            .where(F.col("v").isNotNull())
            .select("tran_id", "v.column_name", "v.value"))


def unrecorded_payments(h: Hospital) -> DataFrame:
    """Distinct bill ids that no recording refers to."""
    ids = h.payment.select("tran_id").where(F.col("tran_id").isNotNull()).distinct()
    recorded = h.recording.select(F.col("tran_id").alias("rec_tran"))
    return ids.join(recorded, F.col("tran_id") == F.col("rec_tran"), "left_anti")


def receptionist_workload(h: Hospital) -> DataFrame:
    """Per recording receptionist: distinct bills recorded, those matching no bill, role check.

    The (receptionist, bill) pairs are made distinct first, so the busiest
    receptionist's rows are pre-aggregated before the per-receptionist count.
    """
    pairs = h.recording.select("recep_id", "tran_id").distinct()
    bills = h.payment.select(F.col("tran_id").alias("bill_id")).distinct()
    marked = pairs.join(bills, F.col("tran_id") == F.col("bill_id"), "left")
    per_recep = marked.groupBy("recep_id").agg(
        F.count("tran_id").alias("n_recorded"),
        F.count(F.when(F.col("bill_id").isNull() & F.col("tran_id").isNotNull(), 1)).alias(
            "n_unmatched"))
    receptionists = h.receptionist.select(F.col("id").alias("rid")).distinct()
    return (per_recep.join(receptionists, F.col("recep_id") == F.col("rid"), "left")
            .select("recep_id", "n_recorded", "n_unmatched",
                    F.col("rid").isNotNull().alias("is_receptionist")))
