"""The hospital's named views: top doctors, top treatment, medicines to reorder,
potential patients and the most frequent visit reason.

Every function takes a :class:`~ward_analytics.sources.hospital.Hospital` and
returns a lazy DataFrame.  Views build on views; Catalyst inlines the layers
into one plan.  Where an analysis has a second accepted definition that
answers differently, ``variant="b"`` (or a ``*_b`` function) gives it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ward_analytics.functions.dates import DEFAULT_AS_OF, age_years, as_of_plus_days
from ward_analytics.operators.relational import (
    group_having,
    most_frequent,
    not_in,
    one_value,
    semi,
)
from ward_analytics.sources.hospital import Hospital


def top_doctor_ids(h: Hospital, outpatients_over: int = 5, inpatients_over: int = 10) -> DataFrame:
    """Doctor ids with more than 5 outpatient rows and more than 10 attended admissions.

    Counts are of non-null patient ids, repeats included.  A null doc_id is a
    group and is kept if it passes both (INTERSECT matches null to null).
    """
    outpatients = group_having(h.class1_patient, ["doc_id"], "p1_id",
                               lambda n: n > outpatients_over)
    inpatients = group_having(h.attends, ["doc_id"], "p2_id", lambda n: n > inpatients_over)
    return outpatients.intersect(inpatients)


def top_doctors(h: Hospital, outpatients_over: int = 5, inpatients_over: int = 10) -> DataFrame:
    """Names and hire dates of the top doctors: fname, lname, startdate."""
    ids = top_doctor_ids(h, outpatients_over, inpatients_over)
    p = h.person.select("id", "fname", "lname")
    e = h.employee.select(F.col("id").alias("e_id"), "startdate")
    return (ids.join(p, ids.doc_id == p.id)
            .join(e, F.col("e_id") == F.col("doc_id"))
            .select("fname", "lname", "startdate"))


def top_treatment_id(h: Hospital, count_all_rows: bool = False) -> DataFrame:
    """The treating tcode with the most rows with a patient; ties to the smaller code.

    ``count_all_rows`` ranks by all treating rows, null patients included (the
    second version of the view).
    """
    counted = None if count_all_rows else "p2_id"
    return most_frequent(h.treating, "tcode", counted=counted).select("tcode")


def top_treatment_bills(h: Hospital, variant: str = "a") -> DataFrame:
    """Most common treatment name with the amount due of every bill of each patient given it.

    One row per (treatment row, treating row, bill of that patient); repeats
    multiply.  Variant ``b`` ranks treatments by all their treating rows and
    names the amount ``payamt``.
    """
    t = F.lit(one_value(top_treatment_id(h, count_all_rows=(variant == "b"))))
    treatment = h.treatment.where(F.col("tcode") == t).select(F.col("tcode").alias("t_code"), "tname")
    treating = h.treating.where(F.col("tcode") == t).select("tcode", "p2_id")
    bills = h.payment.select(F.col("p1_id").alias("bill_p1"), "amt_due")
    given = treating.join(treatment, F.col("t_code") == F.col("tcode"))
    joined = bills.join(given, F.col("bill_p1") == F.col("p2_id"))
    amount = "payamt" if variant == "b" else "amt_due"
    return joined.select("tname", F.col("amt_due").alias(amount))


def top_treatment_bills_b(h: Hospital) -> DataFrame:
    """Second version: the top treatment ranked by all its treating rows; amount named payamt."""
    return top_treatment_bills(h, variant="b")


def reorder_medicines(h: Hospital, as_of: str | datetime = DEFAULT_AS_OF, qty_below: int = 1000,
                      days: int = 31, variant: str = "a") -> DataFrame:
    """Medicines low in stock or expiring within ``days`` of the as-of time, expired included.

    One scan with an OR filter and a distinct, instead of a union of two scans.
    Variant ``b`` outputs the code only.
    """
    cond = (F.col("qty") < qty_below) | (F.col("expir_date") <= as_of_plus_days(as_of, days))
    cols = ["mcode"] if variant == "b" else ["mcode", "mname"]
    return h.pharmacy.where(cond).select(*cols).distinct()


def potential_patient_ids(h: Hospital, visits_over: int = 3) -> DataFrame:
    """p1_id values with more than ``visits_over`` visit rows, admitted or not."""
    return group_having(h.record_info, ["p1_id"], "record_no", lambda n: n > visits_over)


def potential_patient_ids_b(h: Hospital, visits_over: int = 3) -> DataFrame:
    """Never-admitted (SQL ``NOT IN`` over admitted ids) patients with more visits: pid.

    The ``NOT IN`` test depends only on the patient id, so visits are counted
    per patient first and the anti join sees one row per patient.
    """
    counts = h.record_info.groupBy("p1_id").agg(F.count("record_no").alias("n"))
    kept = not_in(counts, "p1_id", h.class2_patient, "p2_id")
    return kept.where(F.col("n") > visits_over).select(F.col("p1_id").alias("pid"))


def _people_with_phones(ids: DataFrame, id_col: str, h: Hospital, out_id: str) -> DataFrame:
    """Join ids to person and emit one row per element of the phone list."""
    p = h.person.select("id", "fname", "mname", "lname", "dob", "phones")
    return (ids.join(p, ids[id_col] == p.id)
            .select("fname", "mname", "lname", "dob", F.explode("phones").alias("phone"),
                    F.col("id").alias(out_id)))


def potential_patients(h: Hospital, visits_over: int = 3) -> DataFrame:
    """fname, lname, phone, id of each potential patient, one row per phone."""
    ids = potential_patient_ids(h, visits_over)
    return _people_with_phones(ids, "p1_id", h, "id").select("fname", "lname", "phone", "id")


def potential_patients_b(h: Hospital, visits_over: int = 3) -> DataFrame:
    """As :func:`potential_patients` over the never-admitted ids: fname, lname, phone, pid."""
    ids = potential_patient_ids_b(h, visits_over)
    return _people_with_phones(ids, "pid", h, "pid").select("fname", "lname", "phone", "pid")


def potential_patient_ages(h: Hospital, as_of: str | datetime = DEFAULT_AS_OF,
                           visits_over: int = 3, variant: str = "a") -> DataFrame:
    """Name and whole-year age of each potential patient, one row per phone.

    The result is defined as the potential-patient rows joined back to
    ``person``; person ids are unique, so the names and birth date carried from
    the first join are the same rows without a second join.
    """
    ids = (potential_patient_ids_b(h, visits_over) if variant == "b"
           else potential_patient_ids(h, visits_over).withColumnRenamed("p1_id", "pid"))
    rows = _people_with_phones(ids, "pid", h, "_id")
    return rows.select("fname", "mname", "lname", age_years(F.col("dob"), as_of).alias("age"))


def potential_patient_ages_b(h: Hospital, as_of: str | datetime = DEFAULT_AS_OF,
                             visits_over: int = 3) -> DataFrame:
    """Name and whole-year age of never-admitted potential patients, one row per phone."""
    return potential_patient_ages(h, as_of, visits_over, variant="b")


def top_visit_reason(h: Hospital) -> DataFrame:
    """The descp with the most visit numbers; ties to the smaller text, null last."""
    return most_frequent(h.record_info, "descp", counted="record_no").select("descp")


def top_reason_treatment(h: Hospital, limit: int | None = 1) -> DataFrame:
    """A treatment given to patients who visited for the most frequent reason.

    Candidates are treatments given (through ``treating``) to patients with a
    visit for that reason.  Semi joins find them without multiplying rows, and
    the smallest (tcode, tname) is returned; ``limit=None`` returns all
    distinct candidates.
    """
    reason = F.lit(one_value(top_visit_reason(h))).cast("string")
    patients = h.record_info.where(F.col("descp") == reason).select(F.col("p1_id").alias("rp")).distinct()
    tcodes = semi(h.treating, patients, F.col("p2_id") == F.col("rp")).select(
        F.col("tcode").alias("given")).distinct()
    cands = semi(h.treatment, tcodes, F.col("tcode") == F.col("given")).select(
        reason.alias("reason"), "tcode", "tname")
    if limit is None:
        return cands.distinct()
    return cands.orderBy(F.col("tcode").asc_nulls_last(), F.col("tname").asc_nulls_last()).limit(limit)
