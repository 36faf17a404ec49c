"""Run every view and report for one as-of time and store each result."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ward_analytics.functions.dates import DEFAULT_AS_OF
from ward_analytics.plans import reports, views
from ward_analytics.plans.maintenance import run_queries
from ward_analytics.sources.hospital import Hospital


def report_queries(h: Hospital, as_of: str | datetime = DEFAULT_AS_OF, year: int = 2017) -> dict:
    """The views, both versions of the reports and their parameters, by name."""
    return {
        # Views.
        "top_doctor_ids": lambda: views.top_doctor_ids(h),
        "top_doctors": lambda: views.top_doctors(h),
        "top_treatment_id": lambda: views.top_treatment_id(h),
        "top_treatment_bills": lambda: views.top_treatment_bills(h),
        "reorder_medicines": lambda: views.reorder_medicines(h, as_of),
        "potential_patient_ids": lambda: views.potential_patient_ids(h),
        "potential_patients": lambda: views.potential_patients(h),
        "top_visit_reason": lambda: views.top_visit_reason(h),
        "top_reason_treatment": lambda: views.top_reason_treatment(h),
        # Reports.
        "doctor_roster": lambda: reports.doctor_roster(h),
        "staff_admitted_early": lambda: reports.staff_admitted_early(h),
        "top_doctor_average_age": lambda: reports.top_doctor_average_age(h, as_of),
        "top_doctor_classes": lambda: reports.top_doctor_classes(h),
        "top_treatment_medicine": lambda: reports.top_treatment_medicine(h),
        "idle_doctors": lambda: reports.idle_doctors(h, as_of),
        "insurance_only_payments": lambda: reports.insurance_only_payments(h),
        "busiest_room": lambda: reports.busiest_room(h),
        "peak_year_reasons": lambda: reports.peak_year_reasons(h),
        "shortest_treatments": lambda: reports.shortest_treatments(h),
        "admissions_since_last_hire": lambda: reports.admissions_since_last_hire(h),
        "visits_near_admission": lambda: reports.visits_near_admission(h),
        "monthly_billing": lambda: reports.monthly_billing(h, year),
        "single_visit_doctors": lambda: reports.single_visit_doctors(h),
        "potential_patient_ages": lambda: views.potential_patient_ages(h, as_of),
        # Second versions.
        "top_treatment_bills_b": lambda: views.top_treatment_bills_b(h),
        "potential_patient_ids_b": lambda: views.potential_patient_ids_b(h),
        "potential_patients_b": lambda: views.potential_patients_b(h),
        "staff_admitted_early_b": lambda: reports.staff_admitted_early_b(h),
        "top_treatment_medicine_b": lambda: reports.top_treatment_medicine_b(h),
        "idle_doctors_b": lambda: reports.idle_doctors_b(h, as_of),
        "busiest_room_b": lambda: reports.busiest_room_b(h),
        "peak_year_reasons_b": lambda: reports.peak_year_reasons_b(h),
        "visits_near_admission_b": lambda: reports.visits_near_admission_b(h),
        "potential_patient_ages_b": lambda: views.potential_patient_ages_b(h, as_of),
    }


def hospital_reports_batch(spark: SparkSession, h: Hospital, out_dir: str,
                           as_of: str | datetime = DEFAULT_AS_OF, year: int = 2017,
                           parallelism: int = 8) -> DataFrame:
    """Store every view and report in ``out_dir/<name>``, register each as a view.

    A rerun after a stop redoes only unfinished queries; another as-of time or year needs another folder.
    Returns query_name, n_rows.
    """
    return run_queries(spark, report_queries(h, as_of, year), out_dir, parallelism,
                       source=h.data_dir, as_of=str(as_of), year=year)
