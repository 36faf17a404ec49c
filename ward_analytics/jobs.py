"""Every analysis as a job of ``(spark, data_dir)``.

``data_dir`` is a folder holding the hospital tables as Parquet
(``<name>.parquet`` files or ``<name>/`` folders).  Each job reads what it
needs and returns a lazy DataFrame with the analysis' default parameters: as-of
time 2025-01-01 00:00:00 and billing year 2017.  Jobs that store tables write
below the session's shared folder (``spark.checkpoint.dir``) in a fresh run
folder.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from ward_analytics.plans import (
    approx,
    batch,
    checks,
    curation,
    histories,
    maintenance,
    models,
    network,
    readmission,
    reports,
    research,
    shares,
    summaries,
    views,
)
from ward_analytics.session import new_run_dir
from ward_analytics.sources.hospital import Hospital


def _h(spark: SparkSession, data_dir: str) -> Hospital:
    return Hospital(spark, data_dir)


# Views.

def top_doctor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.top_doctor_ids(_h(spark, data_dir))


def top_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.top_doctors(_h(spark, data_dir))


def top_treatment_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.top_treatment_id(_h(spark, data_dir))


def top_treatment_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.top_treatment_bills(_h(spark, data_dir))


def top_treatment_bills_b(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.top_treatment_bills_b(_h(spark, data_dir))


def reorder_medicines(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.reorder_medicines(_h(spark, data_dir))


def potential_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.potential_patient_ids(_h(spark, data_dir))


def potential_patient_ids_b(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.potential_patient_ids_b(_h(spark, data_dir))


def potential_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.potential_patients(_h(spark, data_dir))


def potential_patients_b(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.potential_patients_b(_h(spark, data_dir))


def potential_patient_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.potential_patient_ages(_h(spark, data_dir))


def potential_patient_ages_b(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.potential_patient_ages_b(_h(spark, data_dir))


def top_visit_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.top_visit_reason(_h(spark, data_dir))


def top_reason_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.top_reason_treatment(_h(spark, data_dir))


# Reports.

def doctor_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.doctor_roster(_h(spark, data_dir))


def staff_admitted_early(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.staff_admitted_early(_h(spark, data_dir))


def staff_admitted_early_b(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.staff_admitted_early_b(_h(spark, data_dir))


def top_doctor_average_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_doctor_average_age(_h(spark, data_dir))


def top_doctor_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_doctor_classes(_h(spark, data_dir))


def top_treatment_medicine(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_treatment_medicine(_h(spark, data_dir))


def top_treatment_medicine_b(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_treatment_medicine_b(_h(spark, data_dir))


def idle_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.idle_doctors(_h(spark, data_dir))


def idle_doctors_b(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.idle_doctors_b(_h(spark, data_dir))


def insurance_only_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.insurance_only_payments(_h(spark, data_dir))


def busiest_room(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.busiest_room(_h(spark, data_dir))


def busiest_room_b(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.busiest_room_b(_h(spark, data_dir))


def peak_year_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.peak_year_reasons(_h(spark, data_dir))


def peak_year_reasons_b(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.peak_year_reasons_b(_h(spark, data_dir))


def shortest_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.shortest_treatments(_h(spark, data_dir))


def least_provided_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.least_provided_treatments(_h(spark, data_dir))


def admissions_since_last_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.admissions_since_last_hire(_h(spark, data_dir))


def visits_near_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.visits_near_admission(_h(spark, data_dir))


def visits_near_admission_b(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.visits_near_admission_b(_h(spark, data_dir))


def monthly_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_billing(_h(spark, data_dir))


def single_visit_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.single_visit_doctors(_h(spark, data_dir))


# Integrity checks and quarantine.

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.bills_missing_required(_h(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.bill_key_violations(_h(spark, data_dir))


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.bills_of_unknown_patients(_h(spark, data_dir))


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.over_wide_values(_h(spark, data_dir))


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.integrity_report(_h(spark, data_dir))


def invalid_money_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.invalid_money_values(_h(spark, data_dir))


def unrecorded_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.unrecorded_payments(_h(spark, data_dir))


def receptionist_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.receptionist_workload(_h(spark, data_dir))



# Summaries.

def doctor_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.doctor_activity_summary(_h(spark, data_dir))


def patient_visit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.patient_visit_summary(_h(spark, data_dir))


def monthly_billing_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.monthly_billing_all_years(_h(spark, data_dir))


def provider_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.provider_payment_summary(_h(spark, data_dir))


def medicine_usage_vs_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.medicine_usage_vs_stock(_h(spark, data_dir))


def room_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.room_occupancy(_h(spark, data_dir))


def daily_bed_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.daily_bed_census(_h(spark, data_dir))


def return_visits_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.return_visits_by_reason(_h(spark, data_dir))


def billing_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.billing_rollup(_h(spark, data_dir))


def doctor_caseload_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.doctor_caseload_rank(_h(spark, data_dir))


def duplicate_person_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.duplicate_person_candidates(_h(spark, data_dir))


def treatment_stay_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.treatment_stay_lengths(_h(spark, data_dir))


def visit_reasons_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.visit_reasons_per_year(_h(spark, data_dir))


def patient_phone_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.patient_phone_directory(_h(spark, data_dir))


def dedupe_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.dedupe_visits(_h(spark, data_dir))


def visit_reason_counts_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.visit_reason_counts_normalized(_h(spark, data_dir))


def staff_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.staff_patients(_h(spark, data_dir))


def specialization_caseload(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.specialization_caseload(_h(spark, data_dir))


def patient_billing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.patient_billing_totals(_h(spark, data_dir))


def reason_treatment_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.reason_treatment_pairs(_h(spark, data_dir))



def admissions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.admissions_by_month(_h(spark, data_dir))


def medicine_expiry_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.medicine_expiry_schedule(_h(spark, data_dir))


def readmissions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.readmissions_by_month(_h(spark, data_dir))


def doctor_monthly_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.doctor_monthly_visits(_h(spark, data_dir))


# Patient histories.

def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.care_episodes(_h(spark, data_dir))


def patient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.patient_timeline(_h(spark, data_dir))


def missed_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.missed_follow_ups(_h(spark, data_dir))


# Revenue shares and treatments given together.

def doctor_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return shares.doctor_revenue(_h(spark, data_dir))


def treatment_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return shares.treatment_combinations(_h(spark, data_dir))


def visit_research_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secret comes from WARD_RESEARCH_SECRET; without it pseudonyms hold for one run only."""
    secret = os.environ.get("WARD_RESEARCH_SECRET") or secrets.token_hex(32)
    return research.visit_research_extract(spark, _h(spark, data_dir), secret,
                                           out_dir=new_run_dir(spark, "visit_research_extract"))


# Trusted tables.

def curated_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.curated_bills(spark, _h(spark, data_dir), new_run_dir(spark, "curated_bills"))


def merge_duplicate_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.merge_duplicate_persons(spark, _h(spark, data_dir), new_run_dir(spark, "merge_duplicate_persons"))


def medicine_stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.medicine_stock_ledger(spark, _h(spark, data_dir), new_run_dir(spark, "medicine_stock_ledger"))


# Approximate analyses and sampling.

def approx_distinct_patients_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_patients_per_month(_h(spark, data_dir))


def approx_bill_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_bill_amount_quantiles(_h(spark, data_dir))


def approx_top_visit_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_visit_reasons(_h(spark, data_dir))


def sampled_bill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.sampled_bill_audit(_h(spark, data_dir))


# Stored tables.  Each run writes below a fresh folder of the shared folder.

def load_hospital_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.load_hospital_tables(
        spark, data_dir, new_run_dir(spark, "load_hospital_tables"))


def evolve_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.evolve_schemas(spark, _h(spark, data_dir), new_run_dir(spark, "evolve_schemas"))


def pharmacy_stock_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.pharmacy_stock_merge(
        spark, _h(spark, data_dir), new_run_dir(spark, "pharmacy_stock_merge"))


def hospital_reports_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.hospital_reports_batch(
        spark, _h(spark, data_dir), new_run_dir(spark, "hospital_reports_batch"))


# Graph and learned analyses.

def care_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.care_network_components(_h(spark, data_dir))


def stay_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    fitted = models.stay_duration_model(_h(spark, data_dir),
                                        model_dir=new_run_dir(spark, "stay_duration_model"))
    return fitted.predictions


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.patient_segments(_h(spark, data_dir),
                                   out_dir=new_run_dir(spark, "patient_segments"))


def readmission_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return readmission.readmission_risk_model(_h(spark, data_dir), new_run_dir(spark, "readmission_risk_model")).risks
