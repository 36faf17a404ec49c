"""Plan shape: no Cartesian products, no Python in relational plans, pushed filters."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from ward_analytics import jobs
from ward_analytics.operators import graph
from ward_analytics.plans import curation

RELATIONAL = [
    "top_doctor_ids", "top_doctors", "top_treatment_bills", "reorder_medicines", "potential_patients",
    "top_reason_treatment", "doctor_roster", "staff_admitted_early", "top_treatment_medicine_b",
    "idle_doctors", "idle_doctors_b", "insurance_only_payments", "peak_year_reasons",
    "visits_near_admission", "visits_near_admission_b", "monthly_billing", "single_visit_doctors",
    "potential_patient_ids_b", "doctor_activity_summary", "return_visits_by_reason",
    "daily_bed_census", "billing_rollup", "reason_treatment_pairs", "receptionist_workload",
    "integrity_report",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", RELATIONAL)
def test_no_cartesian_product_or_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root()}/sf0.01"))
    for node in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]:
        assert node not in plan, f"{name}: {node}"


def test_monthly_billing_pushes_year_range_to_scan(spark):
    df = jobs.monthly_billing(spark, f"{data_root()}/sf0.01")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(paydate), GreaterThanOrEqual(paydate," in plan
    assert "ReadSchema: struct<paydate:timestamp_ntz,amt_due:string>" in plan


def test_reorder_scans_pharmacy_once(spark):
    plan = _plan(jobs.reorder_medicines(spark, f"{data_root()}/sf0.01"))
    assert plan.count("FileScan parquet") == 1


def test_replacing_an_id_in_very_many_rows_does_not_sort_them(spark):
    rows = spark.range(1000).select(F.lit("P1").alias("a"), F.col("id").cast("string").alias("b"))
    replaced = spark.createDataFrame([("P1", "P0")], "id string, survivor string")
    merged = curation.with_survivors(rows, ["a", "b"], replaced)
    assert "ShuffledHashJoin" in _plan(merged) and "Sort" not in _plan(merged)
    assert merged.where("a = 'P0'").count() == 1000


def test_neighbours_of_one_vertex_are_not_sorted(spark):
    star = spark.range(1000).select((F.col("id") % 2).alias("u"), F.col("id").alias("v"))
    plan = _plan(graph._with_minimum(star))
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
