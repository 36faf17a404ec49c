"""Properties of the views and reports on the delivered tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from ward_analytics.functions.dates import as_of_plus_days
from ward_analytics.plans import reports, summaries, views
from ward_analytics.schema import HOSPITAL_TABLES
from ward_analytics.sources.hospital import Hospital, from_frames


def _bag(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_never_admitted_potential_patients_are_potential_patients(spark, folder):
    h = Hospital(spark, f"{data_root()}/{folder}")
    b = views.potential_patient_ids_b(h).withColumnRenamed("pid", "p1_id")
    assert b.exceptAll(views.potential_patient_ids(h)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reorder_single_scan_equals_union(spark, folder):
    h = Hospital(spark, f"{data_root()}/{folder}")
    as_of = "2025-01-01 00:00:00"
    low = h.pharmacy.where(F.col("qty") < 1000).select("mcode", "mname")
    soon = h.pharmacy.where(F.col("expir_date") <= as_of_plus_days(as_of, 31)).select("mcode", "mname")
    assert _bag(views.reorder_medicines(h, as_of)) == _bag(low.union(soon).distinct())


@pytest.mark.parametrize("query", [
    views.top_doctor_ids, views.potential_patients_b, reports.idle_doctors, reports.idle_doctors_b,
    reports.visits_near_admission, reports.monthly_billing, reports.single_visit_doctors,
    summaries.return_visits_by_reason, summaries.daily_bed_census, summaries.billing_rollup,
])
def test_results_do_not_depend_on_partitioning(spark, query):
    h = Hospital(spark, f"{data_root()}/odd")
    shuffled = from_frames(spark, {n: h.table(n).repartition(7, F.rand(5)) for n in HOSPITAL_TABLES})
    assert _bag(query(shuffled)) == _bag(query(h))
