"""Register the hospital tables and views for Spark SQL.

After :func:`register_hospital` an analyst can write, for example,
``spark.sql("SELECT * FROM top_doctors")`` or join ``doctor`` with
``person_contact``.  Views are registered as their DataFrame plans (temp
views), so they are evaluated when queried; a view whose plan needs a
one-row result (such as the most common treatment) computes that value at
registration.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from ward_analytics.functions.dates import DEFAULT_AS_OF
from ward_analytics.plans import views
from ward_analytics.schema import HOSPITAL_TABLES
from ward_analytics.sources.hospital import Hospital
from ward_analytics.sources.store import named_view


def hospital_views(h: Hospital, as_of: str | datetime = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The named views by name."""
    return {
        "top_doctor_ids": views.top_doctor_ids(h),
        "top_doctors": views.top_doctors(h),
        "top_treatment_id": views.top_treatment_id(h),
        "top_treatment_bills": views.top_treatment_bills(h),
        "reorder_medicines": views.reorder_medicines(h, as_of),
        "potential_patient_ids": views.potential_patient_ids(h),
        "potential_patients": views.potential_patients(h),
        "top_visit_reason": views.top_visit_reason(h),
        "top_reason_treatment": views.top_reason_treatment(h),
    }


def register_hospital(h: Hospital, as_of: str | datetime = DEFAULT_AS_OF,
                      with_views: bool = True) -> list[str]:
    """Register the raw tables, ``doctor``, ``receptionist``, ``person_contact`` and
    (optionally) the named views as temp views; returns the registered names."""
    names = []
    for name in HOSPITAL_TABLES:
        named_view(h.table(name), name)
        names.append(name)
    for name, df in [("doctor", h.doctor), ("receptionist", h.receptionist),
                     ("person_contact", h.person_contact)]:
        named_view(df, name)
        names.append(name)
    if with_views:
        for name, df in hospital_views(h, as_of).items():
            named_view(df, name)
            names.append(name)
    return names
