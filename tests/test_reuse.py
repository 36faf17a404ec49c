"""Work that a result needs more than once is done once."""

from tests.test_histories import days, hospital
from ward_analytics.plans import shares, summaries
from ward_analytics.schema import TABLES


def rows(table, *values):
    return [tuple(v.get(c) for c in TABLES[table].columns) for v in values]


def test_monthly_patients_are_counted_without_collecting_their_ids(spark):
    assigned = rows("class1_patient", *({"p1_id": p, "doc_id": d} for p, d in [("A", "D"), ("A", "D"), ("B", "D"), ("B", "E"), ("C", None)]))
    visits = [(1, days(0), None, "x", "A"), (2, days(1), None, "x", "A"), (3, days(1), None, "x", "B"), (4, days(1), None, "x", "C")]
    df = summaries.doctor_monthly_visits(hospital(spark, class1_patient=assigned, record_info=visits))
    assert {tuple(r) for r in df.collect()} == {("D", 2020, 3, 5, 2), ("E", 2020, 3, 1, 1)}
    assert "distinct" not in df._jdf.queryExecution().analyzed().toString().lower()


def test_treatments_by_patient_are_stored_for_combinations(spark, monkeypatch):
    kept, stored = [], shares.stored
    monkeypatch.setattr(shares, "stored", lambda df, job: kept.append(job) or stored(df, job))
    given = rows("treating", *({"p2_id": p, "tcode": t} for p in "AB" for t in "xyx"))
    found = shares.treatment_combinations(hospital(spark, treating=given))
    assert [tuple(r) for r in found.collect()] == [("x,y", 2, 1.0)] and len(kept) == 1
