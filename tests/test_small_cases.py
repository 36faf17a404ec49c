"""Hand-made cases for the views and reports: thresholds, ties, nulls, month ends and
empty inputs.  All people, ids and amounts are made up for the tests."""

from datetime import datetime
from decimal import Decimal

import pytest

from ward_analytics.plans import reports, summaries, views
from ward_analytics.schema import TABLES
from ward_analytics.sources.hospital import from_frames


def _ts(s):
    return datetime.fromisoformat(s) if s else None


def _rows(spark, table, rows):
    return spark.createDataFrame(rows, TABLES[table].schema)


def _person(pid, fname="F", lname="L", dob="1980-01-01 00:00:00", phones=("555",)):
    return (pid, fname, None, lname, _ts(dob), list(phones) if phones is not None else None)


def test_top_doctor_thresholds(spark):
    c1, at = [], []
    for doc, n1, n2 in [("D1", 6, 11), ("D2", 5, 11), ("D3", 6, 10)]:
        c1 += [(f"{doc}-o{i}", doc) for i in range(n1)]
        at += [(doc, f"{doc}-a{i}") for i in range(n2)]
    h = from_frames(spark, {"class1_patient": _rows(spark, "class1_patient", c1),
                            "attends": _rows(spark, "attends", at)})
    assert [r.doc_id for r in views.top_doctor_ids(h).collect()] == ["D1"]


def test_null_doctor_group_passes_both(spark):
    c1 = [(f"o{i}", None) for i in range(6)]
    at = [(None, f"a{i}") for i in range(11)]
    # attends.doc_id is never null in the data, but the view keeps a null group that passes.
    h = from_frames(spark, {"class1_patient": _rows(spark, "class1_patient", c1),
                            "attends": spark.createDataFrame(at, "doc_id string, p2_id string")})
    assert [r.doc_id for r in views.top_doctor_ids(h).collect()] == [None]


def test_top_treatment_tie_goes_to_smaller_code(spark):
    treating = [("p1", "T2", "M1"), ("p2", "T1", "M1"), ("p3", "T2", None), ("p4", "T1", None),
                (None, "T0", None), (None, "T0", None), (None, "T0", None)]
    h = from_frames(spark, {"treating": _rows(spark, "treating", treating)})
    assert views.top_treatment_id(h).first().tcode == "T1"
    assert views.top_treatment_id(h, count_all_rows=True).first().tcode == "T0"


def test_top_treatment_bills_multiply(spark):
    treating = [("p1", "T1", None), ("p1", "T1", None)]
    payment = [(f"{i:08d}", None, f"{i}.00", 1, 0, "0", None, None, "0", "p1") for i in range(3)]
    h = from_frames(spark, {"treating": _rows(spark, "treating", treating),
                            "treatment": _rows(spark, "treatment", [("T1", "Cast", 3)]),
                            "payment": _rows(spark, "payment", payment)})
    assert views.top_treatment_bills(h).count() == 6


def test_reorder_medicines_boundaries(spark):
    pharmacy = [("M1", "a", 999, _ts("2030-01-01 00:00:00")),
                ("M2", "b", 1000, _ts("2030-01-01 00:00:00")),
                ("M3", "c", 5000, _ts("2025-02-01 00:00:00")),
                ("M4", "d", 5000, _ts("2025-02-01 00:00:01")),
                ("M5", "e", 5000, _ts("2020-01-01 00:00:00")),
                ("M6", "f", 10, _ts("2020-01-01 00:00:00")),
                ("M7", "g", None, None)]
    h = from_frames(spark, {"pharmacy": _rows(spark, "pharmacy", pharmacy)})
    got = sorted(r.mcode for r in views.reorder_medicines(h, "2025-01-01 00:00:00").collect())
    assert got == ["M1", "M3", "M5", "M6"]


def test_potential_patients_and_never_admitted(spark):
    visits = [(i, None, None, "x", "P1") for i in range(4)] + [(10 + i, None, None, "x", "P2") for i in range(3)]
    person = [_person("P1", phones=()), _person("P2", phones=("1", "2"))]
    h = from_frames(spark, {"record_info": _rows(spark, "record_info", visits),
                            "class2_patient": _rows(spark, "class2_patient", [("P1", "P1", None, None, None, None)]),
                            "person": _rows(spark, "person", person)})
    assert [r.p1_id for r in views.potential_patient_ids(h).collect()] == ["P1"]
    assert views.potential_patient_ids_b(h).count() == 0
    assert views.potential_patients(h).count() == 0           # P1 has no phone


def test_phone_rows_repeat_and_keep_null_elements(spark):
    visits = [(i, None, None, "x", "P1") for i in range(4)]
    person = [_person("P1", phones=("555", "555", None))]
    h = from_frames(spark, {"record_info": _rows(spark, "record_info", visits),
                            "person": _rows(spark, "person", person)})
    phones = sorted(r.phone or "" for r in views.potential_patients(h).collect())
    assert phones == ["", "555", "555"]
    assert views.potential_patient_ages(h, "2025-01-01 00:00:00").count() == 3


def test_staff_admitted_early(spark):
    employee = [("E1", _ts("2020-01-15 00:00:00"), "nurse", None, None)]
    adm = [("E1", None, None, _ts(d), None, None)
           for d in ["2020-04-15 00:00:00", "2020-04-16 00:00:00", "2019-01-01 00:00:00"]]
    h = from_frames(spark, {"employee": _rows(spark, "employee", employee),
                            "person": _rows(spark, "person", [_person("E1")]),
                            "class2_patient": _rows(spark, "class2_patient", adm)})
    assert reports.staff_admitted_early(h).count() == 2


def test_empty_inputs_give_one_row(spark):
    h = from_frames(spark, {})
    assert reports.top_doctor_average_age(h).collect()[0].avg_age is None
    assert reports.admissions_since_last_hire(h).collect()[0].n_admissions == 0


def test_idle_doctor_versions_differ_on_five_and_a_half_months(spark):
    employee = [("D1", None, "doctor", None, None)]
    c1 = [("P1", "D1")]
    bill = [("00000001", _ts("2024-07-17 00:00:00"), "1", 1, 0, "1", None, None, "0", "P1")]
    h = from_frames(spark, {"employee": _rows(spark, "employee", employee),
                            "class1_patient": _rows(spark, "class1_patient", c1),
                            "payment": _rows(spark, "payment", bill)})
    assert reports.idle_doctors(h).count() == 0
    assert [r.id for r in reports.idle_doctors_b(h).collect()] == ["D1"]


def test_idle_doctors_b_null_doctor_empties_result(spark):
    employee = [("D1", None, "doctor", None, None)]
    c1 = [("P1", None)]
    bill = [("00000001", _ts("2024-12-01 00:00:00"), "1", 1, 0, "1", None, None, "0", "P1")]
    h = from_frames(spark, {"employee": _rows(spark, "employee", employee),
                            "class1_patient": _rows(spark, "class1_patient", c1),
                            "payment": _rows(spark, "payment", bill)})
    assert [r.id for r in reports.idle_doctors(h).collect()] == ["D1"]
    assert reports.idle_doctors_b(h).count() == 0


def test_insurance_only_counts_bills_with_patient(spark):
    bills = [("1", None, "1", 0, 1, "0", "100", None, "1", "P1"),
             ("2", None, "1", 0, 1, "0", "100", None, "1", "P1"),
             ("3", None, "1", 0, 1, "0", "100", None, "1", None)]
    h = from_frames(spark, {"payment": _rows(spark, "payment", bills),
                            "insurance": _rows(spark, "insurance", [("100", "ACME")])})
    row = reports.insurance_only_payments(h).first()
    assert (row.n_payments, row.provider) == (2, "ACME")


def test_busiest_room_versions(spark):
    rows = [(f"n{i}", None, None, None, None, 1) for i in range(3)]
    rows += [("r1", None, None, None, 120, 2), ("r2", None, None, None, 120, 3)]
    h = from_frames(spark, {"class2_patient": _rows(spark, "class2_patient", rows)})
    a = reports.busiest_room(h).first()
    assert (a.room, a.frequency, a.avg_duration) == (120, 2, 3.0)   # 2.5 rounds half up
    b = reports.busiest_room_b(h).first()
    assert (b.room_no, b.freq) == (None, 3)


def test_peak_year_null_year_gives_no_rows(spark):
    visits = [(i, None, None, "x", "P1") for i in range(3)] + [(9, _ts("2020-01-01 00:00:00"), None, "y", "P1")]
    h = from_frames(spark, {"record_info": _rows(spark, "record_info", visits)})
    assert reports.peak_year_reasons(h).count() == 0
    assert reports.peak_year_reasons_b(h).count() == 0


def test_visits_near_admission_versions(spark):
    visits = [(1, _ts("2020-01-10 12:00:00"), None, "x", "P1")]
    adm = [("P1", "P1", None, _ts(d), None, None)
           for d in ["2020-01-17 12:00:00", "2020-01-18 00:00:00", "2019-12-11 12:00:00"]]
    h = from_frames(spark, {"record_info": _rows(spark, "record_info", visits),
                            "class2_patient": _rows(spark, "class2_patient", adm)})
    # Calendar gaps 7, 8, -30; elapsed days 7, 7.5, -30.
    assert reports.visits_near_admission(h).count() == 1
    assert reports.visits_near_admission_b(h).count() == 2
    assert reports.visits_near_admission(h, lower=0).count() == 0


def test_monthly_billing_exact_and_tolerant(spark):
    bills = [("1", _ts("2017-03-01 10:00:00"), "0.1", 1, 0, "0", None, None, "0", "P1"),
             ("2", _ts("2017-03-31 23:59:00"), " 0.2 ", 1, 0, "0", None, None, "0", "P1"),
             ("3", _ts("2017-03-05 00:00:00"), "N/A", 1, 0, "0", None, None, "0", "P1"),
             ("4", _ts("2018-01-01 00:00:00"), "5", 1, 0, "0", None, None, "0", "P1"),
             ("5", _ts("2017-04-01 00:00:00"), "x", 1, 0, "0", None, None, "0", "P1")]
    h = from_frames(spark, {"payment": _rows(spark, "payment", bills)})
    got = {r.month: r.total_amount for r in reports.monthly_billing(h, 2017).collect()}
    assert got == {3: Decimal("0.30"), 4: None}


def test_single_visit_doctors(spark):
    visits = [(1, None, None, "x", "P1"), (2, None, None, "x", "P2"), (3, None, None, "x", "P2"),
              (4, None, None, "x", "P3")]
    h = from_frames(spark, {
        "record_info": _rows(spark, "record_info", visits),
        "class2_patient": _rows(spark, "class2_patient", [("P3", "P3", None, None, None, None)]),
        "class1_patient": _rows(spark, "class1_patient", [("P1", "D1"), ("P2", "D1"), ("P3", "D1")]),
        "person": _rows(spark, "person", [_person("D1", "Ann", "Doe")])})
    assert [(r.fname, r.lname) for r in reports.single_visit_doctors(h).collect()] == [("Ann", "Doe")]


def test_doctor_roster_order(spark):
    employee = [("a", None, "doctor", None, "x"), ("b", None, "doctor", "visiting", "y"),
                ("c", None, "doctor", "Permanent", "z"), ("d", None, "nurse", "trainee", None),
                ("e", None, "doctor", "permanent", None)]
    h = from_frames(spark, {"employee": _rows(spark, "employee", employee)})
    assert [r.dtype for r in reports.doctor_roster(h).collect()] == ["Permanent", "permanent", "visiting", None]


def test_shortest_and_least_provided(spark):
    treatment = [("T1", "a", 1), ("T2", "b", 1), ("T3", "c", 4), ("T4", "d", None)]
    treating = [("p", "T1", None), ("p", "T1", None), ("p", "T2", None), (None, "T3", None)]
    h = from_frames(spark, {"treatment": _rows(spark, "treatment", treatment),
                            "treating": _rows(spark, "treating", treating)})
    assert sorted(r.tcode for r in reports.shortest_treatments(h).collect()) == ["T1", "T2"]
    assert sorted(r.tcode for r in reports.least_provided_treatments(h).collect()) == ["T3", "T4"]


def test_return_visits_counts_later_instants_only(spark):
    visits = [(1, _ts("2020-01-01 10:00:00"), None, "Cough ", "P1"),
              (2, _ts("2020-01-01 10:00:00"), None, "cough", "P1"),      # same instant: no return
              (3, _ts("2020-01-31 10:00:00"), None, "cough", "P1"),      # exactly 30 days later
              (4, _ts("2020-03-15 10:00:00"), None, "cough", "P1"),
              (4, _ts("2020-03-15 10:00:00"), None, "cough", "P1")]      # a copy counts once
    h = from_frames(spark, {"record_info": _rows(spark, "record_info", visits)})
    r = summaries.return_visits_by_reason(h).first()
    assert (r.reason, r.n_visits, r.n_returned) == ("cough", 4, 2)
    assert r.return_rate == pytest.approx(0.5)


def test_daily_bed_census_spans(spark):
    adm = [("a", None, None, _ts("2020-01-01 08:00:00"), None, 0),
           ("b", None, None, _ts("2020-01-01 09:00:00"), None, 3),
           ("c", None, None, _ts("2020-01-06 00:00:00"), None, None)]
    h = from_frames(spark, {"class2_patient": _rows(spark, "class2_patient", adm)})
    got = {r.day.isoformat(): (r.n_in_house, r.n_admitted) for r in summaries.daily_bed_census(h).collect()}
    assert got == {"2020-01-01": (2, 2), "2020-01-02": (1, 0), "2020-01-03": (1, 0),
                   "2020-01-06": (0, 1)}


def test_duplicate_person_candidates(spark):
    person = [_person("P1", "Ann ", "Lee", "1990-05-05 00:00:00"),
              _person("P2", "ANN", " lee", "1990-05-05 00:00:00"),
              _person("P3", "ann", "LEE", "1990-05-05 00:00:00"),
              _person("P4", "ann", "lee", "1991-05-05 00:00:00"),
              _person("P5", "ann", "lee", None)]
    h = from_frames(spark, {"person": _rows(spark, "person", person)})
    got = sorted((r.id_a, r.id_b, r.group_size) for r in summaries.duplicate_person_candidates(h).collect())
    assert got == [("P1", "P2", 3), ("P1", "P3", 3), ("P2", "P3", 3)]


def test_staff_admitted_early_with_lower_bound(spark):
    employee = [("E1", _ts("2020-01-15 00:00:00"), "nurse", None, None)]
    adm = [("E1", None, None, _ts(d), None, None) for d in ["2020-04-15 00:00:00", "2019-01-01 00:00:00"]]
    h = from_frames(spark, {"employee": _rows(spark, "employee", employee),
                            "person": _rows(spark, "person", [_person("E1")]),
                            "class2_patient": _rows(spark, "class2_patient", adm)})
    assert reports.staff_admitted_early(h, lower=0).count() == 1


def test_next_later_instant_crosses_days(spark):
    from ward_analytics.operators.sequence import next_later_instant
    ev = spark.createDataFrame([("a", _ts(t)) for t in [
        "2020-01-01 10:00:00", "2020-01-01 10:00:00", "2020-01-01 12:00:00", "2020-01-05 09:00:00"]]
        + [("b", _ts("2020-01-01 11:00:00")), (None, _ts("2020-01-02 00:00:00"))], "k string, t timestamp_ntz")
    got = {(r.k, r.t): r.next_ts for r in next_later_instant(ev, "k", "t").collect()}
    assert got == {("a", _ts("2020-01-01 10:00:00")): _ts("2020-01-01 12:00:00"),
                   ("a", _ts("2020-01-01 12:00:00")): _ts("2020-01-05 09:00:00"),
                   ("a", _ts("2020-01-05 09:00:00")): None,
                   ("b", _ts("2020-01-01 11:00:00")): None}


def test_readmissions_boundary(spark):
    adm = [("P1", None, None, _ts("2020-01-01 00:00:00"), None, 5),     # discharged 01-06
           ("P1", None, None, _ts("2020-02-05 00:00:00"), None, None),  # exactly 30 days later
           ("P1", None, None, _ts("2020-03-07 00:00:01"), None, 1),     # not readmitted after null stay
           ("P2", None, None, _ts("2020-01-10 00:00:00"), None, 0),
           ("P2", None, None, _ts("2020-02-09 00:00:01"), None, 2)]     # one second too late
    h = from_frames(spark, {"class2_patient": _rows(spark, "class2_patient", adm)})
    got = {(r.year, r.month): (r.n_admissions, r.n_readmitted) for r in summaries.readmissions_by_month(h).collect()}
    assert got == {(2020, 1): (2, 1), (2020, 2): (2, 0), (2020, 3): (1, 0)}


def test_optional_readings(spark):
    visits = [(1, None, None, "flu", "P1"), (2, None, None, "flu", "P2")]
    treating = [("P1", "T2", "M2"), ("P2", "T1", "M1"), ("P2", "T1", "M3")]
    pharmacy = [("M1", "b", 1, None), ("M2", "c", 1, None), ("M3", "a", 1, None)]
    treatment = [("T1", "one", 1), ("T2", "two", 2)]
    bills = [("1", _ts("2017-05-01 00:00:00"), "5", 0, 1, "1.50", "100", None, "3.5", "P1"),
             ("2", _ts("2017-05-02 00:00:00"), "5", 0, 1, "1.25", "100", None, "3.75", "P1")]
    h = from_frames(spark, {"record_info": _rows(spark, "record_info", visits),
                            "treating": _rows(spark, "treating", treating),
                            "pharmacy": _rows(spark, "pharmacy", pharmacy),
                            "treatment": _rows(spark, "treatment", treatment),
                            "payment": _rows(spark, "payment", bills),
                            "insurance": _rows(spark, "insurance", [("100", "ACME")])})
    assert sorted(r.tcode for r in views.top_reason_treatment(h, limit=None).collect()) == ["T1", "T2"]
    assert views.top_reason_treatment(h).first().tcode == "T1"
    assert sorted(r.mname for r in reports.top_treatment_medicine(h, limit=None).collect()) == ["a", "b"]
    assert reports.top_treatment_medicine(h).first().mname == "a"
    assert reports.insurance_only_payments(h).first().n_payments == 2
    assert reports.insurance_only_payments(h, distinct_patients=True).first().n_payments == 1
    assert reports.monthly_billing(h, 2017, amount="cashamt").first().total_amount == Decimal("2.75")
