"""Streaming ingest and aggregates: copies, late rows and restarts.

Arrival files are made up for the tests and delivered one folder write at a
time, in order."""

from datetime import datetime, timedelta
from decimal import Decimal

from ward_analytics.schema import TABLES
from ward_analytics.sources.hospital import from_frames
from ward_analytics.streaming import aggregates, alerts, ingest


def _deliver(spark, rows, table, folder):
    spark.createDataFrame(rows, TABLES[table].schema).coalesce(1).write.mode("append").parquet(folder)


def _bill(i, paydate, amt="1.00", p1="P1"):
    return (f"{i:08d}", paydate, amt, 1, 0, amt, None, None, "0", p1)


def _visit(i, rdate, descp="cough", p1="P1"):
    return (i, rdate, None, descp, p1)


def test_ingest_drops_copies_across_restarts(spark, tmp_dir):
    src, out, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    d = datetime(2020, 1, 1)
    _deliver(spark, [_bill(1, d), _bill(2, d), _bill(1, d)], "payment", src)
    _deliver(spark, [_bill(3, d)], "payment", src)
    first = ingest.ingest(spark, src, "payment", out, ckpt, max_files_per_trigger=1)
    assert sorted(r.tran_id for r in first.collect()) == ["00000001", "00000002", "00000003"]
    # After a stop: a far-away copy, a late bill and a conflicting row with an old id.
    _deliver(spark, [_bill(2, d), _bill(4, d - timedelta(days=900)), _bill(1, d, amt="2.00")],
             "payment", src)
    second = ingest.ingest(spark, src, "payment", out, ckpt, max_files_per_trigger=1)
    got = sorted((r.tran_id, r.amt_due) for r in second.collect())
    assert got == [("00000001", "1.00"), ("00000001", "2.00"), ("00000002", "1.00"),
                   ("00000003", "1.00"), ("00000004", "1.00")]


def test_monthly_billing_stream_equals_batch(spark, tmp_dir):
    src, out, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    jan, feb = datetime(2020, 1, 5), datetime(2020, 2, 5)
    _deliver(spark, [_bill(1, jan, "1.10"), _bill(2, feb, "2.00"), _bill(3, None, "9.00")], "payment", src)
    aggregates.monthly_billing(spark, src, out, ckpt)
    # Late January bill, a copy, and an invalid amount after a restart.
    _deliver(spark, [_bill(4, jan, "0.20"), _bill(1, jan, "1.10"), _bill(5, jan, "N/A")], "payment", src)
    got = {(r.year, r.month): (r.n_bills, r.total_amount)
           for r in aggregates.monthly_billing(spark, src, out, ckpt).collect()}
    assert got == {(2020, 1): (3, Decimal("1.30")), (2020, 2): (1, Decimal("2.00"))}


def test_daily_visit_reasons_counts_late_visits(spark, tmp_dir):
    src, out, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    day = datetime(2021, 6, 1, 10)
    _deliver(spark, [_visit(1, day), _visit(2, day, None), _visit(3, None)], "record_info", src)
    _deliver(spark, [_visit(4, day + timedelta(days=400))], "record_info", src)
    aggregates.daily_visit_reasons(spark, src, out, ckpt, max_files_per_trigger=1)
    # 400 days late, and a copy of visit 1.
    _deliver(spark, [_visit(5, day + timedelta(hours=3)), _visit(1, day)], "record_info", src)
    got = {(r.day, r.descp): r.n_visits
           for r in aggregates.daily_visit_reasons(spark, src, out, ckpt, 1).collect()}
    assert got == {(datetime(2021, 6, 1), "cough"): 2, (datetime(2021, 6, 1), None): 1,
                   (datetime(2022, 7, 6), "cough"): 1}


def test_idle_doctors_with_late_bills_and_without_any(spark, tmp_dir):
    src, out, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    h = from_frames(spark, {
        "employee": spark.createDataFrame([(f"D{i}", None, "doctor", None, None) for i in range(1, 5)],
                                          TABLES["employee"].schema),
        "class1_patient": spark.createDataFrame([("P1", "D1"), ("P2", "D2"), ("P3", "D3")],
                                                TABLES["class1_patient"].schema)})
    start = datetime(2020, 1, 1)
    _deliver(spark, [_bill(1, start, p1="P1"), _bill(2, start + timedelta(days=500), p1="P2")], "payment", src)
    got = alerts.run_idle_doctor_alerts(spark, h, src, out, ckpt).collect()
    assert {(r.doc_id, r.last_bill, r.alert_at) for r in got} == {
        ("D1", start, start + timedelta(days=152)), ("D3", None, None), ("D4", None, None)}
    # 100 and 400 days late: the first ends an alert, the second only dates one
    _deliver(spark, [_bill(3, start + timedelta(days=400), p1="P1"), _bill(4, start + timedelta(days=100), p1="P3")],
             "payment", src)
    got = alerts.run_idle_doctor_alerts(spark, h, src, out, ckpt).collect()
    assert {(r.doc_id, r.last_bill) for r in got} == {("D3", start + timedelta(days=100)), ("D4", None)}


def test_visit_ingest_with_bounded_lateness(spark, tmp_dir):
    src, out, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    bounded = {"event_column": "rdate", "allowed_lateness": "450 days"}
    day = datetime(2022, 1, 1)
    _deliver(spark, [_visit(1, day), _visit(2, None), _visit(2, None)], "record_info", src)
    _deliver(spark, [_visit(3, day + timedelta(days=800))], "record_info", src)
    ingest.ingest(spark, src, "record_info", out, ckpt, 1, **bounded)
    # 400 days late, a far-away copy of an old row, and a null-time copy.
    _deliver(spark, [_visit(4, day + timedelta(days=400)), _visit(1, day), _visit(2, None)],
             "record_info", src)
    got = ingest.ingest(spark, src, "record_info", out, ckpt, 1, **bounded)
    assert sorted(r.record_no for r in got.collect()) == [1, 2, 3, 4]


def test_daily_visit_reasons_keeps_very_late_visits_by_default(spark, tmp_dir):
    src, out, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    day = datetime(2015, 3, 1, 9)
    _deliver(spark, [_visit(1, day + timedelta(days=3000))], "record_info", src)
    aggregates.daily_visit_reasons(spark, src, out, ckpt)
    _deliver(spark, [_visit(2, day)], "record_info", src)        # about eight years late
    got = {r.day: r.n_visits for r in aggregates.daily_visit_reasons(spark, src, out, ckpt).collect()}
    assert got == {datetime(2015, 3, 1): 1, datetime(2023, 5, 18): 1}
