"""Loading, appending, schema changes, merges and deletes on stored tables."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ward_analytics.operators.integrity import ReferencedRowsError
from ward_analytics.plans import maintenance
from ward_analytics.plans.batch import hospital_reports_batch
from ward_analytics.schema import HOSPITAL_TABLES, TABLES
from ward_analytics.sources.hospital import Hospital, from_frames, table_path
from ward_analytics.sources.versions import TableStore
from tests.conftest import data_root


def _counts(df):
    return {r[0]: r[1] for r in df.collect()}


def test_load_refuses_completed_target_and_replaces(spark, tmp_dir):
    src = f"{data_root()}/sf0.001"
    target = f"{tmp_dir}/stored"
    first = _counts(maintenance.load_hospital_tables(spark, src, target))
    expected = {n: Hospital(spark, src).table(n).count() for n in HOSPITAL_TABLES}
    assert first == expected
    with pytest.raises(FileExistsError):
        maintenance.load_hospital_tables(spark, src, target)
    again = _counts(maintenance.load_hospital_tables(spark, src, target, replace=True))
    assert again == expected
    for name in ("payment", "record_info", "person"):
        stored = Hospital(spark, target).table(name)
        source = Hospital(spark, src).table(name)
        assert stored.exceptAll(source).count() == 0 and source.exceptAll(stored).count() == 0
    assert TableStore(spark, target, "load_hospital_tables").read("integrity_report").count() == 19


class Stopped(Exception):
    """Ends a job part-way, as a lost driver would."""


def test_a_stopped_load_is_completed_and_a_stopped_replace_hidden(spark, tmp_dir, monkeypatch):
    src, target = f"{data_root()}/sf0.001", f"{tmp_dir}/stored"
    expected = {n: Hospital(spark, src).table(n).count() for n in HOSPITAL_TABLES}
    put = TableStore.put

    def stop_at_recording(self, table, make, step="made"):
        if table == "recording":
            raise Stopped
        return put(self, table, make, step)

    def stopped_load(source, **options):
        with monkeypatch.context() as m, pytest.raises(Stopped):
            m.setattr(TableStore, "put", stop_at_recording)
            maintenance.load_hospital_tables(spark, source, target, **options)

    stopped_load(src)
    with pytest.raises(FileExistsError):  # from elsewhere, it would mix two sources
        maintenance.load_hospital_tables(spark, f"{data_root()}/odd", target)
    assert _counts(maintenance.load_hospital_tables(spark, src, target)) == expected
    # a replacement that stops leaves all old tables in place until it is completed
    other = f"{data_root()}/odd"
    stopped_load(other, replace=True)
    assert {n: Hospital(spark, target).table(n).count() for n in HOSPITAL_TABLES} == expected
    replaced = _counts(maintenance.load_hospital_tables(spark, other, target, replace=True))
    assert replaced == {n: Hospital(spark, other).table(n).count() for n in HOSPITAL_TABLES} != expected
    assert Hospital(spark, target).table("payment").count() == replaced["payment"]


def test_load_refuses_a_folder_of_other_origin(spark, tmp_dir):
    spark.range(3).write.parquet(f"{tmp_dir}/t/person")
    os.remove(f"{tmp_dir}/t/person/_SUCCESS")
    with pytest.raises(FileExistsError):
        maintenance.load_hospital_tables(spark, f"{data_root()}/sf0.001", f"{tmp_dir}/t", replace=True)
    assert spark.read.parquet(f"{tmp_dir}/t/person").count() == 3


def test_append_text_batch_quarantines_and_is_idempotent(spark, tmp_dir):
    # Made-up bills for the test, delivered as text; two rows do not convert.
    rows = [("00000001", "2017-01-02 03:04:05", "10.00", "1", "0", "10.00", None, None, "0", "P1"),
            ("00000002", "2017-13-02 03:04:05", "10.00", "1", "0", "10.00", None, None, "0", "P1"),
            ("00000003", "2017-01-02 03:04:05", "10.00", "one", "0", "10.00", None, None, "0", "P1"),
            ("00000004", None, "N/A", None, "1", "0", "101", "5", "10.00", None)]
    batch = spark.createDataFrame(rows, ",".join(f"c{i} string" for i in range(10)))
    spec = TABLES["payment"]
    for _ in range(2):
        stored = maintenance.append_text_batch(spark, batch, spec, f"{tmp_dir}/t", f"{tmp_dir}/q", "b1")
    got = sorted(stored.collect(), key=lambda r: r.tran_id)
    assert [r.tran_id for r in got] == ["00000001", "00000004"]
    assert got[0].paydate == datetime(2017, 1, 2, 3, 4, 5) and got[0].c_flag == 1
    assert got[1].amt_due == "N/A" and got[1].c_flag is None
    quarantined = spark.read.parquet(f"{tmp_dir}/q").collect()
    assert sorted((r.tran_id, tuple(r.failed_columns)) for r in quarantined) == [
        ("00000002", ("paydate",)), ("00000003", ("c_flag",))]
    other = maintenance.append_text_batch(spark, batch.limit(1), spec, f"{tmp_dir}/t", f"{tmp_dir}/q", "b2")
    assert other.count() == 3


def test_evolve_schemas(spark, tmp_dir):
    h = Hospital(spark, f"{data_root()}/sf0.001")
    listing = maintenance.evolve_schemas(spark, h, tmp_dir).collect()
    pay = [(r.position, r.column_name, r.data_type) for r in listing if r.table_name == "payment"]
    assert pay[-1] == (11, "checked_at", "timestamp_ntz")
    assert "appt" not in [r.column_name for r in listing if r.table_name == "record_info"]
    added = spark.read.parquet(table_path(tmp_dir, "payment", spark))
    assert added.count() == h.payment.count()
    assert added.where(F.col("checked_at").isNotNull()).count() == 0
    assert added.drop("checked_at").exceptAll(h.payment).count() == 0


def test_pharmacy_stock_merge(spark, tmp_dir):
    pharmacy = [("M1", "a", 10, None), ("M2", "b", None, None), ("M3", "c", 5, None)]
    treating = [("p", "T1", "M1"), ("p", "T1", "M1"), ("q", "T1", "M2"), ("q", "T2", "M9"), ("q", "T2", None)]
    h = from_frames(spark, {"pharmacy": spark.createDataFrame(pharmacy, TABLES["pharmacy"].schema),
                            "treating": spark.createDataFrame(treating, TABLES["treating"].schema)})
    for _ in range(2):   # a rerun of the same batch subtracts nothing more
        merged = maintenance.pharmacy_stock_merge(spark, h, tmp_dir, batch_id="b1")
    got = {r.mcode: (r.mname, r.qty) for r in merged.collect()}
    assert got == {"M1": ("a", 8), "M2": ("b", None), "M3": ("c", 5), "M9": (None, -1)}


def test_upsert_table(spark, tmp_dir):
    schema = "k int, v string"
    target = spark.createDataFrame([(1, "a"), (2, "b")], schema)
    changes = spark.createDataFrame([(2, "B"), (3, "C")], schema)
    out = maintenance.upsert_table(spark, target, changes, ["k"], f"{tmp_dir}/u")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (2, "B"), (3, "C")]


def test_delete_outpatients_and_refused_bill_delete(spark, tmp_dir):
    c1 = [("P1", "D1"), ("P2", None)]
    bills = [("00000001", None, "1", 1, 0, "1", None, None, "0", "P2"),
             ("00000002", None, "1", 1, 0, "1", None, None, "0", "P1"),
             ("00000002", None, "1", 1, 0, "1", None, None, "0", "P1")]
    rec = [("00000001", "R1")]
    h = from_frames(spark, {"class1_patient": spark.createDataFrame(c1, TABLES["class1_patient"].schema),
                            "payment": spark.createDataFrame(bills, TABLES["payment"].schema),
                            "recording": spark.createDataFrame(rec, TABLES["recording"].schema)})
    deleted = h.class1_patient.where(F.col("doc_id").isNull()).select("p1_id")
    new_bills = maintenance.delete_outpatients(spark, h, deleted, "p1_id", f"{tmp_dir}/d")
    assert sorted((r.tran_id, r.p1_id) for r in new_bills.collect()) == [
        ("00000001", None), ("00000002", "P1"), ("00000002", "P1")]
    assert [r.p1_id for r in spark.read.parquet(table_path(f"{tmp_dir}/d", "class1_patient", spark)).collect()] == ["P1"]
    doomed = spark.createDataFrame([("00000001",)], "tran_id string")
    with pytest.raises(ReferencedRowsError):
        maintenance.delete_bills(spark, h, doomed, "tran_id", f"{tmp_dir}/b")
    kept = maintenance.delete_bills(spark, h, spark.createDataFrame([("00000002",)], "tran_id string"),
                                    "tran_id", f"{tmp_dir}/b2")
    assert [r.tran_id for r in kept.collect()] == ["00000001"]


def test_reports_batch_stores_registers_and_resumes(spark, tmp_dir):
    h = Hospital(spark, f"{data_root()}/sf0.001")
    counts = _counts(hospital_reports_batch(spark, h, f"{tmp_dir}/r"))
    assert len(counts) == 34
    assert counts["top_doctor_ids"] == spark.table("top_doctor_ids").count()
    assert counts["monthly_billing"] > 0
    stored = table_path(f"{tmp_dir}/r", "idle_doctors", spark)
    again = _counts(hospital_reports_batch(spark, h, f"{tmp_dir}/r"))
    assert again == counts and table_path(f"{tmp_dir}/r", "idle_doctors", spark) == stored
    with pytest.raises(FileExistsError):  # results for another time do not belong there
        hospital_reports_batch(spark, h, f"{tmp_dir}/r", as_of="2024-01-01 00:00:00")


def test_dates_without_a_time_convert_to_midnight(spark):
    from datetime import datetime

    from pyspark.sql import types as T

    from ward_analytics.sources.store import convert_text

    df = spark.createDataFrame([("2018-08-10",), ("2018-13-10",), ("2018-08-10 07:05:00",), (None,)], "t string")
    got = df.select(*convert_text(df.t, T.TimestampNTZType())).collect()
    assert [tuple(r) for r in got] == [(datetime(2018, 8, 10), False), (None, True),
                                       (datetime(2018, 8, 10, 7, 5), False), (None, False)]
