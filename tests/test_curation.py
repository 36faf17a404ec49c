"""Trusted tables on hand-made rows, versioned storage, and scripts of insert statements."""

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.test_histories import hospital
from ward_analytics.plans import curation
from ward_analytics.sources import insert_script
from ward_analytics.sources.insert_script import CODE, QUOTED, cut, statements
from ward_analytics.sources.versions import LOG, TableStore, _names

DAY = datetime(2019, 3, 5)


def test_bills_are_rejected_with_every_reason(spark, tmp_dir):
    bills = [("1", DAY, " 10.50", 1, 0, "4", "7", None, "6.5 ", "A"), ("1", DAY, " 10.50", 1, 0, "4", "7", None, "6.5 ", "A"),
             ("2", DAY, "1,204.00", None, 0, "1", "8", None, "1", "X"), ("3", None, None, 1, 1, "1", None, None, "1", None)]
    h = hospital(spark, payment=bills, class1_patient=[("A", None)], insurance=[("7", "Good Health")])
    for _ in range(2):  # the second run finds everything done
        got = {r.tran_id: r for r in curation.curated_bills(spark, h, f"{tmp_dir}/b").collect()}
    assert len(got) == 3 and got["1"].rejected_for is None and got["1"].provider == "Good Health"
    assert (got["1"].due, got["1"].open_amount) == (Decimal("10.50"), Decimal("0.00"))
    assert got["2"].rejected_for == "amount,flag,patient" and got["2"].due is None
    assert got["3"].rejected_for is None and got["3"].open_amount is None
    store = TableStore(spark, f"{tmp_dir}/b", "curated_bills", source="")
    assert [r.amt_due for r in store.read("quarantine").collect()] == ["1,204.00"]


def test_one_id_of_each_person_survives_everywhere(spark, tmp_dir):
    people = [("P10", "Zoë", None, "Hall", DAY, None), ("P2", " zoë ", None, "HALL", DAY, None), ("P3", "Zoë", None, "Hall", None, None)]
    h = hospital(spark, person=people, class1_patient=[("P2", "P10"), ("P3", None)], treating=[("P2", None, None)] * 2 + [("P77", None, None)])
    got = {(r[0], r[1]): (r[2], r[3]) for r in curation.merge_duplicate_persons(spark, h, f"{tmp_dir}/m").collect()}
    assert len(got) == 13
    assert got["class1_patient", "p1_id"] == (1, 2) and got["class1_patient", "doc_id"] == (0, 1)
    assert got["treating", "p2_id"] == (2, 2) and got["recording", "recep_id"] == (0, 0)
    store = TableStore(spark, f"{tmp_dir}/m", "merge_duplicate_persons", source="")
    assert sorted(r.id for r in store.read("person").collect()) == ["P10", "P3"]
    assert [tuple(r) for r in store.read("replaced_ids").collect()] == [("P2", "P10")]
    assert store.read("class1_patient").columns == ["p1_id", "doc_id"]


def test_each_year_starts_from_the_stock_left(spark, tmp_dir):
    admitted = [("A", None, None, datetime(2019, 5, 1), None, None)] * 2 + [("B", None, None, datetime(2021, 5, 1), None, None), ("C", None, None, None, None, None)]
    given = [("A", "T", "M1")] * 3 + [("B", "T", "M1"), ("B", "T", "M9"), ("A", "T", "M2"), ("C", "T", "M1"), ("D", "T", "M1"), ("A", "T", None)]
    h = hospital(spark, class2_patient=admitted, treating=given, pharmacy=[("M1", "a", 5, None), ("M2", "b", None, None), ("M3", "c", 1, None)])
    for _ in range(2):
        got = {tuple(r) for r in curation.medicine_stock_ledger(spark, h, f"{tmp_dir}/s").collect()}
    assert got == {("M1", 2019, 3, 2), ("M2", 2019, 1, None), ("M1", 2021, 1, 1), ("M9", 2021, 1, -1)}
    store = TableStore(spark, f"{tmp_dir}/s", "medicine_stock_ledger", source="")
    assert {(r.mcode, r.qty) for r in store.read("stock").collect()} == {("M1", 1), ("M2", None), ("M3", 1), ("M9", -1)}
    assert {(r.mcode, r.qty) for r in store.read("stock", "2019").collect()} == {("M1", 2), ("M2", None), ("M3", 1)}
    assert [tuple(r) for r in store.read("unbooked").collect()] == [("M1", 2)]


def test_a_store_belongs_to_one_job_and_does_each_step_once(spark, tmp_dir):
    root = f"{tmp_dir}/store"
    store = TableStore(spark, root, "job", day=1)
    with pytest.raises(ZeroDivisionError):  # stopped before the version was complete
        store.put("t", lambda: 1 / 0)
    assert not store.has("t")
    store.put("t", lambda: spark.range(3), step="a/b ~")
    again = TableStore(spark, root, "job", day=1)
    assert again.put("t", lambda: 1 / 0, step="a/b ~").count() == 3
    assert again.put("t", lambda: again.read("t").where("id > 0"), step="c").count() == 2
    assert store.read("t").count() == 2 and store.read("t", "a/b ~").count() == 3 and len(_names(spark, f"{root}/{LOG}")) == 2
    with pytest.raises(FileExistsError):
        TableStore(spark, root, "job", day=2)
    spark.range(1).write.parquet(f"{tmp_dir}/foreign")
    with pytest.raises(FileExistsError):
        TableStore(spark, f"{tmp_dir}/foreign", "job")
    with pytest.raises(FileNotFoundError):
        store.read("unknown")


SCRIPT = """SET DEFINE OFF;
/* a comment; with 'an open quote
over two lines */ INSERT  into payment VALUES ( '1',TO_DATE( '2018-08-10' ),'5.00','1','0','5.00',null,NULL,'0','O''Neil; /* no comment */
next line' )
;;insert into Recording values('1','P2');insert into INSURANCE values('7','a''''b');
insert into payment values('2',TO_DATE('2018-13-10'),'5.00','1','x','5.00',null,NULL,'0','P');
insert into payment values('2'); drop table payment;
insert into recording values('last','one')"""


@pytest.mark.parametrize("split", ["40b", "1m"])
def test_a_script_is_read_across_file_splits(spark, tmp_dir, split):
    (path := tmp_dir + "/script.sql") and open(path, "w").write(SCRIPT)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in before:
            spark.conf.set(k, split)
        assert statements(spark, path).count() == 8
        bills = curation.import_insert_script(spark, path, f"{tmp_dir}/out").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert [tuple(r) for r in bills] == [("1", datetime(2018, 8, 10), "5.00", 1, 0, "5.00", None, None, "0", "O'Neil; /* no comment */\nnext line")]
    store = TableStore(spark, f"{tmp_dir}/out", "import_insert_script", script=path, tables=("payment", "recording", "insurance"))
    assert {tuple(r) for r in store.read("recording").collect()} == {("1", "P2"), ("last", "one")}
    assert [tuple(r) for r in store.read("insurance").collect()] == [("7", "a''b")]
    failed = store.read("quarantine").select(F.array_join("failed", ",")).collect()
    assert sorted(r[0] for r in failed) == ["no insert into a known table", "number of values", "paydate,i_flag"]


def test_lines_are_cut_outside_quotes_and_comments():
    assert cut("a;'b;''c';/*;'*/d", CODE) == (["a", "'b;''c'", " d"], CODE)
    assert cut("b;' c; 'd", QUOTED) == (["b;' c", " 'd"], QUOTED)


def test_the_lines_of_a_file_split_are_cut_at_once():
    batch = pa.RecordBatch.from_pydict({"file": ["a", "a", "a", "b"], "start": [0, 0, 9, 9], "value": ["x '", ";' ;", "y", ""]})
    assert list(insert_script._texts([batch])) == [(("a", 0), "x '\n;' ;\n"), (("a", 9), "y\n"), (("b", 9), "\n")]
    ends = [r["ends"][CODE] for b in insert_script._states_after([batch]) for r in b.to_pylist()]
    assert ends == [CODE] * 3
