"""Declared schemas of the raw hospital tables.

Every table is read with an explicit ``StructType`` so that no job depends on
schema inference.  Person ids (``P<digits>``) are text in every column that
holds one; money stays text as delivered and is parsed only where it is summed.

``not_null``, ``key`` and ``widths`` record the constraints declared for bills and their recordings.  Parquet cannot enforce them, so
:mod:`ward_analytics.operators.integrity` checks them as distributed jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()
I = T.IntegerType()
L = T.LongType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    """Name, schema and declared constraints of one stored table."""

    name: str
    schema: T.StructType
    not_null: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    # Column the stored table is range-partitioned and sorted by, so that
    # Parquet min/max statistics make range filters on it selective.
    cluster_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        TableSpec(
            "person",
            _struct(("id", S), ("fname", S), ("mname", S), ("lname", S), ("dob", TS),
                    ("phones", T.ArrayType(S, True))),
            key=("id",),
        ),
        TableSpec(
            "employee",
            _struct(("id", S), ("startdate", TS), ("role", S), ("dtype", S),
                    ("specialization", S)),
            key=("id",),
        ),
        TableSpec("class1_patient", _struct(("p1_id", S), ("doc_id", S)), key=("p1_id",)),
        TableSpec(
            "class2_patient",
            _struct(("p2_id", S), ("p1_id", S), ("emp_id", S), ("admt_date", TS),
                    ("room_no", I), ("duration", I)),
            key=("p2_id",),
            cluster_by="admt_date",
        ),
        # All admissions of a patient; class2_patient knows the latest one only.
        TableSpec("admission", _struct(("admission_no", L), ("p2_id", S), ("admt_date", TS), ("duration", I)),
                  key=("admission_no",), cluster_by="admt_date"),
        TableSpec("attends", _struct(("doc_id", S), ("p2_id", S))),
        TableSpec(
            "record_info",
            _struct(("record_no", L), ("rdate", TS), ("appt", TS), ("descp", S), ("p1_id", S)),
            key=("record_no",),
            cluster_by="rdate",
        ),
        TableSpec("treatment", _struct(("tcode", S), ("tname", S), ("duration", I)),
                  key=("tcode",)),
        TableSpec("treating", _struct(("p2_id", S), ("tcode", S), ("mcode", S))),
        TableSpec(
            "pharmacy",
            _struct(("mcode", S), ("mname", S), ("qty", I), ("expir_date", TS)),
            key=("mcode",),
        ),
        TableSpec("insurance", _struct(("insid", S), ("provider", S)), key=("insid",)),
        # Bills: declared with NOT NULL id and flags, the id as primary key and
        # fixed text widths (char(8), varchar(20), char(4) ...).
        TableSpec(
            "payment",
            _struct(("tran_id", S), ("paydate", TS), ("amt_due", S), ("c_flag", I),
                    ("i_flag", I), ("cashamt", S), ("insid", S), ("coverage", S),
                    ("insamt", S), ("p1_id", S)),
            not_null=("tran_id", "c_flag", "i_flag"),
            key=("tran_id",),
            widths={"tran_id": 8, "amt_due": 20, "cashamt": 20, "insid": 10,
                    "coverage": 20, "insamt": 20, "p1_id": 4},
            cluster_by="paydate",
        ),
        # A receptionist recording a bill: both columns NOT NULL, together the key.
        TableSpec(
            "recording",
            _struct(("tran_id", S), ("recep_id", S)),
            not_null=("tran_id", "recep_id"),
            key=("tran_id", "recep_id"),
            widths={"tran_id": 8, "recep_id": 4},
        ),
    ]
}

#: The tables that a load takes over; the history of admissions is kept apart.
HOSPITAL_TABLES: tuple[str, ...] = tuple(name for name in TABLES if name != "admission")

MONEY_COLUMNS: tuple[str, ...] = ("amt_due", "cashamt", "coverage", "insamt")


def spec(name: str) -> TableSpec:
    return TABLES[name]
