"""Revenue shared between doctors and treatments given together, on hand-made patients."""

from datetime import datetime
from decimal import Decimal
from itertools import combinations

import pytest

from ward_analytics.plans import shares
from ward_analytics.schema import TABLES
from ward_analytics.sources.hospital import from_frames

MARCH = datetime(2020, 3, 5)


def hospital(spark, **rows):
    names = {n: TABLES[n].schema.names for n in rows}
    return from_frames(spark, {n: spark.createDataFrame([tuple(r.get(c) for c in names[n]) for r in found], TABLES[n].schema)
                               for n, found in rows.items()})


def test_revenue_adds_up_to_the_cent(spark):
    amounts = [("1", "A", " 10.00 "), ("1", "A", " 10.00 "), ("2", "A", "-0.05"), ("3", "A", "0.01"), ("4", "B", "7"), ("5", None, "1.005"),
               ("6", "A", "N/A"), ("7", "A", None), ("8", "A", "9" * 33)]
    bills = [{"tran_id": t, "p1_id": p, "paydate": MARCH, "amt_due": a, "cashamt": "0", "insamt": "0"} for t, p, a in amounts]
    bills.append(bills[4] | {"tran_id": "9", "paydate": None})
    h = hospital(spark, payment=bills, class1_patient=[{"p1_id": "A", "doc_id": "d2"}, {"p1_id": "A", "doc_id": None}],
                 attends=[{"p2_id": "A", "doc_id": d} for d in ("d1", "d3", "d2")])
    got = {tuple(r) for r in shares.doctor_revenue(h).collect()}
    # 10.00 = 3.34 + 3.33 + 3.33; -0.05 = -0.02 - 0.02 - 0.01; 0.01 = 0.01 + 0 + 0
    assert got == {("d1", 2020, 3, 3, Decimal("3.33")), ("d2", 2020, 3, 3, Decimal("3.31")), ("d3", 2020, 3, 3, Decimal("3.32")),
                   (None, 2020, 3, 2, Decimal("8.01")), (None, None, None, 1, Decimal("7.00"))}


def test_combinations_match_a_count_of_all_subsets(spark):
    given = {f"p{i}": {c for k, c in enumerate(("a", "b", "c", "d", "B")) if i % (k + 2) == 0} for i in range(700)}
    given["p1"] = {"x", "y"}  # one patient of about 500 is too few
    rows = [{"p2_id": p, "tcode": c} for p, codes in given.items() for c in codes] * 2 + [{"p2_id": None, "tcode": "a"}, {"p2_id": "q", "tcode": None}]
    treated = [codes for codes in given.values() if codes]
    def share(codes):
        return sum(codes <= t for t in treated) / len(treated)
    expected = {}
    for size in range(2, 8):
        for codes in combinations(sorted(set().union(*treated)), size):
            n = sum(set(codes) <= t for t in treated)
            if n and n * 100 >= len(treated):
                chance = 1.0
                for c in codes:
                    chance *= share({c})
                expected[",".join(codes)] = (n, pytest.approx(n / len(treated) / chance))
    got = {r.treatments: (r.n_patients, r.lift) for r in shares.treatment_combinations(hospital(spark, treating=rows)).collect()}
    assert got == expected and "x,y" not in got and len(got) > 10


def test_nothing_billed_or_given(spark):
    h = hospital(spark, payment=[], class1_patient=[], attends=[], treating=[])
    assert shares.doctor_revenue(h).collect() == shares.treatment_combinations(h).collect() == []
