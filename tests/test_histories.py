"""Patient histories, the research extract and the readmission model on hand-made patients."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from ward_analytics.plans import readmission
from ward_analytics.schema import TABLES
from ward_analytics.sources.hospital import Hospital, from_frames

T0 = datetime(2020, 3, 1, 12)


def days(n, hours=0):
    return T0 + timedelta(days=n, hours=hours)


def hospital(spark, **rows):
    return from_frames(spark, {n: spark.createDataFrame(r, TABLES[n].schema) for n, r in rows.items()})


def test_later_events_change_no_earlier_outlook(spark):
    known = ["admission_no", "n_admissions", "recent_visits", "age", "duration"]
    admissions = [(1, "A", days(0), 3), (2, "A", days(20), 2), (3, "A", days(60), None), (4, None, days(0), 1)]
    visits = [(1, days(-1), None, "x", "A"), (2, days(3), None, "x", "A"), (3, days(-100), None, "x", "A")]
    before = readmission.admission_outlook(hospital(spark, admission=admissions, record_info=visits)).collect()
    outlook = {r.admission_no: (r.n_admissions, r.recent_visits, r.readmitted) for r in before}
    assert outlook == {1: (1, 2, True), 2: (2, 2, False), 3: (3, 2, None), 4: (None, None, None)}
    later = hospital(spark, admission=[*admissions, (5, "A", days(61), 1)], record_info=[*visits, (4, days(60, 1), None, "x", "A")])
    after = {r.admission_no: r for r in readmission.admission_outlook(later).collect()}
    assert all(after[r.admission_no][c] == r[c] for r in before for c in known)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_readmission_risks_rank_patients(spark, tmp_dir, folder):
    h = Hospital(spark, f"{data_root()}/{folder}")
    fitted = readmission.readmission_risk_model(h, f"{tmp_dir}/{folder}")
    metrics = fitted.metrics.first()
    assert metrics.value >= 0.6 and metrics.n_admissions >= 300
    assert fitted.risks.count() == h.admission.select("admission_no").distinct().count()
    assert fitted.risks.where(~F.col("risk").between(0, 1) | F.col("risk").isNull()).count() == 0
