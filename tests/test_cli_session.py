"""The command line and the shared folder the jobs write into."""

import pytest

from tests.conftest import data_root
from ward_analytics.__main__ import job_names, main
from ward_analytics.session import new_run_dir, shared_dir


def test_list_and_run(spark, tmp_dir, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "idle_doctors" in listed and "hospital_reports_batch" in listed
    assert set(job_names()) <= set(listed)
    out = f"{tmp_dir}/busiest"
    assert main(["run", "busiest_room", f"{data_root()}/sf0.001", out]) == 0
    assert spark.read.parquet(out).count() == 1
    with pytest.raises(Exception):
        main(["run", "busiest_room", f"{data_root()}/sf0.001", out])
    assert main(["run", "busiest_room", f"{data_root()}/sf0.001", out, "--replace"]) == 0


def test_shared_dir_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    # Spark places the checkpoint folder of one application below the configured one.
    assert configured in shared_dir(spark)
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a != b and a.startswith(shared_dir(spark).rstrip("/"))


def test_register_hospital_for_sql(spark):
    from ward_analytics.plans import views
    from ward_analytics.plans.catalog import register_hospital
    from ward_analytics.sources.hospital import Hospital

    h = Hospital(spark, f"{data_root()}/sf0.01")
    names = register_hospital(h)
    assert {"payment", "doctor", "person_contact", "top_doctors"} <= set(names)
    assert spark.sql("SELECT count(*) FROM top_doctors").first()[0] == views.top_doctors(h).count()
    joined = spark.sql("SELECT count(*) FROM doctor d JOIN person_contact c ON c.id = d.id").first()[0]
    assert joined >= 0
