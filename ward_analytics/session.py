"""Session settings and the shared folder jobs write into.

Jobs that store tables or cut lineage write below the folder the cluster names
in ``spark.checkpoint.dir``.  That folder must be on shared storage on a real
cluster; only a local-mode session without the setting gets a fresh temporary
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# partition counts at runtime and splits skewed join partitions (the hot
# walk-in patient and the busiest doctor and receptionist).
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = "local[*]", app_name: str = "ward_analytics",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them.

    ``master=None`` leaves the master to ``spark-submit`` (or Spark's default).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, also used for stored intermediate tables.

    Reads ``spark.checkpoint.dir``.  When it is unset, a local-mode session gets
    a fresh temporary folder; a cluster session raises, because a machine-local
    folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="ward-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder below the shared folder for one job run."""
    return f"{shared_dir(spark).rstrip('/')}/ward_analytics/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as a table in the shared folder and read back.

    Later uses read the table instead of repeating the work, a lost executor loses
    none of it, and a join with it shuffles both sides plainly, so that adaptive
    execution can split a hot key.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
