"""Tables that change by whole versions, in a folder that one job owns.

Nothing in the folder is ever overwritten or deleted.  A new version of a table is written to a fresh
folder and becomes current with an empty log file, which either exists or does not: readers find a complete table
at any time.  Each version belongs to a named step, and a step that was logged is not done again, so a job that
stopped is completed by running it again.  ``manifest.json`` says which job, source and parameters the folder is
for; any other use of it is refused, and so is a folder without one.  One job writes at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from ward_analytics.sources.store import _fs_path

MANIFEST, LOG = "manifest.json", "_log"


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs_path(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def logged_versions(spark: SparkSession, root: str, table: str) -> dict[str, str]:
    """The folder of each step's version of a table, the current one last."""
    found = {}
    for name in _names(spark, f"{root}/{LOG}"):
        number, logged, step, key = name.split("+")
        if unquote(logged) == table:
            found[unquote(step)] = f"{root}/{logged}/{number}-{key}"
    return found


class TableStore:
    """The versioned tables of one job in ``root``, a new folder or one that the same job left."""

    def __init__(self, spark: SparkSession, root: str, job: str, **parameters):
        self.spark, self.root = spark, root.rstrip("/")
        wanted = json.dumps({"job": job, "parameters": parameters}, sort_keys=True, default=str)
        names = _names(spark, self.root)
        if MANIFEST in names:
            found = spark.read.text(f"{self.root}/{MANIFEST}", wholetext=True).first()[0]
            if found != wanted:
                raise FileExistsError(f"{root} belongs to {found}, not to {wanted}")
        elif any(not n.startswith(f".{MANIFEST}") for n in names):
            raise FileExistsError(f"{root} holds files of another origin")
        else:  # complete from the moment it has its name
            fs, part = _fs_path(spark, f"{self.root}/.{MANIFEST}-{uuid.uuid4().hex}")
            out = fs.create(part, False)
            out.write(bytearray(wanted.encode()))
            out.close()
            if not fs.rename(part, _fs_path(spark, f"{self.root}/{MANIFEST}")[1]):
                raise FileExistsError(f"{root} was taken by another job")

    def put(self, table: str, make: Callable[[], DataFrame], step: str = "made") -> DataFrame:
        """Write what ``make`` returns as the current version of a table, unless this step was done before."""
        done = logged_versions(self.spark, self.root, table)
        if step not in done:
            number, key = f"{len(done):08d}", uuid.uuid4().hex
            make().write.parquet(f"{self.root}/{quote(table)}/{number}-{key}")
            fs, p = _fs_path(self.spark, f"{self.root}/{LOG}/{number}+{quote(table)}+{quote(step, safe='')}+{key}")
            fs.create(p, False).close()
        return self.read(table, step)

    def read(self, table: str, step: str | None = None) -> DataFrame:
        """A table as a step left it, by default the current version."""
        versions = logged_versions(self.spark, self.root, table)
        if not versions or step is not None and step not in versions:
            raise FileNotFoundError(f"{self.root} has no table {table} {step or ''}")
        return self.spark.read.parquet(versions[step] if step is not None else list(versions.values())[-1])

    def has(self, table: str) -> bool:
        return bool(logged_versions(self.spark, self.root, table))
