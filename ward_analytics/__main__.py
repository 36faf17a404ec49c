"""Command line: list the analyses, or run one and store its result as Parquet.

    python -m ward_analytics list
    python -m ward_analytics run idle_doctors /data/hospital /data/out/idle_doctors
    python -m ward_analytics run monthly_billing /data/hospital /data/out/mb --master yarn

``run`` refuses an existing output folder unless ``--replace`` is given.
"""

from __future__ import annotations

import argparse
import inspect
import re
import sys

from ward_analytics import jobs


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def describe(name: str) -> str:
    """First sentence of the docstring of the plan function a job calls."""
    source = inspect.getsource(getattr(jobs, name))
    match = re.search(r"\b(views|reports|checks|summaries|approx|maintenance|batch|network|models)"
                      r"\.(\w+)\(", source)
    if not match:
        return ""
    module = getattr(jobs, match.group(1), None)
    target = getattr(module, match.group(2), None) if module else None
    doc = inspect.getdoc(target) or ""
    return " ".join(doc.split("\n\n")[0].split()).replace("``", "`")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ward_analytics")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    run = sub.add_parser("run", help="run one analysis and store its result")
    run.add_argument("name", choices=job_names())
    run.add_argument("data_dir", help="folder holding the hospital tables as Parquet")
    run.add_argument("out_dir", help="folder to store the result in")
    run.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    run.add_argument("--replace", action="store_true", help="replace an existing result")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in job_names():
            doc = describe(name)
            print(f"{name:36s} {doc}".rstrip())
        return 0
    from ward_analytics.session import build_session
    spark = build_session(args.master)
    result = getattr(jobs, args.name)(spark, args.data_dir)
    result.write.mode("overwrite" if args.replace else "errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
