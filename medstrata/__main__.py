"""Command line: load raw tables, build the summary mart and write reports.

    python -m medstrata refresh <folder>   check the folder's raw tables and build the mart over them
    python -m medstrata load <folder>      reset the raw tables and load the pending batches
    python -m medstrata append <folder>    append the pending batches to the raw tables
    python -m medstrata rebuild <folder>   check and build over the raw tables as loaded
    python -m medstrata update <folder>    append new batches and bring the mart up to date
    python -m medstrata back-out <folder>  take the load with the smallest batch id of the folder out again
    python -m medstrata report <name> <folder>   any named report

Each prints all rows of its result, or writes them as Parquet to a further
argument ``<output>``. Loaded tables live under ``spark.sql.warehouse.dir``, where later
sessions find them.
``refresh`` and ``rebuild`` exit with status 1 when a check fails.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from medstrata.plans import build_jobs, jobs


def _report_jobs() -> dict:
    return {
        name[: -len("_job")]: fn
        for name, fn in vars(jobs).items()
        if name.endswith("_job") and callable(fn)
    }


WRITE_JOBS = {
    "refresh": build_jobs.checked_refresh_job,
    "load": build_jobs.raw_load_reset_job,
    "append": build_jobs.append_job,
    "rebuild": build_jobs.rebuild_job,
    "update": build_jobs.update_job,
    "back-out": build_jobs.back_out_job,
}


def main(argv: list[str]) -> int:
    command, rest = (argv or [""])[0], argv[1:]
    job = WRITE_JOBS.get(command)
    if command == "report" and rest:
        job, rest = _report_jobs().get(rest[0]), rest[1:]
    if job is None or len(rest) not in (1, 2):
        print(__doc__)
        return 2
    result = job(SparkSession.builder.getOrCreate(), rest[0])
    if len(rest) == 2:
        result.write.parquet(rest[1])
    else:
        print("\t".join(result.columns))
        for row in result.toLocalIterator():
            print("\t".join("" if v is None else str(v) for v in row))
    if command in ("refresh", "rebuild"):
        return 0 if result.where("status <> 'pass'").isEmpty() else 1
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
