"""Run one job from the command line.

    python -m pricelens <job> <data_dir> [--show N | --output PATH]

The session comes from the usual Spark configuration (``spark-defaults.conf``
or ``PYSPARK_SUBMIT_ARGS``), so the same command runs locally or on a cluster.

``<job>`` is the name of a job function in ``pricelens.plans`` (for example
``pricing_recommendations`` or ``weekly_demand_panel``); ``<data_dir>`` holds
the input tables as ``<name>.parquet`` or ``<name>.csv``. The result is shown, or written as a
new version of the table at ``--output``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from pricelens.plans import (demand_jobs, enrichment_jobs, ingest_jobs, movement_reports, pricing_jobs, sales_reports, store_reports,
                             stream_jobs)
from pricelens.sources.writers import write_table

_MODULES = (sales_reports, movement_reports, store_reports, demand_jobs, pricing_jobs, enrichment_jobs, ingest_jobs, stream_jobs)


def find_job(name: str):
    """The job function called ``name`` in one of the plan modules."""
    for module in _MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and getattr(job, "__module__", "") == module.__name__:
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pricelens", description="Run one pricing analytics job.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--output", help="table path to write the result to (a new version)")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"pricelens-{args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.output:
        print(write_table(result, args.output))
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
