"""Run one job from the command line.

    python -m streamfeatures JOB DATA_DIR [--show N | --out PATH]

JOB is the name of a job function, for example ``city_bias_latest`` or
``stream_city_bias_windows``; DATA_DIR holds ``ride_starts.parquet``,
``ride_ends.parquet``, ``start_records.parquet`` and ``end_records.parquet``.
The result is shown, or written as Parquet to a new folder with ``--out``.
The Spark session comes from the environment (``spark-submit`` settings).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from streamfeatures.plans import clustered, corrections, job, landing, models, monitoring, produce, records, refresh, rides, tracing
from streamfeatures.streaming import arrivals, bias_tables, current_rides, jobs, resume

JOB_MODULES = [
    rides, records, monitoring, landing, models, produce, corrections, clustered, refresh, tracing, job, jobs,
    arrivals, bias_tables, current_rides, resume,
]


def find_job(name: str):
    """The job function called ``name``: a public function taking (spark, data_dir)."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m streamfeatures", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this new folder instead")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"streamfeatures-{args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
