"""Run one lendwise job from the command line.

    spark-submit --py-files lendwise.zip lendwise/__main__.py JOB DATA_DIR [--out PATH] [--show N]
    python -m lendwise independence_test_job /data/lending --show 20

The job's result is written as Parquet to ``--out`` (replacing it) or shown.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

_MODULES = ["lendwise.plans.profiling", "lendwise.plans.quality", "lendwise.plans.branches",
            "lendwise.plans.outcomes", "lendwise.plans.hypothesis", "lendwise.plans.modelling",
            "lendwise.plans.scoring", "lendwise.plans.monitoring", "lendwise.plans.feed_gate",
            "lendwise.plans.retraining", "lendwise.streaming.runs"]


def find_job(name: str):
    """The job function called ``name`` in the plan modules."""
    for module in _MODULES:
        mod = importlib.import_module(module)
        job = getattr(mod, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lendwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, for example independence_test_job")
    parser.add_argument("data_dir", help="folder holding the loan tables as Parquet")
    parser.add_argument("--out", help="write the result here as Parquet (replaced if present)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"lendwise {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
