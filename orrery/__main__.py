"""Run one job from the command line and publish its result as a new table version.

    spark-submit --py-files orrery.zip --conf spark.checkpoint.dir=/shared/checkpoints \\
        orrery/__main__.py friends.recommend_friends /shared/exports/2026-06-30 /shared/out/recommend_friends

or, on one machine, ``python -m orrery friends.recommend_friends <data_dir> <out_dir>``.

The job is named ``<module>.<function>`` from ``orrery.plans`` (for example
``graph.local_community`` or ``sketch.sketch_error_report``); it reads its
tables from the data folder and the result is written under the output
folder as ``run=<time>/attempt-<id>`` (see ``orrery.runtime.write_table``).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from orrery.runtime import write_table

MODULES = ("friends", "graph", "recommend", "sketch", "bandits")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="orrery", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function from orrery.plans, e.g. friends.recommend_friends")
    parser.add_argument("data_dir", help="folder holding one Parquet file or folder per input table")
    parser.add_argument("out_dir", help="folder under which the result is published")
    args = parser.parse_args(argv)
    module, _, function = args.job.partition(".")
    if module not in MODULES or not function:
        parser.error(f"job must be <module>.<function> with module one of {', '.join(MODULES)}")
    job = getattr(importlib.import_module(f"orrery.plans.{module}"), function, None)
    if job is None or function.startswith("_"):
        parser.error(f"orrery.plans.{module} has no job {function!r}")
    spark = SparkSession.builder.appName(f"orrery {args.job}").getOrCreate()
    result = write_table(job(spark, args.data_dir), args.out_dir)
    print(f"{args.job}: {result.count()} rows published under {args.out_dir}")


if __name__ == "__main__":
    main()
