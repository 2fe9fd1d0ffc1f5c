"""Run one job over a tables folder and write its result as Parquet.

    python -m inkprint <job> <tables_folder> <output_folder>
    spark-submit --py-files inkprint.zip -m inkprint <job> <tables_folder> <output_folder>

`python -m inkprint --list` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from inkprint.plans import classify, embeddings, etl, evaluate, jobs, upsert
from inkprint.streaming import articles as streams

MODULES = (jobs, classify, evaluate, embeddings, etl, upsert, streams)


def available_jobs() -> dict:
    """Public functions of the job modules that take (spark, folder) first and return a
    DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "folder"] and sig.return_annotation in ("DataFrame", "'DataFrame'"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="inkprint", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the job names")
    parser.add_argument("--work", help="shared folder for models, stored tables and stream checkpoints; "
                                       "a later run with the same folder goes on from them")
    args = parser.parse_args(argv)
    names = available_jobs()
    if args.list:
        print("\n".join(sorted(names)))
        return 0
    if not (args.job and args.tables_folder and args.output) or args.job not in names:
        parser.print_usage()
        return 2
    builder = SparkSession.builder.appName(f"inkprint-{args.job}").config("spark.ui.enabled", "false")
    if args.work:
        builder = builder.config("spark.checkpoint.dir", args.work)
    spark = builder.getOrCreate()
    names[args.job](spark, args.tables_folder).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
