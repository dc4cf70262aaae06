"""Run one job from the command line.

    python -m reelstats <job> <tables_dir> [--out DIR] [--show N]
    python -m reelstats rating_files_load <folder of CSV files>
    python -m reelstats text_files_report <integers> <salaries> <corpus>
    spark-submit --py-files reelstats.zip reelstats/__main__.py <job> <tables_dir> --out s3://bucket/results

``<job>`` is a function name from ``reelstats.plans`` or ``reelstats.streaming.jobs``.  Most read a folder of tables, some folders of files.
With ``--out`` the result is written there as Parquet under the job's name.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from reelstats.plans import corpus, evaluation, feeds, model, rating_stats, recommendations, refresh, segments, splits, tuning
from reelstats.streaming import jobs as streaming_jobs

MODULES = [rating_stats, feeds, corpus, splits, model, tuning, recommendations, evaluation, refresh, segments, streaming_jobs]


def jobs() -> dict:
    """Every job: a public function of the job modules taking ``(spark, tables_dir, ...)``, or paths instead of
    ``tables_dir``, and returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns_table = sig.return_annotation in ("DataFrame", DataFrame)
            if list(sig.parameters)[:1] == ["spark"] and input_names(fn) and returns_table:
                found[name] = fn
    return found


def input_names(fn) -> list[str]:
    """The folders that a job must be given; none if it needs anything else."""
    needed = [p.name for p in list(inspect.signature(fn).parameters.values())[1:] if p.default is p.empty]
    return needed if all(n == "tables_dir" or n.endswith("path") for n in needed) else []


def find_job(name: str):
    found = jobs()
    if name not in found:
        raise SystemExit(f"unknown job {name!r}; jobs: {', '.join(sorted(found))}")
    return found[name]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelstats", description="Run a reelstats job on a folder of tables.")
    parser.add_argument("job")
    parser.add_argument("inputs", nargs="+", help="the folder of tables, or the folders of files that the job reads")
    parser.add_argument("--out", help="folder to write the result to (Parquet, one folder per job)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if len(args.inputs) != len(input_names(job)):
        parser.error(f"{args.job} takes {', '.join(input_names(job))}")
    spark = SparkSession.builder.appName(f"reelstats-{args.job}").getOrCreate()
    result = job(spark, *args.inputs)
    if args.out:
        result.write.mode("overwrite").parquet(f"{args.out.rstrip('/')}/{args.job}")
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
