"""Run one job from the command line.

    python -m keelson list
    python -m keelson word_count /data/tables --out /data/out/word_count
    python -m keelson gateway_top_paths /data/tables --show 10

The job reads its tables from ROOT (``<ROOT>/<table>.parquet``). With ``--out`` the result is
written there as Parquet (through the executors, never through this process); with ``--show``
the first rows are printed. Spark settings come from ``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keelson.plans import archive, corpus, gateway, people, registry, scores

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every public job of the plan modules: functions taking (spark, root) and returning a DataFrame."""
    found: dict[str, Job] = {}
    for module in (corpus, scores, people, registry, gateway, archive):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            params = list(signature.parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            returns_frame = signature.return_annotation in ("DataFrame", DataFrame)
            if [p.name for p in params[:2]] == ["spark", "root"] and len(required) == 2 and returns_frame:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m keelson", description="Run one keelson job.")
    parser.add_argument("job", help="job name, or 'list' to print the available jobs")
    parser.add_argument("root", nargs="?", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=0, help="print this many leading rows")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name, fn in available.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT; try 'list'")
    spark = SparkSession.builder.appName(f"keelson-{args.job}").getOrCreate()
    result = available[args.job](spark, args.root)
    if args.out:
        result.write.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
