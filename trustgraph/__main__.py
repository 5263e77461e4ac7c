"""Run one job from the command line.

    python -m trustgraph JOB BASE [--out FOLDER] [--show N] [--master local[8]]
                                  [--checkpoint-dir SHARED_FOLDER]

JOB is a job name such as ``genre_ranking`` or ``rev2_fraud_report`` (``--list`` prints
them all), BASE the folder holding the input tables as ``<table>.parquet``.  The result is
written as Parquet to ``--out`` when given, and its first rows are printed.  Jobs that
write intermediate tables put them under ``spark.checkpoint.dir`` (``--checkpoint-dir``).
"""

from __future__ import annotations

import argparse
import inspect

from trustgraph.plans import catalog, catalog_csv, fraud_checks, graph, incremental, reviews, scoring
from trustgraph.session import build_session


def jobs() -> dict:
    found = {}
    for module in (catalog, catalog_csv, graph, scoring, incremental, fraud_checks, reviews):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            required = [p.name for p in params if p.default is inspect.Parameter.empty]
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and required == ["spark", "base"]):
                found[name.removesuffix("_job")] = fn
    return found


def main() -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="trustgraph", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", choices=sorted(known))
    parser.add_argument("base", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    if args.list or not args.job:
        print("\n".join(sorted(known)))
        return
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, conf=conf)
    result = known[args.job](spark, args.base)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
