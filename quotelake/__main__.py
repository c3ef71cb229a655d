"""Run one job from the command line.

    python -m quotelake <job> <data_dir> [--out PATH] [--format parquet|csv] [--show N]

``job`` is the name of a job function in ``quotelake.plans`` (for example
``daily_moves``, ``refine_recompute_late`` or ``sector_day_report``);
``python -m quotelake --list`` prints them. The result is written to
``--out`` or, without it, its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from quotelake.plans import analytics, compaction, history, monitoring, quotes, refine, reports
from quotelake.session import build_session

_MODULES = (reports, refine, quotes, monitoring, analytics, compaction, history)


def jobs() -> dict:
    """Every public (spark, data_dir) job of the plan modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "data_dir"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quotelake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir (try --list)")
    spark = build_session(f"quotelake-{args.job}")
    result = available[args.job](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        (writer.option("header", True).csv(args.out) if args.format == "csv"
         else writer.parquet(args.out))
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
