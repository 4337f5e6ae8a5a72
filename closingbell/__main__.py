"""Command line: run one job over a folder of tables.

    python -m closingbell JOB TABLES_DIR [--param NAME=VALUE ...] [--out PATH] [--show N]

``--out`` writes the result as Parquet; otherwise the first ``--show`` rows
are printed. ``python -m closingbell --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from closingbell import jobs
from closingbell.session import get_session


def _jobs() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="closingbell", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--param", action="append", default=[], help="job parameter NAME=VALUE")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = _jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error("give a known job and a tables folder (see --list)")
    params = dict(p.split("=", 1) for p in args.param)
    spark = get_session(args.master)
    df = available[args.job](spark, args.tables_dir, **params)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
