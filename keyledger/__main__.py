"""Run one job from the command line.

    python -m keyledger JOB FOLDER [--output PATH] [--show N]

``FOLDER`` holds the stored tables as ``<name>.parquet``. Without
``--output`` the first ``--show`` rows (default 20) are printed; with it the
result is written there as Parquet. ``python -m keyledger --list`` names
every job.
"""

from __future__ import annotations

import argparse
import sys

from keyledger.jobs import database, drops, exchange, files, history, streams, tables, target
from keyledger.session import build_session

MODULES = (tables, drops, target, history, exchange, files, streams, database)


def jobs() -> dict:
    """Every job by name."""
    return {name: getattr(m, name) for m in MODULES for name in m.__all__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m keyledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder")
    spark = build_session()
    result = registry[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
