"""Run one job from the command line and write its result as Parquet.

    python -m keyledger.plans count_by_key /data/tables /data/out/counts --master local[8]

The session needs ``spark.checkpoint.dir`` (pass ``--conf spark.checkpoint.dir=...`` or set it in the
cluster's defaults) for jobs that keep state.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from keyledger.plans import jobs
from keyledger.session import build_session

JOB_NAMES = sorted(name for name, value in vars(jobs).items()
                   if callable(value) and not name.startswith("_") and getattr(value, "__module__", "") == jobs.__name__
                   and name not in ("table", "topic_log", "user_records", "ok_user_records", "rules", "count_changes",
                                    "count_store", "ingested"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m keyledger.plans", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=JOB_NAMES)
    parser.add_argument("tables", help="folder holding the input tables")
    parser.add_argument("output", help="folder to write the result to (must not exist)")
    parser.add_argument("--home", help="folder that keeps the job's state; a later run with it continues from there")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], help="key=value session setting")
    args = parser.parse_args(argv)
    wanted = inspect.signature(getattr(jobs, args.job)).parameters.get("home")
    if args.home and not wanted:
        parser.error("%s keeps no state between runs" % args.job)
    if wanted and wanted.default is inspect.Parameter.empty and not args.home:
        parser.error("%s needs --home" % args.job)
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(args.master, **conf) if args.master else build_session(**conf)
    getattr(jobs, args.job)(spark, args.tables, *([args.home] if args.home else [])).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
