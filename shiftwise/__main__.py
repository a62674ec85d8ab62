"""Command line: run one job over a table folder.

    python -m shiftwise run_daily /data/timeclock --as-of "2025-04-16 00:05:00"
    python -m shiftwise backfill_daily_runs /data/timeclock --first-day 2025-04-01 --last-day 2025-04-07
    python -m shiftwise excess_breaks /data/timeclock --first-day 2025-04-01 --last-day 2025-04-30 --out /data/reports/excess

Jobs that save tables print where they wrote them; other jobs write their
result to ``--out`` as Parquet, or print a sample when ``--out`` is absent.
The session's ``spark.checkpoint.dir`` names the shared work folder.
"""

from __future__ import annotations

import argparse
import inspect

from shiftwise.plans import analytics, changes, ingest, nightly, tables
from shiftwise.session import build_session

MODULES = (nightly, ingest, changes, tables, analytics)


def _job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                return fn
    raise SystemExit(f"unknown job {name}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m shiftwise")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--as-of")
    parser.add_argument("--day")
    parser.add_argument("--first-day")
    parser.add_argument("--last-day")
    parser.add_argument("--out")
    args = parser.parse_args()

    fn = _job(args.job)
    accepted = inspect.signature(fn).parameters
    options = {k: v for k, v in {"as_of": args.as_of, "day": args.day, "first_day": args.first_day,
                                 "last_day": args.last_day}.items() if v is not None and k in accepted}
    spark = build_session(app_name=f"shiftwise-{args.job}")
    result = fn(spark, args.data_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        print(f"wrote {args.out}")
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
