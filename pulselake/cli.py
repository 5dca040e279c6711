"""Run one job from the command line, e.g. under spark-submit.

    python -m pulselake daily_heart_rate /data/health --param user_id=U001 --output /out/daily_hr
    spark-submit --py-files pulselake.zip -m pulselake ...   (or a two-line driver calling ``main``)

Without ``--output`` the first rows are printed; with it the result is
written as Parquet to a folder that must not exist yet.  ``--param`` values
are passed as text; ``now`` accepts an ISO-8601 time.
"""

from __future__ import annotations

import argparse
import sys

from pulselake.plans import approx, care, charts, clinical, episodes, models, privacy, quality, roles, telemetry
from pulselake.session import build_session
from pulselake.sources import ingest
from pulselake.streaming import jobs as streams
from pulselake.streaming import silence

_MODULES = [clinical, telemetry, episodes, care, charts, privacy, quality, approx, models, roles, ingest, streams, silence]


def find_job(name: str):
    """The job function called ``name`` in the plan, ingestion or streaming modules."""
    for module in _MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pulselake", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. daily_heart_rate, low_spo2_alerts, load_sensor_readings")
    parser.add_argument("location", help="folder holding <table>.parquet for each input table")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session()
    result = find_job(args.job)(spark, args.location, **params)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
