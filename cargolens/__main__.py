"""Run one job from the command line and write its result.

    python -m cargolens warehouse_health /data/shipments --out /data/out/health
    python -m cargolens --list

The job reads the stored tables from the data folder; its result is written
as Parquet (or CSV with ``--format csv``) to ``--out``, or shown when no
output is given.  ``--as-of`` sets the reference instant of jobs that take one.
"""

from __future__ import annotations

import argparse
import inspect

from cargolens.plans import jobs, streams


def available_jobs() -> dict:
    found = {}
    for module in (jobs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == module.__name__ and hasattr(fn, "__wrapped__"):
                found[name] = fn
    return found


def main(argv=None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="cargolens", description="Run a shipment analytics job.")
    parser.add_argument("job", nargs="?", choices=sorted(known), help="job to run")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--as-of", help="reference instant, ISO-8601 (default 2026-05-31T00:00:00Z)")
    parser.add_argument("--master", help="Spark master, for local runs such as local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(known):
            print(f"{name:30s} {(inspect.getdoc(known[name]) or '').splitlines()[0] if inspect.getdoc(known[name]) else ''}")
        return
    if not args.data_dir:
        parser.error("data_dir is required")

    from cargolens.session import build_session

    spark = build_session(f"cargolens-{args.job}", master=args.master)
    fn = known[args.job]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn.__wrapped__).parameters:
        kwargs["as_of"] = args.as_of
    result = fn(spark, args.data_dir, **kwargs)
    if args.out:
        writer = result.write.mode("overwrite")
        (writer.option("header", True).csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
