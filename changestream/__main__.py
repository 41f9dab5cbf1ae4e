"""Command line: run one named job over a data folder.

    python -m changestream list
    python -m changestream run namespace_counts /data/wiki [--out /path] [--rows 20]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to a new folder at that path."""

from __future__ import annotations

import argparse

from .plans import activity, archive, ingest, streams, tables

MODULES = (activity, tables, archive, ingest, streams)


def _jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            params = list(getattr(fn, "__code__").co_varnames[: fn.__code__.co_argcount])
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="changestream")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out")
    run.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    jobs = _jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name:36s} {doc}")
        return
    from .session import builder

    spark = builder("changestream").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
