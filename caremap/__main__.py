"""Run one job over a tables folder from the command line.

    python -m caremap state_gaps /data/tables --show 20
    python -m caremap heatmap_points /data/tables --out /data/out/heatmap
    python -m caremap --list

Jobs are the public functions of ``caremap.plans`` that take
``(spark, tables_dir)``.  With ``--out`` the result is written as Parquet
(replacing that folder); otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from caremap.plans import audit, changes, cleaning, diagnostics, gaps, marts, scoring, search

MODULES = [audit, cleaning, scoring, gaps, search, diagnostics, changes, marts]


def jobs() -> dict[str, object]:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"] and all(
                    p.default is not inspect.Parameter.empty for p in list(inspect.signature(fn).parameters.values())[2:]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m caremap", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for n, f in sorted(available.items()):
            doc = (inspect.getdoc(f) or "").splitlines()
            print(f"{n}: {doc[0] if doc else ''}")
        return
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")
    from caremap.session import build_session

    spark = build_session(args.master)
    df = available[args.job](spark, args.tables_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
        print(f"wrote {spark.read.parquet(args.out).count()} rows to {args.out}")
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
