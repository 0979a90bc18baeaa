"""Command line: list the queries, or run one over a folder of tables.

    python -m vantage list
    python -m vantage run death_rate_before_after /data/tables --show 20
    python -m vantage run housing_clean /data/tables --out /data/out/clean
    python -m vantage run death_percentage /data/tables --param "place=New Zealand"
    python -m vantage run feed_infected_series /data/tables --param locations=A,B

Each query reads the tables it needs from ``<root>/<name>.parquet``.  With
``--out`` the result is written as Parquet to a new location; otherwise the
first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from vantage.jobs import epidemic, films, housing
from vantage.session import build_session
from vantage.sources.sinks import write_table


def available_queries() -> dict[str, Callable]:
    """Every query function of the job modules: public, taking ``(spark, root)``."""
    found = {}
    for module in (epidemic, films, housing):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith(("_", "run_")):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return dict(sorted(found.items()))


def parse_params(fn: Callable, pairs: list[str]) -> dict[str, object]:
    """``NAME=VALUE`` pairs as keyword arguments the query accepts.

    A parameter whose default is a list or tuple takes comma-separated values;
    one whose default is a number is converted to that type.
    """
    signature = inspect.signature(fn)
    params: dict[str, object] = {}
    for pair in pairs:
        name, sep, value = pair.partition("=")
        if not sep or name not in signature.parameters or name in ("spark", "root"):
            raise ValueError(f"{fn.__name__} takes no parameter {name!r}")
        default = signature.parameters[name].default
        if isinstance(default, (tuple, list)):
            params[name] = value.split(",")
        elif isinstance(default, (int, float)) and not isinstance(default, bool):
            params[name] = type(default)(value)
        else:
            params[name] = value
    return params


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vantage", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("root", help="folder holding <name>.parquet tables")
    run.add_argument("--out", help="write the result as Parquet to this new location")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", help="Spark master for a local run, e.g. local[*]")
    run.add_argument(
        "--param",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a query parameter; list parameters (locations) take comma-separated values",
    )
    args = parser.parse_args(argv)

    queries = available_queries()
    if args.command == "list":
        for name, fn in queries.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}\t{doc[0] if doc else ''}")
        return 0
    if args.query not in queries:
        print(f"unknown query {args.query!r}; try: python -m vantage list", file=sys.stderr)
        return 2
    try:
        params = parse_params(queries[args.query], args.param)
    except ValueError as err:
        print(err, file=sys.stderr)
        return 2
    spark = build_session(app_name=f"vantage-{args.query}", master=args.master)
    result = queries[args.query](spark, args.root, **params)
    if args.out:
        write_table(result, args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
