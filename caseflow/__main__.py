"""Command line: ``python -m caseflow list`` and ``python -m caseflow run <job> <tables folder> [--show N]``."""

from __future__ import annotations

import argparse
import inspect

from caseflow import queries


def jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == queries.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "root"]
    }


def main() -> None:
    parser = argparse.ArgumentParser(prog="caseflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("root")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master", default=None)
    args = parser.parse_args()
    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    from caseflow.session import get_session

    spark = get_session(args.master)
    df = jobs()[args.job](spark, args.root)
    df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
