"""Command line: ``python -m tillslip <command>``.

  refresh  --exports DIR [--output DIR]   run the whole batch and commit the model
  query    NAME --exports DIR [--show N]  run one job and print its first rows
  list                                    list the job names
"""

from __future__ import annotations

import argparse
import inspect

from tillslip import queries
from tillslip.plans import pipeline
from tillslip.plans.model import Warehouse
from tillslip.session import build_session, output_root


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(queries, inspect.isfunction)
                  if fn.__module__ == queries.__name__ and not name.startswith("_")
                  and name != "warehouse")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillslip")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh")
    refresh.add_argument("--exports", required=True)
    refresh.add_argument("--output")
    refresh.add_argument("--resume", action="store_true", help="go on with a run that was stopped")
    query = sub.add_parser("query")
    query.add_argument("name", choices=job_names())
    query.add_argument("--exports", required=True)
    query.add_argument("--show", type=int, default=20)
    sub.add_parser("list")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = build_session()
    if args.command == "refresh":
        result = pipeline.refresh_warehouse(Warehouse.from_exports(spark, args.exports),
                                            args.output or output_root(spark), resume=args.resume)
        print(f"committed model version {result.version} under {result.model_root}")
        result.counts.show()
    else:
        getattr(queries, args.name)(spark, args.exports).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
