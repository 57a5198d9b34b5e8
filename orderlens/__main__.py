"""Command line: ``python -m orderlens refresh DATA_DIR OUT_DIR`` or ``python -m orderlens show JOB DATA_DIR``.

``refresh`` rebuilds every derived table into OUT_DIR and prints the row
counts. ``show`` runs one job, named ``module.function`` under
``orderlens.plans`` or ``orderlens.streaming`` (for example
``kpis.kpi_overall``), and prints its first rows.
"""

from __future__ import annotations

import argparse
import importlib

from orderlens.session import build_session


def _job(name: str):
    module, func = name.rsplit(".", 1)
    for package in ("orderlens.plans", "orderlens.streaming"):
        try:
            return getattr(importlib.import_module(f"{package}.{module}"), func)
        except (ModuleNotFoundError, AttributeError):
            continue
    raise SystemExit(f"no job {name!r}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="orderlens")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from the environment")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild all derived tables")
    refresh.add_argument("data_dir")
    refresh.add_argument("out_dir")
    show = sub.add_parser("show", help="run one job and print its first rows")
    show.add_argument("job")
    show.add_argument("data_dir")
    show.add_argument("--rows", type=int, default=20)
    show.add_argument("--out", default=None, help="a folder for the tables that the job writes")
    args = parser.parse_args()
    spark = build_session(args.master)
    if args.command == "refresh":
        from orderlens.plans.refresh import full_refresh
        full_refresh(spark, args.data_dir, args.out_dir).show(100, truncate=False)
    else:
        options = {"out_dir": args.out} if args.out else {}
        _job(args.job)(spark, args.data_dir, **options).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
