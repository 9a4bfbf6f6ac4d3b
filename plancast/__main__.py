"""Command line: run a planning query or report job over an extract folder.

    python -m plancast query projected_balances --data /extracts/2025-W45 --out /results/balances
    python -m plancast report balance_report --data /extracts/2025-W45 --out /reports
    python -m plancast orders --data /extracts/2025-W45 --out /orders --ccn C1 --mas-loc M1 ...
    python -m plancast schedule-store --data /extracts/2025-W45 --table /tables/schedule
    python -m plancast schedule-upsert --edits /extracts/2025-W45/schedule_edits.parquet --table /tables/schedule
    python -m plancast planning-week --data /extracts/2025-W45 --out /reports --result /results/worklist
    python -m plancast list

A query result is written as a new Parquet folder; a report job writes its
dated folder below ``--out`` and prints its manifest.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from plancast.operators.purchasing import OrderConstants
from plancast.plans import queries, reports
from plancast.plans.planning_week import weekly_planning_run
from plancast.session import build_session
from plancast.sinks.writers import write_table

REPORTS = ["balance_report", "supply_schedule_report", "allocation_report", "demand_rate_report",
           "forecast_check_report", "overview_report", "tracking_report", "clean_tables_report"]


def query_names() -> list[str]:
    """Public query functions of ``plancast.plans.queries`` taking (spark, data_dir, ...)."""
    names = []
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m plancast", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run one query and write its result")
    q.add_argument("name", choices=query_names())
    r = sub.add_parser("report", help="run a report job")
    r.add_argument("name", choices=REPORTS)
    o = sub.add_parser("orders", help="write one purchase-order CSV file per vendor")
    for fld in ("ccn", "mas-loc", "request-div", "pur-loc", "delivery", "inspection"):
        o.add_argument(f"--{fld}", required=True)
    w = sub.add_parser("planning-week", help="publish all reports of the planning week as one edition")
    w.add_argument("--result", required=True, help="new folder for the worklist of short groups")
    for p in (q, r, o, w):
        p.add_argument("--data", required=True, help="folder holding the extract tables")
        p.add_argument("--out", required=True, help="new output folder (query) or output root")
        p.add_argument("--as-of", default=None, help="planning week (ISO date), default: first export week")
        p.add_argument("--master", default=None, help="Spark master URL, default: from the environment")
    r.add_argument("--run-label", default=None, help="suffix of the report folder, for reruns")
    st = sub.add_parser("schedule-store", help="store the supply schedule as version 0 of a table")
    st.add_argument("--data", required=True)
    st.add_argument("--table", required=True)
    st.add_argument("--as-of", default=None)
    st.add_argument("--master", default=None)
    up = sub.add_parser("schedule-upsert", help="merge an edits file into the stored schedule")
    up.add_argument("--edits", required=True, help="Parquet file or folder of tracking edits")
    up.add_argument("--table", required=True)
    up.add_argument("--master", default=None)
    sub.add_parser("list", help="list queries and report jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("queries:", " ".join(query_names()))
        print("reports:", " ".join(REPORTS))
        return 0

    spark = build_session(args.master)
    extra = {"as_of": args.as_of} if getattr(args, "as_of", None) else {}
    if args.command == "query":
        fn = getattr(queries, args.name)
        if "as_of" not in inspect.signature(fn).parameters:
            extra = {}
        write_table(fn(spark, args.data, **extra), args.out)
        print(args.out)
    elif args.command == "planning-week":
        print(write_table(weekly_planning_run(spark, args.data, args.out, **extra), args.result))
    elif args.command == "schedule-store":
        print(reports.store_schedule(spark, args.data, args.table, **extra))
    elif args.command == "schedule-upsert":
        print(reports.upsert_schedule_edits(spark, args.table, spark.read.parquet(args.edits)))
    elif args.command == "report":
        getattr(reports, args.name)(spark, args.data, args.out, run_label=args.run_label,
                                    **extra).show(truncate=False)
    else:
        constants = OrderConstants(args.ccn, args.mas_loc, args.request_div, args.pur_loc,
                                   args.delivery, args.inspection)
        print(reports.purchase_order_export(spark, args.data, args.out, constants, **extra))
    return 0


if __name__ == "__main__":
    sys.exit(main())
