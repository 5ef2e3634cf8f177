"""Command line: run the monthly screen, backfill its history, print the report or edit what it
leaves out.

    python -m equisift screen   --root /data/tables [--as-of 2027-01-01] [--run-dir DIR]
                                [--nse-csv FILE --bse-csv FILE] [--database jdbc:... --database-option user=...]
    python -m equisift backfill --root /data/tables [--first 2020-01-01] [--last 2027-01-01] [--out DIR]
    python -m equisift report   --root /data/tables [--sector All] [--snapshot DIR] [--exclusions DIR]
    python -m equisift exclude  --exclusions DIR [--delete SYMBOL ...] [--restore-all]

Spark settings come from ``spark-submit`` or ``spark-defaults.conf``; stages and outputs go
under ``spark.checkpoint.dir`` unless a folder is given.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from equisift.config import DEFAULT, as_date


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="equisift")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("exclude")
    p.add_argument("--exclusions", required=True, help="exclusion store, made if it is new")
    p.add_argument("--restore-all", action="store_true", help="show all stocks again")
    p.add_argument("--delete", nargs="*", default=[], metavar="SYMBOL", help="then leave these out of the report")
    for name in ("screen", "backfill", "report"):
        p = sub.add_parser(name)
        p.add_argument("--root", required=True, help="folder holding the stored tables")
        p.add_argument("--as-of", default=str(DEFAULT.as_of), help="run date (exclusive end of the look-back)")
        p.add_argument("--min-sharpe", type=float, default=DEFAULT.min_sharpe)
        if name == "screen":
            p.add_argument("--run-dir", help="stage folder; reuse it to resume a stopped run")
            p.add_argument("--pe-model", help="folder of a saved P/E model to value stocks with, in place of a new one")
            p.add_argument("--nse-csv", help="the NSE list as published, in place of the stored one (with --bse-csv)")
            p.add_argument("--bse-csv", help="the BSE list as published")
            p.add_argument("--database", help="connection URL of the company database, in place of the stored company tables")
            p.add_argument("--database-option", action="append", default=[], metavar="NAME=VALUE", help="driver, user, ...")
        if name == "backfill":
            p.add_argument("--first", help="first run date (default: first month with bars)")
            p.add_argument("--last", help="last run date (default: --as-of)")
            p.add_argument("--out", help="history folder")
        if name == "report":
            p.add_argument("--sector", default="All")
            p.add_argument("--snapshot", help="folder of a published snapshot (default: that of the tables as they are)")
            p.add_argument("--exclusions", help="exclusion store, in place of the stored edit log")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"equisift-{args.command}").getOrCreate()
    if args.command == "exclude":
        from equisift.streaming.edits import ExclusionStore

        store = ExclusionStore(spark, args.exclusions)
        store.edit(args.delete, args.restore_all)
        print(json.dumps(sorted(r.symbol for r in store.exclusions().collect())))
        return 0
    cfg = DEFAULT.with_(as_of=as_date(args.as_of), min_sharpe=args.min_sharpe)

    if args.command == "screen":
        from equisift.plans.screen import ScreenRun
        from equisift.operators.universe import published_listings
        from equisift.sources.tables import Database

        if bool(args.nse_csv) != bool(args.bse_csv):
            parser.error("--nse-csv and --bse-csv go together")
        listings = published_listings(spark, args.nse_csv, args.bse_csv) if args.nse_csv else None
        options = dict(option.split("=", 1) for option in args.database_option)
        database = Database(args.database, options) if args.database else None
        run = ScreenRun(spark, args.root, cfg, args.run_dir, listings=listings, database=database, pe_model=args.pe_model)
        run.run()
        funnel = {r.stage: r.n for r in run.funnel().collect()}
        print(json.dumps({"run_dir": run.run_dir, "snapshot": run.snapshot(), "funnel": funnel}))
    elif args.command == "backfill":
        from equisift.plans.backfill import backfill_monthly_screens, history_changes

        history = backfill_monthly_screens(spark, args.root, args.first, args.last or cfg.as_of, cfg, args.out)
        history_changes(history).orderBy("run_date").show(1000, truncate=False)
    else:
        from equisift.plans.report_jobs import candidate_report

        candidate_report(spark, args.root, args.sector, cfg, args.snapshot, args.exclusions).show(1000, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
