"""Command line: ``spark-submit -m catalog_pulse`` or ``python -m catalog_pulse``.

Examples::

    python -m catalog_pulse refresh --data /data/catalog --target /published/catalog --policy all
    python -m catalog_pulse load --data /exports --format csv --target /published/catalog

The Spark session comes from the submit settings; ``--as-of`` fixes the
reporting day (else ``catalog_pulse.as_of``, else today).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from catalog_pulse.config import AS_OF_SETTING, PUBLISH_ROOT_SETTING
from catalog_pulse.plans import publishing


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="catalog_pulse", description="Catalog health reports on Spark.")
    commands = parser.add_subparsers(dest="command", required=True)

    refresh = commands.add_parser("refresh", help="build the five reports and replace the published tables")
    refresh.add_argument("--data", required=True, help="folder with asset_inventory, release_plan, cadence_policy")
    refresh.add_argument("--target", help="publish root (default: the setting catalog_pulse.publish_root)")
    refresh.add_argument("--policy", choices=["prod", "dev", "all"], default="prod")
    refresh.add_argument("--as-of", help="reporting day, yyyy-MM-dd")

    load = commands.add_parser("load", help="load inventory and tracker exports into typed tables")
    load.add_argument("--data", required=True, help="folder with asset_inventory.<fmt> and release_plan.<fmt>")
    load.add_argument("--format", choices=["parquet", "json", "csv"], default="parquet")
    load.add_argument("--target", help="publish root for the typed tables (default: the same setting)")
    load.add_argument("--multi-line", action="store_true", help="CSV texts contain line breaks; reads each file in one task")
    return parser


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"catalog_pulse {args.command}").getOrCreate()
    if not args.target and not spark.conf.get(PUBLISH_ROOT_SETTING, None):
        parser.error(f"name the folder for the tables with --target or {PUBLISH_ROOT_SETTING}")
    if args.command == "refresh":
        args.as_of = args.as_of or spark.conf.get(AS_OF_SETTING, None) or dt.date.today()
        if args.policy == "all":
            counts = publishing.refresh_reports_all(spark, args.data, args.target, args.as_of)
        else:
            counts = publishing.refresh_reports(spark, args.data, args.policy, args.target, args.as_of)
        for row in counts.collect():
            print(*row, sep="\t")
    else:
        for name, load in (("asset_inventory", publishing.load_inventory), ("release_plan", publishing.load_tracker)):
            rows = load(spark, args.data, args.target, args.format, multi_line=args.multi_line).count()
            print(name, rows, sep="\t")
    return 0


if __name__ == "__main__":
    sys.exit(main())
