"""Load, maintain and query the voyage mart."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from voyagemart.jobs.cube import process_cube
from voyagemart.jobs.dashboards import (
    DATASETS,
    refresh_dashboards,
    report_excluded_facts,
)
from voyagemart.jobs.databases import DatabaseInputs
from voyagemart.jobs.erp import append_erp, merge_erp
from voyagemart.jobs.history import ingest_history_files
from voyagemart.jobs.load import LoadFailed
from voyagemart.jobs.maintenance import compact_mart
from voyagemart.jobs.refresh import refresh_mart
from voyagemart.jobs.warehouse import export_changes, export_mart
from voyagemart.models.arrivals import forecast_arrivals
from voyagemart.models.segments import segment_ships
from voyagemart.plans import cube
from voyagemart.plans.changes import read_incremental_extract
from voyagemart.plans.star import MartStar
from voyagemart.reports import durations, fleet, revenue
from voyagemart.reports.reconciliation import summarize_quarantine
from voyagemart.rules import DEFAULT_RULES, LoadRules
from voyagemart.runtime.scratch import Scratch
from voyagemart.runtime.session import build_session
from voyagemart.sources.database import Database
from voyagemart.sources.inputs import FEED, InputFolder
from voyagemart.sources.store import Snapshot, TableStore, open_mart
from voyagemart.streaming.files import read_file_stream
from voyagemart.streaming.history import ingest_stream

REPORTS = {
    **DATASETS,
    "semester_crosstab": revenue.semester_crosstab,
    "ship_revenue_concentration": revenue.ship_concentration,
    "ship_return_intervals": fleet.return_intervals,
    "voyages_at_sea_daily": fleet.at_sea_daily,
    "trip_duration_outliers": durations.duration_outliers,
    "arrivals_forecast": forecast_arrivals,
    "ship_activity_segments": segment_ships,
}


def refresh(mart: TableStore, args: argparse.Namespace) -> None:
    """Rebuild the mart from the ERP, the history feed and the supplement."""
    inputs = InputFolder(mart.spark, args.inputs)
    with Scratch(mart.spark, "erp-extract") as scratch:
        if args.erp_database:
            inputs = DatabaseInputs(
                _get_database(mart, args.erp_database),
                TableStore(mart.spark, scratch.path),
                inputs,
            )
        options = {
            "resume": args.resume,
            "supplement_optional": args.supplement_optional,
        }
        _print_version_summary(
            refresh_mart(mart, inputs, _rules(args), args.history_files, **options)
        )


def erp(mart: TableStore, args: argparse.Namespace) -> None:
    """Merge a further ERP extract into the mart: add new voyages, restate corrected and withdraw cancelled ones."""
    inputs = InputFolder(mart.spark, args.inputs)
    load = append_erp if args.append else merge_erp
    _print_version_summary(
        load(
            mart,
            read_incremental_extract(inputs) if args.later else inputs,
            _rules(args),
        )
    )


def history(mart: TableStore, args: argparse.Namespace) -> None:
    """Append a folder of history CSV files to the mart."""
    _print_version_summary(
        ingest_history_files(mart, args.files, _rules(args), args.whole_files)
    )


def stream(mart: TableStore, args: argparse.Namespace) -> None:
    """Append history records to the mart as their Parquet files arrive."""
    ingest_stream(
        read_file_stream(mart.spark, FEED, args.arrivals),
        mart,
        _rules(args),
        args.every,
    ).awaitTermination()
    _print_version_summary(mart.current())


def process(mart: TableStore, args: argparse.Namespace) -> None:
    """Store the cube's totals under <mart>/cube and the dashboards' datasets under <mart>/dashboards."""
    version = mart.current()
    _print_version_summary(
        process_cube(version, TableStore(mart.spark, f"{mart.root}/cube"))
    )
    _print_version_summary(
        refresh_dashboards(version, TableStore(mart.spark, f"{mart.root}/dashboards"))
    )


def browse(mart: TableStore, args: argparse.Namespace) -> None:
    """Total the cube's measures by any attributes."""
    filters = {attribute: members for attribute, *members in args.only}
    query = cube.drill_down if args.rollup and args.by else cube.browse
    star = MartStar(mart.current())
    _write_or_show(query(star, args.by, filters=filters), args)
    report_excluded_facts(star.left_out())


def report(mart: TableStore, args: argparse.Namespace) -> None:
    """Run a report on the mart."""
    star = MartStar(mart.current())
    _write_or_show(REPORTS[args.name](star), args)
    report_excluded_facts(star.left_out())


def rejects(mart: TableStore, args: argparse.Namespace) -> None:
    """Count the quarantined rows per source and reason."""
    _write_or_show(summarize_quarantine(mart.current()), args)


def export(mart: TableStore, args: argparse.Namespace) -> None:
    """Copy the star schema into a relational warehouse, and keep its table definitions under <mart>/definitions."""
    definitions = TableStore(mart.spark, f"{mart.root}/definitions")
    warehouse = _get_database(mart, args.database)
    if args.changes:
        changed = export_changes(mart.current(), warehouse, definitions)
        print(
            json.dumps(
                {
                    "rows_changed": {
                        name: changes._asdict() for name, changes in changed.items()
                    }
                }
            )
        )
    else:
        print(
            json.dumps(
                {
                    "rows_sent": export_mart(
                        mart.current(), warehouse, args.incremental, definitions
                    )
                }
            )
        )


def compact(mart: TableStore, args: argparse.Namespace) -> None:
    """Rewrite the mart's tables after many appends."""
    _print_version_summary(compact_mart(mart))


def status(mart: TableStore, args: argparse.Namespace) -> None:
    """Show the published version with its row counts and the findings of its load."""
    _print_version_summary(mart.current())


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("voyagemart").setLevel(logging.INFO)
    mart = open_mart(build_session(), args.mart)
    if not args.loads and not mart.current().version:
        raise SystemExit(f"no mart has been published in {mart.root}")
    try:
        args.run(mart, args)
    except LoadFailed:
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="voyagemart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, loads: bool = False, answers: bool = False
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run, loads=loads)
        options.add_argument("--mart", required=True, help="the mart's folder")
        if loads:
            options.add_argument(
                "--legacy",
                action="store_true",
                help="reproduce figures of the legacy rules",
            )
            options.add_argument(
                "--eur-per-usd", type=Decimal, default=DEFAULT_RULES.eur_per_usd
            )
        if answers:
            options.add_argument(
                "--output",
                help="write all rows to this new Parquet folder instead of showing some",
            )
        return options

    options = command(refresh, loads=True)
    options.add_argument(
        "--inputs", required=True, help="the folder of input tables in Parquet"
    )
    options.add_argument(
        "--erp-database",
        metavar="NAME",
        help="extract the ERP tables from this configured database",
    )
    options.add_argument(
        "--history-files", metavar="FOLDER", help="read the history from raw CSV files"
    )
    options.add_argument(
        "--resume",
        metavar="RUN",
        help="skip the sources that this failed run had finished",
    )
    options.add_argument(
        "--supplement-optional",
        action="store_true",
        help="go without a supplement that is absent",
    )

    options = command(erp, loads=True)
    options.add_argument(
        "--inputs", required=True, help="the folder of the extract's tables in Parquet"
    )
    options.add_argument(
        "--later",
        action="store_true",
        help="read the *_posterior tables and the ship extracts",
    )
    options.add_argument(
        "--append",
        action="store_true",
        help="append every fact instead of merging by voyage",
    )

    options = command(history, loads=True)
    options.add_argument("--files", required=True, metavar="FOLDER")
    options.add_argument(
        "--whole-files",
        action="store_true",
        help="refuse any file with a bad or overlong row",
    )

    options = command(stream, loads=True)
    options.add_argument("--arrivals", required=True, metavar="FOLDER")
    options.add_argument(
        "--every", help="keep running with this interval, such as '5 minutes'"
    )

    options = command(browse, answers=True)
    options.add_argument(
        "--by",
        nargs="*",
        default=[],
        choices=cube.DIMENSION_COLUMNS,
        metavar="ATTRIBUTE",
    )
    options.add_argument(
        "--only",
        nargs="+",
        action="append",
        default=[],
        metavar=("ATTRIBUTE", "MEMBER"),
    )
    options.add_argument(
        "--rollup", action="store_true", help="add a subtotal for each level of --by"
    )

    command(report, answers=True).add_argument("name", choices=REPORTS)
    command(rejects, answers=True)

    options = command(export)
    options.add_argument(
        "--database", default="warehouse", metavar="NAME", help="a configured database"
    )
    extent = options.add_mutually_exclusive_group()
    extent.add_argument(
        "--incremental",
        action="store_true",
        help="send only the rows that the warehouse lacks",
    )
    extent.add_argument(
        "--changes",
        action="store_true",
        help="insert, replace and delete only the rows that differ",
    )

    for run in (process, compact, status):
        command(run)
    return parser


def _rules(args: argparse.Namespace) -> LoadRules:
    return LoadRules(eur_per_usd=args.eur_per_usd, legacy=args.legacy)


def _get_database(mart: TableStore, name: str) -> Database:
    database = Database.configured(mart.spark, name)
    if database is None:
        raise SystemExit(
            f"set spark.voyagemart.{name}.url to the JDBC address of the database"
        )
    return database


def _print_version_summary(version: Snapshot) -> None:
    print(
        json.dumps(
            {"version": version.version, "rows": version.row_counts(), **version.notes}
        )
    )


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(100, truncate=False)
