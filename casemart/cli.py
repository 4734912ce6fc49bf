"""The command line: ``python -m casemart COMMAND ...``."""

import argparse
import ast
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from casemart import catalog, files
from casemart.errors import CasemartError, ConfigurationError
from casemart.operators.cleaning import CleaningRules
from casemart.plans.loading.loader import load_staging, run_etl
from casemart.plans.loading.repair import repair
from casemart.plans.loading.rescue import rescue_rows
from casemart.plans.loading.restatement import restate
from casemart.plans.quality.reconciliation import reconcile_totals
from casemart.plans.reports.adhoc import run_sql
from casemart.plans.reports.countries import answer_choices, country_list
from casemart.plans.reports.dashboards import batch_reports, dashboard_page
from casemart.schemas import CASE_FEED, CUMULATIVE_FEED
from casemart.session import build_session
from casemart.sources.csv_files import read_csv
from casemart.sources.database import SETTINGS_PREFIX, Database
from casemart.sources.store import Batch
from casemart.sources.tables import Source, failing_as
from casemart.sources.warehouse import Target, compact_warehouse
from casemart.streaming import dashboards, loading, monitoring
from casemart.streaming.arrivals import read_parquet_stream, read_csv_stream
from casemart.streaming.sink import Sink

# The word that stands for the session's database wherever a command takes a warehouse.
DATABASE = "jdbc"

STREAMING_JOBS = {
    "star_load": (CASE_FEED, loading.start_star_load),
    "deduplication": (CASE_FEED, loading.start_deduplication),
    "daily_curve": (CASE_FEED, dashboards.start_daily_curve),
    "country_rankings": (CASE_FEED, dashboards.start_country_rankings),
    "sliding_weeks": (CASE_FEED, dashboards.start_sliding_weeks),
    "latest_totals": (CUMULATIVE_FEED, dashboards.start_latest_totals),
    "reporting_sessions": (CASE_FEED, monitoring.start_reporting_sessions),
    "threshold_alerts": (CASE_FEED, monitoring.start_threshold_alerts),
}


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("casemart").setLevel(logging.INFO)
    if options.command == "jobs":
        for name, job in sorted(catalog.jobs().items()):
            summary = inspect.getdoc(job).split("\n\n")[0]
            print(f"{name}: {' '.join(summary.split())}")
        return 0

    try:
        with failing_as(CasemartError, f"{options.command} failed"):
            result = options.run(
                build_session(options.master, dict(options.conf)), options
            )
            if result is not None and options.save:
                result.write.parquet(options.save)
            elif result is not None:
                result.show(options.rows, truncate=False)
    except CasemartError as error:
        print(f"casemart: {error}", file=sys.stderr)
        return 1
    return 0


def _etl(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean a raw feed into staging, and load the warehouse from there."""
    warehouse = _resolve_warehouse(spark, options)
    rules = _build_cleaning_rules(options)
    staged = run_etl(
        spark,
        _resolve_feed(spark, options),
        options.staging,
        warehouse,
        rules,
        options.batch,
    )
    dropped = ", ".join(
        f"{rows} {reason}" for reason, rows in staged.dropped_rows.items()
    )
    print(f"{staged.valid_rows} valid rows; dropped {dropped}")


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load rows that are already staged."""
    load_staging(
        spark, options.staging, _resolve_warehouse(spark, options), options.batch
    )


def _restate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a raw feed so that it replaces the places and days that it reports on."""
    restate(
        spark,
        _resolve_feed(spark, options),
        options.folder,
        _build_cleaning_rules(options),
    )


def _repair(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Remove and add facts until the warehouse equals all of its staging, and list the changes."""
    return repair(spark, options.staging, options.folder)


def _rescue(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a feed's rows whose dates are in another form, and quarantine the unreadable rest."""
    feed = _resolve_feed(spark, options)
    name = files.qualify_path(spark, options.feed)
    rescue_rows(
        spark,
        feed,
        _resolve_warehouse(spark, options),
        options.quarantine,
        feed_name=name,
    )


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare the confirmed totals of staging and warehouse."""
    return reconcile_totals(spark, _resolve_warehouse(spark, options), options.staging)


def _reports(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Save the five standard reports."""
    lines = batch_reports(spark, _resolve_warehouse(spark, options), options.output)
    return lines.orderBy("report", "position")


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show all panels of the dashboard."""
    lines = dashboard_page(spark, _resolve_warehouse(spark, options), options.country)
    return lines.orderBy("panel", "position")


def _countries(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the countries, or look some up by their numbers."""
    warehouse = _resolve_warehouse(spark, options)
    if not options.numbers:
        return country_list(spark, warehouse).orderBy("position")
    choices = spark.createDataFrame(
        [(number,) for number in options.numbers], "choice string"
    )
    return answer_choices(spark, warehouse, choices)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a query over dim_location, dim_date and fact_cases."""
    warehouse = _resolve_warehouse(spark, options)
    aliases = dict(options.alias) or None
    return run_sql(
        spark, warehouse, options.statement, _parse_set_options(options), aliases
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a store current from the files that arrive in a folder."""
    table, start = STREAMING_JOBS[options.stream]
    if options.csv and table is not CASE_FEED:
        raise CasemartError(
            f"{options.stream} reads {table.name} files, which must be Parquet."
        )
    if options.csv:
        arrivals = read_csv_stream(
            spark, options.arrivals, multi_line=options.multi_line
        )
    else:
        arrivals = read_parquet_stream(spark, options.arrivals, table)
    sink = Sink(options.store, options.every)
    start(
        arrivals, sink, **_build_job_parameters(options.stream, start, options)
    ).awaitTermination()
    if options.close_last_day:
        monitoring.close_last_day(spark, sink)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Repack a warehouse folder's small files, and list the folders that it no longer reads."""
    print(*compact_warehouse(spark, options.folder), sep="\n")


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run any batch job by name."""
    job = catalog.jobs().get(options.job)
    if job is None:
        raise CasemartError(
            f"There is no job {options.job}. 'casemart jobs' lists them."
        )
    return job(
        spark, options.source, **_build_job_parameters(options.job, job, options)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="casemart",
        epilog=f"A warehouse is a folder, or '{DATABASE}' for the one at {SETTINGS_PREFIX}url.",
    )
    pairs = {"action": "append", "default": [], "type": _pair, "metavar": "NAME=VALUE"}
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit decides that"
    )
    parser.add_argument("--conf", **pairs, help="a Spark setting")
    parser.add_argument(
        "--rows", type=int, default=500, help="how many rows of a result to show"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result there instead"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(run: Callable, *positionals: str) -> argparse.ArgumentParser:
        command = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        command.set_defaults(run=run)
        for name in positionals:
            command.add_argument(
                name, choices=STREAMING_JOBS if name == "stream" else None
            )
        return command

    etl = add(_etl, "feed", "staging", "warehouse")
    for command in (etl, add(_load, "staging", "warehouse")):
        command.add_argument(
            "--batch", type=Batch, help="a name under which to load only once"
        )
    restatement = add(_restate, "feed", "folder")
    for command in (etl, restatement):
        command.add_argument(
            "--date-format", action="append", default=[], help="such as d.M.yyyy"
        )
    add(_repair, "staging", "folder")
    rescue = add(_rescue, "feed", "warehouse", "quarantine")
    add(_reconcile, "staging", "warehouse")
    add(_reports, "warehouse", "output")
    add(_dashboard, "warehouse").add_argument(
        "--country", help="by default the first of the list"
    )
    add(_countries, "warehouse").add_argument("numbers", nargs="*")
    sql = add(_sql, "warehouse", "statement")
    sql.add_argument("--set", **pairs, help="the value of :NAME")
    sql.add_argument("--alias", **pairs, help="a second name for the table NAME")
    stream = add(_stream, "stream", "arrivals", "store")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream.add_argument(
        "--csv", action="store_true", help="raw feed CSV arrives, not Parquet"
    )
    stream.add_argument("--set", **pairs, help="a parameter of the job")
    stream.add_argument(
        "--close-last-day", action="store_true", help="raise its alerts at the end"
    )
    for command in (etl, restatement, rescue, stream):
        command.add_argument(
            "--multi-line", action="store_true", help="CSV fields may span lines"
        )
    add(_compact, "folder")
    add(_run, "job", "source").add_argument(
        "--set", **pairs, help="a parameter of the job"
    )
    commands.add_parser("jobs", help="List the batch jobs.")
    return parser


def _resolve_warehouse(spark: SparkSession, options: argparse.Namespace) -> Target:
    if options.warehouse != DATABASE:
        return options.warehouse
    database = Database.from_session(spark)
    if database is None:
        raise ConfigurationError(f"Set {SETTINGS_PREFIX}url to use a database.")
    return database


def _resolve_feed(spark: SparkSession, options: argparse.Namespace) -> Source:
    return (
        read_csv(spark, options.feed, multi_line=True)
        if options.multi_line
        else options.feed
    )


def _build_job_parameters(
    name: str, job: Callable, options: argparse.Namespace
) -> dict[str, object]:
    values = _parse_set_options(options)
    _, _, *parameters = inspect.signature(job).parameters
    if not values.keys() <= set(parameters):
        raise CasemartError(
            f"The parameters of {name} are: {', '.join(parameters) or 'none'}."
        )
    return values


def _build_cleaning_rules(options: argparse.Namespace) -> CleaningRules:
    return CleaningRules(extra_date_formats=tuple(options.date_format))


def _pair(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_set_options(options: argparse.Namespace) -> dict[str, object]:
    """The ``--set`` values: Python literals such as numbers where they parse, otherwise text."""

    def parse(text: str) -> object:
        try:
            return ast.literal_eval(text)
        except (SyntaxError, ValueError):
            return text

    return {name: parse(text) for name, text in options.set}
