"""Command-line interface, intended to be run by a scheduler. The `monitored` command is safe to rerun."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame, SparkSession

from shortfall import defaults
from shortfall.jobs import Job, discover_jobs
from shortfall.periods import Period
from shortfall.plans import runs, versioning
from shortfall.plans.extraction import refresh_source
from shortfall.plans.publishing import REPORT_TABLES, ReportSettings, report_tables
from shortfall.session import get_session
from shortfall.sources.claims import FolderInUse
from shortfall.sources.database import Database
from shortfall.sources.schemas import SCHEMAS
from shortfall.sources.tables import pin_source_version
from shortfall.streaming.corrections import follow_corrections


def parse_period(text: str) -> Period:
    """Parse a date range such as '2024-03-01..2024-03-31'."""
    start, _, end = text.partition("..")
    return Period(date.fromisoformat(start), date.fromisoformat(end))


def parse_decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise ValueError(f"{text} is not a number") from None


_PARSERS_BY_TYPE = {
    str: str,
    int: int,
    float: float,
    Decimal: parse_decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Period: parse_period,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shortfall").setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.mode == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:<28}{inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        spark = spark or get_session()
        if getattr(options, "source", None):
            options.source = pin_source_version(spark, options.source)
        result_df = options.run(spark, options)
    except (ValueError, FolderInUse) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result_df is not None:
        result_df.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shortfall", description="Order-cut reporting and analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="mode", required=True)

    def add_command(
        name: str, handler, help_text: str, reads_source: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        if reads_source:
            subparser.add_argument(
                "--source",
                required=True,
                help="a folder, <folder>@v<version> or catalog:<database>",
            )
        subparser.add_argument(
            "--output", required=name != "job", help="the folder to write below"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="how many rows of the result to print"
        )
        return subparser

    def add_report_command(
        name: str, handler, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, help_text)
        subparser.add_argument(
            "--at",
            type=datetime.fromisoformat,
            default=datetime.now(),
            help="the time (default: now)",
        )
        subparser.add_argument(
            "--target",
            type=parse_decimal,
            default=defaults.TARGET_PCT,
            help="in percent of revenue",
        )
        subparser.add_argument(
            "--top", type=int, default=defaults.TOP_N, help="the length of the rankings"
        )
        subparser.add_argument("--stock-mode", default=defaults.STOCK_MODE)
        subparser.add_argument("--title-prefix", default=defaults.TITLE_PREFIX)
        return subparser

    add_report_command(
        "manual", _manual, "publish a report now, whatever the revenue and earlier runs"
    )
    add_report_command("closing", _closing, "on a first, close the month before, once")
    add_report_command("export", _export, "export a run's summaries and detail as CSV")
    monitored_parser = add_report_command(
        "monitored",
        _monitored,
        "close, report or skip every date that is due and not handled",
    )
    monitored_parser.add_argument(
        "--first-date",
        type=date.fromisoformat,
        help="catch up from this date (default: today)",
    )
    monitored_parser.add_argument(
        "--last-date",
        type=date.fromisoformat,
        help="stop at this date (default: today)",
    )

    extract_parser = add_command(
        "extract",
        _extract,
        "refresh <output>/source from the database in SHORTFALL_DB_*",
        False,
    )
    extract_parser.add_argument(
        "--period", type=parse_period, required=True, help="like 2024-03-01..2024-03-31"
    )
    extract_parser.add_argument(
        "--readers", type=int, default=8, help="parallel connections"
    )
    extract_parser.add_argument(
        "--table",
        action="append",
        metavar="NAME[=RELATION]",
        help="default: all that a report reads",
    )

    add_command(
        "snapshot",
        _snapshot,
        "store the source's report tables as the next version of <output>",
    )
    restore_parser = add_command(
        "restore", _restore, "make an earlier version of <output> current again", False
    )
    restore_parser.add_argument(
        "--version", type=int, required=True, help="the version to go back to"
    )
    restore_parser.add_argument(
        "--table",
        action="append",
        default=[],
        metavar="NAME",
        help="default: all that it has",
    )
    add_report_command(
        "versioned",
        _versioned,
        "publish a report from one version, below <output>/source_version=<n>",
    )
    changes_parser = add_command(
        "changes",
        _changes,
        "append the facts' changes from --old to --source to the feed <output>",
    )
    changes_parser.add_argument(
        "--old", required=True, help="the earlier state, as a source"
    )
    changes_parser.add_argument(
        "--delivery",
        type=int,
        required=True,
        help="a number that is delivered only once",
    )
    corrections_parser = add_command(
        "corrections",
        _corrections,
        "keep indicators right from a source, a feed or both",
        False,
    )
    corrections_parser.add_argument(
        "--source", help="a folder whose facts are streamed"
    )
    corrections_parser.add_argument("--feed", help="a feed of signed changes")

    job_parser = add_command("job", _job, "run any job by name")
    job_parser.add_argument("name", choices=discover_jobs(), metavar="name")
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="SETTING=VALUE",
        help="a parameter of the job",
    )
    subparsers.add_parser("jobs", help="list the jobs")
    return parser


def _build_report_settings(options: argparse.Namespace) -> ReportSettings:
    return ReportSettings(
        options.target, options.top, options.stock_mode, options.title_prefix
    )


def _manual(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return runs.manual_report_run(
        spark,
        options.source,
        options.output,
        options.at,
        _build_report_settings(options),
    )


def _closing(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return runs.month_closing_run(
        spark,
        options.source,
        options.output,
        options.at,
        _build_report_settings(options),
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    exported_df = runs.bundle_export(
        spark,
        options.source,
        options.output,
        options.at.date(),
        _build_report_settings(options),
    )
    return exported_df.groupBy("dataset_title").count()


def _monitored(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    first_date = options.first_date or options.at.date()
    last_date = options.last_date or options.at.date()
    settings = _build_report_settings(options)
    runs_df = runs.monitored_report_run(
        spark,
        options.source,
        options.output,
        first_date,
        last_date,
        options.at,
        settings,
    )
    return runs_df.orderBy("run_date")


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    table_specs = (table.partition("=") for table in options.table or REPORT_TABLES)
    relations = {name: relation or name for name, _, relation in table_specs}
    if unknown_tables := relations.keys() - SCHEMAS.keys():
        raise ValueError(f"there is no source table {min(unknown_tables)}")
    database = Database.from_environment()
    print(
        refresh_source(
            spark,
            database,
            relations,
            options.period,
            datetime.now(),
            options.output,
            options.readers,
        )
    )


def _snapshot(spark: SparkSession, options: argparse.Namespace) -> None:
    version = versioning.store_version(
        spark, report_tables(spark, options.source), options.output
    )
    print(f"{options.output}@v{version}")


def _restore(spark: SparkSession, options: argparse.Namespace) -> None:
    version = versioning.restore_version(
        spark, options.output, options.version, options.table
    )
    print(f"{options.output}@v{version}")


def _versioned(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    settings = _build_report_settings(options)
    return versioning.versioned_report_run(
        spark, options.source, options.output, options.at, settings=settings
    )


def _changes(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    old_facts, new_facts = versioning.facts_to_compare(
        spark, options.old, options.source
    )
    return versioning.deliver_changes(
        spark, old_facts, new_facts, options.output, options.delivery
    )


def _corrections(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return follow_corrections(spark, options.source, options.feed, options.output)


def _job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a job by name.

    Jobs that manage their own tables receive the output directory. For other jobs, the result is written to a new
    subdirectory named after the job if `--output` is set.
    """
    job = discover_jobs()[options.name]
    settings = dict(_parse_job_setting(job, assignment) for assignment in options.set)
    if "output" in inspect.signature(job).parameters:
        return job(spark, options.source, output=options.output, **settings)
    result_df = job(spark, options.source, **settings)
    if options.output is None:
        return result_df
    result_df.write.parquet(f"{options.output}/{options.name}")
    return spark.read.parquet(f"{options.output}/{options.name}")


def _parse_job_setting(job: Job, assignment: str) -> tuple[str, object]:
    name, _, raw_value = assignment.partition("=")
    type_hint = typing.get_type_hints(job).get(name)
    for param_type in (
        typing.get_args(type_hint)
        if isinstance(type_hint, types.UnionType)
        else [type_hint]
    ):
        if param_type in _PARSERS_BY_TYPE and name not in ("source", "output"):
            return name, _PARSERS_BY_TYPE[param_type](raw_value)
    raise ValueError(
        f"{job.__name__} has no setting {name} that the command line can give"
    )
