"""Command-line interface. See `python -m tablewright --help`."""

import argparse
import inspect
import logging
import operator
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tablewright.operators.inference import CANDIDATE_DATE_FORMATS
from tablewright.plans.audit import queries as audit_queries
from tablewright.plans.etl import EtlJob, write_salvaged, write_typed_profile
from tablewright.plans.intake import RawStore
from tablewright.plans.ledger import Tolerances
from tablewright.plans.postings import queries as posting_queries
from tablewright.plans.postings.feed import is_dated_before, delete_postings
from tablewright.plans.postings.reports import POSTINGS_ETL
from tablewright.plans.products import queries as product_queries
from tablewright.plans.products.reports import PRODUCTS_ETL
from tablewright.session import build_session
from tablewright.sources.exports import CsvExports
from tablewright.sources.releases import Releases
from tablewright.sources.sinks import Output
from tablewright.streaming import postings, products
from tablewright.streaming.jobs import FILES_PER_BATCH

_JOBS = {"products": PRODUCTS_ETL, "postings": POSTINGS_ETL}
_QUERIES = {
    name: query
    for module in (product_queries, posting_queries, audit_queries)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
_STREAMS = {
    "catalogue": products.CATALOGUE,
    "daily-prices": products.DAILY_PRICES,
    "feed-quality": products.FEED_QUALITY,
    "enriched-postings": postings.ENRICHED_POSTINGS,
    "company-attributes": postings.COMPANY_ATTRIBUTE_TABLE,
    "skill-demand": postings.SKILL_DEMAND,
}
_SALARY_ESTIMATES = "salary-estimates"
_TOLERANCE_HELP = {
    "rejected": "of the files is rejected",
    "malformed": "of the files is malformed",
    "dropped": "of the records is dropped or quarantined",
    "shrinkage": "of the last release's number of rows is wanting",
}


def _build_job(options: argparse.Namespace) -> EtlJob:
    thresholds = {name: getattr(options, f"max_{name}") for name in _TOLERANCE_HELP}
    return replace(_JOBS[options.kind], tolerances=Tolerances(**thresholds))


def _etl(spark: SparkSession, options: argparse.Namespace) -> int:
    job = _build_job(options)
    job = replace(job, layout=job.layout.keeping(*options.keep))
    if options.date_format and not options.infer_dates:
        job = replace(job, clean=partial(job.clean, date_formats=options.date_format))
    job.run(
        spark,
        options.input,
        Output(options.output, options.format),
        keep_all=options.keep_all,
        infer_types=options.infer_types,
        date_candidates=(
            (options.date_format or CANDIDATE_DATE_FORMATS)
            if options.infer_dates
            else ()
        ),
        salvage=options.salvage,
    )
    print(Releases(spark, Output(options.output)).current().path)
    return 0


def _release(spark: SparkSession, options: argparse.Namespace) -> int:
    releases = Releases(spark, Output(options.output))
    if options.restore is not None:
        releases.restore(options.restore)
    for path in (
        releases.superseded() if options.superseded else [releases.current().path]
    ):
        print(path)
    return 0


def _load(spark: SparkSession, options: argparse.Namespace) -> int:
    store = RawStore(spark, options.store, _JOBS[options.kind].layout)
    store.load(options.folder, options.delivery, options.salvage)
    return 0


def _publish(spark: SparkSession, options: argparse.Namespace) -> int:
    job = _build_job(options)
    output = Output(options.output, options.format)
    RawStore(spark, options.store, job.layout).publish(job, output)
    print(Releases(spark, output).current().path)
    return 0


def _delete(spark: SparkSession, options: argparse.Namespace) -> int:
    conditions = [F.col("company").isin(options.company)] if options.company else []
    conditions += [is_dated_before(options.before)] if options.before else []
    undeleted_paths = delete_postings(
        spark, options.table, reduce(operator.and_, conditions)
    )
    for path in undeleted_paths:
        print(path)
    return 1 if undeleted_paths else 0


def _salvage(spark: SparkSession, options: argparse.Namespace) -> int:
    write_salvaged(spark, options.input, Output(options.output, options.format))
    return 0


def _profile(spark: SparkSession, options: argparse.Namespace) -> int:
    write_typed_profile(spark, options.input, Output(options.output, options.format))
    return 0


def _validate(spark: SparkSession, options: argparse.Namespace) -> int:
    validation_df = CsvExports(spark, options.input, _JOBS[options.kind].layout).check()
    written_df = Output(options.output, options.format).write(
        validation_df, "File_Validation"
    )
    return (
        0 if written_df.filter("status <> 'ok' OR damage IS NOT NULL").isEmpty() else 1
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> int:
    query = _QUERIES[options.name]
    if "output" in inspect.signature(query).parameters:
        query(spark, options.tables, options.output)
    else:
        Output(options.output).write(query(spark, options.tables), options.name)
    return 0


def _stream(spark: SparkSession, options: argparse.Namespace) -> int:
    if options.name == _SALARY_ESTIMATES:
        job = postings.build_salary_estimate_job(spark.read.parquet(options.history))
    else:
        job = _STREAMS[options.name]
    stream = job.start(
        spark, options.inbox, options.output, options.files_per_batch, options.every
    )
    stream.awaitTermination()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tablewright",
        description="Clean and report on scraped listings and job postings.",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    kind_parser = argparse.ArgumentParser(add_help=False)
    kind_parser.add_argument("kind", choices=_JOBS)
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument("input", help="a CSV file, a folder of them or a pattern")
    io_parser.add_argument(
        "output", help="the folder in which datasets are written or replaced"
    )
    io_parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    recovery_parser = argparse.ArgumentParser(add_help=False)
    recovery_parser.add_argument(
        "--salvage",
        action="store_true",
        help="quarantine the damaged lines of any malformed file",
    )
    limits_parser = argparse.ArgumentParser(add_help=False)
    for name, description in _TOLERANCE_HELP.items():
        help_text = f"publish nothing if more than this share {description}"
        limits_parser.add_argument(
            f"--max-{name}", type=float, default=1.0, metavar="SHARE", help=help_text
        )

    etl = commands.add_parser(
        "etl",
        parents=[kind_parser, io_parser, recovery_parser, limits_parser],
        help="profile, clean and report on CSV exports",
    )
    etl.add_argument(
        "--keep", nargs="+", default=[], metavar="COLUMN", help="further columns"
    )
    etl.add_argument(
        "--keep-all", action="store_true", help="keep every column of every file"
    )
    etl.add_argument(
        "--date-format",
        action="append",
        metavar="PATTERN",
        help="a further format of posting dates, such as MM/dd/yyyy; may be repeated",
    )
    etl.add_argument(
        "--infer-dates",
        action="store_true",
        help="find each file's date format, among those given or else the usual ones",
    )
    etl.add_argument(
        "--infer-types",
        action="store_true",
        help="as --keep-all, but store numbers as numbers",
    )
    etl.set_defaults(action=_etl)

    release = commands.add_parser(
        "release", help="print the folder of a job's current release"
    )
    release.add_argument("output", help="the folder into which the job publishes")
    release.add_argument(
        "--superseded", action="store_true", help="print those of earlier runs"
    )
    release.add_argument(
        "--restore", type=int, metavar="NUMBER", help="first go back to this one"
    )
    release.set_defaults(action=_release)

    load = commands.add_parser(
        "load",
        parents=[kind_parser, recovery_parser],
        help="add the exports not seen before to a raw table",
    )
    load.add_argument("folder", help="the folder of CSV files that was delivered")
    load.add_argument("store", help="the folder of the raw table and its manifest")
    load.add_argument(
        "delivery", type=int, help="the delivery's number; a repeat changes nothing"
    )
    load.set_defaults(action=_load)

    publish = commands.add_parser(
        "publish",
        parents=[kind_parser, limits_parser],
        help="as etl, on all deliveries that load has stored",
    )
    publish.add_argument("store", help="the folder of the raw table and its manifest")
    publish.add_argument("output", help="the folder into which the job publishes")
    publish.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    publish.set_defaults(action=_publish)

    delete = commands.add_parser(
        "delete",
        help="delete stored postings; prints the files left to remove and exits with 1",
    )
    delete.add_argument("table", help="the folder of the stored postings")
    delete.add_argument(
        "--before", type=date.fromisoformat, metavar="DAY", help="only older ones"
    )
    delete.add_argument(
        "--company", nargs="+", metavar="NAME", help="only these employers' ones"
    )
    delete.set_defaults(action=_delete)

    salvage = commands.add_parser(
        "salvage",
        parents=[io_parser],
        help="part the intact records of CSV files from the damage",
    )
    salvage.set_defaults(action=_salvage)

    profile = commands.add_parser(
        "profile",
        parents=[io_parser],
        help="infer and describe the columns of any CSV files",
    )
    profile.set_defaults(action=_profile)

    validate = commands.add_parser(
        "validate",
        parents=[kind_parser, io_parser],
        help="check CSV exports; exits with 1 if any fails",
    )
    validate.set_defaults(action=_validate)

    summaries = (
        f"  {name}: {query.__doc__.splitlines()[0]}" for name, query in _QUERIES.items()
    )
    query = commands.add_parser(
        "query",
        help="run one job on a folder of Parquet tables",
        epilog="\n".join(["queries:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "name", choices=_QUERIES, metavar="name", help="one of those listed below"
    )
    query.add_argument("tables", help="the folder that holds the raw tables")
    query.add_argument(
        "output", help="the folder in which datasets are written or replaced"
    )
    query.set_defaults(action=_query)

    stream = commands.add_parser(
        "stream", help="keep a table current while files arrive"
    )
    stream.add_argument("name", choices=[*_STREAMS, _SALARY_ESTIMATES])
    stream.add_argument("inbox", help="where CSV exports or Parquet feed files arrive")
    stream.add_argument(
        "output", help="the folder for the table and the stream's checkpoint"
    )
    stream.add_argument(
        "--every", help='keep running at an interval such as "1 minute"'
    )
    stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    stream.add_argument(
        "--history", help=f"the raw postings that {_SALARY_ESTIMATES} draws on"
    )
    stream.set_defaults(action=_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (
        options.command == "stream"
        and options.name == _SALARY_ESTIMATES
        and not options.history
    ):
        parser.error(f"{_SALARY_ESTIMATES} needs --history")
    if options.command == "delete" and not (options.before or options.company):
        parser.error("say which postings go, by --before, --company or both")
    has_date_options = options.command == "etl" and (
        options.date_format or options.infer_dates
    )
    if has_date_options and options.kind != "postings":
        parser.error("only postings have dates")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.getActiveSession() or build_session(
        f"tablewright {options.command}"
    )
    return options.action(spark, options)
