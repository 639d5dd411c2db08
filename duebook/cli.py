"""The command line: one subcommand per job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from duebook.layouts import OBLIGATIONS, PAYMENTS
from duebook.plans import account_master, payment_loads
from duebook.plans.backfill import run_backfill
from duebook.plans.deliveries import run_deliveries
from duebook.plans.etl import run_etl
from duebook.plans.monthly import run_month
from duebook.plans.training import run_training, score_export, train_on_all
from duebook.queries.book import Book
from duebook.queries.catalog import all_queries
from duebook.session import build_session
from duebook.sources.deliveries import read_delivered_files
from duebook.sources.extracts import load_extract, read_extract, stream_extract_lines
from duebook.sources.tables import read_table, stream_table
from duebook.storage import new_scratch_folder
from duebook.streaming import payments, phones, scores, sessions
from duebook.streaming.live_table import LiveTable

Command = Callable[[SparkSession, Namespace], None]

_OPTION_HELP_TEXT = {
    "input": "folder that holds the three extracts",
    "extract": "Latin-1 file with a header, or a folder of such parts",
    "output": "folder to write to",
    "data": "folder that holds the raw Parquet tables",
    "export": "pipe-separated export of the enriched portfolio",
    "models": "folder that holds one subfolder per training run",
    "table": "folder of the stored table",
    "obligations": "tab-separated obligation extract",
    "payments": "pipe-separated payment extract",
    "load": "name of this load; a name that was merged before is ignored",
    "inbox": "folder in which pipe-separated payment files arrive",
}

# Each live table's raw input, and how the table is built from that stream.
_LIVE_TABLES: dict[str, tuple[str, Callable[..., LiveTable]]] = {
    "totals": ("payments", payments.live_totals),
    "compliance": ("payments", payments.live_compliance),
    "hourly": ("payments", payments.live_hourly_collections),
    "attempts": ("payments", payments.live_attempts),
    "sessions": ("payments", sessions.live_sessions),
    "directory": ("phones", phones.live_directory),
    "scores": ("obligation_history", scores.live_scores),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the job that they name."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("duebook").setLevel(logging.INFO)
    arguments.command(build_session(), arguments)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load one extract into a Parquet table, numbering its records in file order."""
    load_extract(spark, args.extract, args.separator).write.parquet(args.output)


def _etl(spark: SparkSession, args: Namespace) -> None:
    """Clean and join the extracts, and export the enriched portfolio."""
    run_etl(spark, args.input, args.output)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train and evaluate the payment model on an export."""
    run_training(spark, args.export, args.models or new_scratch_folder(spark, "models"))


def _train_history(spark: SparkSession, args: Namespace) -> None:
    """Train the payment model on all cuts that a backfill has stored."""
    train_on_all(spark.read.parquet(args.table), args.models)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score an export with the latest trained model."""
    score_export(spark, args.export, args.models).write.parquet(args.output)


def _month(spark: SparkSession, args: Namespace) -> None:
    """Run or resume the ETL and the training as one job."""
    run_month(spark, args.input, args.output).show(vertical=True)


def _deliveries(spark: SparkSession, args: Namespace) -> None:
    """Run the ETL on branch deliveries, setting bad files and lines aside."""
    if args.files:
        run_deliveries(read_delivered_files(spark, args.files), args.output)
    else:
        run_deliveries(read_table(spark, args.data, "extract_lines"), args.output)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Enrich earlier cuts into a table with one folder per cut."""
    tables = map(
        Book(spark, args.data).raw, ("obligation_history", "payments", "phones")
    )
    run_backfill(
        *tables, args.table, first=args.first, last=args.last, rerun=args.rerun
    )


def _start_compliance(spark: SparkSession, args: Namespace) -> None:
    """Store every obligation's payments and compliance, ready for later loads."""
    payment_loads.initialize_compliance(
        payment_loads.get_compliance_table(spark, args.table),
        read_extract(spark, args.obligations, OBLIGATIONS),
        read_extract(spark, args.payments, PAYMENTS),
    )


def _merge_payments(spark: SparkSession, args: Namespace) -> None:
    """Merge a load of new payments into the stored compliance."""
    table = payment_loads.get_compliance_table(spark, args.table)
    payment_loads.merge_payments(
        table, args.load, read_extract(spark, args.payments, PAYMENTS)
    )


def _upsert_master(spark: SparkSession, args: Namespace) -> None:
    """Merge the current cut into the account master, which starts from the earlier cuts."""
    table = account_master.get_master_table(spark, args.table)
    account_master.initialize_master(
        table, read_table(spark, args.data, "obligation_history")
    )
    account_master.upsert_cut(
        table, args.cut, read_table(spark, args.data, "obligations")
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table current as files are added to a raw table."""
    source, build = _LIVE_TABLES[args.name]
    inputs = [stream_table(spark, args.data, source)]
    if build is payments.live_compliance:
        inputs.append(Book(spark, args.data).obligations)
    build(*inputs).start(args.table, args.interval).awaitTermination()


def _watch_payments(spark: SparkSession, args: Namespace) -> None:
    """Keep account totals current as pipe-separated payment files arrive."""
    totals = payments.stream_totals_from_files(stream_extract_lines(spark, args.inbox))
    totals.start(args.table, args.interval).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query, and show its first rows or store them all."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="duebook", description="Debt-portfolio analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *required: str) -> ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in required:
            subparser.add_argument(
                f"--{option}", required=True, help=_OPTION_HELP_TEXT[option]
            )
        return subparser

    load = add(_load, "extract", "output")
    load.add_argument(
        "--separator", default="\t", help="the field separator; a tab by default"
    )
    add(_etl, "input", "output")
    add(_month, "input", "output")
    add(_train, "export").add_argument("--models", help=_OPTION_HELP_TEXT["models"])
    add(_train_history, "table", "models")
    add(_score, "export", "models", "output")

    source = add(_deliveries, "output").add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--files", help="folder with one numbered subfolder per delivery"
    )
    source.add_argument("--data", help=_OPTION_HELP_TEXT["data"])

    backfill = add(_backfill, "data", "table")
    backfill.add_argument(
        "--first", type=date.fromisoformat, default=date.min, help="earliest cut"
    )
    backfill.add_argument(
        "--last", type=date.fromisoformat, default=date.max, help="latest cut"
    )
    backfill.add_argument(
        "--rerun", action="store_true", help="replace finished cuts as well"
    )

    add(_start_compliance, "table", "obligations", "payments")
    add(_merge_payments, "table", "load", "payments")
    master = add(_upsert_master, "data", "table")
    master.add_argument(
        "--cut", type=date.fromisoformat, required=True, help="date of the cut"
    )

    stream = add(_stream, "data", "table")
    stream.add_argument("name", choices=_LIVE_TABLES)
    for subparser in (stream, add(_watch_payments, "inbox", "table")):
        subparser.add_argument(
            "--interval", help="keep running, such as '5 minutes' apart"
        )

    query = add(_query, "data")
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("--output", help="new Parquet table for the result")
    return parser
