"""Command-line interface: ``python -m tallystar COMMAND ...``."""

import argparse
import dataclasses
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar import queries
from tallystar.plans.compaction import compact
from tallystar.plans.corrections import CurrentTxns
from tallystar.plans.export import export_report
from tallystar.plans.full_load import load_files, load_landed
from tallystar.plans.relational import product_totals_per_year_table, publish_star
from tallystar.plans.reporting import REPORTS, run_reports
from tallystar.plans.resumable_load import BYTES_PER_BATCH, Landing, ResumableLoad
from tallystar.plans.star import Star, build_star, compute_control_totals
from tallystar.plans.store import Store
from tallystar.plans.warehouse import deliver, run_warehouse, get_standard_answers
from tallystar.plans.withdrawal import withdraw_files
from tallystar.quality import rules
from tallystar.quality.files import manifest, skipped_files
from tallystar.reports.standing import Questions
from tallystar.session import start_session
from tallystar.sources import drop_folder
from tallystar.sources.database import Database
from tallystar.sources.dataset import Dataset
from tallystar.sources.filesystem import Location
from tallystar.streaming.ingest import watch_folder

Arguments = argparse.Namespace

_MAX_DISPLAY_ROWS = 50
_SAVE_HELP = "a new folder for the whole result; without it, the first rows are printed"
_PATH_HELP = {
    "folder": "the drop folder of XML files",
    "store": "the folder of the normalized store",
    "star": "the folder of the star schema",
    "out": "the folder to write to",
    "data_dir": "the folder that holds the input tables",
    "connection": "a local JSON file with 'url' and other JDBC options",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallystar").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or start_session(args.master), args)


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in :mod:`tallystar.queries` that take ``data_dir``, by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _run(spark: SparkSession, args: Arguments) -> None:
    """Load files, build the star schema and print standard answers, skipping completed stages."""
    star = run_warehouse(_files(spark, args), args.store, args.star)
    _show(get_standard_answers(star, _questions_from_args(args)))


def _load(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the store with a full load of the folder."""
    files = _files(spark, args)
    store = Store(Location(spark, args.store))
    if args.landed:
        load_landed(Landing(Location(spark, args.landed)), files, store)
    else:
        load_files(files, store)


def _star(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the star schema from the store and print its control totals."""
    quality_rules = rules.fact_rules() if args.hold_back else None
    _show(
        compute_control_totals(build_star(spark, args.store, args.star, quality_rules))
    )


def _report(spark: SparkSession, args: Arguments) -> None:
    """Run built-in reports against the existing store and star schema."""
    reports = run_reports(
        spark, args.store, args.star, args.names, _questions_from_args(args)
    )
    for name, df in reports.items():
        _save_or_show(df, args.save and f"{args.save}/{name}")


def _list_files(spark: SparkSession, args: Arguments) -> None:
    """List the folder recursively and show how a load would handle each file."""
    files = _files(spark, args, subfolders=True)
    _save_or_show(skipped_files(files) if args.skipped else manifest(files), args.save)


def _answer(spark: SparkSession, args: Arguments) -> None:
    """Print answers to the standard business questions from the star schema."""
    _show(
        get_standard_answers(
            Star(Location(spark, args.star)), _questions_from_args(args)
        )
    )


def _deliver(spark: SparkSession, args: Arguments) -> None:
    """Append a folder to the store and rebuild only the affected years of the star schema."""
    store = Store(Location(spark, args.store))
    star = Star(Location(spark, args.star))
    deliver(_files(spark, args), store, star, args.name)


def _withdraw(spark: SparkSession, args: Arguments) -> None:
    """Remove the sales of mistakenly loaded files from the store and the star schema."""
    store = Store(Location(spark, args.store))
    star = Star(Location(spark, args.star))
    file_name = F.col("file_name")
    withdraw_files(
        store,
        star,
        file_name.isin(args.files) if args.files else file_name.like(args.like),
    )


def _land(spark: SparkSession, args: Arguments) -> None:
    """Append unprocessed transaction files to a sales table with source lineage."""
    ResumableLoad(Location(spark, args.out)).run(_files(spark, args), args.batch_bytes)


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Stream incoming transaction files into a sales table with source lineage."""
    markers = {"rep_marker": args.rep_marker, "txn_marker": args.txn_marker}
    watch_folder(
        Location(spark, args.folder), Location(spark, args.out), args.every, **markers
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the small files left in the store's sales table by incremental loads."""
    _show(compact(Store(Location(spark, args.store)).sales))


def _check(spark: SparkSession, args: Arguments) -> None:
    """Reconcile the star schema with the store and print relational constraint violations."""
    checks = ["reconcile_facts", "check_foreign_keys", "check_star_columns"]
    for df in run_reports(spark, args.store, args.star, checks).values():
        _show(df.orderBy(df.columns[0]))


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export the four datasets of the sales analysis report."""
    export_report(spark, args.star, args.out)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Recreate the star schema tables in a relational database."""
    publish_star(Star(Location(spark, args.star)), _database_from_args(spark, args))


def _extract(spark: SparkSession, args: Arguments) -> None:
    """Aggregate sales by product from a relational database with one table per year."""
    _save_or_show(
        product_totals_per_year_table(_database_from_args(spark, args)), args.save
    )


def _correct(spark: SparkSession, args: Arguments) -> None:
    """Upsert a transaction feed into a table with the latest version of each transaction id."""
    current_txns = CurrentTxns(Location(spark, args.out))
    current_txns.merge(Dataset(spark, args.data_dir).txn_records)
    if args.compact:
        current_txns.compact()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in query against a folder of input tables."""
    options = {name: getattr(args, name) for name in args.options}
    _save_or_show(args.query(spark, args.data_dir, **options), args.save)


def _files(spark: SparkSession, args: Arguments, subfolders: bool = False) -> DataFrame:
    files = drop_folder.read_folder(Location(spark, args.folder), subfolders)
    return drop_folder.route_files(files, args.rep_marker, args.txn_marker)


def _questions_from_args(args: Arguments) -> Questions:
    return Questions(
        *(getattr(args, field.name) for field in dataclasses.fields(Questions))
    )


def _database_from_args(spark: SparkSession, args: Arguments) -> Database:
    options = json.loads(Path(args.connection).read_text())
    return Database(spark, options.pop("url"), options)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _save_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        _show(df)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallystar", description="A sales warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(metavar="COMMAND", required=True)

    def add_command(
        name: str, handler: Callable, *paths: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path in paths:
            subparser.add_argument(path, help=_PATH_HELP[path])
        if "folder" in paths:
            subparser.add_argument("--rep-marker", default=drop_folder.REP_MARKER)
            subparser.add_argument("--txn-marker", default=drop_folder.TXN_MARKER)
        return subparser

    def add_question_options(subparser: argparse.ArgumentParser) -> None:
        for field in dataclasses.fields(Questions):
            _add_option(subparser, field.name, field.default)

    add_question_options(add_command("run", _run, "folder", "store", "star"))
    add_question_options(add_command("answer", _answer, "star"))
    add_command("load", _load, "folder", "store").add_argument(
        "--landed", help="take the transactions from the output of 'land' or 'watch'"
    )
    add_command("star", _star, "store", "star").add_argument(
        "--hold-back",
        action="store_true",
        help="leave out the years that a database would refuse",
    )
    report_parser = add_command("report", _report, "store", "star")
    report_parser.add_argument(
        "names", nargs="+", choices=REPORTS, metavar="NAME", help="%(choices)s"
    )
    report_parser.add_argument("--save", help=_SAVE_HELP)
    add_question_options(report_parser)
    files_parser = add_command("files", _list_files, "folder")
    files_parser.add_argument(
        "--skipped", action="store_true", help="only those that lose records"
    )
    files_parser.add_argument("--save", help=_SAVE_HELP)
    file_filters = add_command(
        "withdraw", _withdraw, "store", "star"
    ).add_mutually_exclusive_group(required=True)
    file_filters.add_argument("--files", nargs="+", help="the names of the files")
    file_filters.add_argument("--like", help="an SQL pattern that their names match")
    add_command("deliver", _deliver, "folder", "store", "star").add_argument(
        "--name",
        required=True,
        help="names the delivery; it is added once however often it is run",
    )
    _add_option(
        add_command("land", _land, "folder", "out"), "batch_bytes", BYTES_PER_BATCH
    )
    add_command("watch", _watch, "folder", "out").add_argument(
        "--every",
        help="keep running at an interval such as '1 minute'; else stop once caught up",
    )
    add_command("compact", _compact, "store")
    add_command("check", _check, "store", "star")
    add_command("export", _export, "star", "out")
    add_command("publish", _publish, "star", "connection")
    add_command("extract", _extract, "connection").add_argument(
        "--save", help=_SAVE_HELP
    )
    add_command("correct", _correct, "data_dir", "out").add_argument(
        "--compact",
        action="store_true",
        help="afterwards, drop the rows that have been replaced",
    )

    query_parsers = add_command("query", _query).add_subparsers(
        metavar="NAME", required=True
    )
    for name, query in sorted(get_builtin_queries().items()):
        _add_query_options(
            query_parsers.add_parser(name, help=query.__doc__.splitlines()[0]), query
        )
    return parser


def _add_query_options(
    parser: argparse.ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    """Expose a query's string and integer parameters, such as ``year``, as CLI options."""
    parameters = list(inspect.signature(query).parameters.values())[2:]
    options = [
        option for option in parameters if option.annotation in (int, str, str | None)
    ]
    parser.set_defaults(query=query, options=[option.name for option in options])
    parser.add_argument("data_dir", help=_PATH_HELP["data_dir"])
    parser.add_argument("--save", help=_SAVE_HELP)
    for option in options:
        _add_option(parser, option.name, option.default)


def _add_option(
    parser: argparse.ArgumentParser, name: str, default: int | str | None
) -> None:
    parser.add_argument(
        "--" + name.replace("_", "-"),
        type=int if isinstance(default, int) else str,
        default=default,
        help=_PATH_HELP.get(name, "default: %(default)s"),
    )
