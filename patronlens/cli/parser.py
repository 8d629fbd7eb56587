"""CLI argument definitions and parsing."""

import argparse
import inspect
from collections.abc import Callable
from datetime import UTC, date, datetime

from patronlens.cli.commands import COMMANDS
from patronlens.plans import get_all_plans
from patronlens.sources.database import Database
from patronlens.sources.filesystem import Archive

_ARCHIVE_PREFIX = "archive:"


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _raw_files_argument(description: str) -> dict:
    def parse_location(text: str) -> str:
        is_archive = text.startswith(_ARCHIVE_PREFIX)
        return Archive(text.removeprefix(_ARCHIVE_PREFIX)) if is_archive else text

    return {
        "type": parse_location,
        "help": f"{description}: CSV, or Parquet if written as archive:<folder>",
    }


_ARGUMENTS = {
    "source": _raw_files_argument("the file, folder or glob to read"),
    "target": {"help": "the Parquet folder to write"},
    "staging": {"help": "a folder in the staging layer"},
    "table": {"help": "a table name, such as shop.user_purchase"},
    "database": {"type": Database, "help": "a JDBC URL"},
    "location": {"help": "the folder of the table to keep current"},
    "quarantine": {"help": "the folder that receives bad records"},
    "batch": {"help": "a name by which the batch is recognized if it comes again"},
    "purchases": {"help": "a folder of purchase lines as Parquet"},
    "reviews": {"help": "a folder of delivered reviews as Parquet"},
    "judged_reviews": {"help": "a folder of reviews judged by hand, as Parquet"},
    "purchase_files": _raw_files_argument(
        "the folder in which purchase uploads arrive"
    ),
    "review_files": _raw_files_argument(
        "the folder in which the vendor's review files arrive"
    ),
    "purchase_table": {"help": "the table of purchase lines"},
    "review_table": {"help": "the table of delivered reviews"},
    "metric_table": {"help": "the warehouse table to replace"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "the first day on which activity counts",
    },
    "staged_purchases": {"help": "the folder that export-purchases wrote"},
    "staged_reviews": {"help": "the folder that classify-reviews wrote"},
    "model": {"help": "a new folder for the model"},
    "plan": {
        "choices": get_all_plans(),
        "metavar": "plan",
        "help": "one of the plans below",
    },
    "data_dir": {
        "help": "the folder that holds user_purchase.parquet and the other tables"
    },
    "--purchase-files": _raw_files_argument("the delivery's purchase uploads"),
    "--review-files": _raw_files_argument("the delivery's review files"),
    "--review-table": {
        "help": "the table of all labels (default: <purchase table>_reviews)"
    },
    "--in-parts": {
        "action": "store_true",
        "help": "load or reject each folder as one upload",
    },
    "--purchase-table": {"required": True, "help": "the operational table to load"},
    "--staging": {
        "required": True,
        "help": "the folder under which each run stages its files",
    },
    "--metric-table": {"required": True, "help": "the warehouse table to replace"},
    "--as-of": {
        "type": _parse_timestamp,
        "help": "the insert_date, in ISO format (default: now)",
    },
    "--keyword": {"help": "the token that makes a review positive (default: good)"},
    "--model": {
        "help": "a model saved by train-sentiment, to label in place of the keyword"
    },
    "--load-name": {
        "help": "a name under which the load can be repeated without doubling"
    },
    "--timestamp-format": {
        "help": "the pattern of invoice_date (default: yyyy-MM-dd HH:mm:ss)"
    },
    "--append": {
        "action": "store_true",
        "help": "add to the folder if it exists (default: fail)",
    },
    "--start": {"type": date.fromisoformat, "help": "the first delivery date to load"},
    "--end": {"type": date.fromisoformat, "help": "the last delivery date to load"},
    "--interval": {
        "help": "keep running at this pace, like '1 minute' (default: just catch up)"
    },
    "--max-files": {
        "type": int,
        "help": "the most files to take from each input per batch",
    },
    "--output": {
        "help": "a new folder for the result as Parquet (default: show the first rows)"
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser whose namespace holds `command`, `conf` and only the supplied arguments."""
    parser = argparse.ArgumentParser(prog="patronlens")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="NAME=VALUE",
        help="a Spark setting; may be repeated",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(command.job),
            description=inspect.getdoc(command.job),
            argument_default=argparse.SUPPRESS,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for argument in command.arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(command=command)

    plan_summaries = (
        f"  {name}: {_get_docstring_summary(plan)}"
        for name, plan in sorted(get_all_plans().items())
    )
    subparsers.choices["run"].epilog = "\n".join(["plans:", *plan_summaries])
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
