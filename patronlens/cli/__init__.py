"""Command-line interface for running jobs and predefined plans."""

import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from patronlens.cli.parser import build_parser
from patronlens.session import build_session

EXIT_FILES_REJECTED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    settings = dict(options.pop("conf"))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("patronlens").setLevel(logging.INFO)
    result = command.job(build_session(settings=settings), **options)
    return (
        _report_rejected(command.rejected_files(result))
        if command.rejected_files
        else 0
    )


def _report_rejected(rejected_files: DataFrame) -> int:
    exit_code = 0
    for file in rejected_files.toLocalIterator():
        reason = f"record {file.first_bad_record} has a bad {file.first_reason}"
        print(
            f"Not loaded: {file.file_name}: {reason} ({file.bad_records} bad)",
            file=sys.stderr,
        )
        exit_code = EXIT_FILES_REJECTED
    return exit_code
